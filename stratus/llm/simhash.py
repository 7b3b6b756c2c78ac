"""SimHash near-duplicates: fingerprints, a binary-trie self-join, and connected components.

Two documents are linked when their 64-bit fingerprints differ in few bits.  Seen as paths in a
binary trie, all pairs are found by walking the trie against itself: a pair of nodes carries the
number of bits in which their paths differ and is dropped as soon as that exceeds the budget.

To spread the walk, the fingerprint is cut into one block more than the budget allows errors, so
every linked pair agrees on at least one block.  The trie is built once with each block on top
(the bits rotated), and the walk starts below it, where the pair has no differing bit yet.  Each
subtree is walked by one task, which passes on a spanning star of every cluster instead of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.text import lower_ascii, row_key, utf8
from stratus.session import reliable_checkpoint
from stratus.sources.files import read_table

BITS = 64
_SLICE = 200_000


def simhash(raw: bytes, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint of a text: each bit is the majority vote of its shingles' hashes.

    Shingles are runs of ``shingle`` words of the text in lower-case ASCII, repeats included; a
    shorter text is one shingle and a text without words has fingerprint zero.
    """
    words = lower_ascii(raw).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, n, _SLICE):
        part = words[start:min(start + _SLICE, n) + shingle - 1]
        runs = zip(*[part[i:] for i in range(min(shingle, len(words)))])
        hashes = np.fromiter((digest(b" ".join(run), 42) for run in runs), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a long; null counts as a text without words."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(bytes(t), shingle) for t in texts], dtype="int64")

    return hashed(utf8(text))


class Clusters:
    """Union-find over ``n`` items that takes links as arrays; a cluster's root is its smallest item."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def find(self, items: np.ndarray) -> np.ndarray:
        roots = self.root[items]
        while True:
            above = self.root[roots]
            if np.array_equal(above, roots):
                self.root[items] = roots
                return roots
            roots = above

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the clusters of each pair (a[i], b[i]): hook larger roots under smaller ones until none differ."""
        while len(a):
            a, b = self.find(a), self.find(b)
            open_ = a != b
            a, b = a[open_], b[open_]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start+1, ... of every range, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def trie_self_join(keys: np.ndarray, top_bits: int, max_distance: int, leaf_pairs: int = 256,
                   step: int = 200_000) -> np.ndarray:
    """Cluster sorted distinct 64-bit ``keys`` that agree on the top bits and differ in few others.

    Returns, for every key, the position of the smallest key of its cluster.  A trie node is a
    range of the sorted keys.  Pairs of nodes go down together one bit at a time; a pair whose
    paths differ too often is pruned, one with few keys is compared directly, and one whose
    clusters have already merged needs no further look.  The stack is worked off in pieces of
    ``step`` node pairs, which bounds the memory.
    """
    clusters = Clusters(len(keys))
    tops = keys >> np.uint64(BITS - top_bits)
    cuts = np.flatnonzero(np.r_[True, tops[1:] != tops[:-1], True])
    lo, hi = cuts[:-1], cuts[1:]
    several = hi - lo > 1
    lo, hi = lo[several], hi[several]
    stack = [(top_bits, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))] if len(lo) else []
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > step:
            stack.append((depth, pairs[:, step:]))
            pairs = pairs[:, :step]
        a_lo, a_hi, b_lo, b_hi, _ = pairs
        small = (a_hi - a_lo) * (b_hi - b_lo) <= leaf_pairs
        if depth == BITS:
            small[:] = True
        if small.any():
            a_lo, a_hi, b_lo, b_hi, _ = pairs[:, small]
            widths = np.repeat(b_hi - b_lo, a_hi - a_lo)
            a = np.repeat(_ranges(a_lo, a_hi - a_lo), widths)
            b = _ranges(np.repeat(b_lo, a_hi - a_lo), widths)
            near = (a < b) & (np.bitwise_count(keys[a] ^ keys[b]) <= max_distance)
            clusters.link(a[near], b[near])
            pairs = pairs[:, ~small]
        if not pairs.shape[1]:
            continue
        bit = np.uint64(BITS - 1 - depth)
        halves = []
        for low, high in (pairs[0:2], pairs[2:4]):
            edge = ((keys[low] >> bit) | np.uint64(1)) << bit  # the first key with this bit set
            halves.append(np.clip(np.searchsorted(keys, edge), low, high))
        (a_lo, a_hi, b_lo, b_hi, spent), (a_mid, b_mid) = pairs, halves
        same_node = a_lo == b_lo
        below = [np.stack([a_lo, a_mid, b_lo, b_mid, spent]), np.stack([a_mid, a_hi, b_mid, b_hi, spent]),
                 np.stack([a_lo, a_mid, b_mid, b_hi, spent + 1]),
                 np.stack([a_mid, a_hi, b_lo, b_mid, spent + 1])[:, ~same_node]]
        below = np.concatenate(below, axis=1)
        alive = (below[4] <= max_distance) & (below[0] < below[1]) & (below[2] < below[3])
        below = below[:, alive]
        if below.shape[1]:
            stack.append((depth + 1, below))
    return clusters.find(np.arange(len(keys)))


def _rotated(fp: Column, by: int) -> Column:
    return fp if by == 0 else F.shiftleft(fp, by).bitwiseOR(F.shiftrightunsigned(fp, BITS - by))


def close_pairs(fingerprints: DataFrame, max_distance: int = 3, batch_keys: int = 2_000_000) -> DataFrame:
    """Links ``a`` < ``b`` between distinct fingerprints (column ``fp``) that connect every cluster.

    Two fingerprints within ``max_distance`` bits are always connected through the links, though
    not always directly: a cluster of k fingerprints yields k - 1 links per block.
    """
    blocks = max_distance + 1
    width = BITS // blocks

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(block: int, keys: np.ndarray) -> pd.DataFrame:
            root = trie_self_join(keys, width, max_distance)
            member = np.flatnonzero(root != np.arange(len(keys)))
            turn = np.uint64(block * width)
            back = [k if block == 0 else (k >> turn) | (k << np.uint64(BITS - block * width))
                    for k in (keys[member], keys[root[member]])]
            a, b = back[0].view(np.int64), back[1].view(np.int64)
            return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:  # sorted by block and key: a finished subtree can go
            for block, rows in batch.groupby("block", sort=True):
                for earlier in [b for b in held if b != block]:
                    yield linked(earlier, np.concatenate(held.pop(earlier)))
                held.setdefault(int(block), []).append(rows.key.to_numpy().view(np.uint64) ^ np.uint64(1 << 63))
                if sum(map(len, held[block])) > batch_keys:
                    keys = np.concatenate(held[block])
                    top = keys[-1] >> np.uint64(BITS - width)
                    cut = np.searchsorted(keys, top << np.uint64(BITS - width))
                    if cut:
                        yield linked(int(block), keys[:cut])
                    held[block] = [keys[cut:]]
        for block, parts in held.items():
            yield linked(block, np.concatenate(parts))

    # The sign bit is flipped so that signed order is the order of the unsigned keys.
    turned = [F.struct(F.lit(i).alias("block"), _rotated(F.col("fp"), i * width).bitwiseXOR(F.lit(-(1 << 63))).alias("key"))
              for i in range(blocks)]
    keys = fingerprints.select(F.explode(F.array(*turned)).alias("k")).select("k.block", "k.key") \
        .withColumn("top", F.shiftright("key", BITS - width))
    return keys.repartition("block", "top").sortWithinPartitions("block", "key") \
        .select("block", "key").mapInPandas(join, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``root`` (smallest node reachable) for every node of the links ``a``, ``b``.

    Large-star and small-star steps alternate until no link changes: every node passes the
    smallest neighbour it knows to the others, so chains shorten geometrically.  Each step is two
    aggregating joins, written to the checkpoint folder.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both if large else both.filter("b < a")
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        moved = around.join(least, "a")
        if large:
            return moved.filter("b > a").select(F.col("m").alias("a"), "b").distinct()
        hung = moved.filter("b <> m").select(F.col("m").alias("a"), "b")
        return hung.union(least.select(F.col("m").alias("a"), F.col("a").alias("b"))).distinct()

    def state(edges: DataFrame) -> tuple:
        # The sum of products changes whenever a link moves; decimals keep it exact.
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = reliable_checkpoint(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    before = state(edges)
    while before[0]:
        edges = reliable_checkpoint(star(star(edges, large=True), large=False))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))


def _fingerprints(documents: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    doc_id, text = F.col(id_col), F.col(text_col)
    return reliable_checkpoint(documents.select(
        doc_id.alias("doc_id"), row_key(doc_id, text).alias("row"), fingerprint(text, shingle).alias("fp")))


def _with_roots(per_print: DataFrame, max_distance: int) -> DataFrame:
    """Add to a table with a row per fingerprint ``fp`` the ``root`` that its whole group shares."""
    roots = components(close_pairs(per_print.select("fp"), max_distance))
    return per_print.join(roots, F.col("fp") == F.col("node"), "left") \
        .withColumn("root", F.coalesce("root", "fp")).drop("node")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_distance`` bits.

    Columns: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id of the group.  Exact copies share a fingerprint, which takes part only once in
    the search.  Null, empty and wordless texts all have fingerprint zero and form one group.
    """
    prints = _fingerprints(documents, id_col, text_col, shingle)
    grouped = _with_roots(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), max_distance)
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = grouped.join(smallest, "root").select("fp", "component_id")
    return prints.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                      max_distance: int = 3) -> DataFrame:
    """Exactly one document of each group of near-duplicates, columns unchanged.

    The smallest id stays; a document without id stays only where its group has no other.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    prints = _fingerprints(documents, id_col, text_col, shingle)
    kept = _with_roots(prints.groupBy("fp").agg(first.alias("first")), max_distance) \
        .groupBy("root").agg(F.min("first")["row"].alias("_row")).select("_row")
    return documents.withColumn("_row", row_key(F.col(id_col), F.col(text_col))).join(kept, "_row", "left_semi") \
        .dropDuplicates(["_row"]).select(documents.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
