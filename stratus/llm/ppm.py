"""Language-model scores by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts with counts of the bytes that followed.  A byte is predicted
from the longest known context; if it never followed there, the model pays for an escape and tries
the next shorter context, leaving out all bytes that the longer one would have predicted.  The
escape estimate is the number of distinct followers (method C).  A text's score is the sum of
these log probabilities, so minus the score is its code length.

Counts are pretrained on a whole corpus.  Because the followers of a context also follow its
shorter forms, everything the trie needs can be derived from one table: how often each run of
``order`` + 1 bytes occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.text import fold, lower_ascii, utf8
from stratus.session import reliable_checkpoint
from stratus.sources.files import read_table

ORDER = 5
_END = b"\n"
_PIECE = 1_000_000


def byte_runs(texts: list[bytes], order: int = ORDER) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of ``order`` + 1 bytes ending at each byte of each text, and the text each belongs to.

    A run is packed into an integer, the last byte lowest.  Contexts start with end marks.  Texts
    come in pieces of about a million bytes, however long they are.
    """
    def packed(pieces: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(piece for _, piece in pieces), np.uint8).astype(np.int64)
        sizes = np.array([len(piece) for _, piece in pieces])
        owner = np.repeat(np.array([i for i, _ in pieces]), sizes)
        first = np.zeros(len(data), bool)
        for k in range(order):
            first[np.cumsum(sizes) - sizes + k] = True
        runs = data.copy()
        for k in range(1, order + 1):
            runs[k:] |= data[:-k] << (8 * k)
        return runs[~first], owner[~first]

    pieces, held = [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text), _PIECE):
            before = text[max(0, start - order):start]
            pieces.append((i, _END * (order - len(before)) + before + text[start:start + _PIECE]))
            held += len(pieces[-1][1])
            if held >= _PIECE:
                yield packed(pieces)
                pieces, held = [], 0
    if pieces:
        yield packed(pieces)


class Trie:
    """The trie as sorted tables, one per order: runs with counts, contexts with totals and followers.

    ``pairs`` gives the counts of all two-byte runs when ``runs`` holds only a part of the corpus's.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray, order: int = ORDER, pairs: tuple | None = None):
        self.order, self.levels = order, []
        by_run = np.argsort(runs)
        runs, counts = runs[by_run], counts[by_run]
        for k in range(order, -1, -1):
            if k == 1 and pairs is not None:
                runs, counts = pairs
            low = runs & ((1 << 8 * (k + 1)) - 1)
            by_low = np.argsort(low, kind="stable")
            low, n = low[by_low], counts[by_low]
            first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]]) if len(low) else np.zeros(0, int)
            keys, n = low[first], np.add.reduceat(n, first) if len(first) else n
            context = keys >> 8
            first = np.flatnonzero(np.r_[True, context[1:] != context[:-1]]) if len(keys) else first
            totals = np.add.reduceat(n, first) if len(first) else n
            followers = np.diff(np.r_[first, len(keys)])
            self.levels.insert(0, {"keys": keys, "n": n, "contexts": context[first], "totals": totals, "followers": followers})
            runs, counts = keys, n
        for k in range(order, 0, -1):  # what an escape from each context leaves to the shorter one
            upper, lower = self.levels[k], self.levels[k - 1]
            same = np.searchsorted(lower["keys"], upper["keys"] & ((1 << 8 * k) - 1))
            of = np.searchsorted(upper["contexts"], upper["keys"] >> 8)
            excluded = np.bincount(of, weights=lower["n"][same], minlength=len(upper["contexts"]))
            shorter = np.searchsorted(lower["contexts"], upper["contexts"] & ((1 << 8 * (k - 1)) - 1))
            upper["left_total"] = lower["totals"][shorter] - excluded
            upper["left_followers"] = lower["followers"][shorter] - upper["followers"]

    @staticmethod
    def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, values), max(len(table) - 1, 0))
        return at, (table[at] == values) if len(table) else np.zeros(len(values), bool)

    def log10_probability(self, runs: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each run, given the bytes before it."""
        result = np.zeros(len(runs))
        open_ = np.arange(len(runs))
        above = np.full(len(runs), -1)  # the longer context that was just escaped from
        for k in range(self.order, -1, -1):
            level, run = self.levels[k], runs[open_] & ((1 << 8 * (k + 1)) - 1)
            if not len(level["keys"]):
                continue
            context, known = self._find(level["contexts"], run >> 8)
            at, hit = self._find(level["keys"], run)
            total, followers = level["totals"][context].astype(float), level["followers"][context].astype(float)
            if k < self.order:
                escaped = above[open_] >= 0
                source = above[open_[escaped]]
                total[escaped] = self.levels[k + 1]["left_total"][source]
                followers[escaped] = self.levels[k + 1]["left_followers"][source]
            share = np.where(hit, level["n"][at], followers)
            pays = known & (share > 0)  # an escape is free if the shorter context has nothing new
            result[open_[pays]] += np.log10(share[pays] / (total + followers)[pays])
            above[open_] = np.where(known, context, -1)
            open_ = open_[~hit]
        result[open_] -= np.log10(max(256 - len(self.levels[0]["keys"]), 1))
        return result


def normalized(raw: bytes) -> bytes:
    """Lower-case A-Z, one space between words, one end mark."""
    return b" ".join(lower_ascii(raw).split()) + _END


def count_corpus(documents: DataFrame, text_col: str = "text", order: int = ORDER, held: int = 1_000_000) -> DataFrame:
    """How often each byte run and each word occurs: rows of ``run`` or ``word`` with their count ``n``.

    The end of a text counts as a word, written as a line feed.  Tasks add up their own share
    first and pass it on whenever they hold about ``held`` different entries.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        runs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([None] * len(words), pa.int64()) if not len(runs) else
                pa.concat_arrays([pa.array(runs), pa.nulls(len(words), pa.int64())]),
                pa.concat_arrays([pa.nulls(len(runs), pa.binary()), pa.array(list(words), pa.binary())]),
                pa.concat_arrays([pa.array(counts), pa.array(list(words.values()), pa.int64())])], names=["run", "word", "n"])

        for batch in batches:
            texts = [normalized(raw) for raw in batch.column(0).to_pylist()]
            for text in texts:
                words.update(text.split())
            words[_END] += len(texts)
            for found, _ in byte_runs(texts, order):
                found.sort()
                first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
                merged = np.concatenate([runs, found[first]])
                runs, same = np.unique(merged, return_inverse=True)
                counts = np.bincount(same, np.concatenate([counts, np.diff(np.r_[first, len(found)])]), len(runs)).astype(np.int64)
            if len(words) + len(runs) > held:
                yield flush()
                words.clear()
                runs, counts = runs[:0], counts[:0]
        yield flush()

    return documents.select(utf8(F.col(text_col)).alias("raw")).mapInArrow(count, "run long, word binary, n long") \
        .groupBy("run", "word").agg(F.sum("n").alias("n"))


def score_documents(documents: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    order: int = ORDER, block_runs: int = 4_000_000, frequent_words: int = 200_000) -> DataFrame:
    """Score every text with a PPM model and with word frequencies, both counted in ``training``.

    Columns: ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (smoothed word frequencies) and ``score`` (PPM), the scores
    as sums of log10 probabilities.  Null and empty texts consist of the end alone.

    The trie is sent out in blocks of about ``block_runs`` runs, split by the last two context
    bytes, which all contexts of two bytes and more share; each block adds the bytes it is
    responsible for.  Of the word counts only the ``frequent_words`` most frequent are sent out;
    the rest are looked up by a join.  ``documents`` has to come in the same partitions each
    time, as the scan of a table does.
    """
    sc = documents.sparkSession.sparkContext
    counts = reliable_checkpoint(count_corpus(training, text_col, order))
    runs, words = counts.filter("run is not null"), counts.filter("word is not null").select("word", "n")
    n_runs, n_words, total = counts.agg(F.count("run"), F.count("word"), F.coalesce(F.sum(F.when(F.col("word").isNotNull(), F.col("n"))), F.lit(0))).first()
    norm = total + 0.5 * (n_words + 1)
    top = words.orderBy(F.desc("n"), "word").limit(frequent_words).toArrow()
    frequent = sc.broadcast(dict(zip(top["word"].to_pylist(), top["n"].to_pylist(), strict=True)))
    complete = len(top) == n_words
    blocks = max(1, -(-n_runs // block_runs))
    # Contexts of no or one byte belong to every block; they are few: 65,536 pairs at most.
    pairs = runs.groupBy(F.col("run").bitwiseAND(0xFFFF).alias("run")).agg(F.sum("n").alias("n")) if blocks > 1 else None

    def scores(block: int) -> DataFrame:
        mine = runs.filter(F.shiftright("run", 8).bitwiseAND(0xFFFF) % blocks == block).select("run", "n").toArrow()
        low = pairs.toArrow() if pairs is not None else None
        model = sc.broadcast(Trie(mine["run"].to_numpy(), mine["n"].to_numpy(), order,
                                  None if low is None else (low["run"].to_numpy(), low["n"].to_numpy())))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trie, known = model.value, frequent.value
            for batch in batches:
                texts = [normalized(raw) for raw in batch.column("raw").to_pylist()]
                ppm = np.zeros(len(texts))
                for found, owner in byte_runs(texts, order):
                    if blocks > 1:
                        own = (found >> 8 & 0xFFFF) % blocks == block
                        found, owner = found[own], owner[own]
                    distinct, same = np.unique(found, return_inverse=True)
                    ppm += np.bincount(owner, trie.log10_probability(distinct)[same], len(texts))
                n_tokens, n_known, base, rare = [], [], [], []
                for text in texts if block == 0 else ():
                    tokens = text.split()
                    tokens.append(_END)
                    seen = np.array([known.get(token, 0) for token in tokens])
                    n_tokens.append(len(tokens))
                    n_known.append(int(np.count_nonzero(seen)))
                    if complete:
                        base.append(float(np.log10((seen + 0.5) / norm).sum()))
                        rare.append([])
                    else:
                        base.append(float(np.log10((seen[seen > 0] + 0.5) / norm).sum()))
                        rare.append([tokens[i] for i in np.flatnonzero(seen == 0)])
                if block:
                    n_tokens = n_known = [0] * len(texts)
                    base, rare = [0.0] * len(texts), [[]] * len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("id"), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()),
                     pa.array(base, pa.float64()), pa.array(ppm), pa.array(rare, pa.list_(pa.binary()))],
                    names=["row", "id", "n_tokens", "n_known", "base", "ppm", "rare"])

        kind = documents.schema[id_col].dataType.simpleString()
        rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("raw"))
        return rows.mapInArrow(score, f"row long, id {kind}, n_tokens long, n_known long, base double, ppm double, rare array<binary>")

    scored = reliable_checkpoint(reduce(DataFrame.unionByName, map(scores, range(blocks))))
    looked_up = scored.select("row", "id", F.explode("rare").alias("word")).join(words, "word", "left").select(
        "row", "id", F.lit(0).cast("long").alias("n_tokens"), F.col("n").isNotNull().cast("long").alias("n_known"),
        F.log10((F.coalesce("n", F.lit(0)) + 0.5) / norm).alias("base"), F.lit(0.0).alias("ppm"))
    return scored.drop("rare").unionByName(looked_up).groupBy("row", "id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("ppm").alias("score")).drop("row").withColumnRenamed("id", id_col)


def run_language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PPM score of every document, from a model of all documents outside fold 1."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id")) == 1
    scores = score_documents(documents, documents.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
