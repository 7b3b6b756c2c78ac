"""Find benchmark passages in training documents with spaced-seed hashing.

A spaced seed hashes the words at some positions of a short span and ignores the others, so a
changed word spoils only the seeds that look at it.  Benchmark and document seeds are joined on
their hashes; from each hit the two texts are then compared word by word, as far as at least
``similarity`` of the words are equal, and the overlap counts if it is long enough.  Everything runs as built-in
expressions: the documents are scanned once per block of the seed index and never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.text import row_key
from stratus.session import reliable_checkpoint
from stratus.sources.files import read_table

#: Positions that count (1) and are ignored (0); the spans differ so that one changed word in a
#: passage leaves seeds of another mask whole.  The last one ignores every fifth position, so it
#: finds passages in which each fifth word was changed.
MASKS = ("1110110011", "11010011011", "101100101111", "11010110101")
#: Words compared on either side of a hit; enough for any overlap of ``min_words`` around it.
REACH = 10
#: Seeds per broadcast block: about 300 bytes each, so a block stays under some 150 MB.
BLOCK_SEEDS = 500_000
#: Row keys or item ids that may be broadcast, some 30 MB of them.
BROADCAST_KEYS = 1_000_000


#: Punctuation and white space, ASCII and general; everything else belongs to a word.
SEPARATORS = r"[\x00-/:-@\[-`{-\u00BF\u2000-\u206F\u3000-\u303F]+"


def words(text: Column) -> Column:
    """Lower-cased words of a text; null and wordless texts give empty words, which match nothing."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS)


def _seeds(tokens: str, at: str, masks) -> Column:
    """Hash of each mask laid over ``tokens`` from position ``at``; null where it overhangs."""
    def seed(number: int, mask: str) -> Column:
        picked = [f"get({tokens}, {at} + {i})" for i, bit in enumerate(mask) if bit == "1"]
        return F.expr(f"if({at} + {len(mask)} <= size({tokens}), xxhash64({number}, {', '.join(picked)}), null)")

    return F.array(*[seed(i, m) for i, m in enumerate(masks)])


def _at_each_word(rows: DataFrame, masks) -> DataFrame:
    """A row per word position and mask, with the seed found there."""
    shortest = min(map(len, masks))
    return rows.withColumn("at", F.explode(F.expr(f"sequence(0, greatest(size(tokens) - {shortest}, 0))"))) \
        .withColumn("seed", F.explode(_seeds("tokens", "at", masks))).filter("seed is not null")


def seed_index(benchmark: DataFrame, item_col: str, text_col: str, masks=MASKS,
               reach: int = REACH) -> tuple[DataFrame, DataFrame]:
    """Seeds of the benchmark with the words around them, and the items that hold those words.

    Equal surroundings, as in a passage that many items share, are kept once, so a document holding
    that passage yields one hit instead of one per item.  Surroundings of the same items have the
    same ``family``; the second table lists the ``item`` ids of every family.
    """
    span = max(map(len, masks))
    items = benchmark.select(F.col(item_col).alias("item"), words(F.col(text_col)).alias("tokens"))
    seeds = reliable_checkpoint(
        _at_each_word(items, masks)
        .withColumn("lead", F.expr(f"least(at, {reach})"))
        .withColumn("around", F.expr(f"slice(tokens, at - lead + 1, lead + {span + reach})"))
        .select("seed", "lead", "around", "item", F.xxhash64("seed", "lead", "around").alias("place")).distinct())
    # Sums over the item ids tell sets of items apart without gathering a set in one row.
    key = F.xxhash64("item").cast("decimal(20,0)")
    places = seeds.groupBy("place").agg(F.count("*").alias("n"), F.sum(key).alias("total"), F.bit_xor(F.xxhash64("item", F.lit(1))).alias("mix")) \
        .select("place", F.xxhash64("n", "total", "mix").alias("family"))
    index = seeds.select("place", "seed", "lead", "around").distinct().join(places, "place") \
        .select("seed", "lead", "around", "family")
    chosen = places.groupBy("family").agg(F.min("place").alias("place"))
    return index, seeds.select("place", "item").join(chosen, "place").select("family", "item").distinct()


def _longest_stretch(similarity: float) -> Column:
    """The stretch with the most equal words that holds the hit and in which a share of ``similarity`` is equal.

    A struct of ``matched`` words, and the length and the start of the stretch, both negative.
    ``same`` has a 1 for each equal word and a 0 for each other one, ``sums`` their running total
    from 0 on, and the hit covers the words from ``lead`` to before ``hit_end``.
    """
    return F.expr(f"""array_max(flatten(transform(sequence(0, lead), i -> transform(sequence(hit_end, size(same)), j ->
        if(sums[j] - sums[i] >= {similarity} * (j - i),
           struct(sums[j] - sums[i] as matched, i - j as shorter, -i as start), null)))))""")


def find_overlaps(documents: DataFrame, benchmark: DataFrame, doc_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8,
                  min_words: int = 13, masks=MASKS, reach: int = REACH,
                  block_seeds: int = BLOCK_SEEDS) -> DataFrame:
    """Documents that hold a benchmark passage: one row per document and item.

    Columns: ``doc_id``, ``item_id``, ``matched_words`` and ``compared_words`` of the closest
    overlap, and ``doc_word``, the word position where it starts.  At least ``min_words`` words
    have to match, or nearly all of an item shorter than that; items shorter than the shortest
    mask are no evidence and match nothing.  An overlap is followed for ``reach`` words on either
    side of a hit.  A passage of several items is reported for each of them.  Null or empty texts
    on either side match nothing.
    The index is counted first and joined in blocks of at most ``block_seeds`` broadcast seeds.
    """
    found, members = _overlaps(documents, benchmark, doc_col, text_col, item_col, item_text_col, similarity,
                               min_words, masks, reach, block_seeds)
    members = reliable_checkpoint(members)
    if members.count() <= BROADCAST_KEYS:
        members = F.broadcast(members)
    return found.join(members, "family").groupBy("doc", "item").agg(F.max("best").alias("best")).select(
        F.col("doc").alias("doc_id"), F.col("item").alias("item_id"),
        F.col("best.matched").alias("matched_words"), (-F.col("best.shorter")).alias("compared_words"),
        (-F.col("best.start")).alias("doc_word"))


def _overlaps(documents: DataFrame, benchmark: DataFrame, doc_col: str = "doc_id", text_col: str = "text",
              item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8, min_words: int = 13,
              masks=MASKS, reach: int = REACH, block_seeds: int = BLOCK_SEEDS) -> tuple[DataFrame, DataFrame]:
    """The closest overlap per ``doc`` and ``family`` of items, and the items of each family."""
    index, members = seed_index(benchmark, item_col, item_text_col, masks, reach)
    index = reliable_checkpoint(index)
    blocks = max(1, -(-index.count() // block_seeds))
    shortest = min(map(len, masks))
    docs = _at_each_word(documents.select(F.col(doc_col).alias("doc"), words(F.col(text_col)).alias("tokens")), masks)

    def hits(block: int) -> DataFrame:
        part = index.filter(F.pmod("seed", F.lit(blocks)) == block)
        # Cut out the surroundings and merge equal hits before comparing words: what leaves the
        # scan is a few words per hit, never the text once per position.
        return docs.join(F.broadcast(part), "seed") \
            .withColumn("starts", F.col("at") - F.col("lead")) \
            .withColumn("near", F.expr("slice(tokens, greatest(starts, 0) + 1, size(around) + least(starts, 0))")) \
            .groupBy("doc", "family", "starts", "lead", "around").agg(F.first("near").alias("near"))

    enough = F.least(F.lit(min_words), F.size("around") - 1)
    same = F.expr("transform(around, (word, i) -> if(get(near, i + least(starts, 0)) <=> word, 1, 0))")
    sums = F.expr("transform(sequence(0, size(same)), n -> aggregate(slice(same, 1, n), 0, (a, b) -> a + b))")
    found = reduce(DataFrame.unionByName, map(hits, range(blocks))) \
        .select("doc", "family", "starts", "lead", enough.alias("enough"), same.alias("same")) \
        .filter("aggregate(same, 0, (a, b) -> a + b) >= enough") \
        .withColumn("sums", sums).withColumn("hit_end", F.col("lead") + shortest) \
        .withColumn("stretch", _longest_stretch(similarity))
    # Short stretches are dropped after the aggregation: a filter before it would search each stretch twice.
    best = F.max(F.when(F.col("stretch.matched") >= F.col("enough"), F.struct(
        "stretch.matched", "stretch.shorter", (F.col("stretch.start") - F.col("starts")).alias("start"))))
    return found.groupBy("doc", "family").agg(best.alias("best")).filter("best is not null"), members


def without_overlaps(documents: DataFrame, benchmark: DataFrame, doc_col: str = "doc_id", text_col: str = "text",
                     **options) -> DataFrame:
    """The documents that hold no benchmark passage, columns unchanged.

    Each row is judged by its own text, also where ids are missing or used twice.  Up to
    ``BROADCAST_KEYS`` leaking rows are broadcast, so the texts stay where they are; more are joined.
    """
    keyed = documents.withColumn("_row", row_key(F.col(doc_col), F.col(text_col)))
    found = reliable_checkpoint(_overlaps(keyed, benchmark, "_row", text_col, **options)[0]
                                .select(F.col("doc").alias("_row")).distinct())
    if found.count() <= BROADCAST_KEYS:
        found = F.broadcast(found)
    return keyed.join(found, "_row", "left_anti").select(documents.columns)


def run_benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item it comes from."""
    return find_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
