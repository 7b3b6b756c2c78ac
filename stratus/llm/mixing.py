"""Mix sources to target weights with Pareto order sampling.

Every source gets a target, in words, from its weight; no source is used more than ``max_repeats``
times over, and what it can't take is shared again by weight.  A source used r times takes every
document floor(r) times for certain.  The rest is a sample: documents are ordered by the ratio
of random odds to inclusion odds (Pareto order sampling) and taken from the top until the target
is met, so the sample has a fixed size although documents differ in length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.text import row_key, word_count
from stratus.session import reliable_checkpoint
from stratus.sources.files import read_table


def source_targets(sizes: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Share the total size among sources by weight, none above ``max_repeats`` times its own size.

    Takes ``source``, ``source_size`` and ``weight``, one row per source, and adds ``target``.
    Sources that hit their limit first have the smallest size per weight, so in that order one
    running sum tells which are full and what rate the others get.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    total = F.sum("source_size").over(everyone)
    full = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * max_repeats
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    limit = F.col("source_size") * max_repeats
    ranked = sizes.withColumn("rate", (total - full) / open_weight) \
        .withColumn("is_full", limit <= F.col("rate") * F.col("weight")) \
        .withColumn("open_rate", F.min(F.when(~F.col("is_full"), F.struct(limit / F.col("weight"), "source", "rate")))
                    .over(everyone)["rate"])
    return ranked.select("source", "source_size", "weight",
                         F.when(F.col("is_full"), limit).otherwise(F.col("open_rate") * F.col("weight"))
                         .cast("double").alias("target"))


def _per_source(table: DataFrame, rows: int, limit: int = 100_000) -> DataFrame:
    """A table with a row per source, to be broadcast if it has at most ``limit`` rows, so that a large
    source's documents stay spread over tasks; a longer one is left to an ordinary join."""
    return F.broadcast(table) if rows <= limit else table


def _uniform(*keys: Column, seed: int) -> Column:
    """A number strictly between 0 and 1 that depends only on the keys and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / F.lit(float(1 << 52))


def _ranked(documents: DataFrame, sources: DataFrame, n_sources: int, seed: int, bin_docs: int) -> DataFrame:
    """Add to documents (``row``, ``source``) what their source says and their place in the Pareto order.

    With r the ratio of random odds to inclusion odds, ``rank`` is r / (1 + r): the same order, but
    between 0 and 1, so that it can be cut into bins of about ``bin_docs`` documents.
    """
    luck, chance = _uniform(F.col("row"), seed=seed), F.col("chance")
    lucky, unlucky = luck * (1 - chance), (1 - luck) * chance
    return documents.join(_per_source(sources.withColumnRenamed("source", "_of"), n_sources),
                          F.col("source").eqNullSafe(F.col("_of"))).drop("_of") \
        .withColumn("rank", lucky / (lucky + unlucky)) \
        .withColumn("bin", F.floor(F.col("rank") * F.greatest(F.col("n_docs") / bin_docs, F.lit(1.0))))


def sampling_limits(sized: DataFrame, sources: DataFrame, n_sources: int, seed: int, bin_docs: int) -> DataFrame:
    """Where the sample of each source ends: adds ``cut`` (a bin) and ``last`` (a place in it) to ``sources``.

    Sums over bins find the one in which the target is reached, and only there are documents
    looked at one by one: the last that is taken is that of which more than half still fits.  No
    task holds a source as a whole.  Repeated rows share a place and are taken together.
    """
    drawn = _ranked(sized, sources, n_sources, seed, bin_docs).filter("chance > 0")
    along = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cuts = drawn.groupBy("source", "bin") \
        .agg(F.sum("size").alias("bin_size"), F.max(F.col("chance") * F.col("source_size")).alias("wanted")) \
        .withColumn("before", F.coalesce(F.sum("bin_size").over(along), F.lit(0))) \
        .filter("before < wanted and before + bin_size >= wanted") \
        .select(F.col("source").alias("_of"), F.col("bin").alias("cut"), (F.col("wanted") - F.col("before")).alias("missing"))
    cuts = reliable_checkpoint(cuts)
    one_by_one = Window.partitionBy("_of").orderBy("rank", "row").rowsBetween(Window.unboundedPreceding, -1)
    last = drawn.join(_per_source(cuts, n_sources), F.col("source").eqNullSafe(F.col("_of")) & (F.col("bin") == F.col("cut"))) \
        .groupBy("_of", "rank", "row").agg(F.sum("size").alias("size"), F.first("missing").alias("missing")) \
        .withColumn("before", F.coalesce(F.sum("size").over(one_by_one), F.lit(0))) \
        .filter(F.col("before") + F.col("size") / 2 <= F.col("missing")) \
        .groupBy("_of").agg(F.max(F.struct("rank", "row")).alias("last"))
    ends = cuts.select("_of", "cut").join(last.withColumnRenamed("_of", "_last_of"), F.col("_of").eqNullSafe(F.col("_last_of")), "left")
    return reliable_checkpoint(sources.join(ends, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of", "_last_of"))


def take_copies(documents: DataFrame, weights: tuple = (1, 2, 3), max_repeats: float = 3.0, seed: int = 0,
                bin_docs: int = 2000) -> DataFrame:
    """Add to every document how often the mix takes it: ``copies``, with its ``source_size`` and ``target``.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns stay.  Sources in
    code-point order, null last, take the ``weights`` in turn.  Sizes are numbers of words;
    documents without words weigh nothing and are taken as often as the others of their source.
    The same documents and seed give the same mix.  The decision needs only the row and a few
    numbers about its source, so the texts are not moved.
    """
    key = row_key(F.col("doc_id"), F.col("text"))
    sized = reliable_checkpoint(documents.select("source", word_count(F.col("text")).alias("size"), key.alias("row")))
    sizes = reliable_checkpoint(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    targets = source_targets(sizes.select("source", "source_size", weight.alias("weight")), max_repeats)
    rate, filled = F.col("target") / F.col("source_size"), F.col("source_size") > 0
    sources = targets.join(sizes.select(F.col("source").alias("_of"), "n_docs"), F.col("source").eqNullSafe(F.col("_of"))) \
        .select("source", "source_size", "target", "n_docs", F.when(filled, F.floor(rate)).otherwise(1).alias("certain"),
                F.when(filled, rate - F.floor(rate)).otherwise(F.lit(0.0)).alias("chance"))
    sources = reliable_checkpoint(sources)
    n_sources = sources.count()
    limits = sampling_limits(sized, sources, n_sources, seed, bin_docs)
    names = ["source_size", "target", "copies"]
    sampled = (F.col("chance") > 0) & ((F.col("bin") < F.col("cut"))
                                       | ((F.col("bin") == F.col("cut")) & (F.struct("rank", "row") <= F.col("last"))))
    own = F.struct(*documents.columns).alias("_document")
    return _ranked(documents.select(own, "source", key.alias("row")), limits, n_sources, seed, bin_docs) \
        .withColumn("copies", (F.col("certain") + F.coalesce(sampled, F.lit(False)).cast("int")).cast("int")) \
        .select(*[F.col("_document")[c].alias(c) for c in documents.columns if c.lower() not in names], *names)


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, columns unchanged."""
    own = documents.select("doc_id", "text", "source", F.struct(*documents.columns).alias("_document"))
    return take_copies(own, **options).filter("copies > 0") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))) \
        .select(*[F.col("_document")[c].alias(c) for c in documents.columns])


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all document sources takes from each document."""
    size = word_count(F.col("text"))
    return take_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")) \
        .select("doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken"), "source", "copies")
