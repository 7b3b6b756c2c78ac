"""Language identification with a bit-sliced Bloom filter per language.

Every language is a set of letter trigrams.  The sets are stored as Bloom filters of equal size and
read across: slot s holds one bit per language, so the bitwise AND of a trigram's few slots
answers at once which languages contain it.  For a text, the hits of every language are counted
and freed from those expected by chance, (hits - n p) / (1 - p) for n trigrams and a filter that
answers yes wrongly with probability p.  The language with most hits left is the answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.text import fold
from stratus.session import reliable_checkpoint
from stratus.sources.files import read_table

UNKNOWN = "und"

_OTHER = re.compile(r"[\W\d_]+")  # all that is no letter
_PROBES = 4
_CHARS = 1_000_000


def trigrams(text: str | None) -> np.ndarray:
    """Letter trigrams of a text in lower case, each as one number of three code points.

    Everything between letters counts as one space, also before the first and after the last.
    """
    letters = _OTHER.sub(" ", f" {text or ''} ".lower())
    points = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    if len(points) < 3:
        return np.empty(0, np.int64)
    return points[:-2] << 42 | points[1:-1] << 21 | points[2:]


def _pieces(texts: Iterator[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Trigrams of successive texts with the end of each text, about a million characters at a time."""
    held, size = [], 0
    for text in texts:
        held.append(trigrams(text))
        size += len(held[-1])
        if size >= _CHARS:
            yield np.concatenate(held), np.cumsum([len(t) for t in held])
            held, size = [], 0
    if held:
        yield np.concatenate(held), np.cumsum([len(t) for t in held])


def slots_of(grams: np.ndarray, slots: int) -> np.ndarray:
    """The filter slots of every trigram, one line per probe; ``slots`` is a power of two."""
    x = grams.view(np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(29)
        step = (x >> np.uint64(32)) | np.uint64(1)
        return np.stack([(x + np.uint64(i) * step) & np.uint64(slots - 1) for i in range(_PROBES)]).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters of all ``languages``: ``bits[slot]`` has the bits of 64 languages per column."""

    languages: list[str]
    default: str
    bits: np.ndarray

    def chance(self) -> np.ndarray:
        """Per language, the probability that a trigram outside its set is taken for a member."""
        return self._counts(self.bits, np.array([len(self.bits)]))[0].astype(float).clip(0, len(self.bits) - 1) ** _PROBES \
            / float(len(self.bits)) ** _PROBES

    def _counts(self, masks: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Set bits per language and stretch of masks; stretches are given by their ends."""
        counts = np.empty((len(ends), len(self.languages)), np.int64)
        for i in range(len(self.languages)):
            total = np.r_[0, np.cumsum(masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1), dtype=np.int64)]
            counts[:, i] = np.diff(total[ends], prepend=0)
        return counts

    def hits(self, grams: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Trigrams of every text that each language's filter contains."""
        first, *others = slots_of(grams, len(self.bits))
        masks = self.bits[first]
        for slot in others:
            masks &= self.bits[slot]
        return self._counts(masks, ends)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang`` and ``score`` of every text; see :func:`identify_languages`."""
        langs, scores = [], []
        chance = self.chance()
        for grams, ends in _pieces(iter(texts)):
            sizes = np.diff(ends, prepend=0)
            real = np.maximum(0, (self.hits(grams, ends) - sizes[:, None] * chance) / (1 - chance))
            best = real.argmax(axis=1)
            most, every = real[np.arange(len(real)), best], real.sum(axis=1)
            scores.append(np.divide(most, every, out=np.zeros(len(real)), where=every > 0))
            langs += [UNKNOWN if not size else self.languages[b] if m > 0 else self.default
                      for size, b, m in zip(sizes, best, most, strict=True)]
        return pd.DataFrame({"lang": pd.Series(langs, dtype=object), "score": np.concatenate(scores) if scores else np.empty(0)})


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for lang in np.unique(langs):
            texts = batch.column("text").filter(pa.array(langs == lang))
            for grams, _ in _pieces(t.as_py() for t in texts):
                keys, counts = np.unique(grams, return_counts=True)
                yield pa.record_batch({"lang": np.full(len(keys), lang), "gram": keys, "count": counts})


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", least_share: float = 0.1,
                    slot_bits: int = 22, max_languages: int = 256) -> LanguageFilters | None:
    """Build the filters from all labelled texts; None without any text that has letters.

    A language contains a trigram if its share of the language's trigrams is at least
    ``least_share`` of that in the language where it is most common; stray foreign words are left
    out that way.  Rows without language or text teach nothing.  The filters take
    2^slot_bits * 8 bytes for each 64 languages; of more than ``max_languages``, those with the
    most text are learned.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = reliable_checkpoint(rows.mapInArrow(_counted, "lang string, gram long, count long")
                                 .groupBy("lang", "gram").agg(F.sum("count").alias("count")))
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total")).orderBy(F.desc("total"), "lang").limit(max_languages).collect()
    if not totals:
        return None
    languages = sorted(r.lang for r in totals)
    known = labelled.sparkSession.createDataFrame(
        [(r.lang, languages.index(r.lang), r.total) for r in totals], "lang string, number int, total long")
    shares = counts.join(F.broadcast(known), "lang").groupBy("gram").agg(
        F.collect_list(F.struct((F.col("count") / F.col("total")).alias("share"), "number")).alias("shares"))
    members = shares.select("gram", F.explode(F.filter("shares", lambda s: s["share"] >= least_share * F.array_max("shares")["share"])).alias("s"))
    masks = members.groupBy("gram", F.expr("s.number div 64").cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("s.number") % 64)).alias("mask"))

    @F.pandas_udf("array<long>")
    def slots(grams: pd.Series) -> pd.Series:
        return pd.Series(list(slots_of(grams.to_numpy(), 1 << slot_bits).T))

    filled = masks.select("word", "mask", F.explode(slots("gram")).alias("slot")).groupBy("slot", "word").agg(F.bit_or("mask").alias("mask")).toArrow()
    bits = np.zeros((1 << slot_bits, -(-len(languages) // 64)), np.uint64)
    bits[filled["slot"].to_numpy(), filled["word"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64)
    return LanguageFilters(languages, totals[0].lang, bits)


def identify_languages(text: Column, filters: LanguageFilters | None, spark: SparkSession) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1, the language's part of all hits) of a text column.

    Null and texts without any letter are ``und`` with score 0, as is every text without filters.
    Letters that no language contains give the language with the most text and score 0; of equal
    languages the first by name is taken.
    """
    if filters is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(filters)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    return predicted(text)


def run_language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    filters = learn_languages(documents.filter(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), identify_languages(F.col("text"), filters, spark).alias("p")) \
        .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
