"""Line-first quality rules: clean a document line by line, then judge what is left.

Every line is tested by itself for navigation, boilerplate, broken punctuation, shouting and
repetition.  Failing lines are removed, and a document that loses too large a share of its words
is rejected.  Judging lines first keeps a good article that carries a menu or a licence notice,
while a page made of nothing else goes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.text import utf8
from stratus.sources.files import read_table

SYMBOLS = b"#*$%&|<>"
_SYMBOL_WORD = re.compile(rb"[#*$%&|<>]{2,}|^[|<>#*]+$")


def _whole_words(pattern: str) -> re.Pattern:
    """Finds ``pattern`` in UTF-8 text where no letter or digit of any script touches it."""
    return re.compile(rb"(?<![\w\x80-\xff])(?:" + pattern.encode() + rb")(?![\w\x80-\xff])", re.IGNORECASE)


#: Notices that sites repeat on their pages; a short line holding one is boilerplate.
NOTICE = _whole_words(
    r"all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
    r"|licensed under|spdx-license-identifier|(copyright|©) *(©|\(c\))? *(19|20)\d\d|copyright (©|\(c\))"
    r"|(we|site|website|page) uses? cookies|(accept|allow|reject) (all )?cookies"
    r"|(enable|activate|turn on) javascript|javascript (is|must be|has to be) (disabled|enabled|required|turned off)"
    r"|(subscribe|sign up) (to|for) (our|the) newsletter|by (signing in|subscribing),? you agree")
#: What links and notices of a site are about.  An article may be about it too, so these words tell
#: only where they make up half of a line.
NOTICE_TERM = _whole_words(
    r"creative commons|copyright|cookies?|javascript|privacy policy|terms of (?:use|service)|datenschutz"
    r"|mentions légales|política de privacidad|sign in|log ?in|subscribe|newsletter")


def is_notice(line: bytes, n_words: int) -> bool:
    """Whether a short line is a notice or a row of links to notices."""
    return bool(NOTICE.search(line)) or 2 * sum(len(term[0].split()) for term in NOTICE_TERM.finditer(line)) >= n_words


@dataclass(frozen=True)
class LineRules:
    """Limits of the line tests and of the document test.

    Shares are of a line's words.  ``min_words`` protects short lines from the tests that need a
    sample of words to mean anything.
    """

    min_words: int = 8
    max_symbol_words: float = 0.2
    max_shouting: float = 0.3
    max_unpunctuated_words: int = 200
    min_distinct_words: float = 0.3
    max_boilerplate_words: int = 30
    max_removed: float = 0.4


def failed_rule(line: bytes, words: list[bytes], rules: LineRules) -> str | None:
    """Name of the first rule that ``line`` fails, or None for a good line."""
    n = len(words)
    if n <= rules.max_boilerplate_words and is_notice(line, n):
        return "boilerplate"
    if any(c in line for c in SYMBOLS):
        marked = sum(1 for w in words if _SYMBOL_WORD.search(w))
        if marked > rules.max_symbol_words * n:
            return "navigation" if line.count(b"|") >= marked > 0 else "punctuation"
    if n < rules.min_words:
        return None
    if line.count(b"!!") > rules.max_shouting * n:
        return "punctuation"
    if n > rules.max_unpunctuated_words and not re.search(rb"[.!?;:,]|\xe3\x80\x82", line):
        return "punctuation"
    if len(set(words)) < rules.min_distinct_words * min(n, 60):
        return "repetition"
    return None


def repeated_window_words(words: list[bytes], width: int = 8) -> int:
    """Words covered by any ``width``-word window (a power of two) that occurs twice or more.

    Equal windows get equal numbers by doubling: numbers of two halves give the number of the
    whole, so no window is ever compared by a hash that could collide.
    """
    n = len(words)
    if n <= width:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, n)
    step, counts = 1, None
    while step < width:
        pairs = ids[:-step] * (int(ids.max()) + 1) + ids[step:]
        _, ids, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(ids):
            return 0
        step *= 2
    edges = np.zeros(n + 1, np.int64)
    starts = np.flatnonzero(counts[ids] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def _code_points(raw: bytes) -> int:
    return len(raw.decode("utf-8", "replace"))


def assess(raw: bytes, rules: LineRules) -> tuple:
    """Counts, verdict and cleaned text of one document."""
    words = raw.split()
    n = len(words)
    lines: set[bytes] = set()
    kept: list[bytes] = []
    duplicates = removed = 0
    for line in raw.split(b"\n"):
        line_words = line.split()
        if not line_words:
            kept.append(line)
            continue
        duplicate = line in lines
        duplicates += duplicate
        lines.add(line)
        if duplicate or failed_rule(line, line_words, rules):
            removed += len(line_words)
        else:
            kept.append(line)
    repeated = repeated_window_words(words)
    return (n, _code_points(b"".join(words)), n and sum(map(raw.count, (SYMBOLS[i:i + 1] for i in range(8)))),
            duplicates, repeated, removed, n > 0 and removed <= rules.max_removed * n,
            b"\n".join(kept).decode("utf-8", "replace"))


_ASSESSMENT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "removed_words long, enough_left boolean, clean_text string")


def line_quality(text: Column, rules: LineRules = LineRules()) -> Column:
    """Assess a text line by line; returns a struct.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe
    the text as it is; ``removed_words`` counts the words on failing lines, ``clean_text`` is what
    the other lines hold, and ``enough_left`` is the verdict.  Null and empty texts have zero
    counts, an empty clean text and ``enough_left`` false.
    """
    @F.pandas_udf(_ASSESSMENT)
    def assessed(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in _ASSESSMENT.split(", ")]
        return pd.DataFrame([assess(bytes(t), rules) for t in texts], columns=names)

    return assessed(utf8(text))


def quality_report(documents: DataFrame, min_words: int = 20, max_repeated_percent: int = 30,
                   rules: LineRules = LineRules()) -> DataFrame:
    """One row per document: its counts, whether it fails the basic limits, and whether it is kept.

    A document fails the basic limits with fewer than ``min_words`` words or with more than
    ``max_repeated_percent`` percent of its words inside repeated eight-word windows.
    """
    q = F.col("quality")
    failed = (q.n_words < min_words) | (100 * q.n_repeat_words > max_repeated_percent * q.n_words)
    return documents.select("doc_id", line_quality(F.col("text"), rules).alias("quality")).select(
        "doc_id", q.n_words.alias("n_words"), q.word_chars.alias("word_chars"),
        q.n_symbols.alias("n_symbols"), q.n_dup_lines.alias("n_dup_lines"),
        q.n_repeat_words.alias("n_repeat_words"), failed.alias("base_failed"),
        (~failed & q.enough_left).alias("kept"), q.removed_words.alias("removed_words"))


def run_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_report(read_table(spark, tables_dir, "documents"))
