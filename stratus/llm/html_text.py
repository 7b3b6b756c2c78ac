"""Main text of web pages by two-pass block classification.

A page is cut into blocks at block-level tags.  The first pass decides long blocks by link
density and shorter ones by stop-word density, and rejects blocks inside page furniture (menus,
forms, adverts, comments).  Short blocks say little by themselves; the second pass gives them the
label of the nearest decided block, looking inside their own section of the page first.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.sources.files import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his in is it its not of on or she that the
their this to was were which with you
auf aus bei das dem den der des die ein eine einer es für ich im ist mit nicht sich sie und von war
wie zu
au aux avec ce ces dans de des du elle en est et il la le les mais ne ou par pas plus pour que qui sa
se son sur un une
al como con del el ella en es ha las lo los más no o para pero por que se si sin su sus una y
""".split())

#: Elements whose content is never shown as text.  ``head`` is not listed: its end tag may be left
#: out, and what it may hold is listed or has no text.
_HIDDEN = "script style noscript template svg math iframe object canvas title select textarea button"
#: Elements that hold page furniture.  ``header`` belongs here unless it stands inside an article.
_FURNITURE = frozenset("nav footer aside form dialog menu".split())
_SECTIONS = frozenset("article main section header body".split())
_BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary
table tbody td tfoot th thead tr ul
""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Names in class, id or role attributes that mark furniture.  A name counts as a whole, alone or in
#: a usual compound: "site-footer" is a footer, "has-sidebar" and "nav-open" tell how a page is laid out.
_FURNITURE_NAME = re.compile(
    r"""(?:^|[\s"'])(?:(?:site|page|main|global|primary|secondary|top|bottom|mobile|cookie|post|article|entry)[_-])?
    (?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|disqus
    |footer|hidden|login|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond
    |share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)
    (?:[_-](?:area|banner|bar|box|buttons?|container|form|links?|list|menu|notice|posts?|section|wrapper))?(?=$|[\s"'])""", re.IGNORECASE | re.VERBOSE)
_NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

#: Attributes up to the end of a tag, or of a page that breaks off inside one.  Quotes count only
#: after an equals sign.  Nothing is given back once matched, which keeps damaged pages cheap.
_ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+"""
_HIDDEN_PART = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(_HIDDEN.split())})\b{_ATTRIBUTES}(?:\Z|>(?:(?<=/>)|.*?(?:</\1\s*+>|\Z)))"
    rf"|<option\b{_ATTRIBUTES}(?:\Z|>[^<]*)",
    re.IGNORECASE | re.DOTALL)
_TAG = re.compile(rf"<(/?)([a-zA-Z][\w:-]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)")

#: End of the attributes of an element that closes itself; the slash of an unquoted address is none.
_SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/\s*$""")


@dataclass(frozen=True)
class BlockRules:
    """Limits of the first pass; lengths are in bytes of UTF-8, as scripts with many signs need fewer of them.

    A block of length ``long`` with few links is text in any language; from ``short`` on it
    takes a share of known stop words.  Up to ``few_links`` blocks of links in a row that stand
    between texts of one section belong to them.
    """

    max_link_density: float = 0.5
    short: int = 40
    long: int = 100
    min_stop_words: float = 0.05
    few_links: int = 2


@dataclass
class _Block:
    text: str
    linked: int
    section: int
    furniture: bool
    in_article: bool = False
    mark: _Mark | None = None


@dataclass
class _Mark:
    """An element named like furniture: whether it counts as such, and the next one around it."""

    counts: bool
    around: _Mark | None


def _blocks(html: str) -> list[_Block]:
    """Cut a page into text blocks; white space inside a block is collapsed.

    An element named like furniture is none if it turns out to hold the ``main`` part or an
    ``article``.  Its mark is shared by all blocks inside, so that it can be taken back.
    """
    found: list[_Block] = []
    # Element, inside furniture, section number, inside an article, nearest element around named like furniture.
    outside = ("", False, 0, False, None)
    stack: list[tuple[str, bool, int, bool, _Mark | None]] = []
    open_elements: Counter[str] = Counter()
    parts: list[str] = []
    linked = sections = at = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            _, furniture, section, in_article, mark = stack[-1] if stack else outside
            found.append(_Block(text, linked, section, furniture, in_article, mark))
        parts.clear()
        linked = 0

    html = _HIDDEN_PART.sub(" ", html)
    for tag in _TAG.finditer(html):
        if tag.start() > at:
            piece = html[at:tag.start()]
            parts.append(piece)
            linked += len(piece) * in_link
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "a":
            in_link = not tag[1] and not _SELF_CLOSED.search(tag[3])
        elif name == "br":
            parts.append(" ")
        elif name in _BLOCKS:
            close()
            in_link = False
            if tag[1]:
                while open_elements[name]:
                    closed = stack.pop()[0]
                    open_elements[closed] -= 1
                    if closed == name:
                        break
            elif name not in _VOID and not _SELF_CLOSED.search(tag[3]):
                if name in ("p", "li") and stack and stack[-1][0] == name:
                    stack.pop()  # the end tag may be left out
                    open_elements[name] -= 1
                _, furniture, section, in_article, mark = stack[-1] if stack else outside
                if name in _SECTIONS or name in _FURNITURE:
                    sections += 1
                    section = sections
                furniture = furniture or name in _FURNITURE or (name == "header" and not in_article)
                if name in ("article", "main"):
                    in_article = True
                    taken_back = mark
                    while taken_back and taken_back.counts:
                        taken_back.counts, taken_back = False, taken_back.around
                if name not in ("body", "html", "main") and any(_FURNITURE_NAME.search(value) for value in _NAMED.findall(tag[3])):
                    mark = _Mark(True, mark)
                stack.append((name, furniture, section, in_article, mark))
                open_elements[name] += 1
    parts.append(html[at:])
    close()
    for block in found:
        block.furniture = block.furniture or bool(block.mark and block.mark.counts)
    return found


def _first_pass(block: _Block, rules: BlockRules) -> bool | None:
    """True for text, False for furniture, None for a block too short to tell.

    Links inside an article tell nothing either way: it may list some, or be followed by others.
    """
    if block.furniture:
        return False
    if block.linked > rules.max_link_density * len(block.text):
        return None if block.in_article else False
    length = len(block.text.encode("utf-8", "replace"))
    if length >= rules.long:
        return True
    if length < rules.short:
        return None
    words = block.text.lower().split()
    stop_words = sum(word in STOP_WORDS for word in words)
    return True if stop_words >= rules.min_stop_words * len(words) else None


def _links_in_text(blocks: list[_Block], labels: list[bool | None], rules: BlockRules) -> list[bool | None]:
    """Leave links undecided that stand between texts, so that they neither vanish nor speak for others."""
    open_links: list[int] = []
    text_before = None
    freed = list(labels)
    for i, (block, label) in enumerate(zip(blocks, labels, strict=True)):
        if label:
            if text_before == block.section and len(open_links) <= rules.few_links:
                for link in open_links:
                    freed[link] = None
            text_before, open_links = block.section, []
        elif label is False:
            open_links.append(i)
            if block.furniture:
                text_before = None
    return freed


def _second_pass(blocks: list[_Block], labels: list[bool | None]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided one, of their own section if it has any.

    Of two neighbours at the same distance, text wins; with no decided block at all, everything
    that is not furniture is text.
    """
    def nearest(decided: list[bool | None]) -> list[tuple[int, bool] | None]:
        best: list[tuple[int, bool] | None] = [None] * len(blocks)
        for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
            last: dict[int, tuple[int, bool]] = {}
            for i in order:
                key = keys[i]
                if decided[i] is not None:
                    last[key] = (i, decided[i])
                elif key in last:
                    found = (abs(i - last[key][0]), not last[key][1])
                    best[i] = min(best[i], found) if best[i] else found
        return best

    keys = [block.section for block in blocks]
    own = nearest(labels)
    keys = [0] * len(blocks)
    anywhere = nearest(labels)
    text_somewhere = any(labels)
    return [label if label is not None else not (own[i] or (anywhere[i] if text_somewhere else None) or (0, False))[1]
            for i, label in enumerate(labels)]


def extract(html: str, rules: BlockRules = BlockRules()) -> str:
    """Main text of one page: its text blocks in page order, an empty line between two."""
    blocks = _blocks(html)
    kept = _second_pass(blocks, _links_in_text(blocks, [_first_pass(block, rules) for block in blocks], rules))
    return "\n\n".join(block.text for block, keep in zip(blocks, kept, strict=True) if keep)


def main_text(html: Column, rules: BlockRules = BlockRules()) -> Column:
    """Main text of the page in ``html``; null, empty and textless pages give an empty text."""
    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: extract(page, rules))

    return extracted(F.coalesce(html, F.lit("")))


def page_texts(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every page."""
    return pages.select("page_id", "url", main_text(F.col("html"), rules).alias("text")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))


def run_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return page_texts(read_table(spark, tables_dir, "pages"))
