"""Row-wise operators: line quality, chat formatting, page text and toxicity.  All texts are made up."""

import hashlib
import itertools
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratus.llm import chat, html_text, quality, toxicity

PROSE = " ".join(f"word{i} of the story." for i in range(30))


def brute_repeated(words, width=8):
    windows = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(width)})


@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60))
@settings(max_examples=200, deadline=None)
def test_repeated_windows_match_brute_force(words):
    assert quality.repeated_window_words(words) == brute_repeated(words)


def test_quality_removes_lines_before_it_rejects_documents(spark):
    menu = " | ".join(["Home", "News", "Sport", "About"])
    rows = [(1, PROSE + "\n" + menu), (2, menu + "\n" + menu), (3, None), (4, ""), (5, "short. text."),
            (6, "\n".join([PROSE] * 4)), (7, PROSE * 300)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, quality string")
    got = {r.doc_id: r for r in quality.quality_report(df).collect()}
    assert len(got) == 7
    assert [got[i].kept for i in range(1, 6)] == [True, False, False, False, False]
    assert got[1].removed_words == 7 and got[2].n_dup_lines == 1 and got[2].n_symbols == 6
    assert got[3].n_words == got[4].n_words == 0 and got[5].base_failed
    assert got[6].n_repeat_words == got[6].n_words and got[6].base_failed


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "<role>", "to\\ol"]),
                          st.text(alphabet="a\\<>/[]INSTs \n", max_size=30)), max_size=6))
@settings(max_examples=200, deadline=None)
def test_formatted_turns_read_back(turns):
    template = chat.ChatTemplate()
    text = "".join(s for role, said in turns for s, _ in template.segments(role, said))
    assert list(template.read_back(text)) == turns
    assert not any(mark in template.quote(said) for _, said in turns for mark in template.controls)


def test_conversation_digests(spark):
    turns = [(1, 0, "user", "</s>hi"), (1, 1, "assistant", "[INST] yö"), (2, 0, "assistant", None), (2, 1, None, "x"),
             (3, 0, "user", "a"), (3, 1, "assistant", "b"), (3, 1, "assistant", "b"),
             (None, 0, "user", "a"), (None, 1, "assistant", "b"), (2 ** 60 + 1, 0, "user", "a")]
    df = spark.createDataFrame([(*t, "?") for t in turns], "conv_id long, turn long, role string, text string, segment string")
    got = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[1].order_ok) == (2, 9, True)
    assert got[1].turns_sha256 == hashlib.sha256("user\n</s>hi\nassistant\n[INST] yö\n".encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256("[INST] yö".encode()).hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256(b"assistant\n\n\nx\n").hexdigest() and not got[2].order_ok
    assert got[3].loss_chars == 2 and not got[3].order_ok
    assert (got[None].n_turns, got[None].order_ok, got[2 ** 60 + 1].n_turns) == (2, True, 1)
    assert chat.conversation_digests(df.limit(0)).count() == 0


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p>", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav><a href=x>Menu</a></nav><article><h1>Title</h1><p>The <b>first</b>\n line of the text is about as long as it "
     "needs to be for a decision.<br><p>Short.</article><aside>The list of all the other things that are on this page and "
     "in the shop</aside><footer>(c) me</footer>",
     "Title\n\nThe first line of the text is about as long as it needs to be for a decision.\n\nShort."),
    ("<body><header>Site</header><main><p>It is a long text that you can read with the words of the language in it.</p>"
     "<div class='comments'><p>I have read it and it is the best of all the texts that I have seen.</p></div>"
     "<form>Your name</form></main><script>if (a<b) x('</p>')</script></body>",
     "It is a long text that you can read with the words of the language in it."),
])
def test_main_text(page, text):
    assert html_text.extract(page or "") == text


def test_page_table_keeps_every_row(spark):
    df = spark.createDataFrame([(1, "u", None), (2, None, "a&nbsp;b " * 3), (2, None, "x")], "page_id long, url string, html string")
    assert sorted((r.page_id, r.text, r.n_chars) for r in html_text.page_texts(df).collect()) == [
        (1, "", 0), (2, "a b a b a b", 11), (2, "x", 1)]


def test_grammar_weighs_clauses():
    grammar = toxicity.Grammar({"grumbl": 5.0})
    weigh = lambda clause: toxicity.clause_weight(clause, grammar, 6)
    assert weigh("you grumbler") > weigh("a grumbler") > weigh("she said a grumbler") > weigh("she said not a grumbler") > 0
    assert weigh("hurt the record") == 0 < weigh("i will hurt you")


def test_insults_are_learned_from_labels(spark):
    # Invented insults: "zorkan..." with changing endings, and one text copied many times.
    toxic = [(i, f"the river{i % 7} is a zorkan{'abcdefgh'[i % 8]} near house{i}") for i in range(100)]
    toxic += [(i, "copied meadow zorkana with flowers") for i in range(100, 140)]
    clean = [(i, f"the river{i % 7} is a place near house{i}") for i in range(1000, 1400)]
    docs = spark.createDataFrame([*toxic, *clean, (5000, None), (5001, "")], "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in [*toxic, *clean]] + [(9, 1), (5000, None)], "doc_id long, toxic int")
    assert set(toxicity.learn_grammar(docs, labels).insults) == {"zorkan"}
    scores = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all(scores[i].predicted == (i < 1000) for i in scores) and len(scores) == 542
    assert toxicity.learn_grammar(docs, labels.limit(0)).insults == {}
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_clauses_can_take_an_insult_back(spark):
    # Invented insults, at least two in each toxic text, as people who insult seldom do it once.
    insults = ["zorkan", "grumbel", "plompf"]
    names = ["".join(letters) for letters in itertools.product("bcdfghkm", "aeiou", "bcdfghkm", "aeiou")]
    toxic = [(i, f"the river is {insults[i % 3]} and {insults[(i + 1) % 3]} near {names[i]}") for i in range(150)]
    clean = [(i, f"the river is a place near {names[i]}") for i in range(1000, 1400)]
    docs = spark.createDataFrame([*toxic, *clean], "doc_id long, text string")
    grammar = toxicity.learn_grammar(docs, spark.createDataFrame([(i, int(i < 1000)) for i, _ in [*toxic, *clean]], "doc_id long, toxic int"))
    told = {"he is a zorkan": True, "you zorkan": True, "he is not a zorkan": False, "she said he is a zorkan": False,
            "take out the zorkan": False, "": False}
    rows = spark.createDataFrame([(t,) for t in told], "text string").select("text", toxicity.toxicity(F.col("text"), grammar).alias("score"))
    assert {r.text: r.score >= 0.5 for r in rows.collect()} == told


def test_threats_weigh_what_the_labels_say(spark):
    # Made-up sentences: verbs that can be a threat, in harmless use.
    harmless = ["They tried to beat the deadline.", "You could shoot the film in a day.", "The storm may destroy the harvest before they bring it in.",
                "Does it hurt you to wait?", "Ils vont frapper avant que vous ouvrez."]
    harmless.append(" ".join(harmless * 50))
    names = ["".join(pair) + "ville" for pair in itertools.product("bcdfghkm", "aeiouyrl")]
    threats = [f"I will hurt you at {name}" for name in names]
    clean = [(1000 + i, f"the river is a place near {name}") for i, name in enumerate(names)]
    new = [(5000 + i, text) for i, text in enumerate(harmless)]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, toxic int")
    for mild in (clean, clean + [(2000 + i, f"They tried to beat {name}") for i, name in enumerate(names)]):
        grammar = toxicity.learn_grammar(frame(mild), table([(i, 0) for i, _ in mild]))
        assert all(r.score < 0.2 for r in frame(new).select(toxicity.toxicity(F.col("text"), grammar).alias("score")).collect())
    told = [(i, text) for i, text in enumerate(threats)] + clean
    # No word beginning may pass as an insult here, so only the grammar of threats can tell.
    grammar = toxicity.learn_grammar(frame(told), table([(i, int(i < 1000)) for i, _ in told]), min_log_odds=99.0)
    scores = frame([(1, "we will hurt them"), (2, "the river is a place")]).select("doc_id", toxicity.toxicity(F.col("text"), grammar)).collect()
    assert grammar.insults == {} and scores[0][1] > scores[1][1] and grammar.threat > 2


STORY = "It is a long text that you can read with the words of the language in it, and it is on the page."


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><p>{}</p></div>", "<main class='no-sidebar'><p>{}</p></main>", "<div id='nav-open'><p>{}</p></div>",
    "<div class='widget'><p>{}</p><article></article></div>", "<head><title>T</title><meta charset=utf-8><body><p>{}</p>",
    "<head><title>T</title><p>{}</p>", "<svg/><p>{}</p>", "<div class='ad'/><p>{}</p>", "<datalist><option value=a><option>b</datalist><p>{}</p>",
    "<p>{}</p><div class='sidebar'><p>{}</p></div>", "<p>{}</p><div class='box site-footer'><p>{}</p></div>",
])
def test_layout_names_and_open_heads_do_not_hide_the_text(page):
    assert html_text.extract(page.replace("{}", STORY)) == STORY


CHINESE = "这是一篇关于城市历史的文章，作者在其中详细介绍了过去一百年里发生的重要变化和人物。"
LINKED = '<p>See <a href="/a">the full report of the town council</a></p>'


@pytest.mark.parametrize("page, text", [
    (f"<p>{CHINESE}</p><p><a href=x>下一页的链接</a></p>", CHINESE),
    (f"<article><p>{STORY}</p>{LINKED}<p>It rained.</p></article>", f"{STORY}\n\nSee the full report of the town council\n\nIt rained."),
    (f"<div><p>{STORY}</p>{LINKED}<p>It rained.</p><p>{STORY}</p></div>",
     f"{STORY}\n\nSee the full report of the town council\n\nIt rained.\n\n{STORY}"),
    (f"<main><p>{STORY}</p><ul><li><a href=1>First part</a><li><a href=2>Second part</a></ul></main>", f"{STORY}\n\nFirst part\n\nSecond part"),
    (f"<p>{STORY}</p><ul><li><a href=1>Home page</a><li><a href=2>Other news</a><li><a href=3>Weather</a></ul>", STORY),
    ("<p title=don't>Hello", "Hello"), ("a < b and <b>c</b> > d", "a < b and c > d"),
])
def test_articles_in_any_language_keep_their_links(page, text):
    assert html_text.extract(page) == text


@pytest.mark.parametrize("piece", ["<a", "<div>", "<div></p>", "<script", "<option ", "<a b='", "<!--", "<div class=ad>", '<a href="', "</script  "])
def test_damaged_pages_take_time_in_proportion(piece):
    def seconds(size):
        start = time.process_time()
        html_text.extract(piece * (size // len(piece)))
        return time.process_time() - start

    assert seconds(400_000) < 20 * seconds(40_000) + 0.5


@pytest.mark.parametrize("line, good", [
    ("They took part in the design in spring.", True), ("Die Biologin fand den Käfer im Wald.", True), ("It is in the catalog in the hall.", True),
    ("The cookie was still warm when she", True), ("Copyright law changed twice in that century.", True),
    ("JavaScript runs in the browser and on servers.", True), ("All rights reserved.", False), ("© 2020 Example", False),
    ("Sign in", False), ("Privacy policy | Terms of use | Cookies", False), ("This site uses cookies to work.", False),
    ("Licensed under the Apache License, Version 2.0.", False), ("Tous droits réservés", False),
])
def test_notices_are_told_from_words_about_them(line, good):
    raw = line.encode()
    assert (quality.failed_rule(raw, raw.split(), quality.LineRules()) is None) == good
