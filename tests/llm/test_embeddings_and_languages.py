"""Whitening, hard negatives and language filters against brute force.  Vectors and texts are made up."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratus.llm import hard_negatives, languages, whitening

VECTORS = "vec_id long, embedding array<float>, label int, n string, x string"


def clustered(seed, rows, size):
    """Made-up vectors: some around common centres, some alone, some exact copies."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, size))
    near = centres[rng.integers(0, 6, rows)] + 0.05 * rng.standard_normal((rows, size))
    near[::3] = rng.standard_normal((len(near[::3]), size))
    near[5::9] = near[5]
    return near.astype(np.float32)


def embeddings(spark, vectors, odd=True):
    rng = random.Random(1)
    rows = [(i, [float(c) for c in v], rng.randrange(3), "a", None) for i, v in enumerate(vectors)]
    if odd:
        rows += [(1000, None, 1, "a", "b"), (1001, [float("nan")] * len(vectors[0]), 1, "a", "b"), (1002, [None] * len(vectors[0]), 1, "a", "b"),
                 (1003, [1.0], 1, "a", "b"), (1004, [], 1, "a", "b"), (1005, [float("inf")] * len(vectors[0]), 1, "a", "b"),
                 (1006, [3e38] * len(vectors[0]), 1, "a", "b")]
    return spark.createDataFrame(rows, VECTORS)


@pytest.mark.parametrize("values", [[9, 5, 5, 5, 5, 4, 1, 0, 0, 0], [3, 2] + [0] * 8, [1] * 10, [0] * 10])
def test_eigenpairs_are_certified(values):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((10, 10)))[0]
    v = turn @ np.diag(values).astype(float) @ turn.T
    found, vectors, moved = whitening.leading_eigenpairs(lambda q: v @ q, 10, 3, guard=2)
    np.testing.assert_allclose(found, values[:3], atol=1e-12)
    np.testing.assert_allclose(v @ vectors, vectors * found, atol=1e-11)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(3), atol=1e-12)


def test_whitening_matches_full_decomposition(spark):
    vectors = clustered(1, 300, 12)
    got = whitening.whiten(embeddings(spark, vectors)).toPandas()
    assert sorted(got.vec_id.unique()) == list(range(300)) and len(got) == 1200
    x = np.floor(256 * vectors.astype(float))
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, turn = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (x - sums / n) @ (turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    np.testing.assert_allclose(np.abs(wide), np.abs(want), atol=1e-9)
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert got[got.component == 1].sort_values("vec_id").deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).astype(int).tolist()
    np.testing.assert_allclose(got[got.vec_id == 0].sort_values("component").explained, values[::-1][:4] / values.sum())


def test_whitening_without_variance_gives_no_rows(spark):
    df = embeddings(spark, np.ones((5, 3), np.float32))
    assert whitening.whiten(df).count() == 0
    assert whitening.whiten(df.limit(0)).count() == 0
    line = embeddings(spark, np.arange(8, dtype=np.float32)[:, None] * np.ones((1, 3), np.float32), odd=False)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


def test_deviation_stays_exact_beyond_machine_size(spark):
    df = spark.createDataFrame([(1, [4e6]), (2, [-4e6]), (3, [1e12])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.deviation for r in whitening.whiten(df).collect()}
    x = {1: 4 * 10 ** 6 * 256, 2: -4 * 10 ** 6 * 256, 3: 10 ** 12 * 256}
    assert got == {i: d if (d := (3 * v - sum(x.values())) ** 2) < 2 ** 63 else None for i, v in x.items()}


def best(scores, ids, k):
    return sorted(zip(-scores, ids, strict=True))[:k]


@pytest.mark.parametrize("leaf", [1, 8, 500])
def test_tree_search_matches_brute_force(leaf):
    x = np.floor(256 * clustered(2, 400, 5)).astype(np.int64)
    labels, ids = np.arange(400) % 3, np.random.default_rng(0).permutation(400)
    tree = hard_negatives.CoverTree(ids, labels, x, leaf=leaf)
    asked = np.arange(0, 400, 7)
    low, high = np.full((len(asked), 2), -2 ** 62), np.full((len(asked), 2), 2 ** 62)
    low[:, 1], high[:, 1] = 1000, 40000
    at, rows, scores = tree.search(x[asked], ids[asked], labels[asked], low, high, 4, same_label=False)
    for i, query in enumerate(asked):
        inner = x @ x[query]
        for window in range(2):
            fits = (labels != labels[query]) & (inner >= low[i, window]) & (inner <= high[i, window])
            mine = at == 2 * i + window
            assert [(-s, r) for s, r in zip(scores[mine], ids[rows[mine]], strict=True)] == best(inner[fits], ids[fits], 4)


def brute_negatives(rows):
    found = set()
    usable = {i: (np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label in rows}
    for a, (x, label) in usable.items():
        if a % 10:
            continue
        score = {i: int(y @ x) for i, (y, _) in usable.items()}
        first = sorted((i for i in usable if i != a and usable[i][1] == label), key=lambda i: (-score[i], i))[:5]
        for p in first:
            fits = [i for i in usable if usable[i][1] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(a, p, r + 1, i, score[p], score[i]) for r, i in enumerate(sorted(fits, key=lambda i: (-score[i], i))[:10])}
    return found


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    df = embeddings(spark, clustered(4, 260, 4)).union(spark.createDataFrame([(2000, [1.0] * 4, None, "a", "b")], VECTORS))
    want = brute_negatives([(r.vec_id, r.embedding, r.label) for r in df.filter("vec_id < 1000").collect()])
    assert want
    assert {tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % 10 == 0).collect()} == want
    monkeypatch.setattr(hard_negatives.first_in_windows, "__defaults__", (60, 7))  # several trees
    assert {tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % 10 == 0).collect()} == want
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


#: Made-up sentences of three invented languages.
SYLLABLES = {"aa": "ka lo mi ter", "bb": "schü von zu ter", "cc": "да не что ли"}


def invented(lang, seed, words=30):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(words))


def test_filters_contain_every_learned_trigram_and_little_else(spark):
    rows = [(lang, invented(lang, i)) for lang in SYLLABLES for i in range(20)]
    filters = languages.learn_languages(spark.createDataFrame(rows, "lang string, text string"), least_share=0.0, slot_bits=14)
    assert filters.languages == ["aa", "bb", "cc"]
    own = {lang: np.unique(np.concatenate([languages.trigrams(t) for other, t in rows if other == lang])) for lang in SYLLABLES}
    for i, lang in enumerate(filters.languages):
        assert filters.hits(own[lang], np.array([len(own[lang])]))[0, i] == len(own[lang])
    others = np.arange(100_000) + (1 << 60)
    share = filters.hits(others, np.array([len(others)]))[0] / len(others)
    np.testing.assert_allclose(share, filters.chance(), atol=2e-3)


def test_languages_of_held_out_and_odd_texts(spark):
    rows = [(lang, invented(lang, i)) for lang in SYLLABLES for i in range(20)] + [(None, "x"), ("aa", None), ("aa", "12 %")]
    labelled = spark.createDataFrame(rows, "lang string, text string").withColumn("count", F.lit("x"))
    filters = languages.learn_languages(labelled)
    texts = [invented(lang, i, words=1 + i % 9) for lang in SYLLABLES for i in range(100, 150)]
    odd = [None, "", " 12 + 3 = 15 \n", "ωωω", invented("bb", 1, words=400_000)]
    df = spark.createDataFrame(list(enumerate(texts + odd)), "i int, text string")
    got = [r.p for r in df.select("i", languages.identify_languages(F.col("text"), filters, spark).alias("p")).orderBy("i").collect()]
    right = [p.lang == lang for p, lang in zip(got, np.repeat(list(SYLLABLES), 50), strict=False)]
    assert np.mean(right) > 0.95
    assert [p.lang for p in got[150:]] == ["und", "und", "und", filters.default, "bb"]
    assert all(0 <= p.score <= 1 for p in got) and [p.score for p in got[150:154]] == [0] * 4
    nothing = languages.learn_languages(labelled.limit(0))
    assert nothing is None
    assert {r.p.lang for r in df.select(languages.identify_languages(F.col("text"), nothing, spark).alias("p")).collect()} == {"und"}


def test_more_than_64_languages_share_a_filter():
    pieces = {f"l{i:03}": f"{chr(0x400 + i)}{chr(0x500 + i)}a" for i in range(70)}
    names = sorted(pieces)
    bits = np.zeros((1 << 12, 2), np.uint64)
    for i, name in enumerate(names):
        for slot in languages.slots_of(languages.trigrams(pieces[name]), 1 << 12).ravel():
            bits[slot, i // 64] |= np.uint64(1) << np.uint64(i % 64)
    got = languages.LanguageFilters(names, names[0], bits).predict(pd.Series(pieces.values()))
    assert got.lang.tolist() == names
