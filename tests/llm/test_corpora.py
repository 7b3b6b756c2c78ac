"""Corpus-wide operators against brute force, exact round trips and held-out accuracy.  Texts are made up."""

import gzip
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import decontamination, mixing, ppm, shards, simhash, warc
from stratus.llm.text import fold


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghij") + rng.choice("klmnop") + str(rng.randrange(50)) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("shard", F.lit("x"))


def brute_components(keys, distance):
    label = list(range(len(keys)))
    changed = True
    while changed:
        changed = False
        for i in range(len(keys)):
            for j in range(i):
                if bin(int(keys[i]) ^ int(keys[j])).count("1") <= distance and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def near_keys(seed, n):
    rng = random.Random(seed)
    keys = {rng.getrandbits(64) for _ in range(n)}
    for key in list(keys)[:n // 2]:
        for _ in range(4):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                key ^= 1 << bit
            keys.add(key)
    return np.array(sorted(keys), np.uint64)


@pytest.mark.parametrize("leaf_pairs", [1, 16, 256])
def test_trie_join_matches_brute_force(leaf_pairs):
    keys = near_keys(leaf_pairs, 60)
    got = simhash.trie_self_join(keys, 1, 3, leaf_pairs=leaf_pairs, step=50)
    for half in (keys < 1 << 63, keys >= 1 << 63):
        at = np.flatnonzero(half)
        assert [at[i] for i in brute_components(keys[half], 3)] == got[half].tolist()


def test_links_connect_all_components(spark):
    keys = near_keys(5, 80)
    frame = spark.createDataFrame([(int(k),) for k in keys.view(np.int64)], "fp long")
    roots = {r.node: r.root for r in simhash.components(simhash.close_pairs(frame)).collect()}
    groups = {}
    for key, label in zip(keys.view(np.int64).tolist(), brute_components(keys, 3), strict=True):
        groups.setdefault(label, set()).add(roots.get(key, key))
    assert all(len(g) == 1 for g in groups.values()) and len(set().union(*groups.values())) == len(groups)


def test_near_duplicates_group_copies_and_empty_texts(spark):
    text = prose(1, 400)
    rows = [(5, text, "a"), (3, text.upper(), "a"), (4, text + " end", "b"), (9, prose(2, 400), None), (7, None, "a"), (8, "", "a"), (6, " \n", "a")]
    df = documents(spark, rows)
    got = {r.doc_id: (r.component_id, r.fingerprint) for r in simhash.near_duplicates(df).collect()}
    assert {i: c for i, (c, _) in got.items()} == {5: 3, 3: 3, 4: 3, 9: 9, 7: 6, 8: 6, 6: 6}
    assert got[7][1] == "0" * 16
    assert sorted(r.doc_id for r in simhash.keep_first_copies(df.union(df)).collect()) == [3, 6, 9]
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_overlaps_tolerate_changed_words(spark):
    passage = prose(3, 30)
    changed = passage.split()
    changed[4] = changed[17] = "other"
    rows = [(1, prose(4, 50) + ". " + passage.upper() + "! " + prose(5, 50), "a"), (2, " ".join(changed), "a"), (3, prose(6, 300), "a"),
            (4, None, "a"), (5, "", None), (6, passage, "a"), (6, passage, "a"), (7, " ".join(passage.split()[:9]), "a")]
    items = spark.createDataFrame([(1, passage), (2, passage), (3, None), (4, "too short"), (5, "")], "item_id long, text string")
    for block_seeds in (500_000, 7):
        got = decontamination.find_overlaps(documents(spark, rows), items, block_seeds=block_seeds).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (1, 2), (2, 1), (2, 2), (6, 1), (6, 2)]
        assert {r.doc_id: r.matched_words for r in got}[6] > {r.doc_id: r.matched_words for r in got}[2]
    left = decontamination.without_overlaps(documents(spark, rows), items)
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 7]
    assert decontamination.find_overlaps(documents(spark, rows), items.limit(0)).count() == 0


def test_overlaps_find_excerpts_and_every_fifth_word_changed(spark):
    passage = prose(30, 60).split()
    fifth = [[f"new{i}" if i % 5 == k else word for i, word in enumerate(passage)] for k in range(5)]
    around = lambda seed, part: " ".join([prose(seed, 40), *part, prose(seed + 1, 40)])
    rows = [(1, around(31, passage[20:40]), "a"), (2, around(33, passage[25:38]), "a"), (3, around(35, passage[25:36]), "a")]
    rows += [(10 + k, around(40 + 2 * k, part), "a") for k, part in enumerate(fifth)]
    items = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_overlaps(documents(spark, rows), items).collect()}
    assert sorted(got) == [1, 2, 10, 11, 12, 13, 14]
    assert (got[1].matched_words, got[1].compared_words, got[1].doc_word) == (20, 20, 40)
    assert (got[2].matched_words, got[2].doc_word) == (13, 40)


def test_overlaps_name_every_item_that_shares_a_passage(spark):
    shared = prose(50, 40)
    items = spark.createDataFrame([(i, f"{shared} {prose(60 + i, 15)}") for i in range(4)] + [(7, prose(70, 30))], "item_id long, text string")
    rows = [(1, f"{prose(51, 30)} {shared} {prose(52, 30)}", "a"), (2, prose(53, 90), "a"), (3, prose(62, 15), "a")]
    got = decontamination.find_overlaps(documents(spark, rows), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 0), (1, 1), (1, 2), (1, 3), (3, 2)]


def test_byte_model_is_a_distribution_in_any_number_of_blocks():
    texts = [ppm.normalized(t) for t in (b"The cat sat on the mat", b"the hat", b"")]
    runs = np.concatenate([r for r, _ in ppm.byte_runs(texts, 3)])
    keys, counts = np.unique(runs, return_counts=True)
    trie = ppm.Trie(keys, counts, 3)
    pairs = np.unique(runs & 0xFFFF, return_counts=True)
    for context in (b"the", b"xyz", b"\n\n\n", b"xat", b"at "):
        follow = (int.from_bytes(context, "big") << 8) + np.arange(256)
        whole = trie.log10_probability(follow)
        assert (10 ** whole).sum() == pytest.approx(1)
        own = (keys >> 8 & 0xFFFF) % 3 == int.from_bytes(context[-2:], "big") % 3
        np.testing.assert_allclose(ppm.Trie(keys[own], counts[own], 3, pairs).log10_probability(follow), whole)


def test_scores_add_up_and_beat_word_frequencies(spark):
    rows = [(i, " ".join(f"stem{(i * k) % 40}ing the" for k in range(1, 40)), "a") for i in range(200)] + [(900, None, "a"), (901, "", None)]
    df = documents(spark, rows).repartition(3, "doc_id").checkpoint()
    held = fold(F.col("doc_id")) == 1
    options = dict(frequent_words=5, block_runs=100)
    split = {r.doc_id: r for r in ppm.score_documents(df, df.filter(~held), **options).collect()}
    whole = {r.doc_id: r for r in ppm.score_documents(df, df.filter(~held)).collect()}
    assert len(whole) == 202 and whole[900].n_tokens == whole[901].n_tokens == 1
    for i, row in whole.items():
        assert (row.n_tokens, row.n_known, row.train_tokens) == (split[i].n_tokens, split[i].n_known, split[i].train_tokens)
        assert row.score == pytest.approx(split[i].score) and row.base_score == pytest.approx(split[i].base_score)
    assert sum(r.score for r in whole.values()) > sum(r.base_score for r in whole.values())
    assert ppm.score_documents(df, df.limit(0)).count() == 202


def test_shuffle_has_exact_sizes_and_keeps_rows(spark):
    df = documents(spark, [(i % 90, str(i % 90), None) for i in range(101)]).repartition(5).checkpoint()
    got = shards.shuffle_into_shards(df, shards=4, max_rows=7)
    rows = got.collect()
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(26 if s == 0 else 25))
    assert sorted(r.doc_id for r in rows) == sorted(i % 90 for i in range(101))
    assert sorted(rows) == sorted(shards.shuffle_into_shards(df, shards=4, max_rows=7).collect())
    assert shards.shuffle_into_shards(df.limit(0).checkpoint(), shards=4).count() == 0


def matrix(counts, sizes, seed):
    return np.array([shards.communication_row(part, counts, sizes, seed) for part in range(len(counts))])


def test_communication_matrix_is_uniform(monkeypatch):
    counts, sizes = np.array([30, 0, 7, 3]), np.array([10, 10, 20])
    for limit in (10 ** 9, 15):  # the lower limit sends most draws through the method for large populations
        monkeypatch.setattr(shards, "_NUMPY_LIMIT", limit)
        drawn = [matrix(counts, sizes, seed) for seed in range(2000)]
        assert all((m.sum(0) == sizes).all() and (m.sum(1) == counts).all() for m in drawn)
        np.testing.assert_allclose(np.mean(drawn, axis=0), np.outer(counts, sizes) / 40, atol=0.15)
        spread = 30 * 0.5 * 0.5 * 10 / 39  # variance of a hypergeometric count
        assert np.var([m[0, 2] for m in drawn]) == pytest.approx(spread, rel=0.15)


def test_communication_matrix_beyond_a_billion_rows():
    counts = np.array([3 * 10 ** 9, 10 ** 9, 5, 2 * 10 ** 10])
    sizes = np.full(30, counts.sum() // 30)
    sizes[:counts.sum() - sizes.sum()] += 1
    drawn = matrix(counts, sizes, 1)
    assert (drawn.sum(0) == sizes).all() and (drawn.sum(1) == counts).all() and (drawn >= 0).all()
    expected = np.outer(counts / counts.sum(), sizes)
    assert (np.abs(drawn - expected) < 6 * np.sqrt(expected) + 5).all()


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 9), "abc"[i % 3] if i % 10 else None) for i in range(3000)]
    rows += [(9000, None, "empty"), (9001, "", "empty"), (9002, "x " * 50, "tiny")]
    df = documents(spark, rows).withColumn("size", F.size(F.expr("filter(split(text, ' '), w -> w <> '')")))
    df = df.fillna(0, ["size"]).withColumn("rank", F.lit(None).cast("int"))
    plan = mixing.take_copies(df).collect()
    assert len(plan) == len(rows) and max(r.copies for r in plan) <= 3
    targets = {r.source: r.target for r in plan}
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in plan))
    for source, target in targets.items():
        assert sum(r.size * r.copies for r in plan if r.source == source) == pytest.approx(target, abs=50 if source == "tiny" else 5)
    assert sorted(map(str, plan)) == sorted(map(str, mixing.take_copies(df).collect()))
    for bin_docs in (50, 2000):
        plan = mixing.take_copies(df, bin_docs=bin_docs).collect()
        mixed = mixing.mixed_documents(df, bin_docs=bin_docs)
        assert mixed.columns == df.columns and mixed.count() == sum(r.copies for r in plan)
    assert mixing.take_copies(df.limit(0)).count() == 0
    assert mixing.mixed_documents(df.union(df)).count() > 0


@pytest.mark.parametrize("broadcast_keys", [0, 1_000_000])
def test_filters_judge_rows_without_or_with_shared_ids(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(decontamination, "BROADCAST_KEYS", broadcast_keys)
    passage, other, third = prose(20, 40), prose(21, 300), prose(22, 300)
    rows = [(None, passage, "a"), (None, other, None), (None, other, None), (1, passage + " end", "a"), (1, third, "a"), (None, None, None)]
    df = documents(spark, rows)
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    clean = decontamination.without_overlaps(df, items)
    assert sorted(r.text or "" for r in clean.collect()) == sorted(["", other, other, third])
    first = simhash.keep_first_copies(clean)
    assert sorted(r.text or "" for r in first.collect()) == sorted(["", other, third]) and first.columns == df.columns
    mixed = [r.text for r in mixing.mixed_documents(first, weights=(1,)).collect()]
    assert set(mixed) <= {None, other, third} and mixed


def test_archives_read_back(spark, scratch):
    same = "é" * 600
    rows = [(1, "http://a/1", same), (2, "http://a/2\n", same), (3, None, None), (4, "u", "small"), (5, "u", "small"), (9, "u", same)]
    rows += [(i, "u", prose(i, 300)) for i in range(10, 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    written = []
    for run in ("first", "second"):
        manifest = warc.write_archives(pages.repartition(3), f"{scratch}/{run}", shard_bytes=20_000, file_bytes=3_000)
        written.append(sorted(map(tuple, manifest.collect())))
    assert written[0] == written[1] and len(written[0]) > 4
    got = {r.page_id: r for r in warc.read_archives(manifest, f"{scratch}/second").collect()}
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 9, 2: 9}
    assert got[1].payload_bytes == 1200 and got[1].payload_digest == got[9].payload_digest
    assert all(bytes(got[i].payload).decode() == (html or "") for i, _, html in rows if i not in (1, 2))
    with gzip.open(f"{scratch}/first/{written[0][0][0]}") as stream:
        assert sum(1 for _ in warc.parse_records(stream)) == written[0][0][2]
    assert warc.write_archives(pages.limit(0), f"{scratch}/none").count() == 0
    big = 2 ** 60 + 1  # would lose its last digit as a float
    odd = spark.createDataFrame([(None, "u", same), (big, "u", same), (7, None, same)], pages.schema)
    back = warc.read_archives(warc.write_archives(odd, f"{scratch}/odd"), f"{scratch}/odd").collect()
    assert {r.page_id: r.refers_to for r in back} == {None: None, big: None, 7: big}


def test_archives_keep_every_version_of_a_page(spark, scratch):
    shared, own, later = "é" * 600, prose(80, 300), prose(81, 300)
    pages = spark.createDataFrame([(1, "u", shared), (1, "u", own), (1, "u", later), (5, "u", later), (9, "u", shared)],
                                  "page_id long, url string, html string")
    got = warc.read_archives(warc.write_archives(pages, f"{scratch}/versions"), f"{scratch}/versions").collect()
    assert sorted((r.page_id, r.refers_to or 0) for r in got) == [(1, 0), (1, 5), (1, 9), (5, 0), (9, 0)]
    assert {bytes(r.payload).decode() for r in got if r.payload is not None} == {shared, own, later}
