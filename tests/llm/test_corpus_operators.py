"""Corpus operators on small tables against plain Python, with odd rows.

All texts, URLs, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (byte_bpe, fingerprints, language, language_model, mixing, near_duplicates, nearest, quality,
                            toxicity, url_filter)
from ledgerline.llm.components import components
from ledgerline.llm.textbytes import Texts

SCHEMA = "doc_id long, text string, lang string, source string, node string, score string, bucket string"
LONG = "lorem ipsum " * 60_000


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, s, "n", "s", "b") for i, t, lang, s in rows], SCHEMA)


def words(rng, n, kinds=400):
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, " \n ", "en", "a"), (None, "no id here at all", "en", "b"),
            (4, LONG, "en", "b"), (5, "one", "en", None), (5, "one", "en", None), (6, "Ünï 😀 don't\t!!", "de", "c"),
            (7, "same id two texts", "en", "c"), (7, "quite another text under it", "en", "c")]
    return table(spark, rows)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    rows, i = [], 0
    for _ in range(25):
        base = words(rng, rng.choice([1, 3, 5, 40, 200]))
        for _ in range(rng.choice([1, 2, 9])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 3])):
                text[rng.randrange(len(text))] = f"x{rng.randrange(9)}"
            i += 1
            rows.append((i * 3, " ".join(text).upper() if i % 5 == 0 else " ".join(text), None, None))
    rows += [(1, None, None, None), (2, "", None, None), rows[4]]

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()

    sets = [(i, shingles(t)) for i, t, _, _ in rows]
    parent = {i: i for i, _ in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, x in sets:
        for b, y in sets:
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    want = sorted((i, len(s), find(i), find(i) == i) for i, s in sets)
    assert sorted(map(tuple, near_duplicates.near_duplicates(table(spark, rows), width=4).collect())) == want
    kept = near_duplicates.drop_near_duplicates(table(spark, rows), width=4)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({i for i, *_ in want if find(i) == i})


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (8, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)}


def test_url_rules_and_models(spark):
    urls = ([f"http://a{i}.example.net/x/{i}" for i in range(40)] + [f"https://b{i}.example.org/fr/{i}?q#f" for i in range(40)]
            + ["HTTPS://Example.NET/en/", "https://example.com/de/1", "https://notexample.com/de/1", "example.net/en/", None, "",
               "http://x.net", "http://bad.info/x/7", "http://good.info/fr/7", "http://x.net/a://b", "http://" + "z" * 5000])
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] + [(0, urls[0], "h")], "page_id long, url string, score string")
    got = url_filter.judge_urls(pages).collect()
    assert len(got) == len(urls) + 1
    by = {urls[r.page_id]: r for r in got}
    assert (by[urls[0]].rule, by[urls[0]].verdict) == ("net/", "block")
    assert (by["HTTPS://Example.NET/en/"].host, by["HTTPS://Example.NET/en/"].rule) == ("example.net", "example.net/en/")
    assert by["https://example.com/de/1"].rule == "example.com/de/" and by["https://notexample.com/de/1"].rule is None
    assert by["https://b3.example.org/fr/3?q#f"].path == "/fr/3" and by["https://b3.example.org/fr/3?q#f"].verdict == "allow"
    assert by["http://x.net"].rule is None and by["example.net/en/"].host == "" and by[None].path == ""
    assert by["http://bad.info/x/7"].score < by["http://good.info/fr/7"].score
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_scores_are_smoothed_log_likelihoods(spark):
    learned = [("ab/abc", True), ("ab/abd", True), ("xb/abc", False), ("ab/x", True)]
    seen = {True: Counter(), False: Counter()}
    for text, allow in learned:
        text += "\x03"
        seen[allow].update(text[i - k:i + 1] for i in range(len(text)) for k in range(min(i + 1, 4)))

    def chance(run, allow):
        if not run:
            return 1 / 256
        context = sum(n for r, n in seen[allow].items() if len(r) == len(run) and r[:-1] == run[:-1])
        return (seen[allow][run] + 4 * chance(run[1:], allow)) / (context + 4)

    model = url_filter.train(spark.createDataFrame(learned, "text string, allow boolean"))
    texts = ["ab/abc", "ab/abx", "xb/q", "zz", ""]
    got = url_filter.log_ratios(spark.createDataFrame(list(enumerate(texts)), "place long, text string"), model).collect()
    for place, ratio in got:
        text = texts[place] + "\x03"
        runs = [text[max(0, i - 3):i + 1] for i in range(len(text))]
        assert ratio == pytest.approx(sum(math.log(chance(r, True) / chance(r, False)) for r in runs)), text
    assert len(got) == len(texts)


def test_tokens_match_plain_merges_and_decode_exactly(spark, odd_docs):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_bpe.read_ranks().splitlines())}
    tiktoken = pytest.importorskip("tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    public = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    letters = "aAéß中0٣ \t\n\u3000'''strevmldST!?🙂"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(30))) for _ in range(400)] + ["a" * 3000, "don't 's\n's"]
    docs = odd_docs.unionByName(table(spark, [(100 + i, t, None, None) for i, t in enumerate(texts)]))
    encoded = byte_bpe.encode(docs.withColumn("same", F.col("text")))
    assert encoded.columns == ["doc_id", "lang", "source", "node", "score", "bucket", "same", "token_ids"]
    for row in byte_bpe.decode(encoded).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == public.encode_ordinary(row.same or "")
        assert bytes(row.decoded) == (row.same or "").encode()


def test_language_of_unseen_texts(spark, odd_docs):
    rng = random.Random(3)
    kinds = {"en": "the of and water house", "de": "der die und wasser häuser", "fr": "le la et maison été"}
    rows = [(i, " ".join(rng.choice(kinds[k].split()) for _ in range(12)), k, None) for i, k in enumerate(list(kinds) * 30)]
    model = language.train(table(spark, rows))
    tests = [(1, "the the water", None, None), (2, "Wassers und Häusern", None, None), (3, "maisons étés", None, None),
             (4, "123 !!", None, None), (5, None, None, None)]
    got = {r.doc_id: r for r in language.predict_language(table(spark, tests), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "de", "fr", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.predict_language(odd_docs, model).count() == 10
    nothing = language.train(odd_docs.limit(0))
    assert {r.lang_pred for r in language.predict_language(odd_docs, nothing).collect()} == {"und"}


def test_toxicity_finds_misspellings(spark, odd_docs):
    rng = random.Random(4)
    rows = [(i, " ".join(words(rng, 30, 60) + (["grumblefink"] if i % 3 == 0 else [])), None, None) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (5, None), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.train(table(spark, rows), labels)
    tests = table(spark, [(1, " ".join(words(rng, 30, 60)), None, None), (2, "w1 w2 w3 grumblefinks w5 w7 w9 w11", None, None)])
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(tests, model).collect()}
    assert got[1] < 0.5 < got[2]
    assert [r.doc_id for r in toxicity.drop_toxic(tests, model, 0.5).collect()] == [1]
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd_docs, model).collect())
    untrained = toxicity.train(odd_docs, labels.limit(0))
    assert toxicity.score_toxicity(odd_docs, untrained).count() == 10


def test_quality_ranks_unseen_texts(spark, odd_docs):
    rng = random.Random(5)

    def text(good):
        return " ".join(w if good else w.upper() + "!!" for w in words(rng, 40))

    rows = [(i, text(i % 5 > 0), None, None) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(300)], "doc_id long, quality int")
    model = quality.train(table(spark, rows), labels)
    got = quality.score_quality(table(spark, [(i, text(i % 2 > 0), None, None) for i in range(20)]), model).collect()
    assert all((r.score >= quality.LIMIT) == (r.doc_id % 2 > 0) for r in got)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd_docs, model).collect())
    assert quality.train(odd_docs, labels.limit(0)) is None


def test_fluency_prefers_known_order(spark, odd_docs):
    corpus = table(spark, [(i, "the cat sat on the mat and the dog lay by the door " * 20, None, None) for i in range(40)])
    model = language_model.train(corpus)
    tests = table(spark, [(1, "the cat sat on the mat", None, None), (2, "mat the on sat the cat", None, None), (3, None, None, None)])
    got = {r.doc_id: r for r in language_model.score_fluency(tests, model).collect()}
    assert got[1].log_likelihood > got[2].log_likelihood and got[1].n_words == 6
    assert (got[3].n_words, got[3].log_likelihood, got[3].mean_log_likelihood) == (0, 0.0, None)
    scores = language_model.score_fluency(odd_docs, language_model.train(odd_docs)).collect()
    assert len(scores) == 10 and all(math.isfinite(r.log_likelihood) for r in scores)
    assert language_model.score_fluency(odd_docs.limit(0), language_model.train(odd_docs.limit(0))).count() == 0


def test_fluency_learns_from_every_word():
    batch = pa.RecordBatch.from_pydict({"place": [1, 2, 3], "doc_id": [1, 2, 3], "text": ["one two three", None, "four " * 50]})
    none = np.zeros(0, np.int64)
    vocabulary = language_model.Vocabulary(4, none, none, 56, np.ones(64), np.ones(64))
    start = language_model.untrained(vocabulary)
    seen, learned = language_model._steps(language_model._classified(iter([batch]), vocabulary), vocabulary, start)
    assert seen == 53 and not np.array_equal(learned, start)


def test_fluency_counts_every_word_and_adds_classes(spark):
    rng = random.Random(10)
    texts = [" ".join(words(rng, 2000, 30_000)) for _ in range(40)]
    counts = language_model.count_words(table(spark, [(i, t, None, None) for i, t in enumerate(texts)]))
    large = language_model.vocabulary_of(counts)
    want = Counter(" ".join(texts).split())
    assert sorted(r.n for r in counts.collect()) == sorted(want.values())
    assert large.total.sum() == 80_000 and large.distinct.sum() == len(want)
    small = language_model.vocabulary_of(counts.limit(100))
    assert len(small.total) < len(large.total) > 6 * len(want) ** 0.5


def test_fluency_scores_match_a_word_by_word_calculation(spark):
    rng = random.Random(12)
    texts = [" ".join(words(rng, n, 300)) for n in (1, 2, 7, 60, 400, 400)]
    model = language_model.train(table(spark, [(i, t, None, None) for i, t in enumerate(texts)]))
    vocabulary, width = model.vocabulary, model.vocabulary.width
    near, offset, *levels = (p.astype(float) for p in language_model._split(model.flat, width))
    number = {r.word: r.n for r in model.counts.collect()}

    def chances(around):
        """The probability of every class between four neighbours."""
        hidden = np.tanh(sum(near[c + k * (width ** 3 + 1)] for k, c in enumerate(around)) + offset[0])
        out = np.ones(1)
        for weights, tied in zip(levels[::2], levels[1::2]):
            values = np.exp((hidden * tied[:, :language_model.HIDDEN]) @ weights + tied[:, language_model.HIDDEN:])
            out = (out[:, None] * values / values.sum(axis=1, keepdims=True)).ravel()
        return out

    asked = texts[:5] + ["w1 w2 never w3"]
    got = {r.doc_id: r.log_likelihood for r in language_model.score_fluency(
        table(spark, [(i, t, None, None) for i, t in enumerate(asked)]), model).collect()}
    for i, text in enumerate(asked):
        data = np.frombuffer(text.encode(), np.uint8)
        keys, _ = language_model._words(language_model.Texts(data, np.array([0, len(data)])))
        classes = [width ** 3] * 2 + vocabulary.classes(keys).tolist() + [width ** 3] * 2
        want = 0.0
        for k, key in enumerate(keys.tolist(), 2):
            all_classes = chances([classes[k - 2], classes[k - 1], classes[k + 1], classes[k + 2]])
            assert abs(all_classes.sum() - 1) < 1e-6
            own = classes[k]
            want += math.log(all_classes[own])
            if own >= vocabulary.shared:
                want += math.log((number.get(key, 0) + 0.5) / (vocabulary.total[own] + 0.5 * (vocabulary.distinct[own] + 1)))
        assert got[i] == pytest.approx(want, rel=1e-4)


def test_mix_meets_targets(spark, odd_docs):
    rng = random.Random(6)
    rows = [(i, " ".join(words(rng, rng.randrange(1, 60))), None, rng.choice(["a", "b", "c", "d", None, "a", "a"])) for i in range(900)]
    docs = table(spark, rows + [rows[0]] * 5 + [(1000, None, None, "e")])
    plan = [r.asDict() for r in mixing.plan_mix(docs).collect()]
    sizes = {}
    for r in plan:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"] * r["rows"]
    names = [*sorted(s for s in sizes if s), None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    targets, left = {}, 1.5 * sum(sizes.values())
    while True:  # share, fix those above their limit, share again
        free = [s for s in names if s not in targets]
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        above = [s for s in free if share[s] > 2 * sizes[s]]
        if not above:
            targets |= share
            break
        for s in above:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
    for s in names:
        own = [r for r in plan if r["source"] == s]
        assert own[0]["target"] == pytest.approx(targets[s])
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(targets[s], abs=60)
    assert all(0 <= r["copies"] <= 2 * r["rows"] for r in plan)
    assert sum(r["rows"] for r in plan) == 906
    taken = mixing.mix_documents(docs)
    assert taken.columns == docs.columns and taken.count() == sum(r["copies"] for r in plan)
    assert mixing.mix_documents(odd_docs).count() <= 20 and mixing.plan_mix(odd_docs.limit(0)).count() == 0


def test_neighbours_reach_recall_and_exact_scores(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(30, 24))
    vectors = centres[rng.integers(30, size=1500)] + rng.normal(size=(1500, 24)) * 0.4
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5001, [0.0] * 24, "x"), (5002, [float("nan")] * 24, "x"), (5003, [None] * 24, "x"), (None, [1.0] * 24, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found = nearest.nearest(frame, F.col("vec_id") % 20 == 0, 10).collect()
    scores = vectors @ vectors.T
    hits = 0
    for q in range(0, 1500, 20):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert all(r.score == pytest.approx(scores[q, r.vec_id]) for r in own)
        best = [i for i in np.argsort(-scores[q], kind="stable") if i != q][:10]
        hits += len({r.vec_id for r in own} & set(best))
    assert hits / 750 >= 0.9
    few = nearest.nearest(frame.where("vec_id < 5"), F.col("vec_id") == 0, 10).collect()
    assert len(few) == 4 and nearest.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_a_long_vector_does_not_hide_the_others(spark):
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(40, 32))[rng.integers(40, size=3000)] + rng.normal(size=(3000, 32)) * 0.6
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[1] *= 20
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest.nearest(frame, F.col("vec_id") % 20 == 0, 10).collect()}
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    want = {(q, int(i)) for q in range(0, 3000, 20) for i in np.argsort(-scores[q])[:10]}
    assert len(found & want) / len(want) >= 0.9


def test_copies_of_a_vector_rank_by_id(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(900, 16))
    vectors[rng.permutation(900)[:400]] = vectors[0]
    copies = [i for i in range(900) if (vectors[i] == vectors[0]).all()]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest(frame, F.col("vec_id").isin(copies[:3]), 10).collect()
    exact = vectors @ vectors[0]
    for q in copies[:3]:
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        longer = [i for i in range(900) if exact[i] > exact[copies[0]] + 1e-9]
        assert [i for i in own if i not in longer] == [i for i in copies if i != q][:10 - len(set(own) & set(longer))]


def test_fingerprints_of_neighbours(spark, odd_docs):
    rng = random.Random(8)
    rows = [(i, " ".join(words(rng, rng.randrange(3, 400), 3000)), None, None) for i in range(0, 240, 2)] + [(1, None, None, None), (3, "é", None, None)]
    got = {r.doc_id: r for r in fingerprints.fingerprint_pairs(table(spark, rows)).collect()}
    ordered = sorted((i, t or "") for i, t, _, _ in rows)
    for k, (i, text) in enumerate(ordered):
        following = ordered[(k + 1) % len(ordered)][1]
        changed = (text[:len(text) - len(text) // 4] + following[:len(text) // 4]).encode()
        assert bytes(got[i].edited_sha256) == hashlib.sha256(changed).digest() and got[i].n_chars == len(text)
        assert bytes(got[i].fingerprint) == fingerprints.digest(text.encode())
    closer = [r.near_edited > r.near_next for r in got.values() if r.n_chars > 200]
    assert sum(closer) / len(closer) > 0.95
    assert fingerprints.fingerprint_pairs(odd_docs).count() == 10 and fingerprints.fingerprint_pairs(odd_docs.limit(0)).count() == 0


def test_short_texts_are_told_apart():
    def near(one, other):
        return fingerprints.likeness(fingerprints.digest(one), fingerprints.digest(other))

    for one, other in [(b"a", b"b"), (b"yes", b"nay"), (b"orange", b"violet"), (b"a green garden", b"7 dull lorries")]:
        assert near(one, other) < 0.3 and near(one, one) == 1
    assert near(b"", b"") == 1


def test_pipeline_stages_keep_the_columns(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() and {"token_ids", "n_tokens"} <= set(result.columns)


@pytest.mark.parametrize("share", [0.2, 0.9])
def test_mix_takes_documents_of_every_size_at_their_fraction(spark, share):
    sizes = (10, 200, 2000)
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.concat(
        F.repeat(F.lit("w "), F.element_at(F.array(*map(F.lit, sizes)), (F.col("id") % 3 + 1).cast("int"))), "id").alias("text"))
    taken = {r["size"]: r["taken"] / r["count"] for r in mixing.plan_mix(docs, share=share).groupBy("size").agg(
        F.sum("copies").alias("taken"), F.count("*").alias("count")).collect()}
    # Four standard errors of 3,000 draws.
    assert all(abs(taken[n + 1] - share) < 4 * math.sqrt(share * (1 - share) / 3000) for n in sizes)


def test_mix_keeps_columns_of_any_name(spark):
    names = ["copies", "rows", "print", "copy", "plan_id", "document", "col", "unit", "entry"]
    docs = spark.createDataFrame([(i, f"some words {i}", "a", *[f"{n}{i}" for n in names]) for i in range(40)],
                                 f"doc_id long, text string, source string, {', '.join(f'{n} string' for n in names)}")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 40
    assert all(r[n] == f"{n}{r.doc_id}" for r in mixed.collect() for n in names)


def test_a_word_seen_once_in_training_counts(spark):
    # Made-up languages and insults: the deciding words stand in one training text each.
    common = "aba bab aab bba abb"
    rows = [(i, f"{common} {common}", "xx" if i % 2 else "yy") for i in range(20)] + [(90, "qaqo", "xx"), (91, "oqaq", "yy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs)
    asked = spark.createDataFrame([(1, "qaqo"), (2, "oqaq")], "doc_id long, text string")
    assert [r.lang_pred for r in language.predict_language(asked, model).orderBy("doc_id").collect()] == ["xx", "yy"]
    texts = spark.createDataFrame([(i, common if i % 2 else f"{common} zwiezel{i}", None) for i in range(40)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id long, toxic int")
    odds, _ = toxicity.train(texts, labels)
    asked = spark.createDataFrame([(1, f"{common} zwiezel4"), (2, common)], "doc_id long, text string")
    scores = [r.score for r in toxicity.score_toxicity(asked, (odds, 0.0)).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > scores[1]


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    got = [tuple(r) for r in near_duplicates.near_duplicates(odd_docs, width=4).collect()]
    want = [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (None, 2, None, True), (4, 2, 4, True), (5, 1, 5, True),
            (5, 1, 5, True), (6, 1, 6, True), (7, 1, 7, True), (7, 2, 7, True)]
    assert Counter(got) == Counter(want)


def test_empty_tables_give_empty_results(spark, odd_docs):
    nothing = odd_docs.limit(0)
    marks = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert byte_bpe.decode(byte_bpe.encode(nothing)).count() == 0
    assert language.predict_language(nothing, language.train(nothing)).count() == 0
    assert toxicity.score_toxicity(nothing, toxicity.train(nothing, marks)).count() == 0
    assert quality.score_quality(nothing, quality.train(nothing, marks)).count() == 0


def test_quality_learns_words(spark):
    """Good and poor texts are alike in all their measures and differ in a few of their words only."""
    rng = random.Random(13)

    def text(good):
        return " ".join(rng.sample([f"w{k:03}" for k in range(400)], 30) + [f"{'gu'[good]}{k:03}" for k in rng.sample(range(20), 5)])

    rows = [(i, text(i % 2), None, None) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    model = quality.train(table(spark, rows), labels)
    got = quality.score_quality(table(spark, [(i, text(i % 2), None, None) for i in range(100)]), model).collect()
    good, poor = ([r.score for r in got if r.doc_id % 2 == k] for k in (1, 0))
    assert sum(a > b for a in good for b in poor) > 0.95 * len(good) * len(poor)


def test_quality_learns_from_every_labelled_text(spark):
    """Each of many texts holds a word of its own, and each of these words gets a weight."""
    ids = spark.range(25_000).withColumnRenamed("id", "doc_id")
    docs = ids.withColumn("text", F.format_string("w%05d", "doc_id"))
    model = quality.train(docs, ids.withColumn("quality", (F.col("doc_id") % 7 > 0).cast("int")))
    data = np.frombuffer("".join(f"w{i:05}" for i in range(25_000)).encode(), np.uint8)
    buckets, _ = quality.words_of(Texts(data, np.arange(25_001) * 6))
    assert np.all(model["words"][buckets] != 0)
