"""Exact copies, phrases and hard negatives against brute force, on small random tables
with odd rows. All texts and vectors are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxledger.llm import exact_copies, hard_negatives, phrases

WHITE = dict.fromkeys([*range(9, 14), 32])
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize(("n", "low_bits"), [(0, 0), (1, 5), (9, 0), (700, 3), (700, 12)])
def test_golomb_codes_round_trip(n, low_bits):
    values = np.array(sorted(random.Random(n).sample(range(1 << 20), n)), np.int64)
    assert (exact_copies.from_golomb(exact_copies.golomb(values, low_bits), n, low_bits) == values).all()


def copies_by_force(rows):
    groups, out = defaultdict(list), {}
    for i, (doc, text) in enumerate(rows):
        text = text or ""
        groups[text.translate(WHITE)].append((-len(text), doc is None, doc or 0, i))
    for content, group in groups.items():
        keep = min(group)
        for *_, i in group:
            out[i] = rows[keep[-1]][0], len(group), hashlib.sha256(content.encode()).hexdigest()
    return [(doc, *out[i]) for i, (doc, _) in enumerate(rows)]


def test_exact_copies_equal_brute_force(spark, monkeypatch):
    # several owners, blocks of a few texts
    monkeypatch.setattr(exact_copies, "OWNED", 40)
    monkeypatch.setattr(exact_copies, "BLOCK_BYTES", 4_000)
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcé", k=4)) for _ in range(150)] + ["same text"] * 150 + [None, "", " \t\n\x0b\x0c\r", "\xa0", "x" * 300_000, "x" * 300_000 + " "]
    rows = [(i * 7 % 311, t) for i, t in enumerate(texts)] + [(None, "same text"), (None, "alone"), (None, "two"), (None, "two")]
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "doc_id long, text string, size int, digest string").repartition(5)
    got = exact_copies.exact_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(copies_by_force(rows))
    kept = Counter(r.text_sha256 for r in got if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_of_rows_that_repeat_one_stays(spark):
    docs = spark.createDataFrame([(5, "a b")] * 3 + [(4, "ab")], "doc_id long, text string")
    got = exact_copies.exact_copies(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == [(4, 5, 4)] + [(5, 5, 4)] * 3
    assert [r.doc_id for r in got if r.kept] == [5]
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def phrases_by_force(rows, least, listed, longest=5):
    f, n, best = Counter(), Counter(), defaultdict(list)
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    frequent = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    inside = {(lang, p[i:j]) for (lang, p), a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and frequent[lang, p[i:j]] == a}
    for (lang, p), a in frequent.items():
        if (lang, p) not in inside:
            score, k = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            best[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return {
        (lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
        for lang, found in best.items()
        for i, (score, a, p, left, right) in enumerate(sorted(found)[:listed])
    }


@pytest.mark.parametrize(("least", "listed", "longest"), [(3, 2_000, 5), (8, 5, 5), (4, 50, 3)])
def test_phrases_equal_brute_force(spark, least, listed, longest):
    rng = random.Random(least)
    vocabulary = ["the", "The", "of", "é", "É", "new", "york", "a", "b", "city", "."]
    rows = [("".join(w + rng.choice(["  ", " ", "\t", ", ", "\n", " "]) for w in rng.choices(vocabulary, k=rng.randint(0, 40))), rng.choice(["en", "fr", None])) for _ in range(120)]
    rows += [(None, "en"), ("", "de"), ("the " * 3_000, "en"), ("?!..", None), ("z" * 100_000, "en"), ("new york city hall now " * 9, "it")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, n int, words int").repartition(3)
    got = phrases.collocations(docs, least, longest, listed).collect()
    assert {tuple(r) for r in got} == phrases_by_force(rows, least, listed, longest)
    assert len(got) == len({tuple(r) for r in got})


def test_only_what_may_be_a_frequent_phrase_is_counted_in_full(spark, monkeypatch):
    # 20 words in any order: each pair is frequent, hardly any longer phrase is
    rng = random.Random(3)
    text = " ".join(rng.choices("abcdefghijklmnopqrst", k=40_000))
    rows, windows = spark.sparkContext.accumulator(0), phrases._windows

    def counted(*arguments):
        run = windows(*arguments)

        def wrapped(batches):
            for batch in run(batches):
                rows.add(batch.num_rows)
                yield batch

        return wrapped

    monkeypatch.setattr(phrases, "_windows", counted)
    docs = spark.createDataFrame([(text, "en")], "text string, lang string")
    got = {r.phrase: r.f for r in phrases.phrase_counts(docs, least=50).collect() if r.words == 2}
    assert len(got) == 400 and got["a b"] == (" " + text.replace(" ", "  ") + " ").count(" a  b ")
    assert 400 <= rows.value <= 450


def test_no_phrases_in_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def negatives_by_force(rows, positives, negatives, window):
    rows = sorted(rows)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    dims = max(len(r[1]) for r in rows)
    vectors = np.array([np.floor(256 * np.array(r[1] + [0.0] * (dims - len(r[1])))) for r in rows], np.int64)
    out = set()
    for a in np.flatnonzero(ids % 10 == 0):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            near = [i for i in order if labels[i] != labels[a] and window[0] * score[p] <= 100 * score[i] <= window[1] * score[p]]
            out |= {(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(near[:negatives])}
    return out


@pytest.mark.parametrize(("group", "block"), [(4_096, 1 << 14), (6, 40)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, group, block):
    monkeypatch.setattr(hard_negatives, "GROUP", group)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    # few different components, so that scores tie
    rows = [(i, (np.round(2 * (centres[i % 6] + rng.normal(size=8))) / 2).tolist(), i % 3) for i in range(400)]
    rows += [(400, [1.0, 2.0], 1), (401, [], 2), (402, [50_000.0] * 8, 0), (410, [-0.001] * 8, 77)]
    odd = [(500, None, 1), (510, [1.0] * 8, None), (520, [1.0, None], 1), (530, [float("nan")] * 8, 1), (540, [float("inf")] * 8, 1), (None, [1.0] * 8, 1)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd + rows[:50]], "vec_id long, embedding array<double>, label int, rank int").repartition(4)
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=4, negatives=6).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == negatives_by_force(rows, 4, 6, (30, 90))


def test_hard_negatives_of_nothing(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(alone, F.lit(True)).count() == 0
