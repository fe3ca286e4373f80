"""Spelling variants, hard negatives and inner-product search against plain versions of the same rules."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rowtide.llm import impacts, negatives, spelling, vectors


def plain_variants(words, min_length=5, min_count=3, ratio=2):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= min_length and c >= min_count}
    wild = defaultdict(set)
    for word in n:
        for k in range(len(word) + 1):
            # Words that differ in one letter share a pattern with a gap; a deletion fills the gap of the longer word.
            wild[word[:k] + "\0" + word[k:]].add(word)
            if k < len(word):
                wild[word[:k] + "\0" + word[k + 1 :]].add(word)
    near = defaultdict(set)
    for same in wild.values():
        for word in same:
            near[word] |= same - {word}
    form = {}
    for word in n:
        best = min(near[word], key=lambda x: (-n[x], x), default=None)
        form[word] = best if best and n[best] >= ratio * n[word] else None
    out = {}
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, n[word], len(near[word]), n.get(form[word]))
    return out


def made_words():
    own = random.Random(5)
    stems = ["".join(own.choice("abceé") for _ in range(own.randint(4, 7))) for _ in range(60)]
    words = [w for w in stems for _ in range(own.choice([1, 3, 4, 9, 40]))]
    for word in list(words):
        k = own.randrange(len(word))
        words += [own.choice([word[:k] + word[k + 1 :], word[:k] + "b" + word[k:], word[:k] + "c" + word[k + 1 :]])] * own.choice([0, 1, 3])
    return [*words, None, "", "aaaaaa", "中文字符串", *["中文字符号"] * 3, *["中文字符串"] * 7, *["x" * 5000] * 3, *["x" * 4999] * 6]


@pytest.mark.parametrize("blocks", [spelling.FILTER_WORDS, 16])
def test_variants_equal_a_plain_comparison_in_any_number_of_passes(spark, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "FILTER_WORDS", blocks)
    words = made_words()
    rows = spelling.variants(spark.createDataFrame([(w, "n") for w in words], "word string, n string")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == plain_variants(words)


def test_variants_of_no_words(spark):
    assert spelling.variants(spark.createDataFrame([(None,), ("rare",)], "word string")).collect() == []


def test_letter_runs_lower_only_plain_capitals(spark):
    text = spark.createDataFrame([("Ärger, NAÏVE x2y",), (None,)], "text string")
    assert [r[0] for r in text.select(spelling.letter_runs(F.col("text"))).collect()] == [["Ärger", "naÏve", "x", "y"], None]


def made_vectors(n=900, width=12):
    own = random.Random(3)
    rows = [(k, own.choice([0, 1, 2]), [own.gauss(0, 0.3) for _ in range(width)]) for k in range(n)]
    common = rows[7][2]
    # Many equal vectors, zeros, short and missing ones, and components that are no numbers.
    rows += [(n + k, own.choice([0, 1]), common) for k in range(300)]
    rows += [(n + 300, 1, [0.0] * width), (n + 350, 1, []), (n + 400, 2, [1.0]), (n + 450, None, common), (n + 500, 1, None),
             (n + 550, 1, [float("nan")] * width), (n + 600, 1, [None] * width), (n + 650, 1, [float("inf")] * width), (None, 1, common)]
    return rows


def table(spark, rows):
    frame = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<double>, score string")
    return frame.withColumn("vector", vectors.whole_numbers(F.col("vector")))


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


def usable(spark, rows):
    return {r.id: (r.label, r.vector) for r in table(spark, rows).collect() if r.id is not None and r.vector is not None}


@pytest.fixture(params=[16_384, 200])
def block_rows(request, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", request.param)
    monkeypatch.setattr(vectors, "PART_ROWS", 10)


def test_search_equals_scores_of_all_pairs(spark, block_rows):
    made = made_vectors()
    rows = table(spark, made).unionByName(table(spark, made[:50]))
    found = impacts.search(*impacts.index(rows), rows.where("id % 50 = 0")).collect()
    kept, expected = usable(spark, made), set()
    for query, (_, vector) in kept.items():
        if query % 50 == 0:
            scores = sorted((-product(vector, other), k) for k, (_, other) in kept.items() if k != query)
            expected |= {(query, rank, k, -score) for rank, (score, k) in enumerate(scores[:5], 1)}
    assert {(r.query_id, r["rank"], r.id, r.score) for r in found} == expected and len(found) == len(expected)


def test_negatives_equal_scores_of_all_pairs(spark, block_rows):
    made = made_vectors()
    rows = table(spark, made).unionByName(table(spark, made[:50]))
    found = negatives.hard_negatives(rows, rows.where("id % 50 = 0")).collect()
    kept, expected = {k: v for k, v in usable(spark, made).items() if v[0] is not None}, set()
    for anchor, (label, vector) in kept.items():
        if anchor % 50:
            continue
        scores = sorted((-product(vector, other), k) for k, (_, other) in kept.items() if k != anchor)
        for score, positive in [x for x in scores if kept[x[1]][0] == label][:5]:
            near = [(s, k) for s, k in scores if kept[k][0] != label and 50 * -score <= 100 * -s <= 95 * -score]
            expected |= {(anchor, positive, rank, k, -score, -s) for rank, (s, k) in enumerate(near[:3], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_searches_of_empty_tables_and_of_very_large_components(spark):
    rows = table(spark, made_vectors())
    assert impacts.search(*impacts.index(rows.limit(0)), rows.where("id = 0")).collect() == []
    assert impacts.search(*impacts.index(rows), rows.limit(0)).collect() == []
    assert negatives.hard_negatives(rows.limit(0), rows.limit(0)).collect() == []
    large = spark.createDataFrame([(0, 1, [2**30 + 1]), (50, 1, [2**30 + 3]), (60, 2, [2**30 - 5]), (70, 2, [2**30 - 9])], "id long, label int, vector array<long>")
    best = impacts.search(*impacts.index(large), large.where("id = 0"), count=1).collect()
    assert [(r.id, r.score) for r in best] == [(50, (2**30 + 1) * (2**30 + 3))]
    near = negatives.hard_negatives(large, large.where("id = 0"), negatives=1, high=100).collect()
    assert [(r.negative_id, r.negative_score) for r in near] == [(60, (2**30 + 1) * (2**30 - 5))]
