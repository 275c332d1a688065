"""Search, hard negatives and sharding against brute force on rows made up here, odd ones included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives, lexical_search, sharding

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(FOLD))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up word lists with frequent and rare words, many copies, and odd texts."""
    r = random.Random(5)
    words = [f"W{i}" for i in range(300)] + ["Été", "ÉTÉ", "x9", "naïve"]
    some = [" ".join(words[int(len(words) * r.random() ** 3)] for _ in range(r.randint(1, 80))) for _ in range(400)]
    return [*some, *[some[7]] * 40, None, "", " .,- ", "w1", "W1", "w1 " * 5000, "été-ÉTÉ_w2\x1fw3 w4"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like results must not disturb them.
    rows = [(i, t, "a", i % 3, 7, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, item_id string, shard int, rank int, score double").repartition(3)


def _ranked(texts, items, k):
    """Every document scored for every item, by the definition of the score."""
    lists = {i: _terms(t) for i, t in enumerate(texts)}
    n_docs, n_terms = sum(map(bool, lists.values())), sum(map(len, lists.values()))
    df = Counter(t for words in lists.values() for t in set(words))
    counts = {i: Counter(words) for i, words in lists.items()}
    for item_id, text in items:
        found = []
        for i, tf in counts.items():
            m = 10 + 90 * len(lists[i]) * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                for t in set(_terms(text)) if tf[t]
            )
            if score > 0:
                found.append((-score, i))
        yield from ((item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1))


@pytest.mark.parametrize("leaf", [64, 2])
def test_search_matches_scoring_every_document(spark, docs, texts, leaf, monkeypatch):
    items = [(1, texts[7]), (2, "W250 w299"), (3, "nowhere"), (4, None), (5, ""), (None, "été x9"), (7, texts[20]), (7, texts[21])]
    table = spark.createDataFrame([(*i, "x") for i in items], "item_id int, text string, doc_id string")
    monkeypatch.setattr(lexical_search, "_LEAF", leaf)
    if leaf == 2:  # several blocks of items
        monkeypatch.setattr(lexical_search, "_BLOCK_CELLS", 150)
    found = lexical_search.search(docs, table, k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    joined = [*items[:6], (7, f"{texts[20]} {texts[21]}")]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_ranked(texts, joined, 7), key=str)


def test_bounds_of_a_ball_hold(texts):
    """No node promises less than one of its documents scores."""
    import numpy as np

    r = np.random.default_rng(1)
    sizes = r.integers(1, 9, 500)
    terms = np.concatenate([r.choice(40, s, replace=False) for s in sizes])
    vectors = lexical_search._Vectors(terms, r.integers(1, 10**6, len(terms)), sizes)
    weights = r.integers(0, 20_000, (40, 3)) * (r.random((40, 3)) < 0.3)
    scores = np.stack([vectors.times(w) for w in weights.T], axis=1)
    todo = [lexical_search._Ball(vectors, np.arange(500), weights.astype(float), np.sqrt((weights.astype(float) ** 2).sum(axis=0)))]
    leaves = 0
    while todo:
        ball = todo.pop()
        assert (ball.bounds >= scores[ball.rows].max(axis=0)).all()
        todo += ball.halves
        leaves += not ball.halves
    assert leaves >= 8


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "w1")], "item_id int, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def _mined(rows, anchors, positives, negatives):
    usable = {i: (label, v) for i, label, v in rows if None not in (i, label, v) and None not in v and len(v) == 12}
    for a in anchors:
        if a not in usable:
            continue
        label, vector = usable[a]
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, other) for i, (other, v) in usable.items() if i != a)
        likes = [(-s, i) for s, i, other in scored if other == label][:positives]
        for p_score, p in likes:
            fits = [(-s, i) for s, i, other in scored if other != label and 30 * p_score <= -100 * s <= 90 * p_score]
            yield from ((a, p, rank, i, p_score, s) for rank, (s, i) in enumerate(fits[:negatives], 1))


@pytest.mark.parametrize("slice_rows", [8192, 50])
def test_hard_negatives_match_scoring_every_pair(spark, slice_rows, monkeypatch):
    r = random.Random(2)
    rows = [(i, r.randrange(4), [int(r.gauss(0, 40)) for _ in range(12)]) for i in range(600)]
    rows += [(600 + i, i % 4, rows[0][2]) for i in range(90)]  # many copies of an anchor's vector
    rows += [(700 + i, i % 3, [x + r.randint(-1, 1) for x in rows[0][2]]) for i in range(90)]
    odd = [(800, None, rows[1][2]), (801, 1, None), (802, 1, [None, *rows[1][2][1:]]), (None, 1, rows[1][2]), (803, 1, [5]), (804, 1, []), (805, 2, [0] * 12)]
    monkeypatch.setattr(hard_negatives, "_ROWS", slice_rows)
    if slice_rows == 50:
        monkeypatch.setattr(hard_negatives, "_ANCHORS", 50)
        monkeypatch.setattr(hard_negatives, "_CHUNK", 7)
    table = spark.createDataFrame([(*x, "x", 1) for x in rows + odd + rows[:50]], "vec_id long, label int, embedding array<int>, rank string, score int")
    anchors = [*range(0, 800, 10), 800, 801, 802, 805]
    found = hard_negatives.hard_negatives(table.repartition(3), table.where(F.col("vec_id").isin(anchors)), 3, 6)
    expected = sorted(_mined(rows + odd, anchors, 3, 6))
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected


def test_hard_negatives_of_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<int>")
    one = spark.createDataFrame([(1, 1, [1, 2])], none.schema)
    assert hard_negatives.hard_negatives(none, none).count() == 0
    assert hard_negatives.hard_negatives(none, one).count() == 0
    assert hard_negatives.hard_negatives(one, one).count() == 0


def test_shards_hold_every_record_once(spark, docs, texts, tmp_path, monkeypatch):
    monkeypatch.setattr("tessera.llm.numbering._SHARE", 50)
    twice = docs.unionByName(docs.where("doc_id < 30")).unionByName(docs.where("doc_id < 3").withColumn("doc_id", F.lit(None).cast("long")))
    found = sharding.write_shards(twice, [1.0] * 5, str(tmp_path / "shards"))
    assert sorted(found.columns) == sorted([*docs.columns, "slot"])
    rows = found.collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter(map(tuple, twice.select("doc_id", "text").collect()))
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        shards[r["doc_id"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert sharding.shard_records(docs.limit(0), [1.0]).count() == 0


def test_few_records_move_when_shards_change(spark):
    def shards(weights):
        return [r[0] for r in spark.range(20_000).select(sharding.shard_of(F.col("id"), weights)).collect()]

    before = shards([1.0] * 9)
    grown = shards([1.0] * 10)
    moved = [(a, b) for a, b in zip(before, grown) if a != b]
    assert {b for _, b in moved} == {9}
    assert abs(len(moved) / 20_000 - 0.1) < 0.01
    weighted = Counter(shards([1.0, 3.0]))
    assert abs(weighted[1] / 20_000 - 0.75) < 0.01
    as_text = spark.range(100).select(sharding.shard_of(F.col("id").cast("string"), [1.0] * 9)).collect()
    assert [r[0] for r in as_text] == before[:100]
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), [1.0, 0.0])
