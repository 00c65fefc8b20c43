"""Mixing sources to target weights. All documents are made up."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paytrail.llm import mixing

SCHEMA = "doc_id long, source string, text string, size long, taken_from string"


def _documents(spark, sizes: dict):
    rows = [(n, source, " ".join(f"w{n}.{i}" for i in range(size)), size, "x")
            for n, (source, size) in enumerate((s, size) for s, many in sizes.items() for size in many)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _stepwise_targets(sizes: dict, weights: dict, repeats: float, total: float) -> dict:
    """Shares by weight; the excess over a source's limit is dealt out again among the others."""
    stopped = set()
    while True:
        rest = total - sum(repeats * sizes[s] for s in stopped)
        free = sum(w for s, w in weights.items() if s not in stopped)
        shares = {s: repeats * sizes[s] if s in stopped else rest * weights[s] / free for s in sizes}
        above = {s for s in sizes if s not in stopped and shares[s] > repeats * sizes[s]}
        if not above:
            return shares
        stopped |= above


def test_targets_are_met_to_the_word(spark):
    sizes = {"big": [40] * 300, "small": [7, 1, 30], "tiny": [2], None: [11] * 9, "empty": [0, 0]}
    weights = {"big": 1, "small": 2, "tiny": 3, None: 2, "empty": 5}
    documents = _documents(spark, sizes)
    found = mixing.mix_sources(documents, spark.createDataFrame(list(weights.items()), "source string, weight int"))
    assert found.columns == [*documents.columns, "source_size", "target", "taken"]
    words = {s: sum(many) for s, many in sizes.items()}
    expected = _stepwise_targets(words, weights, 3, sum(words.values()))
    taken = defaultdict(int)
    for row in found.collect():
        assert row.source_size == words[row.source] and 0 <= row.taken <= 3 * row.size
        assert row.target == pytest.approx(expected[row.source])
        taken[row.source] += row.taken
    assert taken == {s: round(t) for s, t in expected.items()}
    again = mixing.mix_sources(documents.repartition(5), spark.createDataFrame(list(weights.items()), "source string, weight int"))
    assert sorted(again.select("doc_id", "taken").collect()) == sorted(found.select("doc_id", "taken").collect())


def test_small_ranges_of_keys_give_the_same_mix(spark, monkeypatch):
    documents = _documents(spark, {"a": range(1, 400), "b": range(5)}).persist()
    weights = spark.createDataFrame([("a", 1), ("b", 1)], "source string, weight int")
    whole = sorted(mixing.mix_sources(documents, weights).select("doc_id", "taken").collect())
    monkeypatch.setattr(mixing, "RANGE_ROWS", 4)
    monkeypatch.setattr(mixing, "FEW_SOURCES", 0)
    assert sorted(mixing.mix_sources(documents, weights).select("doc_id", "taken").collect()) == whole


def test_taken_texts_hold_the_words_taken(spark):
    documents = _documents(spark, {"a": [5, 9, 14, 2], "b": [100, 50]})
    mix = mixing.mix_sources(documents, spark.createDataFrame([("a", 9), ("b", 2)], "source string, weight int"))
    taken, whole = {r.doc_id: r.taken for r in mix.collect()}, {r.doc_id: r.text.split() for r in documents.collect()}
    words = defaultdict(list)
    for row in mixing.taken_texts(mix).orderBy("doc_id", "copy").collect():
        words[row.doc_id] += row.text.split()
    for doc, own in whole.items():
        assert words[doc] == (own * 3)[: taken[doc]]


def test_odd_rows_and_empty_tables(spark):
    rows = [(None, "a", None, None, "x"), (None, "a", "b", 4, "x"), (None, "a", "b", 4, "x"), (1, None, "", 0, "x"), (1, "no weight", "c", 3, "x")]
    documents = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("a", 1), ("a", None), ("unseen", 4), (None, -1)], "source string, weight int")
    found = mixing.mix_sources(documents, weights).collect()
    assert len(found) == 5 and sum(r.taken for r in found if r.source == "a") in (10, 11, 12)
    assert all(r.taken == 0 for r in found if r.source != "a")
    assert mixing.mix_sources(documents.limit(0), weights).count() == 0
    assert mixing.mix_sources(documents, weights.limit(0)).agg(F.sum("taken")).first()[0] == 0


def test_words_are_parted_by_ascii_white_space_only(spark):
    texts = ["a b\tc\x0bd", " x y", " ", "", None, " \n"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", mixing.word_count("text").alias("n")).collect()
    assert [r.n for r in found] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
