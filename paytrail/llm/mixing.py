"""Mixing the documents of several sources so that each gives a set share of the words.

Every document gets a random key, which is a hash of its id. Within a source, documents are taken in the
order of their keys until the source's budget of words is spent, and the whole source again for as long as
the budget lasts. Keys are cut into even ranges: sums of words per range, added up along the ranges, show
in which range a budget ends, and only that range is sorted. So no task holds a source, however large.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytrail.llm.components import checkpointed

#: About this many documents share one range of keys.
RANGE_ROWS = 8_192
#: Budgets are sent to every task if there are at most this many sources, else joined by a shuffle.
FEW_SOURCES = 10_000

_WHITE = r"\x20\x09-\x0D"
_ADDED = ["source_size", "target", "taken"]


def word_count(text: str | Column) -> Column:
    """Words of a text, parted by ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{_WHITE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, repeats: float = 3, total: int | None = None) -> DataFrame:
    """(source, source_size, target) for every source of ``sizes`` (source, source_size).

    ``total`` words, by default as many as there are, are shared out by the weights of ``weights`` (source,
    weight). A target stops at ``repeats`` times its source; the other sources share the excess by weight,
    until none is above. Sources without a positive weight get nothing; weights of a repeated source add up.
    """
    known = weights.groupBy(F.col("source").alias("_source")).agg(F.sum(F.greatest("weight", F.lit(0))).alias("weight"))
    sources = sizes.join(known, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"),
        (F.col("source_size") * F.lit(float(repeats))).alias("most"))
    level, stopped = 0.0, -1
    while True:  # each pass stops more sources, or ends
        full = F.col("most") < F.col("weight") * F.lit(level)
        count, spent, open_weight, all_words = sources.agg(
            F.count_if(full), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight"))), F.sum("source_size")
        ).first()
        if count == stopped or not open_weight:
            break
        level, stopped = ((all_words if total is None else total) - (spent or 0.0)) / open_weight, count
    return sources.select("source", "source_size", F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def _where_budgets_end(documents: DataFrame, budgets: DataFrame, count: int) -> DataFrame:
    """(source, last_key, last_words, last_taken): the key at which each source's last, partial round ends,
    the words of the documents with that key, and how many of them are taken."""
    few = budgets.count() <= FEW_SOURCES
    bits = max(1, math.ceil(math.log2(max(count, 1) / RANGE_ROWS)))
    ranged = documents.withColumn("range", F.shiftright("key", 64 - bits))

    def end_of(groups: DataFrame, step: str, left: DataFrame) -> DataFrame:
        along = Window.partitionBy("source").orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
        summed = groups.select("source", step, "words", F.coalesce(F.sum("words").over(along), F.lit(0)).alias("before"))
        left = left.select(F.col("source").alias("_source"), "left")
        met = summed.join(F.broadcast(left) if few else left, F.col("source").eqNullSafe(F.col("_source")))
        found = met.where("before <= left and left < before + words")
        return found.select("source", step, "words", (F.col("left") - F.col("before")).alias("left"))

    ranges = end_of(ranged.groupBy("source", "range").agg(F.sum("size").alias("words")), "range", budgets)
    ranges = checkpointed(ranges)
    last = ranges.select(F.col("source").alias("_source"), F.col("range").alias("_range"))
    inside = ranged.join(F.broadcast(last) if few else last,
                         F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
    keys = end_of(inside.groupBy("source", "key").agg(F.sum("size").alias("words")), "key", ranges)
    return keys.select("source", F.col("key").alias("last_key"), F.col("words").alias("last_words"), F.col("left").alias("last_taken"))


def mix_sources(documents: DataFrame, weights: DataFrame, repeats: float = 3, total: int | None = None, seed: int = 12) -> DataFrame:
    """All columns of ``documents`` (doc_id, source, size, ...) with what a mix takes of each document.

    Adds ``source_size`` (words of the source), ``target`` (words that the mix should take of the source, see
    :func:`source_targets`) and ``taken`` (words taken of the document, repeats counted); columns of those
    names are replaced. A source's ``taken`` add up to its rounded target: the document at which the budget
    ends gives only its first words. ``documents`` is read four times, so store it first if its sizes are
    costly. A null size counts as 0, and null is a source like any other. Rows with equal ids share a key;
    if the budget ends there, each gives the same part of its words, and rounding may miss the target by a
    word a row. The same ids, sizes and ``seed`` give the same mix.
    """
    documents = documents.drop(*_ADDED)
    key, size = F.xxhash64(F.lit(seed), "doc_id"), F.greatest(F.coalesce(F.col("size").cast("long"), F.lit(0)), F.lit(0))
    rows = documents.select("source", key.alias("key"), size.alias("size"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = checkpointed(source_targets(checkpointed(sizes), weights, repeats, total))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    left = F.round("target").cast("long") - rounds * F.col("source_size")
    targets = targets.withColumns({"rounds": rounds, "left": left})
    ends = _where_budgets_end(rows, targets, documents.count()).withColumnRenamed("source", "_source")
    plan = checkpointed(targets.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        F.col("source").alias("_source"), F.struct("source_size", "target", "rounds", "last_key", "last_words", "last_taken").alias("_plan")))
    if plan.count() <= FEW_SOURCES:
        plan = F.broadcast(plan)
    last = (F.when(key < F.col("_plan.last_key"), size)
            .when(key == F.col("_plan.last_key"), F.round(size * (F.col("_plan.last_taken") / F.col("_plan.last_words"))).cast("long"))
            .otherwise(0))
    return documents.join(plan, documents["source"].eqNullSafe(F.col("_source")), "left").select(
        *[documents[f"`{c}`"] for c in documents.columns], "_plan.source_size", "_plan.target",
        (F.col("_plan.rounds") * size + last).cast("long").alias("taken"))


def taken_texts(mix: DataFrame) -> DataFrame:
    """The texts that a mix takes: one row for each time that a document is used.

    ``mix`` is a result of :func:`mix_sources` with the column ``text``, whose words ``size`` counts. Adds
    ``copy``, from 1. A copy of which only the first words are taken has its text cut after them.
    """
    copies = mix.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    pieces = F.regexp_extract_all("text", F.lit(f"[{_WHITE}]*[^{_WHITE}]+"), F.lit(0))
    first = F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")
    return copies.withColumn("text", F.when(words == F.col("size"), F.col("text")).otherwise(first))
