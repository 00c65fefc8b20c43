"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int, seed: int = 7) -> DataFrame:
    """(text, label) of up to ``rows_per_class`` documents of each class, chosen by a hash of their id."""
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label")).where("id is not null")
    chosen = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(rows_per_class)
        for value in (0, 1)
    ]
    few = F.broadcast(chosen[0].unionAll(chosen[1]))  # at most twice rows_per_class
    return documents.select("doc_id", "text").join(few, F.col("doc_id") == F.col("id")).select("id", "text", "label")


def fitted(sample: DataFrame, fit: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], kind: str) -> object:
    """What ``fit`` makes of the whole (bounded) sample in one task, in an order that does not change."""
    rows = sample.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "text").select("text", "label")
    found = rows.mapInArrow(fit, f"model {kind}").first()
    return found["model"] if found else next(fit(iter(()))).column("model")[0].as_py()


def share_correction(labels: DataFrame, label: str, rows_per_class: int) -> float:
    """What to add to a score in log-odds, as the sample holds the classes in other shares than all labels."""
    positive, negative = labels.select(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
    if not positive or not negative:
        return 0.0
    return math.log(positive / negative) - math.log(min(positive, rows_per_class) / min(negative, rows_per_class))
