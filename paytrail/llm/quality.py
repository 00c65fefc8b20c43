"""Document quality: fixed text rules, then a learned classifier over hashed n-grams.

The rules reject texts that are too short or repeat themselves. The rest are judged by a logistic
regression over hashed words and four-byte character n-grams, trained on labelled documents and
calibrated to probabilities on labelled documents that the training did not see.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.arrays import (
    WHITE_SPACE,
    SpanHashes,
    row_sums,
    shingle_hashes,
    text_blocks,
    word_spans,
)
from paytrail.llm.labelled import fitted, labelled_sample, share_correction
from paytrail.llm.logistic import calibrate, fit_sparse, sigmoid

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
KEEP_PROBABILITY = 0.5
#: Labelled documents used for fitting, for each class at most.
TRAINING_ROWS_PER_CLASS = 1500
HASH_BITS = 16

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_LINE_END = 10
_ROW_KEY = np.uint64(0x9E3779B97F4A7C15)

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, probability double"


def _features(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, firsts: np.ndarray):
    """Hashed features of a block: of each word, then of each four bytes that lie in one row."""
    word_features = (words >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    grams = np.zeros(len(data), np.uint32)
    for i in range(4):
        grams[: len(data) - i] |= data[i:].astype(np.uint32) << np.uint32(8 * i)
    gram_features = ((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)).astype(np.int64)
    gram_ends = np.maximum(offsets[1:] - 3, offsets[:-1])
    return word_features, gram_features + (1 << HASH_BITS), gram_ends


def _logits(data, offsets, words, firsts, model: np.ndarray) -> np.ndarray:
    word_features, gram_features, gram_ends = _features(data, offsets, words, firsts)
    by_word = row_sums(model[word_features], firsts) / np.maximum(1, np.diff(firsts))
    sums = np.concatenate(([0.0], np.cumsum(model[gram_features])))
    by_gram = (sums[gram_ends] - sums[offsets[:-1]]) / np.maximum(1, gram_ends - offsets[:-1])
    return by_word + by_gram + model[-1]


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def measure(data: np.ndarray, offsets: np.ndarray, hashes: SpanHashes, spans) -> dict[str, np.ndarray]:
    """The rule measures of each row of a block."""
    starts, ends, firsts = spans
    words, rows = hashes.of(starts, ends), len(offsets) - 1
    dense = np.repeat(np.arange(rows, dtype=np.uint64), np.diff(firsts))
    shingles = shingle_hashes(words, REPEAT_WINDOW)
    whole = np.flatnonzero(dense[: len(shingles)] == dense[len(words) - len(shingles) :])
    again = whole[_repeats(shingles[whole] + dense[whole] * _ROW_KEY)]
    covered = np.zeros(len(words) + 1, np.int64)
    covered[again] += 1
    covered[again + REPEAT_WINDOW] -= 1
    letters = ~WHITE_SPACE[data] & ((data & 0xC0) != 0x80)

    breaks = np.flatnonzero(data == _LINE_END)
    line_starts = np.unique(np.concatenate((offsets[:-1][np.diff(offsets) > 0], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))[: len(line_starts)]
    line_ends = line_ends - (data[line_ends - 1] == _LINE_END)
    row_of = np.searchsorted(offsets, line_starts, "right") - 1
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    keys = hashes.of(line_starts, line_ends)[worded] + row_of[worded].astype(np.uint64) * _ROW_KEY
    _, first = np.unique(keys, return_index=True)
    row_of = row_of[worded]
    return {
        "n_words": np.diff(firsts),
        "word_chars": row_sums(letters, offsets),
        "n_symbols": row_sums(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(row_of, minlength=rows) - np.bincount(row_of[first], minlength=rows),
        "n_repeat_words": row_sums(np.cumsum(covered[:-1]) > 0, firsts),
    }


def _training_set(batches: Iterable[pa.RecordBatch]):
    features, values, sizes, labels = [], [], [], []
    for rows, data, offsets in text_blocks(batches, "text"):
        starts, ends, firsts = word_spans(data, offsets)
        words = SpanHashes(data).of(starts, ends)
        word_features, gram_features, gram_ends = _features(data, offsets, words, firsts)
        for i in range(rows.num_rows):
            for found in (word_features[firsts[i] : firsts[i + 1]], gram_features[offsets[i] : gram_ends[i]]):
                each, count = np.unique(found, return_counts=True)
                features.append(each.astype(np.int32))
                values.append((count / max(1, len(found))).astype(np.float32))
            sizes.append(len(features[-1]) + len(features[-2]))
        labels += rows.column("label").to_pylist()
    return features, values, sizes, np.array(labels, np.float64)


def _fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features, values, sizes, labels = _training_set(batches)
    size = 2 << HASH_BITS
    model = np.zeros(size + 1)
    if len(set(labels)) < 2:
        model[-1] = 35.0  # nothing to learn from: keep what the rules keep
    else:
        features, values = np.concatenate(features), np.concatenate(values)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        rows = np.repeat(np.arange(len(labels)), sizes)
        unseen = np.arange(len(labels)) % 5 == 0
        train = ~unseen
        entries = train[rows]
        model = fit_sparse(
            features[entries], values[entries], np.concatenate(([0], np.cumsum(np.diff(bounds)[train]))), labels[train], size
        )
        scores = np.bincount(rows, values * model[features], minlength=len(labels)) + model[-1]
        if 0 < labels[unseen].sum() < unseen.sum():
            slope, offset = calibrate(scores[unseen], labels[unseen])
            model *= slope
            model[-1] += offset
    yield pa.RecordBatch.from_pydict({"model": [model.tobytes()]})


def train_quality_model(documents: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS_PER_CLASS) -> bytes:
    """Fit on labelled documents (``quality`` 1 is good); the sample is bounded by ``rows_per_class``."""
    sample = labelled_sample(documents, labels, "quality", rows_per_class)
    model = np.frombuffer(fitted(sample, _fit, "binary")).copy()
    model[-1] += share_correction(labels, "quality", rows_per_class)
    return model.tobytes()


def score_quality(documents: DataFrame, model: bytes) -> DataFrame:
    """All columns of ``documents`` with the measures, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails the rules. Columns named like a result column are replaced.
    """
    results = [part.split()[0] for part in MEASURES.split(", ")] + ["base_failed", "kept"]
    documents = documents.drop(*results)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.frombuffer(shared.value)
        for rows, data, offsets in text_blocks(batches, "text"):
            spans, hashes = word_spans(data, offsets), SpanHashes(data)
            found = measure(data, offsets, hashes, spans)
            found["probability"] = sigmoid(_logits(data, offsets, hashes.of(*spans[:2]), spans[2], weights))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, *map(pa.array, found.values())], [*rows.schema.names, *found]
            )

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    scored = documents.mapInArrow(score, f"{names}, {MEASURES}")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= KEEP_PROBABILITY)
    )
