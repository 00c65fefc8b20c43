"""Toxic text by compression distance.

Two zstandard dictionaries are made from labelled documents. Both hold the common words of ordinary text;
the toxic one also holds the words that set toxic documents apart. A window of text that compresses
better with the toxic dictionary resembles toxic text. A document's evidence is the sum of these savings
against its length, turned into a probability by calibration on labelled documents kept out of the
dictionaries.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from paytrail.llm.arrays import text_blocks
from paytrail.llm.labelled import fitted, labelled_sample, share_correction
from paytrail.llm.logistic import calibrate, sigmoid

#: Labelled documents used for fitting, for each class at most.
TRAINING_ROWS_PER_CLASS = 1500
WINDOW_BYTES = 96
WINDOW_STEP = 80  # windows overlap, so that a word cut by one is whole in another
MIN_SAVING = 1  # savings up to this are chance
COMMON_WORDS = 4000
#: A telling word follows this many different words and is over-represented with this log-likelihood.
MIN_CONTEXTS = 5
MIN_EVIDENCE = 9.0
MAX_TELLING_BYTES = 8192
_PUNCTUATION = b".,;:!?\"'()"


def _words_in_context(texts: Iterable[bytes]) -> Counter:
    """How many different words each word follows. Copies of a text add nothing."""
    seen = set()
    for text in texts:
        words = [word.strip(_PUNCTUATION) for word in text.lower().split()]
        seen.update(zip([b"", *words], words))
    return Counter(word for _, word in seen if word)


def _telling_words(toxic: Counter, ordinary: Counter) -> list[bytes]:
    """Words over-represented in toxic text, the most telling last, where the compressor finds them cheapest."""
    n_toxic, n_ordinary = max(1, toxic.total()), max(1, ordinary.total())
    evidence = {}
    for word, count in toxic.items():
        other = ordinary[word]
        if count >= MIN_CONTEXTS and 3 <= len(word) <= 32 and count / n_toxic > 3 * other / n_ordinary:
            expected = (count + other) / (n_toxic + n_ordinary)
            weight = count * log(count / n_toxic / expected) + (other and other * log(other / n_ordinary / expected))
            if weight > MIN_EVIDENCE:
                evidence[word] = weight
    chosen, size = [], 0
    for word in sorted(evidence, key=lambda w: (-evidence[w], w)):
        size += len(word) + 1
        if size > MAX_TELLING_BYTES:
            break
        chosen.append(word)
    return chosen[::-1]


class _Compressors:
    def __init__(self, common: bytes, telling: bytes) -> None:
        # The ordinary dictionary gets filler of the same length, so that distances to common words agree.
        self._ordinary, self._toxic = (
            self._compressor(common + b" " + extra + b" ") for extra in (bytes(len(telling)), telling)
        )

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=WINDOW_BYTES, dict_size=len(content), min_match=5, strategy=zstandard.STRATEGY_GREEDY,
            write_checksum=False, write_content_size=False, write_dict_id=False,
        )
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)

    def evidence(self, text: bytes) -> float:
        text = text.lower()
        ordinary, toxic = self._ordinary.compress, self._toxic.compress
        last = max(1, len(text) - WINDOW_BYTES + WINDOW_STEP)
        windows = [text[at : at + WINDOW_BYTES] for at in range(0, last, WINDOW_STEP)]
        saved = sum(max(0, len(ordinary(w)) - len(toxic(w)) - MIN_SAVING) for w in windows)
        return saved / len(windows) ** 0.5


def _fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [(t.encode(), y) for b in batches for t, y in zip(b.column("text").to_pylist(), b.column("label").to_pylist()) if t]
    made, kept_out = [r for n, r in enumerate(rows) if n % 3], rows[::3]
    toxic = _words_in_context(text for text, label in made if label == 1)
    ordinary = _words_in_context(text for text, label in made if label == 0)
    common = sorted(ordinary, key=lambda w: (-ordinary[w], w))[:COMMON_WORDS]
    words = b" ".join(common[::-1]).decode("utf-8", "replace"), b" ".join(_telling_words(toxic, ordinary)).decode("utf-8", "replace")
    slope, offset = 0.0, -5.0  # without both labels nothing is called toxic
    labels = np.array([label for _, label in kept_out], np.float64)
    if 0 < labels.sum() < len(labels):
        compressors = _Compressors(*(w.encode() for w in words))
        slope, offset = calibrate(np.array([compressors.evidence(text) for text, _ in kept_out]), labels)
    yield pa.RecordBatch.from_pydict({"model": [json.dumps([*words, slope, offset])]})


def train_toxicity_model(documents: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS_PER_CLASS) -> str:
    """Fit on labelled documents (``toxic`` 1 is toxic); the sample is bounded by ``rows_per_class``."""
    sample = labelled_sample(documents, labels, "toxic", rows_per_class)
    *words, slope, offset = json.loads(fitted(sample, _fit, "string"))
    return json.dumps([*words, slope, offset + share_correction(labels, "toxic", rows_per_class)])


def score_toxicity(documents: DataFrame, model: str) -> DataFrame:
    """All columns of ``documents`` with ``score``, the probability that the text is toxic.

    Null and empty texts get the score of a text without evidence. A column named ``score`` is replaced.
    """
    documents = documents.drop("score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, telling, slope, offset = json.loads(shared.value)
        compressors = _Compressors(common.encode(), telling.encode())
        for rows, data, offsets in text_blocks(batches, "text"):
            text = data.tobytes()
            found = np.array([compressors.evidence(text[a:b]) for a, b in zip(offsets[:-1], offsets[1:])])
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(sigmoid(slope * found + offset))], [*rows.schema.names, "score"]
            )

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(score, f"{names}, score double")
