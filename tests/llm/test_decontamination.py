"""Recall of edited benchmark items of any length. All texts are made up."""

import random

import pytest

from paytrail.llm.decontamination import MAX_EDITS, benchmark_passages

ITEMS = 100


def _edited(words: list[str], kind: str, pick: random.Random) -> list[str]:
    words = list(words)
    for n in range(int(len(words) * MAX_EDITS)):
        at = pick.randrange(len(words))
        if kind == "replaced":
            words[at] = f"new{n}"
        elif kind == "inserted":
            words.insert(at, f"new{n}")
        else:
            del words[at]
    return words


@pytest.mark.parametrize("kind", ["replaced", "inserted", "deleted"])
def test_items_from_five_words_up_are_found_after_edits(spark, kind):
    pick, vocabulary = random.Random(kind), [f"w{n}" for n in range(2000)]
    items, documents = [], []
    for n in range(ITEMS * 10):
        words = pick.choices(vocabulary, k=5 + n // ITEMS)
        items.append((n, " ".join(words)))
        around = pick.choices(vocabulary, k=60)
        documents.append((n, " ".join(around[:30] + _edited(words, kind, pick) + around[30:])))
    found = benchmark_passages(
        spark.createDataFrame(documents, "doc_id long, text string").repartition(4), spark.createDataFrame(items, "item_id long, text string"))
    hits = [r.doc_id for r in found.where("doc_id = item_id").collect()]
    for length in range(10):
        assert sum(hit // ITEMS == length for hit in hits) >= 0.9 * ITEMS, 5 + length
