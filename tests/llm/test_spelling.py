"""Spelling variants against a comparison of all pairs. All words are made up."""

import random
from collections import Counter

import pytest

from paytrail.llm import spelling

SCHEMA = "doc_id long, text string, word string"


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _texts() -> list[str]:
    """Words of few letters with many neighbours, and random edits of them, some much more frequent than others."""
    pick = random.Random(6)
    words = ["".join(pick.choices("abcé", k=pick.randint(5, 9))) for _ in range(150)] + ["aaaaaa", "aaaaaaa", "ababababab", "aaaaaaaa"]
    for word in words[:100]:
        at = pick.randrange(len(word) + 1)
        words.append(pick.choice([word[:at] + "z" + word[at:], word[:at] + word[at + 1 :], word[:at] + "y" + word[at + 1 :]]))
    texts = [" ".join([word.upper() if n % 7 == 0 else word] * pick.choice([1, 4, 5, 6, 30, 200, 1500])) for n, word in enumerate(words)]
    return texts + ["short words", "", "one.two,thr33"]


@pytest.mark.parametrize("frequent", [spelling.FREQUENT, 20])
def test_forms_equal_a_comparison_of_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    texts = _texts()
    documents = spark.createDataFrame([(n, text, "x") for n, text in enumerate(texts)] + [(None, None, None)], SCHEMA)
    counts = Counter(w for text in texts for w in text.translate(str.maketrans(spelling.UPPER, spelling.LOWER)).replace(".", " ").split())
    known = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in known if _one_edit(v, w)] for w in known}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        if best and known[best] >= 5 * known[word]:
            forms[word] = best
    found = {r.word: r for r in spelling.group_spellings(documents).collect()}
    assert found.keys() == known.keys() and len(forms) > 20
    for word, row in found.items():
        root = word
        while root in forms:
            root = forms[root]
        assert (row.n, row.n_near, row.form, row.form_n, row.root) == (
            known[word], len(near[word]), forms.get(word), known.get(forms.get(word)), root)


def test_empty_table_and_too_short_words(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert spelling.group_spellings(empty).count() == 0
    with pytest.raises(ValueError):
        spelling.group_spellings(empty, min_length=4)
