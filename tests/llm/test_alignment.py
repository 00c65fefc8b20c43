"""Aligning two tokenizers, against whole texts encoded by their libraries. All texts are made up."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paytrail.llm import alignment
from paytrail.llm.token_automaton import byte_symbols

SCHEMA = "doc_id long, text string, n_a string, row string"
TEXTS = [
    None, "", " ", "\n", "   ", "a", "Hello  there,   world!", " leading", "trailing  ", "tabs\t\tand\r\n lines \n\n x", "naïve café ß Σ",
    "汉字 没有 空格　全角", "nbsp  and  em 　 wide", "a   b", "emoji 👩‍👩‍👧 🇮🇳 é́", "<s> </s> <|endoftext|> <0x41> <unk>",
    "block ▁ mark", "it's we'll 'tis", "12345 67,890.12", "x" * 3000, "ab " * 900, "\x00\x01 \x7f", "Ωmega ḁ̊ ﬁ", "a b" * 400,
]


def _files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _random_texts() -> list[str]:
    pick = random.Random(4)
    parts = ["the", "ing", " ", " ", "  ", "\n", "\t", " ", " ", "é", "Ж", "語", "'s", "9", "!", "-", "Wor", "▁"[:0], "́"]
    return ["".join(pick.choice(parts) for _ in range(pick.randint(1, 60))) for _ in range(400)]


@pytest.fixture(scope="module")
def expected():
    """(groups, links) of every text that both libraries' tokens spell."""
    a, b = Tokenizer.from_file(_files()[0]), SentencePieceProcessor(model_file=_files()[1])
    a.encode_special_tokens = True
    symbols, found = {s: n for n, s in enumerate(byte_symbols())}, []
    for text in TEXTS + _random_texts():
        in_a, in_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        spelled_a = [bytes(symbols[c] for c in a.id_to_token(t)) for t in in_a]
        spelled_b = [bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode() for t in in_b]
        groups, links = [], []
        if text and b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            ends_a, ends_b = list(accumulate(map(len, spelled_a))), list(accumulate(map(len, spelled_b)))
            at_a = at_b = 0
            for end in sorted(set(ends_a) & set(ends_b)):
                to_a, to_b = ends_a.index(end) + 1, ends_b.index(end) + 1
                groups.append((in_a[at_a:to_a], in_b[at_b:to_b]))
                links.append((in_a[to_a - 1], in_b[to_b - 1]))
                at_a, at_b = to_a, to_b
        found.append((groups, links))
    return found


def test_alignment_equals_whole_texts(spark, expected):
    rows = list(enumerate(TEXTS + _random_texts()))
    documents = spark.createDataFrame([(n, text, "x", "r") for n, text in rows], SCHEMA).repartition(3)
    aligned = alignment.align_documents(documents, *_files(), with_groups=True).checkpoint()
    found = {r.doc_id: r for r in alignment.weigh_links(aligned, *_files()).collect()}
    counts = Counter(link for _, links in expected for link in links)
    most = Counter()
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    assert len(found) == len(rows)
    for n, (groups, links) in enumerate(expected):
        row = found[n]
        assert [(g.a, g.b) for g in row.groups] == groups, rows[n]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links))
        assert (row.n_best, row.count_sum) == (sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if groups else "")


def test_empty_table(spark):
    documents = spark.createDataFrame([], SCHEMA)
    assert alignment.weigh_links(alignment.align_documents(documents, *_files()), *_files()).count() == 0


def test_cuts_are_all_shared_ends():
    pick = random.Random(5)
    for size in [1, 2, 3, 10, 200] * 40:
        a, b = (np.array(sorted({*pick.sample(range(1, 2 * size), pick.randint(1, size)), 2 * size})) for _ in range(2))
        cuts_a, cuts_b = alignment.shared_cuts(a, b)
        assert a[cuts_a].tolist() == b[cuts_b].tolist() == sorted({*a.tolist()} & {*b.tolist()})
