"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text into runs of bytes. Where a token of each ends at the same byte, the text has a
shared cut, and the tokens between two neighbouring shared cuts form a group that can't be split further.
Cuts are found by divide and conquer: a shared end near the middle is located by bisection, then both halves
are searched, until a part has no shared cut left. All parts of a block of texts are searched side by side.

Both tokenizers start anew at the blank before a word: one splits texts there, the other has no pieces that
go on into such a blank. So each distinct stretch of a block is encoded and aligned only once.

Two tokens that end together differ only in length, so one spells the end of the other. The vocabularies
thus allow few pairs (some hundred thousand), whatever the size of the corpus, and counts of all pairs fit
into every task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paytrail.llm.arrays import row_sums, text_blocks
from paytrail.llm.token_automaton import byte_symbols

BLOCK_BYTES = 2 << 20
#: So many stretches are encoded at once, which bounds what the libraries' results take.
AT_ONCE = 4096
_ADDED = {"n_a": "long", "n_b": "long", "n_groups": "long", "groups_sha256": "string", "links": "array<int>"}
_GROUPS = "array<struct<a: array<int>, b: array<int>>>"


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both lists of the ends they share, in order. Both rise and have the same last end."""
    found, start, end = [np.array([len(ends_a) - 1])], np.array([0]), np.array([len(ends_a) - 1])
    while len(start):  # search from before each part's end on
        middle = (start + end) // 2
        at, searched = middle.copy(), np.arange(len(middle))
        while len(searched):
            # The next end of b, then the next end of a, and so on until they agree.
            other = ends_b[np.searchsorted(ends_b, ends_a[at[searched]])]
            further = np.searchsorted(ends_a, other)
            apart = ends_a[at[searched]] != other
            at[searched] = further
            searched = searched[apart & (further < end[searched])]
        cut = at < end
        found.append(at[cut])
        start, end = np.concatenate((start, at[cut] + 1)), np.concatenate((middle, end[cut]))
        start, end = start[start < end], end[start < end]
    cuts = np.sort(np.concatenate(found))
    return cuts, np.searchsorted(ends_b, ends_a[cuts])


class TokenizerPair:
    """A byte-level BPE vocabulary (a, ``tokenizers`` library) and a piece model with byte fallback (b, ``sentencepiece``)."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._a = Tokenizer.from_str(byte_vocabulary)
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        self._a.no_padding()
        self._a.no_truncation()
        self._b = SentencePieceProcessor(model_proto=piece_model)
        spec, symbols = json.loads(byte_vocabulary), {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        vocabulary = spec["model"]["vocab"]
        self.a_bytes = [b""] * (1 + max(vocabulary.values()))
        for label, token in vocabulary.items():
            self.a_bytes[token] = bytes(symbols[c] for c in label)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else b"" if self._b.is_control(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        split = spec["pre_tokenizer"] or {}
        if not split.get("use_regex") or split["add_prefix_space"] or any(re.search(rb"[^ ] ", piece) for piece in self.b_bytes):
            raise ValueError("a tokenizer doesn't start anew at the blank before a word")
        #: Every pair of tokens that can end together, as a << 32 | b, in rising order.
        self.pairs = self._possible_pairs()
        self.a_sizes, self.b_sizes = (np.array([*map(len, tokens)]) for tokens in (self.a_bytes, self.b_bytes))
        digits = [str(token).encode() for token in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self._id_sizes = np.array([*map(len, digits)])
        self._ids = np.array(digits, f"S{self._id_sizes.max() + 1}").view(np.uint8).reshape(len(digits), -1)

    def _possible_pairs(self) -> np.ndarray:
        ids_a, ids_b = {}, {}
        for ids, tokens in ((ids_a, self.a_bytes), (ids_b, self.b_bytes)):
            for token, spelling in enumerate(tokens):
                if spelling:
                    ids.setdefault(spelling, []).append(token)
        found = {
            a << 32 | b
            for longer, shorter, swapped in ((ids_a, ids_b, False), (ids_b, ids_a, True))
            for spelling, tokens in longer.items()
            for start in range(len(spelling))
            for other in shorter.get(spelling[start:], ())
            for token in tokens
            for a, b in [(other, token) if swapped else (token, other)]
        }
        return np.array(sorted(found), np.int64)

    def encode(self, stretches: pa.Array) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray], np.ndarray]:
        """(tokens, tokens per stretch) of both for stretches that begin with a blank, and which stretches
        the tokens don't spell exactly; these have no tokens."""
        tokens, counts, unspelled = ([], []), ([], []), []
        for at in range(0, len(stretches), AT_ONCE):
            some = stretches.slice(at, AT_ONCE).to_pylist()
            texts = [stretch.decode("utf-8", "replace") for stretch in some]
            in_a = [found.ids for found in self._a.encode_batch_fast(texts, add_special_tokens=False)]
            in_b = self._b.encode([text[1:] for text in texts], num_threads=1)  # b puts a blank before every text
            for n, stretch in enumerate(some):
                exact = b"".join(map(self.a_bytes.__getitem__, in_a[n])) == stretch == b"".join(map(self.b_bytes.__getitem__, in_b[n]))
                unspelled.append(not exact)
                if not exact:
                    in_a[n] = in_b[n] = []
            for k, found in enumerate((in_a, in_b)):
                tokens[k].append(np.fromiter(chain.from_iterable(found), np.int64))
                counts[k].append(np.fromiter(map(len, found), np.int64))
        a, b = ((np.concatenate(tokens[k]), np.concatenate(counts[k])) for k in (0, 1))
        return a, b, np.array(unspelled)

    def group_texts(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[bytes, np.ndarray]:
        """``a1,a2|b1;a3|b2,b3;`` for all groups, and where each group's text ends."""
        sizes_a, sizes_b = np.diff(cuts_a, prepend=-1), np.diff(cuts_b, prepend=-1)
        places_a = np.arange(len(a)) + np.repeat(cuts_b + 1 - sizes_b, sizes_a)  # behind the b tokens of earlier groups
        places_b = np.arange(len(b)) + np.repeat(cuts_a + 1, sizes_b)
        tokens, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        tokens[places_a], tokens[places_b] = a, b
        marks[places_a[cuts_a]], marks[places_b[cuts_b]] = ord("|"), ord(";")
        letters, sizes = self._ids[tokens], self._id_sizes[tokens]
        letters[np.arange(len(tokens)), sizes] = marks
        return letters[letters != 0].tobytes(), np.cumsum(sizes + 1)[places_b[cuts_b]]


_loaded: dict[str, TokenizerPair] = {}


def _tokenizers(byte_vocabulary: str, piece_model: bytes) -> TokenizerPair:
    """The pair of this Python worker, which serves task after task."""
    key = hashlib.sha256(byte_vocabulary.encode() + piece_model).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = TokenizerPair(byte_vocabulary, piece_model)
    return _loaded[key]


def _starts_of_stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of texts, and blanks after anything but a blank and before a byte that can't begin white space."""
    solid = ((data > 0x20) & (data < 0x7F)) | ((data >= 0xC3) & ~np.isin(data, [0xE1, 0xE2, 0xE3]))
    blank = data == 0x20
    cut = np.zeros(len(data), dtype=bool)
    cut[1:-1] = blank[1:-1] & ~blank[:-2] & solid[2:]
    cut[offsets[:-1]] = True
    return np.flatnonzero(cut)


def _gather(sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Positions of the members of the ``chosen`` lists, if lists of these ``sizes`` lie end to end."""
    taken = sizes[chosen]
    return np.repeat((np.cumsum(sizes) - sizes)[chosen] - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), values)


def align_documents(documents: DataFrame, byte_vocabulary: str, piece_model: str, with_groups: bool = False) -> DataFrame:
    """All columns of ``documents`` with the alignment of its ``text`` under two vocabulary files.

    Each text is encoded with a blank before it and without special tokens. Adds ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``groups_sha256`` (of ``a1,a2|b1;a3|b2,b3``: the groups' decimal ids), ``links`` (for each group
    the number of the pair of tokens that end it, see :attr:`TokenizerPair.pairs`) and, if ``with_groups``,
    ``groups``. Columns of those names are replaced. A text that is null, empty or not spelled exactly by the
    tokens of either vocabulary has no tokens; its digest is empty.
    """
    documents = documents.drop(*_ADDED, "groups")
    with open(byte_vocabulary, encoding="utf-8") as a, open(piece_model, "rb") as b:
        shared = documents.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    added = _ADDED | ({"groups": _GROUPS} if with_groups else {})

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(*shared.value)
        for rows, data, offsets in text_blocks(batches, "text", BLOCK_BYTES):
            empty = np.diff(offsets) == 0
            data, offsets = np.insert(data, offsets[:-1], 0x20), offsets + np.arange(len(offsets))
            starts = _starts_of_stretches(data, offsets)
            bounds = np.append(starts, len(data)).astype(np.int64)
            cut = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
            coded = pc.dictionary_encode(cut)
            codes, first = coded.indices.to_numpy(), np.searchsorted(starts, offsets)
            (a, n_a), (b, n_b), unspelled = pair.encode(coded.dictionary)
            whole = ~empty & (row_sums(unspelled[codes], first) == 0)

            # Groups and links of the distinct stretches, one after the other.
            cuts_a, cuts_b = np.zeros((2, 0), np.int64)
            written, ends = b"", np.zeros(0, np.int64)
            if len(a):
                cuts_a, cuts_b = shared_cuts(np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b]))
                written, ends = pair.group_texts(a, b, cuts_a, cuts_b)
            links = np.searchsorted(pair.pairs, a[cuts_a] << 32 | b[cuts_b]).astype(np.int32)
            last = np.searchsorted(cuts_a, np.cumsum(n_a))
            groups, stops = np.diff(last, prepend=0), np.concatenate(([0], ends))[last].tolist()
            texts = [written[i:j] for i, j in zip([0, *stops], stops)]

            # The same for whole texts.
            codes_of = [codes[i:j] if kept else codes[:0] for i, j, kept in zip(first[:-1], first[1:], whole)]
            joined = (b"".join(map(texts.__getitem__, own.tolist()))[:-1] for own in codes_of)
            digests = [hashlib.sha256(text).hexdigest() if text else "" for text in joined]
            chosen = np.concatenate(codes_of)
            n_groups = row_sums(groups[codes], first) * whole
            arrays = [pa.array(row_sums(n_a[codes], first) * whole), pa.array(row_sums(n_b[codes], first) * whole), pa.array(n_groups),
                      pa.array(digests, pa.string()), _lists(pa.array(links[_gather(groups, chosen)]), n_groups)]
            if with_groups:
                sides = [
                    _lists(pa.array(tokens[_gather(count, chosen)].astype(np.int32)), np.diff(cuts, prepend=-1)[_gather(groups, chosen)])
                    for tokens, count, cuts in ((a, n_a, cuts_a), (b, n_b, cuts_b))
                ]
                arrays.append(_lists(pa.StructArray.from_arrays(sides, ["a", "b"]), n_groups))
            yield pa.RecordBatch.from_arrays([*rows.columns, *arrays], [*rows.schema.names, *added])

    names = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema]
    return documents.mapInArrow(align, ", ".join(names + [f"{n} {t}" for n, t in added.items()]))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count): how many links of the whole corpus join each pair of tokens."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(batch.column(0).flatten().to_numpy())
            if len(found) > len(totals):
                totals = np.concatenate((totals, np.zeros(len(found) - len(totals), np.int64)))
            totals[: len(found)] += found
        pairs = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(totals[pairs])], ["pair", "count"])

    return aligned.select("links").mapInArrow(count, "pair int, count long").groupBy("pair").agg(F.sum("count").alias("count"))


def weigh_links(aligned: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """``aligned`` with how usual its links are in the whole corpus; ``links`` is left out.

    ``aligned`` is a stored result of :func:`align_documents` with the same vocabulary files, which is read
    twice. Adds ``n_links``, ``n_best`` (links whose pair is the most frequent of its b token, ties included)
    and ``count_sum`` (the links' counts, added up). Counts of all pairs go through the driver; the
    vocabularies bound their number.
    """
    aligned = aligned.drop("n_links", "n_best", "count_sum")
    with open(byte_vocabulary, encoding="utf-8") as a, open(piece_model, "rb") as b:
        pairs = TokenizerPair(a.read(), b.read()).pairs
    counts = np.zeros(len(pairs), np.int64)
    for row in pair_counts(aligned).toLocalIterator():
        counts[row.pair] = row["count"]
    most = np.zeros(1 + int((pairs & 0xFFFFFFFF).max()), np.int64)
    np.maximum.at(most, pairs & 0xFFFFFFFF, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == most[pairs & 0xFFFFFFFF]))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("links"))
            links, lengths = lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
            bounds = np.concatenate(([0], np.cumsum(lengths)))
            batch = batch.drop_columns("links")
            sums = [lengths.astype(np.int64), row_sums(best[links], bounds), row_sums(counts[links], bounds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, sums)], [*batch.schema.names, "n_links", "n_best", "count_sum"])

    names = [f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links"]
    return aligned.mapInArrow(weigh, ", ".join([*names, "n_links long", "n_best long", "count_sum long"]))
