"""Byte-pair encoding as a deterministic automaton over tokens.

The automaton reads tokens and accepts exactly the token sequences that the merge rules produce. It
starts with one state that every byte symbol loops on. Each merge rule ``left + right -> whole`` adds a
gadget, in rule order: after ``left`` the arc ``right`` is taken away, and wherever ``left`` can be read,
``whole`` can now be read too, which leads where ``right`` led. The state reached by a token is the same
from everywhere, so a transition table needs only pairs of tokens. An arc is worked out from the gadgets
when a text first needs it, and then kept.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from paytrail.llm.arrays import text_blocks

#: Distinct pieces of text between blanks whose encoding a task remembers.
REMEMBERED_PIECES = 400_000
_ALWAYS = 1 << 31


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = {b: chr(b) for b in printable}
    symbols |= {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in symbols)}
    return [symbols[b] for b in range(256)]


class TokenAutomaton:
    """Encodes and decodes with a vocabulary file of the ``tokenizers`` library.

    The file must hold a byte-level BPE model with an end-of-word suffix, lower-casing NFC normalization
    and no decoder, so that decoding joins the token labels with blanks.
    """

    def __init__(self, specification: str) -> None:
        spec = json.loads(specification)
        model = spec["model"]
        self._suffix = suffix = model["end_of_word_suffix"]
        vocabulary = model["vocab"]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = [""] * (1 + max([*vocabulary.values(), *self._special.values()]))
        for label, token in [*vocabulary.items(), *self._special.items()]:
            self.labels[token] = label
        self._ranks: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}  # token: (left, right, rank)
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._add_gadget(vocabulary[left], vocabulary[right], vocabulary[left + right], rank)
        self._arcs: dict[int, bool] = {}  # by first << 20 | second
        live = {label: token for label, token in vocabulary.items() if self._is_produced(token)}
        self._final = {label.removesuffix(suffix): token for label, token in live.items() if label.endswith(suffix)}
        self._longest = max(map(len, self._final), default=0)
        inner = {label: token for label, token in live.items() if not label.endswith(suffix)}
        self._inner = {label[:n]: -1 for label in inner for n in range(1, len(label))} | inner  # -1: goes on
        self._symbols = byte_symbols()
        pattern = next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"
        )
        self._words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self._marks = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._separators = regex.compile("[\x1c-\x1f]")
        self._known: dict[str, bytes] = {}

    def _add_gadget(self, left: int, right: int, whole: int, rank: int) -> None:
        self._ranks.setdefault((left, right), rank)
        self._parts.setdefault(whole, (left, right, rank))

    def _can_follow(self, first: int, second: int, limit: int = _ALWAYS) -> bool:
        """Whether the arc ``second`` leaves the state after ``first``, by the gadgets of rank below ``limit``.

        Each pass undoes the gadget that came last, which leads to the arc that it was copied from.
        """
        while True:
            if self._ranks.get((first, second), _ALWAYS) < limit:
                return False
            _, inner, made = self._parts.get(first, (0, 0, -1))
            outer, _, made_second = self._parts.get(second, (0, 0, -1))
            if made < 0 and made_second < 0:
                return True
            if made > made_second:
                first, limit = inner, made
            else:  # of equal overlapping pairs the left one merges first
                second, limit = outer, made_second + 1

    def _is_produced(self, token: int) -> bool:
        """Whether encoding a token's own text gives that token."""
        if token not in self._parts:
            return True
        left, right, rank = self._parts[token]
        return self._is_produced(left) and self._is_produced(right) and self._can_follow(left, right, rank)

    def _arc(self, first: int, second: int) -> bool:
        self._arcs[first << 20 | second] = follows = self._can_follow(first, second)
        return follows

    def encode_word(self, word: str) -> list[int]:
        """The one accepted path that spells a pre-split word; it is found by trying long arcs first.

        Every prefix has a single accepted path, so a position that leads nowhere is never tried twice.
        """
        text = "".join(map(self._symbols.__getitem__, word.encode()))
        inner, final, arcs, size = self._inner, self._final, self._arcs, len(text)
        at, last, path, dead = 0, -1, [], set()
        choices = None
        while at < size:
            if choices is None:
                choices, end = [], at + 1
                while end < size and (token := inner.get(text[at:end])) is not None:
                    if token >= 0:
                        choices.append((token, end))
                    end += 1
                if size - at <= self._longest and (token := final.get(text[at:])) is not None:
                    choices.append((token, size))
            while choices:
                token, end = choices.pop()
                if last < 0 or (follows := arcs.get(last << 20 | token)) or (follows is None and self._arc(last, token)):
                    if end not in dead:
                        path.append((at, last, choices))
                        at, last, choices = end, token, None
                        break
            else:
                dead.add(at)
                at, last, choices = path.pop()
        return [token for _, token, _ in path[1:]] + [last] if path else []

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the special tokens' own strings count as special tokens."""
        parts = self._marks.split(text) if self._marks and "<" in text else [text]
        known, found = self._known, []
        for part in parts:
            if part in self._special:
                found.append(self._special[part].to_bytes(4, "little"))
                continue
            # Characters are lower-cased one by one, so a final sigma is like any other.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            # No word crosses white space, but str.split() also parts at four control characters.
            pieces = self._words.findall(part) if self._separators.search(part) else part.split()
            try:
                found.append(b"".join(map(known.__getitem__, pieces)))
            except KeyError:
                if len(known) > REMEMBERED_PIECES:
                    known.clear()
                for piece in pieces:
                    if piece not in known:
                        tokens = [token for word in self._words.findall(piece) for token in self.encode_word(word)]
                        known[piece] = np.array(tokens, "<u4").tobytes()
                found.append(b"".join(map(known.__getitem__, pieces)))
        return np.frombuffer(b"".join(found), "<u4")

    def decode(self, tokens: np.ndarray) -> str:
        """The labels of the arcs, special tokens included."""
        return " ".join(map(self.labels.__getitem__, tokens.tolist()))


_compiled: dict[str, TokenAutomaton] = {}


def _automaton(specification: str) -> TokenAutomaton:
    """The automaton of this Python worker, which serves task after task."""
    key = hashlib.sha256(specification.encode()).hexdigest()
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = TokenAutomaton(specification)
    return _compiled[key]


def encode_documents(documents: DataFrame, vocabulary: str, digests_only: bool = False) -> DataFrame:
    """All columns of ``documents`` with their encoding by the vocabulary file at ``vocabulary``.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers), ``decoded_sha256``
    (of the decoded text in UTF-8) and, unless ``digests_only``, ``tokens`` and ``decoded``. Columns of
    those names are replaced. A null text counts as empty, which has no tokens and decodes to nothing.
    """
    added = ["n_tokens", "ids_sha256", "decoded_sha256", "tokens", "decoded"]
    documents = documents.drop(*added)
    types = ["long", "string", "string", "array<int>", "string"]
    count = 3 if digests_only else 5
    with open(vocabulary, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value)
        for rows, data, offsets in text_blocks(batches, "text"):
            text, found = data.tobytes(), []
            for start, end in zip(offsets[:-1], offsets[1:]):
                tokens = automaton.encode(text[start:end].decode("utf-8", "replace"))
                decoded = automaton.decode(tokens)
                digests = hashlib.sha256(tokens.tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()
                found.append((len(tokens), *digests, tokens.astype(np.int32), decoded)[:count])
            kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)]
            yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*rows.schema.names, *added[:count]])

    names = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema]
    return documents.mapInArrow(encode, ", ".join(names + [f"{n} {t}" for n, t in zip(added[:count], types)]))
