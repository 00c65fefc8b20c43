"""Token sequences on disk in training order.

Documents are tokenized and packed into sequences of one length. A keyed Feistel permutation gives every
sequence a slot: it shuffles all numbers below a power of four, and numbers past the last sequence walk
on until they land inside. Neighbouring slots are then written to one shard. As all sequences take the
same space, a reader finds any slot by arithmetic and can go on after a stop.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.llm.arrays import mix
from paytrail.llm.components import checkpointed
from paytrail.storage import new_work_dir

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 4096
ROUNDS = 6
#: Shards are written in so many turns, and only the sequences of one turn are in the shuffle at a time.
TURNS = 4
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT, _LONG_BLANK = regex.compile(SPLIT_PATTERN), regex.compile(r"\s{50000}")
#: Names the file that holds the number of sequences, which is written last.
COUNT_FILE = "sequences.txt"


class _Tokenizer:
    """16-bit token ids by a rank file; the id after the last rank ends a document."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.end = np.uint16(len(ranks)).tobytes()
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _encode(self, text: str) -> bytes:
        if _LONG_BLANK.search(text):  # more than the library's own splitting can stand
            tokens = [token for piece in _SPLIT.findall(text) for token in self._encoding._encode_single_piece(piece)]
        else:
            tokens = self._encoding.encode_ordinary(text)
        return np.array(tokens, np.uint16).tobytes()

    encode = _encode


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed permutation of ``range(count)``, applied to ``numbers``."""
    half = max(1, -(-max(count - 1, 1).bit_length() // 2))
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key))

    def shuffled(values: np.ndarray) -> np.ndarray:
        left, right = values >> shift, values & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & mask)
        return left << shift | right

    found = shuffled(numbers.astype(np.uint64))
    while len(outside := np.flatnonzero(found >= count)):
        found[outside] = shuffled(found[outside])
    return found.astype(np.int64)


def pack_sequences(documents: DataFrame, rank_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """(part, number, doc_ids, tokens): sequences of ``length`` 16-bit ids, packed from the documents of a task.

    Every document is followed by the end token, which also fills the last sequence of a task. Null and
    empty texts are left out. Large documents continue in the next sequences.
    """
    with open(rank_file, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    id_type = documents.schema["doc_id"].dataType.simpleString()
    names = ["part", "number", "doc_ids", "tokens"]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, size, part = _Tokenizer(shared.value), 2 * length, TaskContext.get().partitionId()
        tokens, owners, ready, number, kind = b"", [], [], 0, None

        def batch() -> pa.RecordBatch:
            ids, rows = zip(*ready)
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(rows), pa.int32()), pa.array(range(number - len(rows), number), pa.int64())]
                + [pa.array(ids, pa.list_(kind)), pa.array(rows, pa.binary())], names
            )

        for rows in batches:
            kind = rows.column("doc_id").type
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text")):
                if not (text := text.as_py()):
                    continue
                tokens += tokenizer.encode(text) + tokenizer.end
                owners.append(doc_id)
                whole = len(tokens) // size
                for n in range(whole):
                    ready.append((owners if n == 0 else [doc_id], tokens[n * size : (n + 1) * size]))
                    number += 1
                    if len(ready) == 1024:
                        yield batch()
                        ready = []
                if whole:
                    tokens = tokens[whole * size :]
                    owners = [doc_id] if tokens else []
        if tokens:
            number += 1
            ready.append((owners, tokens + tokenizer.end * ((size - len(tokens)) // 2)))
        if ready:
            yield batch()

    return documents.select("doc_id", "text").mapInArrow(
        pack, f"part int, number long, doc_ids array<{id_type}>, tokens binary"
    )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def write_shards(sequences: DataFrame, folder: str, key: int, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write packed sequences to ``folder``, which all executors must reach, in the order that ``key`` gives.

    Returns the index: (slot, shard, byte_offset, doc_ids) of every sequence. A shard appears under its name
    only when it is complete, so a task that runs again does no harm.
    """
    spark, packed = sequences.sparkSession, new_work_dir(sequences.sparkSession, "token-sequences")
    sequences.write.option("compression", "zstd").parquet(packed)  # smaller than a checkpoint
    sequences = spark.read.parquet(packed)
    parts = sequences.groupBy("part").agg(F.count("*").alias("size"))  # a row for each task that packed
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    count = sequences.count()
    turns = max(1, min(TURNS, -(-count // shard_sequences)))
    tasks = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // (shard_sequences * turns))))

    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), count, key))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        shard, out, draft = None, None, ""
        for rows in batches:
            offsets = []
            for slot, current, tokens in zip(*(rows.column(c).to_pylist() for c in ("slot", "shard", "tokens"))):
                if current != shard:
                    if out:
                        out.close()
                        store.move(draft, _shard_path(path, shard))
                    shard, draft = current, f"{path}/_draft-{uuid.uuid4().hex}"
                    out = store.open_output_stream(draft)
                offsets.append(slot % shard_sequences * len(tokens))
                out.write(tokens)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:2], pa.array(offsets, pa.int64()), rows.column("doc_ids")], ["slot", "shard", "byte_offset", "doc_ids"]
            )
        if out:
            out.close()
            store.move(draft, _shard_path(path, shard))

    id_type = sequences.schema["doc_ids"].dataType.simpleString()
    # Spark would copy a deterministic function into the filter below and work it out twice.
    slot = F.pandas_udf(place, "long").asNondeterministic()(F.col("number") + F.col("before"))
    numbered = sequences.join(F.broadcast(before), "part").select(slot.alias("slot"), "doc_ids", "tokens")
    placed = numbered.select("slot", F.expr(f"slot div {shard_sequences}").alias("shard"), "doc_ids", "tokens")
    written = []
    for turn in range(turns):
        task = F.expr(f"int(shard div {turns} % {tasks})")
        ordered = placed.where(F.col("shard") % turns == turn).repartitionById(tasks, task).sortWithinPartitions("slot")
        written.append(checkpointed(ordered.mapInArrow(write, f"slot long, shard long, byte_offset long, doc_ids {id_type}")))
    index = reduce(DataFrame.unionAll, written)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{COUNT_FILE}") as file:
        file.write(str(count).encode())
    return index


def read_sequences(
    folder: str, first_slot: int = 0, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES
) -> Iterator[np.ndarray]:
    """Sequences in training order from ``first_slot`` on, for a trainer that starts or resumes.

    A missing or short shard is an error, not the end of the data.
    """
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{path}/{COUNT_FILE}") as file:
        count = int(file.read())
    while first_slot < count:
        shard, skip = divmod(first_slot, shard_sequences)
        with store.open_input_file(_shard_path(path, shard)) as file:
            file.seek(skip * 2 * length)
            for first_slot in range(first_slot + 1, min(count, (shard + 1) * shard_sequences) + 1):
                if len(data := file.read(2 * length)) < 2 * length:
                    raise EOFError(f"shard {shard} of {folder} is incomplete")
                yield np.frombuffer(data, np.uint16)
