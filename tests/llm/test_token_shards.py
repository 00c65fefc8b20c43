"""Token shards with very long runs of one character and with missing files. All texts are made up."""

import os

import numpy as np
import pytest

from paytrail import storage
from paytrail.llm import token_shards
from paytrail.llm.components import checkpointed


def _ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("text", [" " * 1_000_000, "\n" * 1_000_000 + "x", "a" + " " * 60_000 + "b \t c", "x" * 1_000_000])
def test_long_runs_are_encoded(text):
    with open(_ranks(), "rb") as file:
        tokenizer = token_shards._Tokenizer(file.read())
    tokens = np.frombuffer(tokenizer.encode(text), np.uint16).tolist()
    assert tokenizer._encoding.decode(tokens) == text


def test_long_blanks_split_as_short_ones_do(monkeypatch):
    with open(_ranks(), "rb") as file:
        tokenizer = token_shards._Tokenizer(file.read())
    text = "it's  12   blanks\n\n \t here   "
    want = tokenizer._encode(text)
    monkeypatch.setattr(token_shards, "_LONG_BLANK", token_shards._SPLIT)
    assert tokenizer._encode(text) == want


def test_a_missing_shard_is_an_error(spark):
    documents = spark.createDataFrame([(n, "some words " * 40) for n in range(60)], "doc_id long, text string")
    folder = storage.new_work_dir(spark, "shards").removeprefix("file:")
    token_shards.write_shards(token_shards.pack_sequences(documents, _ranks(), 16), folder, key=1, shard_sequences=20)
    whole = len(list(token_shards.read_sequences(folder, 0, 16, 20)))
    assert whole == len(list(token_shards.read_sequences(folder, 5, 16, 20))) + 5 > 60
    os.remove(f"{folder}/shard-00000002.bin")  # made above
    with pytest.raises(FileNotFoundError):
        list(token_shards.read_sequences(folder, 0, 16, 20))


def test_only_a_part_of_the_sequences_is_shuffled_at_a_time(spark, monkeypatch):
    documents = spark.createDataFrame([(n, f"some words {n} " * 40) for n in range(60)], "doc_id long, text string")
    sequences, sizes = token_shards.pack_sequences(documents, _ranks(), 16), []

    def stored(rows):
        done = checkpointed(rows)
        sizes.append(done.count())
        return done

    monkeypatch.setattr(token_shards, "checkpointed", stored)
    folder = storage.new_work_dir(spark, "shards").removeprefix("file:")
    index = token_shards.write_shards(sequences, folder, key=1, shard_sequences=20).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    assert len(index) == len(list(token_shards.read_sequences(folder, 0, 16, 20))) and max(sizes) <= len(index) / 2
