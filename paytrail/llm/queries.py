"""Corpus jobs over the tables of a folder, with the settings meant for production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytrail.llm import (
    alignment,
    boilerplate,
    decontamination,
    mixing,
    page_text,
    quality,
    repeated_bytes,
    simhash,
    token_automaton,
    token_shards,
    toxicity,
)
from paytrail.llm.components import checkpointed
from paytrail.storage import new_work_dir

#: Seed of the training order.
ORDER_KEY = 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing all strings of 200 bytes that occur twice takes from every document."""
    found = repeated_bytes.remove_repeated_bytes(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's encoding, to compare tokenizer builds."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return token_automaton.encode_documents(documents, _vocabulary("word_bpe_49k.json"), digests_only=True).drop("text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites carry."""
    return boilerplate.remove_boilerplate(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures, probability of good quality and verdict for every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train_quality_model(documents, _table(spark, folder, "labels"))
    return quality.score_quality(documents, model).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return decontamination.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A fifth of the ids is held out from training, to measure accuracy on."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = toxicity.train_toxicity_model(documents, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in a shuffled training order, and return the shards' index."""
    documents = _table(spark, folder, "documents")
    sequences = token_shards.pack_sequences(documents, _vocabulary("byte_bpe_50k.tiktoken"))
    return token_shards.write_shards(sequences, new_work_dir(spark, "token-shards"), ORDER_KEY)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return page_text.extract_text(_table(spark, folder, "pages"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes of every document. Sources weigh 1, 2, 3, 1, ... in the order of their names."""
    sized = checkpointed(_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size")))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weights = sized.select("source").distinct().select("source", (1 + (place - 1) % 3).alias("weight"))
    return mixing.mix_sources(sized, weights).select("doc_id", "size", "source_size", "target", "taken")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their links are."""
    vocabularies = _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model")
    aligned = alignment.align_documents(_table(spark, folder, "documents").select("doc_id", "text"), *vocabularies)
    stored = new_work_dir(spark, "aligned-tokens")
    aligned.drop("text").write.parquet(stored)
    return alignment.weigh_links(spark.read.parquet(stored), *vocabularies)
