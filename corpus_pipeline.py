"""From raw documents to tokenized training text, in stages that can be rerun one by one.

Each stage takes the documents that the stage before it wrote and returns those it keeps. The last one
returns them with their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paytrail.llm.boilerplate import remove_boilerplate
from paytrail.llm.decontamination import remove_contaminated
from paytrail.llm.quality import score_quality, train_quality_model
from paytrail.llm.simhash import keep_one_of_each_group
from paytrail.llm.token_automaton import encode_documents
from paytrail.storage import new_work_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or the quality classifier."""
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where("kept").select(docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sites carry; the documents stay."""
    return remove_boilerplate(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return keep_one_of_each_group(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document by the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", reject_low_quality),
    ("boilerplate_lines", cut_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's output is kept as Parquet."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
