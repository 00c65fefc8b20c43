"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is a grouped minimum and a join, so a node with very many links is only ever summed up,
and no task or driver sees a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.storage import shared_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder, cut off from what made it.

    The shuffle files behind it are freed at once, so that a job's steps don't add up on disk.
    """
    spark = df.sparkSession
    shared_dir(spark)  # sets a folder where a single-machine session has none
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def _large_star(links: DataFrame) -> DataFrame:
    """Attach the larger neighbours of each node to its smallest neighbour."""
    both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    least = least.withColumn("least", F.least("least", "node"))
    moved = links.join(least, F.col("low") == F.col("node")).select("high", F.col("least").alias("low"))
    return moved.where("high > low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    moved = links.join(least, F.col("high") == F.col("node")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    own = least.select(F.col("node").alias("high"), F.col("least").alias("low"))
    return moved.unionAll(own).where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; a component's id is its smallest node.

    ``links`` holds two columns of one ordered type; direction, repeats and self-links don't matter.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    links, before = checkpointed(links), None
    while True:
        links = checkpointed(_small_star(_large_star(links)))
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component"))
    )
