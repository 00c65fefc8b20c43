"""Removal of boilerplate lines: those that many sites carry in otherwise unrelated documents.

Counting is done in two widths. A plain count per line hash drops the great mass of lines that are too
rare to matter. The rest get HyperLogLog sketches of their sites, which merge by aggregation however
common a line is; only lines whose estimate lies near the threshold are counted exactly.

A document that was copied to many sites repeats all its lines there. Those are content, not
boilerplate, so a line must also stand in documents that differ: a second sketch counts the surroundings
of the line, which are the longest other lines of the documents that hold it. However many copies one of
these documents has, they count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.llm.components import checkpointed

MIN_SITES = 10
#: Different surroundings that a line must have. Fewer than sites, as one document may stand on several.
MIN_SURROUNDINGS = 5
#: Sketches of 2**12 buckets err by under 2%; estimates this near the threshold are counted exactly.
NEAR_SHARE = 0.1
_SKETCH_BITS = 12


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(documents: DataFrame, site: str) -> DataFrame:
    """(site, line, around): hashes of each different line with text, and of its document's longest other line."""
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    sized = F.transform("lines", lambda x: F.named_struct(F.lit("size"), F.length(F.trim(x)), F.lit("key"), _key(x)))
    # The arrays must exist before they are unfolded, or their maximum is worked out again for every line.
    arrays = documents.select(F.col(site).alias("site"), lines.alias("lines")).select("site", sized.alias("lines"))
    arrays = arrays.select("site", "lines", F.array_max("lines")["key"].alias("longest"))
    second = F.array_max(F.filter("lines", lambda x: x["key"] != F.col("longest")))["key"]
    arrays = arrays.select("site", "longest", second.alias("second"), F.array_distinct("lines.key").alias("keys"))
    around = F.when(F.col("line") == F.col("longest"), F.col("second")).otherwise(F.col("longest"))
    return arrays.select("site", "longest", "second", F.explode("keys").alias("line")).select("site", "line", around.alias("around"))


def boilerplate_lines(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """(line, sites): hashes of lines on at least ``min_sites`` distinct sites, in unrelated documents.

    Lines are compared without surrounding blanks. A null site counts as no site.
    """
    lines = _lines(documents, site)
    common = lines.groupBy("line").agg(F.count("*").alias("times")).where(F.col("times") >= min_sites)
    lines = lines.join(common.select("line"), "line")
    spread = checkpointed(
        lines.groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), _SKETCH_BITS)).alias("sites"),
            F.max(F.col("site").isNull().cast("int")).alias("no_site"),
            F.hll_sketch_estimate(F.hll_sketch_agg("around", _SKETCH_BITS)).alias("surroundings"),
        )
        .where(F.col("surroundings") >= MIN_SURROUNDINGS)
        .withColumn("sites", F.col("sites") - F.col("no_site"))
    )
    margin = max(1.0, min_sites * NEAR_SHARE)
    near = F.col("sites").between(min_sites - margin, min_sites + margin)
    exact = (
        lines.join(spread.where(near).select("line"), "line")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
    )
    return spread.where(~near).select("line", "sites").unionAll(exact).where(F.col("sites") >= min_sites)


def remove_boilerplate(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """All columns of ``documents``, ``text`` without boilerplate lines, and ``n_lines_removed``.

    Documents stay, even when nothing of their text is left. Null texts stay null.
    """
    found = boilerplate_lines(documents, site, min_sites).select("line")
    lines = F.explode(F.array_distinct(F.transform(F.split("text", "\n"), _key))).alias("line")
    cut = (
        documents.select(F.col("doc_id").alias("_cut_id"), lines)
        .join(found, "line")
        .groupBy("_cut_id")
        .agg(F.collect_set("line").alias("_cut_lines"))
    )
    joined = documents.drop("n_lines_removed").join(cut, F.col("doc_id").eqNullSafe(F.col("_cut_id")), "left")
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_cut_lines", _key(x)))
    text = F.when(F.col("_cut_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("_cut_lines").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size(kept))
    return joined.withColumns({"n_lines_removed": removed.cast("long"), "text": text}).drop("_cut_id", "_cut_lines")
