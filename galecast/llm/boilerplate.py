"""Lines that stand on many sites, such as menus and notices, removed from the documents that carry them.

A HyperLogLog sketch for each distinct line counts the sites it stands on; sketches merge, so the count needs one
small record for each line and task. Where the estimate lies near the threshold the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.workspace import read_input

#: log2 of the buckets of a sketch, and how many standard errors count as near the threshold.
SKETCH_BITS, NEAR = 8, 4


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The lines (column `line`) that stand on at least `min_sites` different values of `site`; null is no site."""
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    error = NEAR * 1.04 / 2 ** (SKETCH_BITS / 2)
    spread = spread.where(F.col("sites") >= min_sites * (1 - error))
    near = spread.where(F.col("sites") <= min_sites * (1 + error)).select("line")
    counted = lines.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count("site").alias("sites"))
    clear = spread.where(F.col("sites") > min_sites * (1 + error)).select("line")
    return clear.unionByName(counted.where(F.col("sites") >= min_sites).select("line"))


def drop_boilerplate(documents: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """The id and text of every row without the lines that stand on `min_sites` sites or more.

    Columns: the id, `text`, and `dropped`, the number of lines removed. Lines are compared without the ASCII
    white space around them; blank lines and null texts stay as they are. Rows alike in id and text get the same answer.
    """
    bare = F.btrim("raw", F.lit(" \t\r\v\f"))
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(site_col).cast("string").alias("site"))
    key = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")
    lines = rows.select("id", "site", key, F.posexplode(F.split("text", "\n")).alias("place", "raw")).where(bare != "").select("id", "site", "text_hash", "place", F.unhex(F.md5(bare)).alias("line"))
    common = widespread_lines(lines.select("line", "site"), min_sites)
    marked = lines.join(common, "line").groupBy("id", "text_hash").agg(F.collect_set("place").alias("places")).select(F.col("id").alias("marked_id"), F.col("text_hash").alias("marked_hash"), "places")
    keyed = rows.select("id", "text", key)
    joined = keyed.join(marked, keyed["id"].eqNullSafe(marked["marked_id"]) & (keyed["text_hash"] == marked["marked_hash"]), "left")
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("places", at))
    return joined.select(
        F.col("id").alias(id_col),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("dropped"),
    )


def document_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources carry."""
    return drop_boilerplate(read_input(spark, data_dir, "documents"), min_sites=10)
