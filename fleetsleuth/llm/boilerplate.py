"""Remove lines that many sites share.

Each line has a HyperLogLog sketch of the sites it occurs on.  Sketches merge
by aggregation, so a line on every page costs one sketch per task.  Lines
whose estimate is near the threshold get an exact count of their sites.  A
line on enough sites is boilerplate: the document with the smallest id keeps
it, all others lose it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsleuth.llm.columns import let
from fleetsleuth.llm.storage import stored
from fleetsleuth.session import read_table

MIN_SITES = 10
SKETCH_BITS = 10
# Three standard errors of a sketch with 2**SKETCH_BITS registers.
NEAR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _line_hash(line) -> F.Column:
    """128-bit hash of a line without outer white space; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r"))
    return F.when(bare != "", F.struct(F.xxhash64(bare).alias("a"), F.xxhash64(F.lit(1), bare).alias("b")))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, first_id) of the lines on ``min_sites`` sites or more, from rows of (line, site, id).

    ``first_id`` is the smallest id with that line.  A null site is no site.
    """
    estimates = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("id").alias("first_id")
    )
    # Most lines are on one site; they go before anything is stored.
    estimates = stored(estimates.filter(F.col("sites") >= min_sites * (1 - NEAR) - 1))
    near = F.col("sites") <= min_sites * (1 + NEAR) + 1
    exact = lines.join(estimates.filter(near), "line").groupBy("line", "first_id").agg(F.countDistinct("site").alias("sites"))
    return estimates.filter(~near).unionByName(exact).filter(F.col("sites") >= min_sites).select("line", "first_id")


def _without(text, places) -> F.Column:
    """A text without the lines at the given 0-based places, which are in order."""

    def gaps(lines):
        bounds = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))
        before = lambda b: lambda i: F.slice(lines, F.get(b, i - 1) + 2, F.get(b, i) - F.get(b, i - 1) - 1)
        return let(bounds, lambda b: F.flatten(F.transform(F.sequence(F.lit(1), F.size(places) + 1), before(b))))

    return F.array_join(let(F.split(text, "\n"), gaps), "\n")


def remove_shared_lines(
    docs: DataFrame, min_sites: int = MIN_SITES, site_col: str = "source", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with their texts free of boilerplate: (doc, text, n_lines, n_removed).

    ``doc`` holds the input row as it was.  Documents without an id, and texts
    without boilerplate, stay as they are; a null text stays null.  Rows that
    share an id count as one document.
    """
    rows = docs.select(F.struct("*").alias("doc")).select("doc", F.col(f"doc.`{id_col}`").alias("id"), F.col(f"doc.`{text_col}`").alias("text"))
    lines = docs.select(
        F.col(id_col).alias("id"),
        F.col(site_col).cast("string").alias("site"),
        F.xxhash64(text_col).alias("version"),
        F.posexplode(F.transform(F.split(text_col, "\n"), _line_hash)).alias("place", "line"),
    ).filter("line IS NOT NULL")
    shared = stored(shared_lines(lines.select("line", "site", "id"), min_sites))
    lost = lines.join(shared, "line").filter("id > first_id").groupBy("id", "version").agg(F.sort_array(F.collect_set("place")).alias("places"))
    joined = rows.withColumn("version", F.xxhash64("text")).join(lost, ["id", "version"], "left")
    return joined.select(
        "doc",
        F.when(F.col("places").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("places"))).alias("text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_removed"),
    )


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that ten or more sources share, and how many lines it lost."""
    cleaned = remove_shared_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc.doc_id", "text", "n_lines", "n_removed")
