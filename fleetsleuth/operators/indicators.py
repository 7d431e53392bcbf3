"""Sweep evidence texts for long lists of literal indicators such as file names, addresses or hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsleuth.functions.literals import matched_terms
from fleetsleuth.session import checkpoint

SLICE_TERMS = 500_000


def sweep_indicators(texts: DataFrame, indicators: DataFrame, slice_terms: int = SLICE_TERMS) -> DataFrame:
    """(indicator, host, source, n_rows): in how many texts of a host and source an indicator occurs.

    ``texts`` has host, source and text; the one column of ``indicators`` holds
    literal terms, in lower case.  Null texts and indicators never match.
    Every ``slice_terms`` indicators (under 100 MB) take one pass over the
    texts, so their number is not limited by the memory of a task.
    """
    terms = indicators.select(F.col(indicators.columns[0]).alias("term")).filter("term IS NOT NULL").distinct()
    terms = checkpoint(terms.withColumn("slice", F.xxhash64("term")))
    slices = max(1, -(-terms.count() // slice_terms))
    swept = None
    for i in range(slices):
        part = [r.term for r in terms.filter(F.pmod("slice", F.lit(slices)) == i).select("term").collect()]
        hits = texts.filter("text IS NOT NULL").select("host", "source", F.explode(matched_terms(texts.sparkSession, part)(F.col("text"))).alias("indicator"))
        counted = hits.groupBy("indicator", "host", "source").agg(F.count("*").alias("n_rows"))
        swept = counted if swept is None else swept.unionByName(counted)
    return swept
