"""Tables that a job keeps for its own later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetsleuth.session import new_output_dir


def stored(df: DataFrame) -> DataFrame:
    """The rows as a table in the shared folder, which cuts their lineage as a checkpoint does.

    Columns that repeat much take a fraction of a checkpoint's room.  Spark knows
    the table's size, so it can send a small one to all tasks, and split a large
    key when it joins another table with it.
    """
    path = new_output_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
