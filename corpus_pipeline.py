"""Turn raw documents into token sequences for training a language model.

Each stage takes (spark, documents, folder of the tables) and works on all that
the stage before it kept.  ``run`` stores what each stage returns and reads it
again for the next, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsleuth.llm import boilerplate, bytepair, mixing, near_duplicates, quality
from fleetsleuth.session import new_output_dir, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on all labelled ones, rejects."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(quality.document_features(docs).join(labels, "doc_id"))
    return quality.keep_good(docs, model)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many sources share out of all texts but the first.  Every document stays, if only with an empty text."""
    cleaned = boilerplate.remove_shared_lines(docs)
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep of each group of near copies the document with the smallest id.

    Of rows that share id and text one stays.  Rows that share an id but not
    the text all stay, as the groups don't tell which of them is a copy.  So do
    rows without an id.
    """
    groups = near_duplicates.similar_documents(docs.select("doc_id", "text"))
    copies = groups.filter("doc_id <> component_id").select("doc_id", F.lit(True).alias("copy")).distinct()
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("doc"))
    several = rows.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("version").alias("a"), F.max("version").alias("b")).filter("n > 1")
    marks = copies.join(several.select("doc_id", (F.col("a") != F.col("b")).alias("differ")), "doc_id", "full_outer")
    kept = rows.join(marks, "doc_id", "left").filter("copy IS NULL OR differ")
    once, repeated = kept.filter("differ IS NULL"), kept.filter("differ IS NOT NULL").dropDuplicates(["doc_id", "version"])
    return once.unionByName(repeated).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that the sources reach their weights; a document of a scarce source can come up to three times."""
    return mixing.drawn_documents(mixing.mix_documents(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with digests of the ids and of the text that they decode to."""
    return bytepair.token_digests(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
