"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such a bottom-k sketch is a uniform sample of the distinct shingles.  Sketches
of parts merge into the sketch of the whole, and two of them estimate how much
their texts resemble or contain each other.  A text with fewer than k distinct
shingles is sketched in full, and its estimates are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsleuth.llm.columns import let, words

SHINGLE_WORDS = 5
SKETCH_SIZE = 256
MERGE_PARTS = 64


def _smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.array_distinct(F.sort_array(hashes)), 1, k)


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, k: int = SKETCH_SIZE) -> Column:
    """Bottom-k sketch (array<long>) of a text's shingles.

    A shorter text is one shingle; a text without words, or null, has none.
    """

    def shingles(h):
        last = F.greatest(F.size(h) - shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(shingle_words)]))

    hashes = let(F.transform(words(text), lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) > 0, shingles(h)).otherwise(F.array().cast("array<bigint>")))
    return _smallest(hashes, k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of the union of the shingles that two sketches stand for."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merged_all(sketched: DataFrame, group: Column, sketches: Column, k: int = SKETCH_SIZE) -> DataFrame:
    """(group, sketch): the merged sketches of each group, such as the parts of a document or a whole source.

    The k smallest hashes are taken within parts of a group first, so that no
    task has to hold or sort all sketches of a large one.
    """
    hashes = sketched.select(group.alias("group"), F.explode_outer(sketches).alias("hash")).distinct()
    smallest = F.row_number().over(Window.partitionBy("group", "part").orderBy(F.col("hash").asc_nulls_last()))
    for part in (F.pmod("hash", F.lit(MERGE_PARTS)), F.lit(0)):
        hashes = hashes.withColumn("part", part).withColumn("rank", smallest).filter(F.col("rank") <= k)
    return hashes.groupBy("group").agg(F.sort_array(F.collect_list("hash")).alias("sketch"))


def distinct_shingles(s: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles."""
    reach = (F.get(s, F.lit(k - 1)).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(s) < k, F.size(s).cast("double")).otherwise((k - 1) / reach)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of two shingle sets; two empty sets are alike."""

    def share(a, b):
        whole = (F.size(a) < k) & (F.size(b) < k)
        union = F.array_union(a, b)
        sample = F.when(whole, union).otherwise(F.slice(F.sort_array(union), 1, k))
        return let(sample, lambda u: F.when(F.size(u) == 0, 1.0).otherwise(F.size(F.array_intersect(u, F.array_intersect(a, b))) / F.size(u)))

    return let(F.struct(a.alias("a"), b.alias("b")), lambda pair: share(pair["a"], pair["b"]))


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; an empty set is contained in any."""
    j = resemblance(a, b, k)
    shared = j * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(s: Column) -> Column:
    """A sketch in base64."""
    return F.base64(F.unhex(F.array_join(F.transform(s, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited version of it and its neighbour, and compare them.

    Takes (doc_id, text, edited, neighbour) and returns doc_id, n_chars, the
    digest of the edited text, both fingerprints, and how much the text
    resembles the edited one and the neighbour.  Null texts count as empty.
    """
    text, edited = F.coalesce("text", F.lit("")), F.coalesce("edited", F.lit(""))
    sketched = versions.select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        sketch(text).alias("own"),
        sketch(edited).alias("other"),
        sketch(F.col("neighbour")).alias("next"),
    )
    own = F.col("own")
    return sketched.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(own).alias("fingerprint"),
        as_text(F.col("other")).alias("edited_fingerprint"),
        resemblance(own, F.col("other")).alias("near_edited"),
        resemblance(own, F.col("next")).alias("near_next"),
    )
