"""Benchmark texts that training documents contain, found by a prefix-filtered join.

A benchmark item is cut into windows of consecutive words.  A document that
contains a window contains all its shingles (shorter runs of words), so it is
enough to look for one of them.  Shingles are ordered by how often documents
have them, and only a window's rarest one, its prefix, is joined with the
documents.  Where it occurs, the window's place follows from the shingle's
offset in it.  The places that fit are then verified: all shingles that make up
the window must stand there.

Everything is built from column expressions and joins.  Positions of words leave
the scan only where a document has a shingle of some item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsleuth.session import new_output_dir, read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
SENT_BYTES = 32 << 20
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DOC = ["doc_id", "text_hash"]


def plain_words(text: Column) -> Column:
    """A text's words with A-Z as a-z: runs of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), SEPARATORS), "")


def item_windows(items: DataFrame, window_words: int, item_col: str, text_col: str) -> DataFrame:
    """(item_id, window): every run of ``window_words`` words of an item, or all words of a shorter one."""
    cut = items.select(F.col(item_col).alias("item_id"), plain_words(F.col(text_col)).alias("words")).filter(F.size("words") > 0)
    first = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    return cut.select("item_id", F.explode(F.transform(first, lambda i: F.slice("words", i, window_words))).alias("window")).distinct()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write intermediate rows as a compressed table and read them back, so that Spark knows their size."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """(window_id, offset, length, shingle, needed) of windows; one shorter than a shingle is a shingle itself.

    The ``needed`` ones cover the whole window between them.
    """
    size, last = F.least(F.size("window"), F.lit(shingle_words)), F.greatest(F.size("window") - shingle_words, F.lit(0))
    offsets = windows.select("window_id", "window", size.alias("length"), last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("offset"))
    return offsets.select(
        "window_id", "offset", "length",
        F.array_join(F.slice("window", F.col("offset") + 1, F.col("length")), " ").alias("shingle"),
        ((F.col("offset") % shingle_words == 0) | (F.col("offset") == F.col("last"))).alias("needed"),
    )


def shingle_places(docs: DataFrame, shingles: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_hash, place, shingle_id): where documents have any of the given shingles, counted from 0.

    ``shingles`` (shingle_id, shingle, length) goes to all tasks if it takes at
    most SENT_BYTES.  Otherwise documents and shingles are shuffled.
    """
    names = [f"w{i}" for i in range(shingle_words)]
    runs = F.arrays_zip(*[F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(1))).alias(n) for i, n in enumerate(names)])
    words = docs.select(*_DOC, F.posexplode(runs).alias("place", "run"))
    lengths = [r.length for r in shingles.select("length").distinct().collect()] or [shingle_words]  # never many
    hashed = [F.struct(F.lit(n).alias("length"), F.xxhash64(*[F.col(f"run.{w}") for w in names[:n]]).alias("hash")) for n in lengths]
    hashed = words.select("*", F.explode(F.array(*hashed)).alias("part")) if len(hashed) > 1 else words.select("*", *[h.alias("part") for h in hashed])
    own = F.array_join(F.slice(F.array(*[F.col(f"run.{w}") for w in names]), 1, F.col("part.length")), " ")
    known_hash = F.xxhash64(*[F.get(F.split("shingle", " "), F.lit(i)) for i in range(shingle_words)])
    known = shingles.select("shingle_id", "shingle", F.col("length").alias("known_length"), known_hash.alias("known_hash"))
    size = shingles.agg(F.sum(F.octet_length("shingle") + 64)).first()[0] or 0
    known = F.broadcast(known) if size <= SENT_BYTES else known
    same = (F.col("part.hash") == F.col("known_hash")) & (F.col("part.length") == F.col("known_length"))
    same &= own.startswith(F.col("shingle")) & F.col("shingle").startswith(own)  # as "==" it would be made for every word
    return hashed.join(known, same).select(*_DOC, "place", "shingle_id")


def window_places(places: DataFrame, shingles: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, window_id, words): every occurrence of a window, given where its shingles are."""
    counts = places.groupBy("shingle_id").agg(F.count("*").alias("n"))
    rarest = F.min_by(F.struct("shingle_id", "offset"), F.struct("n", "shingle_id", "offset")).alias("prefix")
    needed = F.collect_set(F.when(F.col("needed"), F.struct("offset", "shingle_id"))).alias("needed")  # a few for each window
    windows = shingles.join(counts, "shingle_id", "left").groupBy("window_id").agg(
        rarest, needed, F.max(F.col("offset") + F.col("length")).alias("words"), F.every(F.col("n").isNotNull()).alias("possible")
    )
    # A window with a shingle that no document has can't occur.
    windows = stored(windows.filter("possible").select("window_id", "words", "needed", "prefix.shingle_id", "prefix.offset"), "possible-windows")
    started = places.join(windows, "shingle_id").withColumn("start", F.col("place") - F.col("offset")).filter("start >= 0")
    others = F.filter("needed", lambda part: part["offset"] != F.col("offset"))
    parts = started.select(*_DOC, "start", "window_id", "words", F.size(others).alias("parts"), F.explode_outer(others).alias("part"))
    parts = parts.select(*_DOC, "start", "window_id", "words", "parts", (F.col("start") + F.col("part.offset")).alias("place"), "part.shingle_id")
    keyed = places.withColumnRenamed("doc_id", "id")  # an id may be null
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (parts.text_hash == keyed.text_hash) & (parts.place == keyed.place) & (parts.shingle_id == keyed.shingle_id)
    standing = parts.filter("parts > 0").join(keyed, same, "left_semi").unionByName(parts.filter("parts = 0"))
    seen = F.count_if(F.col("parts") == 0) > 0
    return (
        standing.groupBy(*_DOC, "start", "window_id", "words", "parts")
        .agg((seen | (F.size(F.collect_set("place")) == F.col("parts"))).alias("whole"))
        .filter("whole").select(*_DOC, "start", "window_id", "words")
    )


def find_benchmark_words(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_words, n_hit, items): how many words of a document lie in windows of which items.

    Words and windows are those of ``plain_words`` and ``item_windows``.  A
    null text has no words, and an item without words no windows.  ``items``
    lists ids as sorted text; an item without an id hits words, but isn't
    listed.  Repeated rows each get their own result row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), plain_words(text).alias("words"))
    spark_id = F.monotonically_increasing_id()  # final once stored
    cut = stored(item_windows(items, window_words, item_col, item_text_col), "item-windows")
    windows = stored(cut.select("window").distinct().withColumn("window_id", spark_id), "windows")
    shingles = window_shingles(windows, shingle_words)
    numbered = stored(shingles.select("shingle", "length").distinct().withColumn("shingle_id", spark_id), "shingles")
    places = stored(shingle_places(keyed, numbered, shingle_words), "shingle-places")
    found = stored(window_places(places, shingles.join(numbered, ["shingle", "length"]).drop("shingle")), "window-places")

    # Windows overlap: each adds the words beyond the furthest end before it.
    before = Window.partitionBy(*_DOC).orderBy("start", "window_id").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("words")
    reached = F.greatest(F.col("start"), F.coalesce(F.max(end).over(before), F.lit(0)))
    hits = found.select(*_DOC, F.greatest(end - reached, F.lit(0)).alias("new")).groupBy(*_DOC).agg(F.sum("new").alias("n_hit"))
    members = cut.join(windows, "window").select("window_id", F.col("item_id").cast("string").alias("item"))
    named = found.join(members, "window_id").select(*_DOC, "item").distinct()
    named = named.groupBy(*_DOC).agg(F.sort_array(F.collect_list("item")).alias("items"))
    about = hits.join(named, hits.doc_id.eqNullSafe(named.doc_id) & (hits.text_hash == named.text_hash)).select(
        hits.doc_id.alias("id"), hits.text_hash.alias("hash"), "n_hit", "items"
    )
    sized = keyed.select(*_DOC, F.size("words").cast("long").alias("n_words"))
    return sized.join(about, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain passages of the benchmark, and how much of them that is."""
    found = find_benchmark_words(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
