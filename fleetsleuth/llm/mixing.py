"""Mix sources to target weights, with exact quotas for every output shard.

Each source's documents lie end to end on a tape, in hashed order.  A source
gives as many words of its tape as its target says, going round again where
the target exceeds its size.  The tapes are cut into equal blocks.  A tree
then deals the blocks out: at every node, half of its blocks go to the left,
drawn without replacement, so that the left side's counts by source follow a
multivariate hypergeometric distribution and no block is lost or dealt twice.
The leaves are the shards.  Within a shard, documents lie in hashed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsleuth.llm.columns import let
from fleetsleuth.session import checkpoint, read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
TREE_LEVELS = 6
BLOCKS = 1 << 14
BUCKET_DOCUMENTS = 10_000
SEED = 17


def word_count(text) -> F.Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target): words to take of each source.

    Sources get the weights in turn, by code point with null last, and share
    the sum of all sizes by them.  No target exceeds ``max_repeats`` times the
    source's size; what is over goes to the others by weight.  Sources reach
    that limit in the order of size per weight, so one pass in this order
    finds which do.  There is one row per source here, not per document.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.get(cycle, ((F.row_number().over(by_name) - 1) % len(weights)).cast("int")))
    everything, room = Window.partitionBy(), F.col("source_size") * max_repeats
    before = Window.orderBy(room / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = left / weight_left
    sources = sources.withColumn("level", level).withColumn("full", room <= F.col("level") * F.col("weight"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return sources.select("source", "source_size", F.when(F.col("full"), room.cast("double")).otherwise(common * F.col("weight")).alias("target"))


def _drawn(quota, state, key) -> F.Column:
    """How many of a source's blocks go left: each does with chance (still wanted) / (still there)."""

    def draw(s, i):
        chance = F.pmod(F.xxhash64(F.lit(SEED), key, s["rest"], i), F.lit(1 << 40)) / F.lit(float(1 << 40))
        took = F.when(chance * s["rest"] < s["want"], F.lit(1)).otherwise(F.lit(0)).cast("long")
        return F.struct((s["rest"] - 1).alias("rest"), (s["want"] - took).alias("want"), (s["got"] + took).alias("got"))

    start = F.struct(state["rest"].alias("rest"), state["want"].alias("want"), F.lit(0).cast("long").alias("got"))
    steps = F.when(quota > 0, F.sequence(F.lit(1).cast("long"), quota)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, draw)


def shard_quotas(quotas: DataFrame, levels: int = TREE_LEVELS) -> DataFrame:
    """Deal block quotas, rows of (source, blocks), out to 2**levels shards: (source, ends).

    ``ends`` has for each shard in turn the number of the source's blocks in
    it and all shards before.  Shards differ by one block at most.
    """
    listed = F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("last"), "source", "blocks")))
    nodes = quotas.agg(listed.alias("sources")).select(
        F.lit(1).cast("long").alias("node"), "sources", F.transform("sources", lambda s: s["blocks"]).alias("quota")
    )
    for _ in range(levels):

        def split(state, quota):
            drawn = _drawn(quota, state, F.col("node"))
            return let(
                _drawn(quota, state, F.col("node")),
                lambda d: F.struct(d["rest"].alias("rest"), d["want"].alias("want"), F.concat(state["left"], F.array(d["got"])).alias("left")),
            )

        total = F.aggregate("quota", F.lit(0).cast("long"), lambda a, q: a + q)
        start = F.struct(total.alias("rest"), F.floor(total / 2).alias("want"), F.array().cast("array<bigint>").alias("left"))
        nodes = nodes.withColumn("left", F.aggregate("quota", start, split)["left"])
        halves = F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("quota")),
            F.struct((F.col("node") * 2 + 1).alias("node"), F.zip_with("quota", "left", lambda q, a: q - a).alias("quota")),
        )
        nodes = nodes.select("sources", F.explode(halves).alias("half")).select("sources", "half.*")
    dealt = nodes.select("node", F.explode(F.arrays_zip(F.col("sources").alias("s"), F.col("quota").alias("q"))).alias("x"))
    dealt = dealt.groupBy(F.col("x.s.source").alias("source")).agg(F.sort_array(F.collect_list(F.struct("node", F.col("x.q").alias("q")))).alias("by_shard"))
    running = F.aggregate(
        "by_shard", F.array().cast("array<bigint>"), lambda a, s: F.concat(a, F.array(F.coalesce(F.try_element_at(a, F.lit(-1)), F.lit(0)) + s["q"]))
    )
    return dealt.select("source", running.alias("ends"))


def mix_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    columns: list[str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """What the mixture takes of every document: (doc, size, source_size, target, draws).

    ``doc`` holds the input row, or its ``columns``.  ``draws`` has an entry
    (shard, words) for each time the document is taken; only the document at
    the end of a source's quota is taken in part, from its first word on.  A
    null source is a source of its own.  Documents without words are never
    drawn.  Reruns over the same rows give the same mixture.
    """
    identity, source = F.xxhash64(F.lit(SEED), F.col(id_col)), F.col(source_col).alias("source")
    sizes = checkpoint(docs.select(source, identity.alias("key"), word_count(F.col(text_col)).alias("size")))

    targets = source_targets(sizes, weights, max_repeats).join(
        sizes.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / BUCKET_DOCUMENTS).alias("buckets")), F.col("source").eqNullSafe(F.col("of"))
    ).drop("of")
    block = F.greatest(F.ceil(F.sum("source_size").over(Window.partitionBy()) / BLOCKS), F.lit(1))
    targets = targets.withColumn("block", block).withColumn("taken", F.floor("target"))
    quotas = shard_quotas(targets.select("source", F.ceil(F.col("taken") / F.col("block")).alias("blocks")))
    plan = checkpoint(
        targets.join(quotas.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumnRenamed("source", "of")
    )

    bucket = F.pmod(F.col("key"), F.col("buckets")).alias("bucket")
    same_source = F.col("source").eqNullSafe(F.col("of"))
    filled = sizes.join(plan.select("of", "buckets"), same_source).groupBy("of", bucket).agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = filled.select(F.col("of").alias("at"), F.col("bucket").alias("slot"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))

    rows = docs.select(
        F.struct(*(columns or docs.columns)).alias("doc"), source, identity.alias("key"), word_count(F.col(text_col)).alias("size")
    )
    rows = rows.join(plan, same_source).withColumn("bucket", bucket)
    rows = rows.join(offsets, F.col("of").eqNullSafe(F.col("at")) & (F.col("bucket") == F.col("slot")))
    ahead = Window.partitionBy("at", "slot").orderBy(F.xxhash64("key"), "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.col("offset") + F.coalesce(F.sum("size").over(ahead), F.lit(0)))

    def draw(turn):
        place = turn * F.col("source_size") + F.col("start")
        words = F.greatest(F.least(F.col("size"), F.col("taken") - place), F.lit(0))
        number = F.floor(place / F.col("block"))
        return F.struct(F.size(F.filter("ends", lambda end: end <= number)).alias("shard"), words.alias("words"))

    turns = F.array(*[F.lit(t).cast("long") for t in range(max_repeats)])
    draws = F.filter(F.transform(turns, draw), lambda d: d["words"] > 0)
    return rows.select("doc", "size", "source_size", "target", draws.alias("draws"))


def drawn_documents(mixture: DataFrame) -> DataFrame:
    """The mixture's documents themselves, with the columns of ``doc``: a row for each time one is taken.

    A document taken in part is there if at least half of it is.  Rows of a
    shard lie together, in hashed order.
    """
    copies = mixture.select("doc", "size", F.posexplode("draws").alias("turn", "draw")).filter(F.col("draw.words") * 2 >= F.col("size"))
    copies = copies.select("doc", F.col("draw.shard").alias("shard"), F.xxhash64(F.lit(SEED), "turn", "doc").alias("place"))
    return copies.repartition("shard").sortWithinPartitions("shard", "place").select("doc.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture by weights 5, 2, 1 takes, and into which shards they go."""
    mixture = mix_documents(read_table(spark, data_dir, "documents"), columns=["doc_id"])
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda a, d: a + d["words"])
    return mixture.select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"), F.transform("draws", lambda d: d["shard"]).alias("shards"))
