"""Mix sources to target weights, in blocks of a fixed number of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.common import WORD, permuted, read_table, running_total, set_aside, written

EVERY_ROW = (Window.unboundedPreceding, Window.unboundedFollowing)
CHUNK = 4096


def word_counts(docs: DataFrame) -> DataFrame:
    """Per document its id, copy number, source and size in words.

    ``copy`` numbers the rows that share an id, by text; a null text has no words.
    """
    digest = F.xxhash64("text", "source")
    rows = docs.select("doc_id", "source", digest.alias("_digest"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("_digest"))).drop("_digest")


def cycling_weights(sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights for the sources of ``sizes``, dealt out in turn by code point, the null source last."""
    ranked = sizes.select("source").distinct().withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    cycle = F.array(*map(F.lit, weights))
    return ranked.select("source", F.element_at(cycle, ((F.col("_rank") - 1) % len(weights) + 1).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """Words each source gives to the mix.

    The sources share ``share`` times all words by weight. None gives more than ``most`` times its
    own words; what is above goes to the others by weight, until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    same = totals["source"].eqNullSafe(weights["source"])
    sources = totals.join(weights, same).select(totals["source"], "source_size", "weight")
    every = Window.partitionBy(F.lit(0)).rowsBetween(*EVERY_ROW)
    fill = Window.partitionBy(F.lit(0)).orderBy("_full", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        sources.withColumn("_cap", F.col("source_size") * F.lit(most))
        .withColumn("_full", F.col("_cap") / F.col("weight"))
        .withColumn("_words", F.sum("source_size").over(every) * F.lit(share))
        .withColumn("_caps", F.sum("_cap").over(fill))
        .withColumn("_rest", F.sum("weight").over(every) - F.sum("weight").over(fill))
        .withColumn("_capped", F.col("_caps") + F.col("_full") * F.col("_rest") <= F.col("_words"))
        .withColumn("number", F.row_number().over(fill))
    )
    level = (F.col("_words") - F.sum(F.when(F.col("_capped"), F.col("_cap")).otherwise(0.0)).over(every)) / F.sum(
        F.when(F.col("_capped"), 0.0).otherwise(F.col("weight"))
    ).over(every)
    target = F.when(F.col("_capped"), F.col("_cap")).otherwise(F.least("_cap", level * F.col("weight")))
    return ranked.select("number", "source", "source_size", target.alias("target"))


def draw_blocks(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Which block of which source fills each slot of each output shard.

    ``sources`` has number, blocks and draws. Every draw lands in a pseudorandom slot, so a
    shard's counts by source are a multinomial draw given the sources' totals, which are met
    exactly. The slots of a source, counted over all shards, then pass through a permutation of
    its blocks; each further pass over the blocks uses another permutation.
    """
    spark = sources.sparkSession
    key = F.lit(seed)
    upto = Window.partitionBy(F.lit(0)).orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0)).rowsBetween(*EVERY_ROW)
    chunks = (
        sources.where("draws > 0")
        .withColumn("_first", F.coalesce(F.sum("draws").over(upto), F.lit(0)))
        .withColumn("_all", F.sum("draws").over(every))
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.col("draws") - 1, F.lit(CHUNK).cast("long"))))
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "number", "_chunk")
    )
    last = F.least(F.col("_chunk") + CHUNK, F.col("draws")) - 1
    draws = chunks.select("number", "_all", "_first", F.explode(F.sequence("_chunk", last)).alias("_draw"))
    slot = permuted(F.col("_first") + F.col("_draw"), F.col("_all"), [key])
    counts = draws.groupBy("number", F.floor(slot / shard_blocks).alias("shard")).agg(F.count("*").alias("_count"))
    over_shards = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    in_shard = Window.partitionBy("shard").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    whole_shard = Window.partitionBy("shard").rowsBetween(*EVERY_ROW)
    runs = (
        counts.withColumn("_earlier", F.coalesce(F.sum("_count").over(over_shards), F.lit(0)))
        .withColumn("_place", F.coalesce(F.sum("_count").over(in_shard), F.lit(0)))
        .withColumn("_slots", F.sum("_count").over(whole_shard))
        .join(sources.select("number", "blocks"), "number")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard", "number")
    )
    slots = runs.withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_count") - 1)))
    drawn = F.col("_earlier") + F.col("_i")
    slots = slots.withColumn("pass", F.floor(drawn / F.col("blocks"))).withColumn("_turn", drawn % F.col("blocks"))
    return slots.select(
        "number",
        permuted(F.col("_turn"), F.col("blocks"), [F.col("number"), F.col("pass"), key]).alias("block"),
        "pass",
        "shard",
        permuted(F.col("_place") + F.col("_i"), F.col("_slots"), [F.col("shard"), key]).alias("slot"),
    )


def mix(
    docs: DataFrame,
    weights: DataFrame | None = None,
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 64,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Spans of ``docs`` (doc_id, text, source) that make up a mix with the given source weights.

    Each source's words form one stream, cut into blocks of ``block_words``; its last block may be
    shorter. Slots of the output shards are filled with blocks, so that each source gives its
    target (see ``source_targets``) to within about a block.

    Returns one row per span taken: doc_id, copy, source, size, source_size, target, the span's
    first word ``start`` and its ``length`` in words, the ``pass`` over the source, and where the
    span goes: ``shard`` and ``slot``. A document of which nothing is taken has one row with null
    from ``pass`` on. Rows with equal ids stay apart by ``copy``. ``weights`` (source, weight)
    defaults to ``cycling_weights``; a null source is a source. Sources without weight are left
    out, an empty table gives no rows, other columns are ignored, and the same rows and seed give
    the same mix.
    """
    sizes = written(word_counts(docs), "mix-sizes")
    rows = sizes.count()
    if weights is None:
        weights = cycling_weights(sizes)
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = written(
        source_targets(sizes, weights, share, most)
        .withColumn("blocks", blocks)
        .withColumn("draws", F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * blocks)).otherwise(0).cast("long")),
        "mix-sources",
    )
    drawn = draw_blocks(sources, shard_blocks, seed)
    named = sizes.alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source")).select("d.*", "number", "source_size", "target")
    placed = running_total(named, "size", ["number"], ["doc_id", "copy"], rows, "_at")
    end = F.col("_at") + F.col("size")
    touched = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("_at") / block_words), F.floor((end - 1) / block_words)))
    pieces = placed.withColumn("block", F.explode_outer(touched))
    start = F.greatest(F.col("block") * block_words, F.col("_at"))
    pieces = pieces.withColumn("start", start - F.col("_at")).withColumn(
        "length", F.least((F.col("block") + 1) * block_words, end) - start
    )
    # Spark judges the size of the draws before their runs are unfolded, and would gather them all on the driver.
    spans = pieces.join(drawn.hint("merge"), ["number", "block"], "left")
    return spans.select("doc_id", "copy", "source", "size", "source_size", "target", "start", "length", "pass", "shard", "slot")


def mixed_text(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The mixed documents: one row of ``docs`` per unbroken stretch of words taken in one pass.

    A document taken whole keeps its text to the letter. Where words between two stretches aren't
    taken, each stretch is a row, so no text runs on across a gap. Documents of which nothing was
    taken are left out.
    """
    docs, columns = set_aside(docs, "doc_id", "text", "source")
    digest = F.xxhash64("text", "source")
    numbered = docs.withColumn("_copy", F.row_number().over(Window.partitionBy("doc_id").orderBy(digest)))
    one_pass = ["doc_id", "copy", "pass", "size"]
    before = Window.partitionBy(*one_pass).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    skipped = F.col("start") - F.coalesce(F.sum("length").over(before), F.lit(0))
    taken = (
        spans.where("pass is not null")
        .withColumn("skipped", skipped)
        .groupBy(*one_pass, "skipped")
        .agg(F.min("start").alias("_start"), F.sum("length").alias("_length"))
        .select(F.col("doc_id").alias("_id"), F.col("copy").alias("_of"), "_start", "_length", (F.col("_length") == F.col("size")).alias("_whole"))
    )
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    stretch = F.array_join(F.slice(words, (F.col("_start") + 1).cast("int"), F.col("_length").cast("int")), "")
    joined = numbered.join(taken, (F.col("doc_id") == F.col("_id")) & (F.col("_copy") == F.col("_of")))
    return joined.withColumn("text", F.when(F.col("_whole"), F.col("text")).otherwise(stretch)).select(*columns)


def words_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the default mix takes of each document, beside its source's target."""
    spans = mix(read_table(spark, data_dir, "documents"))
    taken = F.sum(F.when(F.col("pass").isNotNull(), F.col("length")).otherwise(0)).alias("taken")
    return spans.groupBy("doc_id", "copy", "source", "size", "source_size", "target").agg(taken).drop("copy", "source")
