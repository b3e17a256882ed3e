"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are put in a shuffled order, end to end, and cut into blocks of equally many words. The
mix is a sequence of slots. Slot ``i`` belongs to the source in whose share of the unit interval the ``i``-th
golden-ratio point falls, so that any stretch of the mix, not only the whole, holds the sources in their target
proportions. The ``k``-th slot of a source takes the source's ``k``-th block; a source with a target above its size
starts over at its end.

Only ids and sizes are shuffled, never texts. The source table has one row for each source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from summitry.session import cut_lineage

BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
BLOCK_WORDS = 2048
MAX_REPEATS = 3
#: Parts of a source's order and of the schedule that are counted apart, so that no task holds a whole source.
ORDER_PARTS = 4096
SLOTS_PER_PART = 1 << 16
#: Equal cells of the unit interval, by which points find their source.
CELLS = 4096
GOLDEN = (math.sqrt(5) - 1) / 2


def n_words(text: str) -> Column:
    """How many words a column's text has; null has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, BETWEEN_WORDS), "")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``weight``: 1, 2, ... ``cycle``, repeating, by source name in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (F.pmod(place - 1, F.lit(cycle)) + 1).cast("double"))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): its share by weight of the sum of all sizes.

    No target is above ``max_repeats`` times its source's size; what is over goes to the other sources by weight.
    """
    sources = cut_lineage(sources)
    most = F.col("source_size") * F.lit(max_repeats)
    level, before = 0.0, None
    while level != before:
        full = most <= F.col("weight") * level
        total, fixed, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, (total - (fixed or 0)) / open_weight if open_weight else level
    return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * level))


def _block_schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """(slot, source_no, block) for every block that a source's target needs; ``slot`` orders the mix."""
    spark = sources.sparkSession
    slots = math.ceil((sources.agg(F.sum("take")).first()[0] or 0) / block_words)
    shares = sources.select("source_no", "needed", "high", (F.col("high") - F.col("share")).alias("low"))
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.greatest("low", F.lit(0.0)) * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))))
    # In two steps, as a product of a large number and a fraction has too few digits after the point.
    point = (F.floor(F.col("slot") / (1 << 20)) * ((GOLDEN * (1 << 20)) % 1) + (F.col("slot") % (1 << 20)) * GOLDEN) % 1
    placed = (spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", point)
              .withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell")
              .where("point >= low and point < high")
              .select("slot", "source_no", F.floor(F.col("slot") / SLOTS_PER_PART).alias("part")))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("source_no", "part").agg(F.count(F.lit(1)).alias("n"))
    starts = parts.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    ranked = (placed.join(starts, ["source_no", "part"])
              .withColumn("block", F.col("start") - 1 + F.row_number().over(
                  Window.partitionBy("source_no", "part").orderBy("slot"))))
    placed_blocks = ranked.join(sources.select("source_no", "needed"), "source_no").where("block < needed")
    # Points hit a source about as often as its share says; the few blocks still missing end the mix.
    found = parts.groupBy("source_no").agg(F.sum("n").alias("found"))
    missing = (sources.join(found, "source_no", "left")
               .withColumn("found", F.coalesce("found", F.lit(0))).where("found < needed")
               .withColumn("block", F.explode(F.expr("sequence(found, needed - 1)")))
               .withColumn("slot", F.lit(slots) + F.col("block") * F.col("n_sources") + F.col("source_no")))
    return placed_blocks.select("slot", "source_no", "block").union(missing.select("slot", "source_no", "block"))


def mix(documents: DataFrame, weights=cycling_weights, max_repeats: int = MAX_REPEATS,
        block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as pieces of documents, in the order of (slot, first_place).

    ``documents`` has doc_id, source and text; other columns are ignored. ``weights`` adds a column ``weight`` to
    (source, source_size). Columns: doc_id, source, size (words in the text), source_size, target, start (the
    document's place in its source's shuffled order), slot, first_place and words (how many the piece has). A
    document may have several pieces, in one slot or many; one that isn't taken, or has no words, has one row
    whose slot is null and whose words are 0. Repeated rows count as documents of their own. Null is a source.
    """
    sized = documents.select("doc_id", "source", n_words("text").alias("size"))
    sized = cut_lineage(sized)
    sources = source_targets(weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), max_repeats)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sources.withColumn("take", F.least(F.round("target").cast("long"), F.col("source_size") * max_repeats))
               .withColumn("source_no", (F.row_number().over(in_order) - 1).cast("long"))
               .withColumn("needed", F.ceil(F.col("take") / block_words))
               .withColumn("n_sources", F.count(F.lit(1)).over(every))
               .withColumn("share", F.col("take") / F.greatest(F.sum("take").over(every), F.lit(1)))
               .withColumn("high", F.sum("share").over(in_order)))
    sources = cut_lineage(sources)

    named = sources.withColumnRenamed("source", "_source")
    placed = (sized.join(named, sized["source"].eqNullSafe(named["_source"]))
              .select("doc_id", "source", "size", "source_no", "source_size", "target", "take",
                      F.xxhash64("doc_id").alias("order"))
              .withColumn("part", F.pmod(F.shiftrightunsigned("order", 40), F.lit(ORDER_PARTS))))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("source_no", "part").agg(F.sum("size").alias("n"))
             .select("source_no", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")))
    inside = Window.partitionBy("source_no", "part").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (placed.join(parts, ["source_no", "part"])
              .withColumn("start", F.col("part_start") + F.sum("size").over(inside) - F.col("size")))

    # Rounds through the source in which the document's turn comes before the target is reached.
    rounds = F.expr("if(size > 0 and start < take, sequence(0, (take - 1 - start) div source_size), array(0))")
    pieces = (placed.withColumn("round", F.explode(rounds))
              .withColumn("begin", F.expr("start + round * source_size"))
              .withColumn("end", F.expr("greatest(begin, least(begin + size, take))"))
              .withColumn("block", F.explode(F.expr(
                  f"if(end > begin, sequence(begin div {block_words}, (end - 1) div {block_words}), array(-1L))")))
              .withColumn("first_place", F.expr(f"greatest(begin, block * {block_words})"))
              .withColumn("words", F.expr(
                  f"if(block < 0, 0L, least(end, (block + 1) * {block_words}) - first_place)")))
    return (pieces.join(_block_schedule(sources, block_words), ["source_no", "block"], "left")
            .select("doc_id", "source", "size", "source_size", "target", "start", "slot", "first_place",
                    F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0).alias("words")))


def words_taken(mixed: DataFrame) -> DataFrame:
    """One row for each document of ``mix``: doc_id, source, size, source_size, target and taken (words in the mix)."""
    key = ["doc_id", "source", "size", "source_size", "target", "start"]
    # Documents without words share their place with others, but have one row each already.
    empty = mixed.where("size = 0").select(*key[:-1], F.lit(0).cast("long").alias("taken"))
    return (mixed.where("size > 0").groupBy(*key).agg(F.sum("words").alias("taken")).drop("start").union(empty))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents that a mix holds, each as often as it is taken, with the columns of ``documents``.

    Texts are never cut: of the last copy that a source's target needs in part, a document is taken if half of it or
    more is needed. Documents that aren't taken, or have no words, are gone. Repeated rows share what is taken of them.
    """
    copies = F.expr("cast(sum(taken) / count(1) / size + 0.5 AS int)")
    taken = words_taken(mix(documents, **options)).where("size > 0").groupBy("doc_id", "source", "size").agg(copies.alias("copies"))
    # As one column, the documents' own columns can't be taken for those of the mix.
    rows = documents.select(F.struct(*documents.columns).alias("document"), n_words("text").alias("words"))
    same = (F.col("document.doc_id").eqNullSafe(taken["doc_id"]) & F.col("document.source").eqNullSafe(taken["source"])
            & (F.col("words") == taken["size"]))
    return (rows.join(taken.where("copies > 0"), same)
            .select("document", F.explode(F.expr("sequence(1, copies)"))).select("document.*"))


def mixing_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix with weights 1, 2, 3, repeating, takes from every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return words_taken(mix(documents)).select("doc_id", "size", "source_size", "target", "taken")
