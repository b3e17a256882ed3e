"""Finding benchmark passages in training documents, and removing the documents that hold them.

The benchmark's windows of consecutive words form a small table keyed by hash. Documents are scanned once, window by
window, against it; a hash that is found is verified word by word in the same step. Everything runs as Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.functions.once import with_once
from summitry.session import cut_lineage

#: What separates words once A-Z are in lower case: ASCII characters other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
#: Windows sent to every task at most; a larger benchmark is matched by a shuffle of hashes instead.
BROADCAST_WINDOWS = 2_000_000
#: Words of a text whose windows are worked out at once, so that the longest texts take no more memory than others.
PIECE_WORDS = 4096
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str) -> Column:
    """The words of a column, A-Z in lower case; null has none."""
    # Splitting is many times faster than extracting matches, each of which copies the text.
    return F.coalesce(F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), BETWEEN_WORDS), ""),
                      F.array().cast("array<string>"))


def _same_words(a: Column, b: Column) -> Column:
    # Not as ``a == b``: that would join on whole windows, and build one for every word of every document.
    return (a <= b) & (a >= b)


def _windows(words: Column, widths: list[int]) -> Column:
    """(start, width, hash) of every run of ``width`` words, for each width."""
    def of(width: int) -> Column:
        starts = F.when(F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - width + 1))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.struct(
            i.alias("start"), F.lit(width).alias("width"), F.xxhash64(F.slice(words, i, width)).alias("hash")))
    return F.concat(*map(of, widths))


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """(hash, passage, items): every distinct window and the ids of the items that have it.

    An item with fewer than ``width`` words is one window; one without words has none.
    """
    words = benchmark.select("item_id", words_of("text").alias("words")).where(F.size("words") > 0)
    wide = F.least(F.size("words"), F.lit(width))
    starts = F.sequence(F.lit(1), F.size("words") - wide + 1)
    return (words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, wide))).alias("passage"))
            .groupBy("passage").agg(F.collect_set("item_id").alias("items"))
            .select(F.xxhash64("passage").alias("hash"), "passage", "items"))


def find_hits(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """One row for each text with a benchmark window: doc_id, text_hash, n_hit (words inside windows), items (ids).

    Repeated rows of a document with the same text share one row.
    """
    windows = cut_lineage(benchmark_windows(benchmark, width))
    n_windows, short = windows.agg(
        F.count(F.lit(1)), F.collect_set(F.when(F.size("passage") < width, F.size("passage")))).first()
    widths = sorted({width, *short})
    split = with_once(documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")),
                      {"words": words_of("text")}, ["doc_id", "text_hash"])
    # A piece has the words after it that windows reach into.
    before = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PIECE_WORDS))
    texts = split.select("doc_id", "text_hash", "words", F.explode(before).alias("before")).withColumn(
        "words", F.slice("words", F.col("before") + 1, F.lit(PIECE_WORDS + width - 1)))
    if n_windows <= BROADCAST_WINDOWS:
        # The windows are a column before they are exploded, and "outer" adds no filter on them: so they are worked
        # out once, and the step from window to match is compiled code that refers to the words without copying them.
        seen = (texts.withColumn("windows", _windows(F.col("words"), widths))
                .select("doc_id", "text_hash", "before", "words", F.explode_outer("windows").alias("at")))
        found = (seen.join(F.broadcast(windows),
                           (F.col("at.hash") == F.col("hash")) & _same_words(
                               F.slice("words", F.col("at.start"), F.col("at.width")), F.col("passage"))))
    else:
        # A shuffled row must not carry its whole text, so it has just its own words to verify.
        seen = texts.select("doc_id", "text_hash", "before", F.explode(F.transform(_windows(F.col("words"), widths), lambda at: F.struct(
            at.start.alias("start"), at.width.alias("width"), at.hash.alias("hash"),
            F.slice("words", at.start, at.width).alias("words")))).alias("at"))
        found = seen.join(windows, (F.col("at.hash") == F.col("hash")) & _same_words(F.col("at.words"), F.col("passage")))
    start = F.col("before") + F.col("at.start")
    spans = found.select("doc_id", "text_hash", "items",
                         F.struct(start.alias("start"), (start + F.col("at.width")).alias("end")).alias("span"))
    grouped = spans.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    # Spans are sorted by start: each adds the words that it has beyond the furthest end so far.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda so_far, span: F.struct(
            F.greatest(so_far.end, span.end).alias("end"),
            (so_far.n + F.greatest(span.end - F.greatest(so_far.end, span.start), F.lit(0))).alias("n")),
        lambda so_far: so_far.n)
    return grouped.select("doc_id", "text_hash", covered.alias("n_hit"), "items")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, unchanged and with all their columns; null texts stay."""
    hits = find_hits(documents, benchmark, width).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    return documents.join(hits, documents["doc_id"].eqNullSafe(hits["_id"])
                          & (F.xxhash64(documents["text"]) == hits["_hash"]), "left_anti")


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """One row for each document: doc_id, n_words, n_hit and items (ids of the items found, or an empty list)."""
    counted = documents.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"),
                               F.size(words_of("text")).cast("long").alias("n_words"))
    hits = find_hits(documents, benchmark, width)
    found = counted.join(hits, F.col("_id").eqNullSafe(hits["doc_id"]) & (F.col("_hash") == hits["text_hash"]), "left")
    return found.select(
        F.col("_id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"))


def decontamination_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is covered by benchmark passages, and a fingerprint of which."""
    found = contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
