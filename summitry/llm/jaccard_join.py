"""Near duplicates: documents whose sets of word shingles have a large Jaccard similarity.

Only texts with different sets are compared; copies share their set's result.

1. A set's hashes are cut by value into parts. Sets that differ little have equal parts, so the hash of a part is a
   key that brings them together. There are so many keys that a pair at the threshold has none in common with a
   probability below ``MISS``; longer texts need no more keys than short ones. Parts with one element are no keys, or
   every common phrase would bring unlike texts together.
2. Sets that are linked by keys, directly or through others, form a group. Its sets are sorted by size and cut into
   tiles, and tiles with compatible sizes are compared: hashed bitmaps bound the overlap of two sets from above, and
   the sorted hashes of those that pass are intersected. A set that is linked already isn't compared again, so a
   group of many near copies costs about one comparison each. Pairs of tiles are compared in
   turns, so that the copies of sets that a turn needs take no more disk than the texts do.
3. The links found give the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.llm.components import connected_components
from summitry.llm.tasks import free_kept, freed_shuffles, send_package
from summitry.llm.words import mix, shingles, word_hashes
from summitry.operators.ordinal import with_group_rank
from summitry.session import cut_lineage

#: Chance that two sets at the threshold share no key.
MISS = 1e-9
#: Sizes up to this factor apart have their hashes cut into the same number of parts.
LEVEL = 1.5
TILE_SETS = 256
#: Hashes copied for pairs of tiles in one turn: this share of all documents' hashes, or this number if that is more.
TURN_SHARE = 0.5
TURN_HASHES = 20_000_000
_LEVELS = [math.ceil(LEVEL ** i) for i in range(60)]


def _most_differing(size: int, share: float) -> int:
    """Elements in one of two sets only, at most, if neither is larger than ``size`` and their similarity suffices."""
    return math.floor(2 * size * (1 - share) / (1 + share) + 1e-9)


def part_keys(hashes: np.ndarray, share: float) -> np.ndarray:
    """Keys of a sorted set of hashes, for similarities of ``share`` and more."""
    size, found = len(hashes), []
    level = int(np.searchsorted(_LEVELS, size, "right")) - 1
    # The larger set of a pair may be one level up.
    for at in {level, int(np.searchsorted(_LEVELS, int(size / share + 1e-9), "right")) - 1}:
        differing = _most_differing(_LEVELS[at + 1] - 1, share)
        if not differing:
            continue
        parts = max(2, round(_LEVELS[at] * (1 - share) / (1 + share) * 2 / 0.75), min(differing + 1, 8))
        # A part is equal if no differing element falls into it, and counts if it has two others; tiny sets need one.
        common = _LEVELS[at] * share
        least = 2 if common >= 3 else 1
        too_few = math.exp(-common / parts) * (1 + (least - 1) * common / parts)
        equal = math.exp(-differing / parts) * (1 - too_few)
        needed = math.ceil(math.log(MISS) / math.log(1 - equal))
        bounds = np.arange(parts + 1, dtype=np.uint64) * np.uint64(2**64 // parts)
        for turn in range(math.ceil(needed / parts)):
            values = np.sort(mix(hashes + np.uint64(turn))) if turn else hashes
            cuts = np.searchsorted(values, bounds[:min(parts, needed) + 1])
            if parts <= needed:
                cuts[-1] = size
            total = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), out=total[1:])
            place = np.arange(len(cuts) - 1, dtype=np.uint64) + np.uint64((at * 1000 + turn) << 32)
            found.append(mix(total[cuts[1:]] - total[cuts[:-1]] + mix(place))[cuts[1:] - cuts[:-1] >= least])
    return np.unique(np.concatenate(found)) if found else hashes[:0]


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, offsets, words in word_hashes(texts):
        for i in range(len(offsets) - 1):
            yield shingles(words[offsets[i]:offsets[i + 1]], size)


def _name(hashes: np.ndarray) -> int | None:
    """A 64-bit name of a set; equal sets have equal names."""
    return int(mix(mix(hashes).sum(keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0]) if len(hashes) else None


def _linked(sets: list[np.ndarray], share: float, tiles: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect the sets as all their links would; of sets from two tiles, as all links between the tiles."""
    across = tiles.min() != tiles.max()
    sizes = np.array([len(x) for x in sets])
    width = 1 << max(9, int(sizes.max() * 2).bit_length())
    bits = np.zeros((len(sets), width), dtype=bool)
    for row, x in zip(bits, sets):
        row[(x >> np.uint64(20)) & np.uint64(width - 1)] = True
    bits = np.packbits(bits, axis=1).view(np.uint64)
    left = np.arange(len(sets))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            others = left[tiles[left] != tiles[at]] if across else left
            both = sizes[others] + sizes[at]
            # A bit that only one of two sets has stands for at least one element that the other lacks.
            apart = np.bitwise_count(bits[others] ^ bits[at]).sum(axis=1, dtype=np.int64)
            near = (both - apart) * (1 + share) >= 2 * share * both - 1e-6
            for i in np.flatnonzero(near):
                shared = len(np.intersect1d(sets[at], sets[others[i]], assume_unique=True))
                near[i] = shared >= share * (both[i] - shared) - 1e-9
                if near[i]:
                    yield int(at), int(others[i])
            queue += others[near].tolist()
            left = np.setdiff1d(left, others[near], assume_unique=True)


def near_duplicates(documents: DataFrame, size: int = 3, share: float = 0.9) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id) for every document, copies and repeated rows included.

    Words are runs of characters other than white space, A-Z in lower case. A text's set has its distinct runs of
    ``size`` words, or all its words as one if it has fewer. Two texts are linked if their sets' similarity is
    ``share`` or more. ``component_id`` is the smallest doc_id that links reach. Texts without words, and null, are
    linked with nothing and keep their own id. ``text_hash`` tells rows with the same doc_id apart.
    """
    send_package(documents.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for batch in batches:
            sizes, names, keys = [], [], []
            for hashes in _sets(batch["text"], size):
                sizes.append(len(hashes))
                names.append(_name(hashes))
                keys.append(part_keys(hashes, share).view(np.int64) if len(hashes) else np.zeros(0, dtype=np.int64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*keys, np.zeros(0, dtype=np.int64)])))],
                ["doc_id", "text_hash", "n_shingles", "name", "keys"])

    with freed_shuffles(documents.sparkSession):
        described = cut_lineage(
            documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(describe, "doc_id long, text_hash long, n_shingles long, name long, keys array<long>"))

        keyed = described.select("name", F.explode("keys").alias("key"))
        shared = (keyed.groupBy("key").agg(F.min("name").alias("a"), F.max("name").alias("last"))
                  .where("a < last").select("key", "a"))
        # Hashing the few shared keys spares sorting all keys, which would spill.
        groups = connected_components(keyed.join(shared.hint("shuffle_hash"), "key").where("name <> a").select("a", F.col("name").alias("b")).distinct())
        groups = groups.select(F.col("node").alias("name"), F.col("component").alias("group"))
        links = _compare(documents, described.drop("keys"), groups, size, share)
        linked = connected_components(links).withColumnRenamed("node", "name")
    found = (described.drop("keys").join(linked, "name", "left")
             .withColumn("component", F.coalesce("component", "name")))
    smallest = found.where("name is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "component", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _compare(documents: DataFrame, described: DataFrame, groups: DataFrame, size: int, share: float) -> DataFrame:
    """Links (a, b) between the names of sets in the same group."""
    members = (described.join(groups, "name").groupBy("name", "group")
               .agg(F.min("n_shingles").alias("n"), F.min(F.struct("doc_id", "text_hash")).alias("at")))
    tiled = cut_lineage(with_group_rank(members, ["group"], ["n", "name"]).select(
        "name", "group", "n", F.col("at.doc_id").alias("id"), F.col("at.text_hash").alias("hash"),
        F.expr(f"(rank - 1) div {TILE_SETS}").alias("tile")))
    tiles = tiled.groupBy("group", "tile").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.sum("n").alias("hashes"))
    others = tiles.select("group", F.col("tile").alias("other"), F.col("low").alias("other_low"),
                          F.col("hashes").alias("other_hashes"))
    pairs = (tiles.join(others, "group").where((F.col("tile") <= F.col("other"))
                                               & (F.col("other_low") * share <= F.col("high") + 1e-6)))
    copied = pairs.agg(F.sum(F.col("hashes") + F.col("other_hashes"))).first()[0] or 0
    every = described.agg(F.sum("n_shingles")).first()[0] or 0
    turns = max(1, math.ceil(copied / max(every * TURN_SHARE, TURN_HASHES)))
    pairs = pairs.withColumn("turn", F.pmod(F.xxhash64("group", "tile", "other"), F.lit(turns)))
    in_pairs = (pairs.select("turn", "group", "tile", F.struct("tile", "other").alias("pair"))
                .union(pairs.where("tile < other").select("turn", "group", "other", F.struct("tile", "other"))))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["name"], batch["group"], batch["tile"],
                 pa.array([x.tobytes() for x in _sets(batch["text"], size)], pa.binary())], ["name", "group", "tile", "hashes"])

    texts = documents.select("doc_id", "text")
    same = texts["doc_id"].eqNullSafe(tiled["id"]) & (F.xxhash64("text") == tiled["hash"])
    # Written once, as every turn reads them, and so that the shuffled texts are gone before sets are copied.
    sets = cut_lineage(texts.join(tiled.hint("shuffle_hash"), same).select("name", "group", "tile", "text")
                       .mapInArrow(to_sets, "name long, group long, tile long, hashes binary"))

    def link(table: pa.Table) -> pa.Table:
        names = table["name"].to_pylist()
        found = list(_linked([np.frombuffer(x, dtype=np.uint64) for x in table["hashes"].to_pylist()], share,
                             table["tile"].to_numpy()))
        return pa.table({"a": pa.array([names[i] for i, _ in found], pa.int64()),
                         "b": pa.array([names[i] for _, i in found], pa.int64())})

    def turn_links(turn: int) -> DataFrame:
        copies = sets.join(in_pairs.where(F.col("turn") == turn), ["group", "tile"])
        return cut_lineage(copies.select("group", "pair", "tile", "name", "hashes")
                           .groupBy("group", "pair").applyInArrow(link, "a long, b long"))

    return reduce(DataFrame.union, map(turn_links, range(turns)))


def keep_one_of_each(documents: DataFrame, size: int = 5, share: float = 0.8) -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest doc_id stays, unchanged.

    Texts without words all stay.
    """
    found = (near_duplicates(documents, size, share).groupBy("doc_id", "text_hash", "n_shingles", "component_id")
             .agg(F.count(F.lit(1)).alias("rows")))
    at = F.struct("doc_id", "text_hash", "rows").alias("at")
    kept = found.where("n_shingles > 0").groupBy("component_id").agg(F.min(at).alias("at")).select("at.*")
    with freed_shuffles(documents.sparkSession):
        kept = cut_lineage(kept.union(found.where("n_shingles = 0").select(at).select("at.*")))
    # As one column, the documents' own columns can't be taken for others.
    rows = documents.select(F.struct(*documents.columns).alias("document"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))

    def stored(some: DataFrame) -> DataFrame:
        same = rows["id"].eqNullSafe(some["doc_id"]) & (rows["hash"] == some["text_hash"])
        return rows.join(some.hint("shuffle_hash"), same, "left_semi")

    # Only repeated rows are sorted, to keep one of them. The others' texts are shuffled once and never spill.
    single, repeated = stored(kept.where("rows = 1")), kept.where("rows > 1")
    if repeated.isEmpty():
        return single.select("document.*")
    return single.union(stored(repeated).dropDuplicates(["id", "hash"])).select("document.*")


def jaccard_join_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the component that links of 90 % common three-word shingles put it into."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "n_shingles", "component_id")
