"""Approximate nearest neighbours by cosine, searched in robust-pruned graphs.

Distinct vectors are dealt to shards by hash. Each shard's graph (Subramanya et al., "DiskANN", 2019) is built in
batches: a greedy search in the graph so far proposes a vector's neighbours; of these the nearest is kept and others
that lie much nearer to it are dropped, again and again, which leaves few edges in many directions. A beam search from
the middle of each shard then answers blocks of queries. Copies of a vector are one node that knows its smallest ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from summitry.llm.tasks import send_package
from summitry.session import cut_lineage

SHARD_VECTORS = 8192
QUERY_BLOCK = 2048
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 96
ENTRIES = 32
#: How many times farther than from a kept neighbour a vector must be to be dropped for it; distances are squared.
RELAX = 1.2 ** 2
BATCH = 1024
NONE = -1


def beam_search(vectors: np.ndarray, graph: np.ndarray, entry: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, cosines) of the ``beam`` best nodes found for each query, best first; missing ones are -1 and -inf."""
    n, lanes = len(queries), np.arange(len(queries))[:, None]
    nodes, near = np.full((n, beam), NONE), np.full((n, beam), -np.inf, dtype=np.float32)
    entry = entry[:beam]
    nodes[:, :len(entry)], near[:, :len(entry)] = entry, queries @ vectors[entry].T
    opened = np.zeros((n, beam), dtype=bool)
    seen = np.zeros((n, len(vectors) + 1), dtype=bool)
    seen[:, [*entry, NONE]] = True
    while True:
        closed = np.where(opened | (nodes == NONE), -np.inf, near)
        best = closed.argmax(axis=1)
        live = np.flatnonzero(closed[lanes[:, 0], best] > -np.inf)
        if not len(live):
            return nodes, near
        opened[live, best[live]] = True
        around = graph[nodes[live, best[live]]]
        new = ~seen[live[:, None], around]
        seen[live[:, None], around] = True
        cosines = np.where(new, np.einsum("brd,bd->br", vectors[around], queries[live]), -np.inf).astype(np.float32)
        every = np.concatenate([near[live], cosines], axis=1)
        order = np.argsort(-every, axis=1, kind="stable")[:, :beam]
        rows = np.arange(len(live))[:, None]
        nodes[live] = np.concatenate([nodes[live], np.where(new, around, NONE)], axis=1)[rows, order]
        opened[live] = np.concatenate([opened[live], np.zeros_like(new)], axis=1)[rows, order]
        near[live] = every[rows, order]


def _pruned(vectors: np.ndarray, of: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` neighbours in different directions for each node of ``of``, from its row of candidates."""
    candidates = np.where(candidates == of[:, None], NONE, candidates)
    around = vectors[candidates]
    to_node = 1 - np.einsum("bcd,bd->bc", around, vectors[of])
    between = 1 - around @ around.transpose(0, 2, 1)
    left = candidates != NONE
    kept, rows = np.full((len(of), degree), NONE), np.arange(len(of))
    for i in range(degree):
        best = np.where(left, to_node, np.inf).argmin(axis=1)
        some = left[rows, best]
        if not some.any():
            break
        kept[some, i] = candidates[rows, best][some]
        left &= RELAX * between[rows, best] > to_node
        left[rows, best] = False
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM) -> tuple[np.ndarray, np.ndarray]:
    """(neighbours of each node, nodes to start from) for unit vectors; rows are filled up with -1."""
    n = len(vectors)
    padded = np.concatenate([vectors, np.zeros((1, vectors.shape[1]), vectors.dtype)])
    middle = int((vectors @ vectors.mean(axis=0)).argmax())
    graph = np.full((n + 1, degree), NONE)
    order = np.random.default_rng(7).permutation(n)
    order = np.concatenate([[middle], order[order != middle]])
    # Some others besides the middle, for clusters that few edges lead to.
    entry, done = order[:ENTRIES], 1
    while done < n:
        batch = order[done:done + min(max(done, 1), BATCH)]
        found, _ = beam_search(padded[:-1], graph, entry[:done], vectors[batch], beam)
        graph[batch] = _pruned(padded, batch, found, degree)
        # Every edge also leads back, if its other end has room or finds it worth another edge.
        back, source = graph[batch].ravel(), np.repeat(batch, degree)
        source, back = source[back != NONE], back[back != NONE]
        by_end = np.lexsort((-np.einsum("bd,bd->b", vectors[source], vectors[back]), back))
        source, back = source[by_end], back[by_end]
        ends, first, count = np.unique(back, return_index=True, return_counts=True)
        place = np.arange(len(back)) - np.repeat(first, count)
        new = np.full((len(ends), degree), NONE)
        few = place < degree
        new[np.repeat(np.arange(len(ends)), count)[few], place[few]] = source[few]
        graph[ends] = _pruned(padded, ends, np.concatenate([graph[ends], new], axis=1), degree)
        done += len(batch)
    return graph, entry


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of (vec_id, embedding) nearest to each query row, itself left out.

    ``score`` is the cosine in double precision; ties go to the smaller vec_id. Vectors that are null or zero, or hold
    null or numbers that aren't finite, take no part, nor do rows without an id. Only vectors of a query's length count.
    """
    spark = vectors.sparkSession
    send_package(spark)
    rows = cut_lineage(vectors.select("vec_id", "embedding", is_query.alias("is_query"))
                       .where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))))
    # k + 1 copies are enough for any answer, as the smallest ids win ties and one of them may be the query.
    copies = rows.select("vec_id", "embedding", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")).alias("copy"))
    nodes = (copies.where(F.col("copy") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
             .withColumn("length", F.size("embedding")))
    shards = max(1, math.ceil(rows.count() / SHARD_VECTORS))
    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)))

    def index(table: pa.Table) -> pa.Table:
        length = table["length"][0].as_py()
        order = np.argsort([x[0] for x in table["ids"].to_pylist()])
        table = table.take(pa.array(order))
        own = table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, length).astype(np.float64)
        unit = (own / np.linalg.norm(own, axis=1, keepdims=True)).astype(np.float32)
        graph, entry = build_graph(unit)
        ids = np.array([x + [NONE] * (k + 1 - len(x)) for x in table["ids"].to_pylist()], dtype=np.int64)
        exists = np.array([[True] * len(x) + [False] * (k + 1 - len(x)) for x in table["ids"].to_pylist()])
        return pa.table({"length": pa.array([length], pa.int32()), "shard": table["shard"][:1], "entry": [entry.astype(np.int64).tobytes()],
                         "vectors": [own.astype(np.float32).tobytes()], "graph": [graph.astype(np.int32).tobytes()],
                         "ids": [ids.tobytes()], "exists": [exists.tobytes()]})

    indexed = cut_lineage(dealt.groupBy("length", "shard").applyInArrow(
        index, "length int, shard long, entry binary, vectors binary, graph binary, ids binary, exists binary"))

    asked = rows.where("is_query").groupBy("embedding").agg(F.min("vec_id").alias("asked"))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    asked = cut_lineage(asked)
    in_blocks = (asked.withColumn("block", F.pmod(F.xxhash64("asked"), F.lit(blocks))).withColumn("length", F.size("embedding"))
                 .groupBy("length", "block").agg(F.collect_list(F.struct("asked", "embedding")).alias("queries")))
    tasks = (in_blocks.withColumn("shard", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")))
             .join(indexed, ["length", "shard"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                own = np.frombuffer(task["vectors"], dtype=np.float32).reshape(-1, task["length"]).astype(np.float64)
                norms = np.linalg.norm(own, axis=1)
                unit = (own / norms[:, None]).astype(np.float32)
                graph = np.frombuffer(task["graph"], dtype=np.int32).reshape(len(own) + 1, -1)
                ids = np.frombuffer(task["ids"], dtype=np.int64).reshape(len(own), -1)
                exists = np.frombuffer(task["exists"], dtype=bool).reshape(len(own), -1)
                for start in range(0, len(task["queries"]), BATCH):
                    some = task["queries"][start:start + BATCH]
                    names = np.array([x["asked"] for x in some])
                    query = np.array([x["embedding"] for x in some], dtype=np.float64)
                    size = np.linalg.norm(query, axis=1)
                    found, _ = beam_search(unit, graph, np.frombuffer(task["entry"], dtype=np.int64), (query / size[:, None]).astype(np.float32), SEARCH_BEAM)
                    found = found[:, :4 * (k + 1)]
                    cosine = np.einsum("bcd,bd->bc", own[found], query) / (norms[found] * size[:, None])
                    there = (found != NONE)[:, :, None] & exists[found]
                    lane = np.broadcast_to(np.arange(len(some))[:, None, None], there.shape)[there]
                    score = np.broadcast_to(cosine[:, :, None], there.shape)[there]
                    vec = ids[found][there]
                    order = np.lexsort((vec, -score, lane))
                    lane, score, vec = lane[order], score[order], vec[order]
                    best = np.arange(len(lane)) - np.searchsorted(lane, lane) <= k
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[lane[best]], pa.int64()), pa.array(vec[best]), pa.array(score[best])], ["asked", "vec_id", "score"])

    # A query's own copies are known by equality, wherever the search went.
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    same = asked.join(nodes, "embedding").select(
        "asked", F.explode("ids").alias("vec_id"), (squares / (F.sqrt(squares) * F.sqrt(squares))).alias("score"))
    found = (tasks.mapInArrow(search, "asked long, vec_id long, score double").union(same)
             .groupBy("asked", "vec_id").agg(F.max("score").alias("score")))
    nearest = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    queries = (rows.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding").join(asked, "embedding")
               .select("query_id", "asked").distinct())
    others = queries.join(found, "asked").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
