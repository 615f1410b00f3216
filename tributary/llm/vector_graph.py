"""Approximate nearest neighbours by inner product, over robust-pruned directed graphs.

Distinct vectors are dealt into shards. Within a shard every vector searches the graph built so far for neighbours; of
those found, pruning keeps the nearest and drops every other that is closer, by a relaxed factor, to one already kept.
The edges that remain point in diverse directions, so a beam search gets from the entry point to any vector in few
steps. Vectors get one more component that makes their lengths equal, after which the nearest by distance is the one with the
largest inner product. A query searches each shard, and the best of all shards are its result, scored in double precision.

Defined results: vectors that are null, zero, of odd length or hold null or non-finite components take no part; equal
vectors share one place in the graph with as many of their ids as a result can hold, smallest first, so that ties are
exact; with fewer candidates than asked for, all are returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from tributary.session import cut_lineage

SHARD_VECTORS = 16_384
QUERY_BLOCK = 4_096
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 160
RELAXED = 1.2
_BATCH = 256
#: Points that a search leaves from at once.
_STRIDE = 4


def _nearness(points: np.ndarray, wanted: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Squared distances between each row of ``wanted`` and the points named in the same row of ``of``; -1 is far."""
    near = np.matmul(points[of], wanted[:, :, None])[:, :, 0]
    return np.where(of < 0, np.float32(np.inf), 2 - 2 * near)


def _once(ids: np.ndarray) -> np.ndarray:
    """Each row's ids in order, with -1 in place of repeats."""
    ids = np.sort(ids, axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    return ids


def beam_search(points: np.ndarray, edges: np.ndarray, entry: int, wanted: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest points that a greedy walk along the edges finds for every row of ``wanted``, nearest first."""
    seen = np.zeros((len(wanted), len(points) + 1), bool)
    seen[:, [entry, -1]] = True
    ids = np.full((len(wanted), beam), -1, np.int64)
    ids[:, 0] = entry
    far = _nearness(points, wanted, ids)
    fresh = ids >= 0
    while len(live := np.flatnonzero(fresh.any(1))):
        rows = live[:, None]
        steps = np.argsort(~fresh[live], axis=1, kind="stable")[:, :_STRIDE]
        found = np.where(fresh[rows, steps][:, :, None], edges[ids[rows, steps]], -1).reshape(len(live), -1)
        fresh[rows, steps] = False
        found = _once(np.where(seen[rows, found], -1, found))
        seen[rows, found] = True
        merged = np.concatenate([ids[live], found], 1)
        gaps = np.concatenate([far[live], _nearness(points, wanted[live], found)], 1)
        news = np.concatenate([fresh[live], found >= 0], 1)
        order = np.argsort(gaps, axis=1)[:, :beam]
        ids[live], far[live] = np.take_along_axis(merged, order, 1), np.take_along_axis(gaps, order, 1)
        fresh[live] = np.take_along_axis(news, order, 1)
    return ids, far


def robust_prune(points: np.ndarray, nodes: np.ndarray, found: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each node among those found; unused places are -1."""
    found = _once(np.where(found == nodes[:, None], -1, found))
    gaps = _nearness(points, points[nodes], found)
    order = np.argsort(gaps, axis=1)
    found, gaps = np.take_along_axis(found, order, 1), np.take_along_axis(gaps, order, 1)
    between = points[found]
    between = 2 - 2 * np.matmul(between, between.transpose(0, 2, 1))
    alive, rows = found >= 0, np.arange(len(nodes))
    kept = np.full((len(nodes), degree), -1, np.int64)
    for place in range(degree):
        if not alive.any():
            break
        first = alive.argmax(1)
        kept[:, place] = np.where(alive[rows, first], found[rows, first], -1)
        alive &= (relaxed**2 * between[rows, first] > gaps) | ~alive[rows, first][:, None]
        alive[rows, first] = False
    return kept


def _link_back(points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, degree: int, relaxed: float) -> None:
    """Give every neighbour of the nodes an edge back, and prune those whose places are full."""
    sources, targets = np.repeat(nodes, edges.shape[1]), edges[nodes].ravel()
    order = np.argsort(targets, kind="stable")
    order = order[np.searchsorted(targets[order], 0) :]
    sources, targets = sources[order], targets[order]
    named, starts, counts = np.unique(targets, return_index=True, return_counts=True)
    if not len(named):
        return
    added = np.full((len(named), counts.max()), -1, np.int64)
    added[np.repeat(np.arange(len(named)), counts), np.arange(len(targets)) - np.repeat(starts, counts)] = sources
    wide = -np.sort(-_once(np.concatenate([edges[named], added], 1)), axis=1)
    full = (wide >= 0).sum(1) > edges.shape[1]
    edges[named[~full]] = wide[~full, : edges.shape[1]]
    for some in np.array_split(np.flatnonzero(full), -(-int(full.sum()) // _BATCH) or 1):
        edges[named[some], :degree] = robust_prune(points, named[some], wide[some], degree, relaxed)
        edges[named[some], degree:] = -1


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, relaxed: float = RELAXED) -> tuple[np.ndarray, int]:
    """Edges (one row of neighbours for each point, -1 for none) and the entry point.

    Points start with a few random neighbours; each then searches for its own once. A row has room for half as many edges
    again as pruning leaves, so that few added edges need a new pruning.
    """
    size, random = len(points), np.random.RandomState(7)
    edges = np.full((size, degree + degree // 2), -1, np.int64)
    edges[:, : degree // 4] = random.randint(0, size, (size, degree // 4))
    entry = int(np.argmax(points @ points.mean(0)))
    for nodes in np.array_split(random.permutation(size), -(-size // _BATCH)):
        found, _ = beam_search(points, edges, entry, points[nodes], beam)
        edges[nodes, :degree] = robust_prune(points, nodes, np.concatenate([found, edges[nodes]], 1), degree, relaxed)
        edges[nodes, degree:] = -1
        _link_back(points, edges, nodes, degree, relaxed)
    return edges, entry


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit-scaled vectors with one more component that gives all the same length."""
    scaled = vectors.astype(np.float64) / longest
    rest = np.sqrt(np.clip(1 - np.square(scaled).sum(1), 0, None))
    return np.column_stack([scaled, rest]).astype(np.float32)


def usable(vector: str) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def search_nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of every query, itself excluded: ``query_id, rank, vec_id, score``.

    Queries are rows with the same columns as the vectors; rows without a key take no part.
    """
    table = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    table = table.where(F.col("id").isNotNull() & usable("v"))
    shape = table.groupBy(F.size("v").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("longest")
    )
    most = shape.orderBy(F.desc("n"), "size").first()
    if most is None:
        return table.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    size, longest = most["size"], float(np.sqrt(most["longest"]))

    copies = Window.partitionBy("v").orderBy("id")
    table = table.where(F.size("v") == size).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    distinct = table.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    shards = -(-most["n"] // SHARD_VECTORS)
    sharded = distinct.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int"))

    def build(rows: pa.Table) -> pa.Table:
        edges, entry = build_graph(_levelled(_matrix(rows.column("v"), size), longest))
        offsets = pa.array(np.arange(len(edges) + 1, dtype=np.int32) * edges.shape[1])
        places = pa.array(np.arange(len(edges), dtype=np.int32))
        rows = rows.append_column("place", places).append_column("edges", pa.ListArray.from_arrays(offsets, pa.array(edges.ravel().astype(np.int32))))
        return rows.append_column("entry", pa.array(np.full(len(edges), entry, np.int32)))

    kind = StructType([*sharded.schema.fields, *StructType.fromDDL("place int, edges array<int>, entry int")])
    index = cut_lineage(sharded.groupBy("shard").applyInArrow(build, kind))

    asked = queries.select(F.col(key).cast("long").alias("query_id"), F.col(vector).cast("array<double>").alias("q"))
    asked = asked.where(F.col("query_id").isNotNull() & usable("q") & (F.size("q") == size))
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    indexed = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
        if len(rows) and len(asked):
            rows = rows.sort_by("place")
            exact, points = _matrix(rows.column("v"), size), _levelled(_matrix(rows.column("v"), size), longest)
            edges = rows.column("edges").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
            ids = rows.column("ids").combine_chunks()
            starts, all_ids = ids.offsets.to_numpy(), ids.values.to_numpy()
            wanted, names = _matrix(asked.column("q"), size), asked.column("query_id").to_numpy()
            level = np.column_stack([wanted / np.linalg.norm(wanted, axis=1, keepdims=True), np.zeros(len(wanted))]).astype(np.float32)
            for some in np.array_split(np.arange(len(wanted)), -(-len(wanted) // _BATCH)):
                near, _ = beam_search(points, edges, rows.column("entry")[0].as_py(), level[some], max(SEARCH_BEAM, 2 * k))
                row, place = np.nonzero(near >= 0)
                point = near[row, place]
                score = (exact[point] * wanted[some][row]).sum(1)
                counts = starts[point + 1] - starts[point]
                row, score = np.repeat(row, counts), np.repeat(score, counts)
                within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                vec = all_ids[np.repeat(starts[point], counts) + within]
                other = vec != names[some][row]
                row, score, vec = row[other], score[other], vec[other]
                order = np.lexsort((vec, -score, row))
                row, score, vec = row[order], score[order], vec[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                for name, part in (("query_id", names[some][row]), ("vec_id", vec), ("score", score)):
                    found[name].append(part[best])
        empty = {"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)}
        return pa.table({name: np.concatenate([empty[name], *parts]) for name, parts in found.items()})

    near = indexed.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    near = near.applyInArrow(search, "query_id bigint, vec_id bigint, score double").distinct()
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
