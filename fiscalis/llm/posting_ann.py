"""Approximate nearest neighbours with balanced posting lists.

A bounded sample of the vectors is halved again and again into equal groups,
whose means become the centroids of posting lists. Every vector goes to its
nearest list and, near a boundary, to others almost as near. A query walks a
small graph of the centroids and selects all lists whose distance is within a
ratio of the nearest. The ratio is fitted to the sample: few lists are enough in
clustered data, many where vectors are spread evenly. A query searches the nearest of them first; the others then hand on only rows
at least as near as the k-th found so far. Long lists are dealt into pieces, so a
common vector makes no heavy task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalis.sources.tables import materialize

SAME = 1e-12  # squared distance below which two centroids differ by rounding only


@dataclass(frozen=True)
class Settings:
    sample: int = 20_000        # vectors that the centroids are fitted on, at most
    max_lists: int = 1024
    copies: int = 2             # lists that a vector may stand in
    boundary: float = 1.15      # how much farther than the nearest list the others may be
    recall: float = 0.97        # share of neighbours whose lists are selected, measured on the sample; 1 selects all lists
    links: int = 12             # neighbours of a centroid in the graph
    piece: int = 2000           # rows of a list in one piece, and queries that meet it at once


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def balanced_centroids(vectors: np.ndarray, lists: int, seed: int = 5) -> np.ndarray:
    """Means of ``lists`` groups of equal size (within a factor of two)."""
    chance = np.random.default_rng(seed)
    groups = [(-len(vectors), 0, np.arange(len(vectors)))]
    while len(groups) < lists and -groups[0][0] > 1:
        _, _, group = heapq.heappop(groups)
        one, other = vectors[chance.choice(group, 2, replace=False)]
        for _ in range(5):
            order = group[np.argsort(vectors[group] @ (one - other), kind="stable")]
            other, one = vectors[order[:len(order) // 2]].mean(axis=0), vectors[order[len(order) // 2:]].mean(axis=0)
        for part in (order[:len(order) // 2], order[len(order) // 2:]):
            heapq.heappush(groups, (-len(part), int(part[0]), part))
    return np.array([vectors[g].mean(axis=0) for _, _, g in groups])


class Centroids:
    """Centroids with a graph in which a search gets from any of them to any other.

    Each is linked to its nearest ones (and back). Tight groups would link only
    among themselves, so each also gets links by which some step leads nearer to
    every other centroid. Large groups of copies have equal means; one stands for all.
    """

    def __init__(self, points: np.ndarray, links: int):
        lengths = (points ** 2).sum(axis=1)
        apart = lengths[:, None] + lengths[None, :] - 2 * points @ points.T
        np.fill_diagonal(apart, 0)
        single = (apart < SAME).argmax(axis=1) == np.arange(len(points))
        self.points, self.lengths, apart = points[single], lengths[single], apart[np.ix_(single, single)]
        near = [set() for _ in self.points]
        for i, far in enumerate(apart):
            order = np.argsort(far, kind="stable")
            order = order[order != i]
            linked = order[:links].tolist()
            # Those to which no link leads nearer yet.
            rest = order[(apart[np.ix_(linked, order)] >= far[order]).all(axis=0)]
            while len(rest):
                linked.append(int(rest[0]))
                rest = rest[apart[rest[0], rest] >= far[rest]]
            near[i].update(linked)
            for j in linked:
                near[j].add(i)
        self.near = [np.fromiter(row, np.int64, len(row)) for row in near]

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(1 + self.lengths - 2 * vectors @ self.points.T, 0))

    def search(self, vector: np.ndarray, reach: float, breadth: int = 8) -> list[int]:
        """Lists within ``reach`` times the nearest distance, found along the graph."""
        seen = np.zeros(len(self.points), bool)
        seen[0] = True
        distance = {0: float(self.distances(vector[None, :])[0, 0]) if len(self.points) == 1 else
                    float(np.sqrt(max(1 + self.lengths[0] - 2 * vector @ self.points[0], 0)))}
        frontier, closest = [(distance[0], 0)], distance[0]
        while frontier:
            here, node = heapq.heappop(frontier)
            nearest = heapq.nsmallest(breadth, distance.values())
            if here > max(closest * reach, nearest[-1]):
                break
            new = self.near[node][~seen[self.near[node]]]
            seen[new] = True
            for d, other in zip(np.sqrt(np.maximum(1 + self.lengths[new] - 2 * self.points[new] @ vector, 0)).tolist(), new.tolist()):
                distance[other] = d
                closest = min(closest, d)
                heapq.heappush(frontier, (d, other))
        return [node for node, d in distance.items() if d <= closest * reach]


def lists_of(far: np.ndarray, settings: Settings) -> np.ndarray:
    """In which lists vectors stand (one row each), from their distances to the centroids."""
    copies = min(settings.copies, far.shape[1])
    limit = np.minimum(far.min(axis=1) * settings.boundary, np.partition(far, copies - 1, axis=1)[:, copies - 1])
    return far <= limit[:, None]


def fitted_reach(centroids: Centroids, points: np.ndarray, k: int, settings: Settings, queries: int = 300) -> float:
    """The distance ratio within which the lists of enough of the ``k`` nearest points lie, for the first points as queries."""
    if settings.recall >= 1 or len(points) < 2:
        return np.inf
    asked = points[:queries]
    cosines = asked @ points.T
    np.fill_diagonal(cosines, -np.inf)
    k = min(k, len(points) - 1)
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k].ravel()
    far = np.repeat(centroids.distances(asked), k, axis=0)
    to_lists = np.where(lists_of(centroids.distances(points[near]), settings), far, np.inf).min(axis=1)
    return float(np.quantile(to_lists / np.maximum(far.min(axis=1), SAME), settings.recall)) + 1e-9


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector that is not zero, each (id, vector) once, components as doubles."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        F.col("vec_id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", bad) & F.exists("v", lambda x: x != 0)).distinct()


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, settings: Settings = Settings()) -> DataFrame:
    """The ``k`` rows most alike to each query by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` chooses rows by
    ``vec_id``. All rows are candidates, but for those with the query's own id.
    Vectors that are null or zero, or hold a null or non-finite component, take no part, nor
    do those of another length than most. Equal scores go by the smaller id. An
    id with several vectors counts with the one most alike. Fewer candidates
    give fewer rows, an empty table an empty result. The score is exact; which
    rows are found is approximate unless ``settings.recall`` is 1.
    """
    rows = usable(vectors)
    sizes = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    dimension, n = (sizes[0]["d"], sizes[0]["count"]) if sizes else (0, 0)
    rows = rows.where(F.size("v") == dimension)
    sample = rows.orderBy(F.xxhash64("vec_id", "v")).limit(settings.sample).select("v").toArrow()["v"].combine_chunks()
    points = _unit(sample.flatten().to_numpy().reshape(-1, dimension)) if n else np.ones((1, 1))
    centroids = Centroids(balanced_centroids(points, int(min(settings.max_lists, n ** 0.5 / 1.8 + 1))), settings.links)
    reach = fitted_reach(centroids, points, k, settings) if n else np.inf

    def enough(vector: np.ndarray, lists: list[int]) -> np.ndarray:
        """``lists``, and the next nearest up to one that holds ``k`` other ids for sure, or all."""
        if full[lists].any():
            return np.array(lists)
        order = np.argsort(centroids.distances(vector[None, :])[0], kind="stable")
        return np.union1d(lists, order[:np.append(np.flatnonzero(full[order]), len(order))[0] + 1])

    def nearest_first(vector: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """Which of ``lists`` to search first: the square root of their number, so that both turns hand on about as many rows."""
        order = np.argsort(centroids.distances(vector[None, :])[0, lists], kind="stable")
        first = np.zeros(len(lists), bool)
        first[order[:int(np.ceil(len(lists) ** 0.5))]] = True
        return first

    def place(search: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                unit = _unit(batch.column(1).flatten().to_numpy().reshape(-1, dimension))
                if search:
                    lists = [enough(u, centroids.search(u, reach)) for u in unit]
                    of, where = np.repeat(np.arange(len(unit)), [len(x) for x in lists]), np.concatenate(lists)
                    first = np.concatenate([nearest_first(u, x) for u, x in zip(unit, lists)])
                else:
                    of, where = np.nonzero(lists_of(centroids.distances(unit), settings))
                    first = np.ones(len(of), bool)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of)), batch.column(1).take(pa.array(of)),
                                                  pa.array(where.astype(np.int32)), pa.array(first)], ["vec_id", "v", "list", "first"])
        return run

    def best(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(queries) and len(candidates):
            read = lambda t: (t["vec_id"].to_numpy(), t["v"].combine_chunks().flatten().to_numpy().reshape(-1, dimension))
            (qi, q), (ci, c) = read(queries), read(candidates)
            about = _unit(q) @ _unit(c).T
            about[qi[:, None] == ci[None, :]] = -np.inf
            last = k + len(ci) - len(np.unique(ci))  # an id may have several vectors
            limit = np.partition(about, -last, axis=1)[:, -last] if last <= len(ci) else np.full(len(qi), -2.0)
            limit = np.maximum(np.maximum(limit, queries["bound"].to_numpy()), -2) - 1e-9
            lengths, own = np.sqrt((c * c).sum(axis=1)), np.sqrt((q * q).sum(axis=1))
            for i, row in enumerate(about):
                near = np.flatnonzero(row >= limit[i])
                # Not a matrix product: its rounding depends on the place, and equal vectors must tie.
                cosines = (c[near] * q[i]).sum(axis=1) / (own[i] * lengths[near])
                order = np.lexsort((ci[near], -cosines))
                _, single = np.unique(ci[near][order], return_index=True)
                order = order[np.sort(single)][:k]
                for column, values in zip(out, (np.full(len(order), qi[i]), ci[near][order], cosines[order])):
                    column.append(values)
        made = [np.concatenate(x) if x else np.empty(0) for x in out]
        return pa.table({"query_id": pa.array(made[0].astype(np.int64)), "vec_id": pa.array(made[1].astype(np.int64)), "score": pa.array(made[2])})

    shape = "vec_id long, v array<double>, list int, first boolean"
    stored = materialize(rows.mapInArrow(place(False), shape).drop("first"), "lists")
    # At most max_lists rows.
    held = stored.groupBy("list").agg(F.count("*").alias("rows"), F.count_distinct("vec_id").alias("ids"))
    full = np.zeros(len(centroids.points), bool)
    full[[row["list"] for row in held.where(F.col("ids") > k).collect()]] = True
    asking = materialize(rows.where(is_query).mapInArrow(place(True), shape), "queries")
    pieces = lambda count: F.floor(count / settings.piece) + 1

    def meet(asking: DataFrame) -> DataFrame:
        """The best rows of each piece of a list for each query that searches it."""
        # At most max_lists rows: in how many pieces each list and its queries are dealt.
        deal = F.broadcast(held.select("list", pieces(F.col("rows")).alias("parts"))
                           .join(asking.groupBy("list").agg(pieces(F.count("*")).alias("turns")), "list"))
        lists = stored.join(deal, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")) \
            .withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)))
        asked = asking.join(deal, "list").withColumn("turn", F.pmod(F.xxhash64("vec_id"), "turns")) \
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        keys = ("list", "part", "turn")
        return asked.select(*keys, "vec_id", "v", "bound").groupBy(*keys).cogroup(lists.select(*keys, "vec_id", "v").groupBy(*keys)) \
            .applyInArrow(best, "query_id long, vec_id long, score double")

    def top(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    nearest = materialize(top(meet(asking.where("first").withColumn("bound", F.lit(-2.0)))), "nearest-lists")
    bounds = nearest.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    others = asking.where("NOT first").join(bounds, "vec_id", "left").fillna(-2.0, ["bound"])
    return top(nearest.drop("rank").unionByName(meet(others))).select("query_id", "rank", "vec_id", "score")
