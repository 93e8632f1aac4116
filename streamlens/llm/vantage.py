"""Nearest vectors by cosine, found in vantage-point trees: one tree for each shard of the vectors."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 64
#: Rounding of a distance between unit vectors, which must not count as a gap.
ROUNDING = 1e-7


@dataclass
class _Node:
    members: np.ndarray
    vantage: int = -1
    children: list[tuple[float, float, _Node]] = field(default_factory=list)


class VantageTree:
    """Unit vectors split again and again by their distance from one of them, into a nearer and a farther half."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = _Node(np.arange(len(points)))
        todo = [self.root]
        while todo:
            node = todo.pop()
            if len(node.members) <= LEAF:
                continue
            # The point farthest from the first one sees the others at the most different distances.
            node.vantage = int(node.members[np.argmin(points[node.members] @ points[node.members[0]])])
            away = self.distances(points[[node.vantage]], node.members)[0]
            order = np.argsort(away, kind="stable")
            for half in np.array_split(order, 2):
                child = _Node(node.members[half])
                node.children.append((float(away[half[0]]), float(away[half[-1]]), child))
                todo.append(child)

    def distances(self, queries: np.ndarray, members: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * (queries @ self.points[members].T)))

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Numbers (-1: none) and distances of the k nearest points of each unit vector, in no order.

        A half is left out for a query if, by the triangle inequality, all in it is farther away than `factor` times
        the kth nearest found: with factor one nothing nearer can be missed, with a smaller one less is looked at.
        """
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)

        def look(node: _Node, asked: np.ndarray) -> None:
            away = np.hstack([best[asked], self.distances(queries[asked], node.members)])
            names = np.hstack([found[asked], np.broadcast_to(node.members, (len(asked), len(node.members)))])
            nearest = np.argpartition(away, k - 1, axis=1)[:, :k]
            best[asked], found[asked] = np.take_along_axis(away, nearest, 1), np.take_along_axis(names, nearest, 1)

        # Each query first looks into the leaf on its own side of every split, so that the others can be left out early.
        home, todo = {}, [(self.root, np.arange(len(queries)))]
        while todo:
            node, asked = todo.pop()
            if not len(asked):
                continue
            if not node.children:
                home[id(node)] = asked
                look(node, asked)
                continue
            away = self.distances(queries[asked], np.array([node.vantage]))[:, 0]
            (_, edge, near), (_, _, far) = node.children
            todo += [(near, asked[away <= edge]), (far, asked[away > edge])]
        todo = [(self.root, np.arange(len(queries)))]
        while todo:
            node, asked = todo.pop()
            if not node.children:
                asked = np.setdiff1d(asked, home.get(id(node), asked[:0]), assume_unique=True)
                if len(asked):
                    look(node, asked)
                continue
            away = self.distances(queries[asked], np.array([node.vantage]))[:, 0]
            for low, high, child in node.children:
                gap = np.maximum(low - away, away - high) - ROUNDING
                left = asked[gap <= factor * best[asked].max(1)]
                if len(left):
                    todo.append((child, left))
        return found, best


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(1))


def nearest_by_cosine(
    vectors: DataFrame, is_query: Column, k: int, factor: float = 0.5, id_column: str = "vec_id", vector_column: str = "embedding",
    query_rows: int = 4096, row_rows: int = 8192,
) -> DataFrame:
    """The k rows of largest cosine found for each query row: query_id, rank from 1, id and score.

    Every row is in the tree of one shard, and every query searches all shards. `factor` one gives the exact result;
    smaller ones search less. Scores are computed in double precision from the vectors as given; equal scores rank by
    the smaller id. Equal vectors are one point of a tree, so a vector that many rows share costs no more than another.

    Vectors that are null, empty, zero, or hold null or non-finite components take no part. Only vectors of the
    query's length are compared, and rows with the query's id are left out. With fewer rows than k, all are returned.
    Ids are unique; other columns are ignored.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists("vector", lambda x: x != 0)
    vectors = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("wanted")).where("id is not null").where(sound)
    total, asked = vectors.agg(F.count("*"), F.count_if("wanted")).first()
    down, across = max(1, -(-asked // query_rows)), max(1, -(-total // row_rows))
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    rows = vectors.select("id", "vector", F.size("vector").alias("length"), block(across).alias("j"), every(down).alias("i"))
    queries = vectors.where("wanted").select("id", "vector", F.size("vector").alias("length"), block(down).alias("i"), every(across).alias("j"))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not queries.num_rows or not rows.num_rows:
            return empty
        rows = rows.sort_by("id")
        ids, wanted, given, asked = rows["id"].to_numpy(), queries["id"].to_numpy(), _vectors(rows["vector"]), _vectors(queries["vector"])
        # Of the rows that share a vector, only the first k + 1 ids can be in a result.
        _, first, same = np.unique(given.view(f"V{given.shape[1] * 8}").reshape(-1), return_index=True, return_inverse=True)
        order = np.argsort(same.reshape(-1), kind="stable")
        starts = np.searchsorted(same.reshape(-1)[order], np.arange(len(first) + 1))
        # Scaled by a power of two, which changes no digit, as squares of very large or small components leave the range of a double.
        scaled = [np.ldexp(x, -np.frexp(np.abs(x).max(1, keepdims=True))[1]) for x in (given[first], asked)]
        units = [x / _norms(x)[:, None] for x in scaled]
        found, _ = VantageTree(units[0]).search(units[1], min(k + 1, len(first)), factor)
        q, point = np.nonzero(found >= 0)[0], found[found >= 0]
        scores = (scaled[1][q] * scaled[0][point]).sum(1) / (_norms(scaled[1])[q] * _norms(scaled[0])[point])
        copies = np.minimum(np.diff(starts)[point], k + 1)
        pair = np.repeat(np.arange(len(q)), copies)
        row = order[starts[point[pair]] + np.arange(len(pair)) - np.repeat(np.cumsum(copies) - copies, copies)]
        others = ids[row] != wanted[q[pair]]
        pair, row = pair[others], row[others]
        best = np.lexsort((ids[row], -scores[pair], q[pair]))
        pair, row = pair[best], row[best]
        place = np.arange(len(pair)) - np.searchsorted(q[pair], q[pair])
        pair, row = pair[place < k], row[place < k]
        return pa.table({"query_id": wanted[q[pair]], "id": ids[row], "score": scores[pair]})

    met = queries.groupBy("length", "i", "j").cogroup(rows.groupBy("length", "i", "j"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return met.applyInArrow(search, "query_id long, id long, score double").withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
