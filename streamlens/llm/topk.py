"""Exact nearest vectors by inner product, found by narrowing histograms of all scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bins of a histogram; each pass narrows a score to so small a part of its range.
BINS = 256
_WINDOWS = "id long, vector array<long>, low long, step long, above long"


def quantize(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component as a double; null for a vector that is null or holds null, NaN or infinity."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _scores(queries: pa.Table, rows: pa.Table, block: int = 256) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """For some queries at a time, the scores of all rows and whether they count; a query's own id does not."""
    wanted, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    left, right = _matrix(queries["vector"]), _matrix(rows["vector"]).T
    for start in range(0, len(wanted), block):
        part = range(start, min(start + block, len(wanted)))
        yield part, (left[start : part.stop] @ right).astype(np.int64), wanted[start : part.stop, None] != ids


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector_column: str = "vector", query_rows: int = 4096, row_rows: int = 8192) -> DataFrame:
    """The k rows of highest integer inner product for each query row: query_id, rank from 1, id and score.

    Equal scores rank by the smaller id. Vectors are arrays of whole numbers; null ones take no part, and only vectors of
    the query's length are compared. Rows with the query's id are left out. With fewer rows than k, all are returned.
    Scores must stay below 2**53. Ids are unique; other columns are ignored.

    Queries and rows meet in blocks of bounded size. Each pass scores everything and counts scores per bin, from a
    block's own kth best upwards, as the overall kth best can't be lower; the sums say which bin holds it, and the next
    pass cuts that bin up. At single scores, blocks give the rows at or above it, of ties only the k smallest ids.
    """
    vectors = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("vector"), is_query.alias("wanted")).where("id is not null and size(vector) > 0")
    norm = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    total, asked, most = vectors.agg(F.count("*"), F.count_if("wanted"), F.max(norm)).first()
    most, down, across = (most or 0) + 1, max(1, -(-asked // query_rows)), max(1, -(-total // row_rows))
    step = 1
    while step * BINS < 2 * most:
        step *= BINS
    rows = vectors.select("id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(across)).alias("j"), F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("i"))

    def met(queries: DataFrame):
        dealt = queries.withColumns({"length": F.size("vector"), "i": F.pmod(F.xxhash64("id"), F.lit(down)).cast("int"), "j": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(across - 1).cast("long")))})
        return dealt.groupBy("length", "i", "j").cogroup(rows.groupBy("length", "i", "j"))

    def count(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and rows.num_rows:
            low, step, above = (queries[x].to_numpy() for x in ("low", "step", "above"))
            for part, scores, counted in _scores(queries, rows):
                bins = (scores - low[part.start : part.stop, None]) // step[part.start : part.stop, None]
                bins = np.where(counted & (bins >= 0) & (bins < BINS), bins, -1) + 1 + (BINS + 1) * np.arange(len(part))[:, None]
                counts = np.bincount(bins.reshape(-1), minlength=(BINS + 1) * len(part)).reshape(len(part), -1)[:, 1:]
                higher = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
                q, b = np.nonzero((counts > 0) & (higher + above[part.start : part.stop, None] < k))
                found.append((q + part.start, b, counts[q, b]))
        q, b, n = (np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
        return queries.select(["id", "vector", "low", "step", "above"]).take(pa.array(q)).append_column("bin", pa.array(b)).append_column("n", pa.array(n))

    def select(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            low = queries["low"].to_numpy()
            for part, scores, counted in _scores(queries, rows):
                edge = low[part.start : part.stop, None]
                ties = counted & (scores == edge)
                q, r = np.nonzero((counted & (scores > edge)) | (ties & (ties.cumsum(1) <= k)))
                found.append((q + part.start, r, scores[q, r]))
        q, r, s = (np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
        return pa.table({"query_id": queries["id"].take(pa.array(q)), "id": rows["id"].take(pa.array(r)), "score": pa.array(s)})

    queries = vectors.where("wanted").select("id", "vector", F.lit(-most).cast("long").alias("low"), F.lit(step).cast("long").alias("step"), F.lit(0).cast("long").alias("above"))
    while step:
        counts = met(queries).applyInArrow(count, f"{_WINDOWS}, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"), *[F.first(x).alias(x) for x in ("vector", "low", "step", "above")])
        # The highest bin at which k rows are reached; if there are fewer rows, the lowest bin with any.
        downwards = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bin"))) + F.col("above")
        best = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("bin")))
        reached = counts.withColumns({"reached": downwards, "place": best}).where(F.col("reached") - F.col("n") < k)
        queries = reached.groupBy("id").agg(F.max_by(F.struct("vector", "low", "step", "above", "bin", "reached", "n"), "place").alias("x")).select(
            "id", "x.vector", (F.col("x.low") + F.col("x.bin") * F.col("x.step")).alias("low"), F.greatest(F.lit(1), F.floor(F.col("x.step") / BINS)).cast("long").alias("step"), (F.col("x.reached") - F.col("x.n")).alias("above")
        )
        step //= BINS
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return met(queries).applyInArrow(select, "query_id long, id long, score long").withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
