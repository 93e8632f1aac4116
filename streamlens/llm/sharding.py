"""Uniform shuffle of a table into shards whose row counts are exact."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from streamlens.session import checkpoint_root

#: From this population on, numpy draws no hypergeometric numbers.
_NUMPY_LIMIT = 10**9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of `drawn` items, taken without replacement, are among the `good` ones; for populations of any size."""
    if good + bad < _NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, drawn))
    least, most = max(0, drawn - bad), min(good, drawn)
    total = good + bad
    mean = drawn * good / total
    reach = 12 * math.sqrt(mean * (bad / total) * (total - drawn) / total) + 50
    values = np.arange(max(least, int(mean - reach)), min(most, int(mean + reach)) + 1, dtype=np.float64)
    steps = np.log((good - values[:-1]) / (values[:-1] + 1)) + np.log((drawn - values[:-1]) / (bad - drawn + values[:-1] + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return int(values[np.searchsorted(chances, rng.random() * chances[-1], "right")])


def communication_matrix(partitions: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard in a uniform shuffle; row and column sums are as given."""
    rng = np.random.default_rng(seed)
    left = list(shards)
    matrix = np.zeros((len(partitions), len(shards)), np.int64)
    for sent, size in zip(matrix, partitions, strict=True):
        rest = sum(left)
        for k in range(len(shards)):
            rest -= left[k]
            sent[k] = hypergeometric(rng, left[k], rest, size) if size else 0
            size -= int(sent[k])
            left[k] -= int(sent[k])
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 1, bin_rows: int = 50_000) -> DataFrame:
    """All rows with a `shard` from 0 and a `slot`, gapless from 0 within the shard, every assignment equally likely.

    Shard sizes differ by one row at most, whatever the rows hold: repeated rows and nulls count like any others, and an
    empty table gives an empty result. The table is written to the checkpoint folder once, so that a task that runs
    again meets its rows in the same order; select the columns to keep first. How many rows each partition sends to each
    shard is drawn from the row counts alone. Tasks then deal their rows in random order, and rows are put in random
    order again within bins of about `bin_rows` rows of a shard. Columns named shard or slot are replaced.
    """
    checkpoint_root(rows.sparkSession)
    names = [x for x in rows.columns if x.lower() not in ("shard", "slot")]
    own = [f"c{k}" for k in range(len(names))]
    kept = rows.select(*[rows[x].alias(y) for x, y in zip(names, own, strict=True)], F.spark_partition_id().alias("part")).checkpoint()
    sizes = {r["part"]: r["count"] for r in kept.groupBy("part").count().collect()}
    total = sum(sizes.values())
    parts = sorted(sizes)
    matrix = communication_matrix([sizes[p] for p in parts], [total // shards + (k < total % shards) for k in range(shards)], seed)
    sends = dict(zip(parts, matrix, strict=True))
    bins = max(1, round(total / shards / bin_rows))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = None, 0
        for batch in batches:
            if batch.num_rows and part is None:
                part = batch.column("part")[0].as_py()
                rng = np.random.default_rng([seed, part])
                dealt = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), sends[part]))
            if batch.num_rows:
                order = rng.integers(0, 1 << 62, batch.num_rows)
                columns = [*batch.columns, pa.array(dealt[at : at + batch.num_rows]), pa.array((order % bins).astype(np.int32)), pa.array(order)]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "shard", "bin", "draw"])
                at += batch.num_rows

    added = [StructField("shard", IntegerType()), StructField("bin", IntegerType()), StructField("draw", LongType())]
    dealt = kept.mapInArrow(deal, StructType([*kept.schema.fields, *added]))
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "bin").count().select("shard", "bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("draw", "part"))
    return dealt.join(starts, ["shard", "bin"]).select(*[F.col(y).alias(x) for x, y in zip(names, own, strict=True)], "shard", (F.col("start") + place - 1).alias("slot"))
