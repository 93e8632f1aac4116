"""Resampling of documents towards a target collection, by importance weights over hashed runs of words."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.words import slices, word_bytes
from streamlens.session import checkpoint_root

_REMAINDERS = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _REMAINDERS = (_REMAINDERS >> np.uint32(1)) ^ ((_REMAINDERS & np.uint32(1)) * np.uint32(0xEDB88320))
#: Longer features are rare, and each goes through the checksum on its own.
MATRIX_WIDTH = 256


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes of each feature. Features of equal length form a matrix whose columns update all checksums at once."""
    found = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, first = np.unique(lengths[order], return_index=True)
    for size, rows in zip(sizes, np.split(order, first[1:]), strict=False):
        if size > MATRIX_WIDTH:
            found[rows] = [zlib.crc32(data[starts[k] : starts[k] + size]) for k in rows]
            continue
        matrix = np.lib.stride_tricks.sliding_window_view(data, size)[starts[rows]]
        state = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            state = _REMAINDERS[(state & np.uint32(255)) ^ column] ^ (state >> np.uint32(8))
        found[rows] = ~state
    return found


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... `longest` words: the bucket of each run, and the offsets of the texts in them."""
    letters, lengths, offsets = word_bytes(texts)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)]).dictionary_encode()
    names = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    spaced = np.full(len(letters) + len(lengths), ord(" "), np.uint8)
    spaced[np.arange(len(letters)) + np.repeat(np.arange(len(lengths)), lengths)] = letters
    begins = ends + np.arange(len(ends))
    runs, at, last = names, np.arange(len(names)), np.repeat(offsets[1:], np.diff(offsets))
    for size in range(1, longest + 1):
        if size > 1:
            whole = at + size <= last[at]
            runs, at = runs[whole] * (len(words.dictionary) + 1) + names[at[whole] + size - 1], at[whole]
        # Equal runs have equal numbers, so that each distinct one is hashed once.
        _, example, runs = np.unique(runs, return_index=True, return_inverse=True)
        starts = begins[at[example]]
        crcs = checksums(spaced, starts, begins[at[example] + size] - 1 - starts) if len(at) else np.zeros(0, np.uint32)
        yield (crcs % np.uint32(buckets)).astype(np.int64)[runs], np.searchsorted(at, offsets)


def bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; one array of that size reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                for hashed, _ in feature_buckets(part.column(text), longest, buckets):
                    found += np.bincount(hashed, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 7,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, `n_features`, `weight`, `score`, and `rank` if it is drawn.

    Features are all runs of up to `longest` words. A bucket gains what its features are likelier in `target` than in
    `docs`, in thousandths of a natural logarithm; a document weighs the mean gain of its features. With Gumbel noise
    drawn from the id, the highest scores are a sample without replacement in proportion to the weights. Of the
    documents with `least_words` or more words, `percent` are drawn; equal scores rank by the smaller id.

    Null and empty texts have no features, weight 0 and no rank. Repeated rows count and rank one by one. Without documents
    the result is empty; without a target every feature counts as equally rare there. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    ours, theirs = (bucket_counts(x, text_column, longest, buckets) for x in (docs, target.select(F.col(text_column))))
    ratio = (theirs + 1.0) * (ours.sum() + float(buckets)) / ((ours + 1.0) * (theirs.sum() + float(buckets)))
    gains = np.floor(1000 * np.log(ratio)).astype(np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n, total, words = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64), None
                for hashed, offsets in feature_buckets(part.column("text"), longest, buckets):
                    n += np.diff(offsets)
                    total += np.diff(np.concatenate([[0], np.cumsum(gains[hashed])])[offsets])
                    words = np.diff(offsets) if words is None else words
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))], ["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_column].dataType.simpleString()
    weighed = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).withColumn("rated", F.col("n_words") >= least_words)
    # Ranges of the order lie in parts of their own; what comes before a part is known from the sizes of the others.
    order = [F.desc("rated"), F.desc("score"), F.asc("id")]
    dealt = scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = dealt.groupBy("part").agg(F.count_if("rated").alias("size")).orderBy("part").collect()
    before = dict(zip([x.part for x in sizes], np.cumsum([0] + [x.size for x in sizes]).tolist(), strict=False))
    drawn = sum(x.size for x in sizes) * percent // 100
    starts = docs.sparkSession.createDataFrame(list(before.items()), "part int, before long")
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + F.col("before")
    ranked = dealt.join(F.broadcast(starts), "part").withColumn("place", place)
    return ranked.select(F.col("id").alias(id_column), "n_features", "weight", "score", F.when(F.col("rated") & (F.col("place") <= drawn), F.col("place")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """The drawn documents with all their columns. Ids tell documents apart; rows that share a drawn id all stay."""
    drawn = importance_ranks(docs, target, id_column=id_column, **settings).where("rank is not null").select(F.col(id_column).alias("drawn_id"))
    return docs.join(drawn, F.col(id_column) == F.col("drawn_id"), "left_semi")
