"""Benchmark items inside documents: search in windows of the items' own size, by MinHash or for short items by shingle, verified by exact containment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.words import mix, shingle_hashes, slices, word_hashes

#: Smallest window half, in shingles; each further size class doubles it. Items of no more shingles are looked up by the shingles themselves.
LEAST = 16
#: Size of the bit table of item hashes that every task gets, whatever the number of items.
FILTER_BITS = 24


def _salts(hashes: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, hashes, np.uint64)


def _keys(smallest: np.ndarray, size_class: int, salt: np.uint64) -> np.ndarray:
    return mix(smallest + salt * np.uint64(2 * size_class + 1))


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.view(np.int64)))


def _item_sketches(items: DataFrame, width: int, hashes: int, seed: int) -> DataFrame:
    """Shingles, size class and keys of every item that has words."""
    salts = _salts(hashes, seed)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "item_text"):
                shingles, offsets = shingle_hashes(*word_hashes(part.column("item_text")), width)
                sizes = np.diff(offsets)
                full = np.flatnonzero(sizes)
                if len(full):
                    classes = np.ceil(np.log2(np.maximum(sizes[full] / LEAST, 1))).astype(int)
                    keys = np.empty((len(full), hashes), np.uint64)
                    for k, salt in enumerate(salts):
                        smallest = np.minimum.reduceat(mix(shingles ^ salt), offsets[full])
                        keys[:, k] = mix(smallest + salt * (2 * classes + 1).astype(np.uint64))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("item_id").take(pa.array(full)), pa.array(classes.astype(np.int32)), _lists(shingles, np.append(0, offsets[full + 1])), _lists(keys.reshape(-1), np.arange(len(full) + 1) * hashes)],
                        ["item_id", "size_class", "item", "keys"],
                    )

    kind = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(sketch, f"item_id {kind}, size_class int, item array<long>, keys array<long>")


def _blocks(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the blocks of `length` values that each text is cut into, and the offsets of the texts in them."""
    ends = np.cumsum(np.append(0, -(-np.diff(offsets) // length)))
    return np.repeat(offsets[:-1] - ends[:-1] * length, np.diff(ends)) + np.arange(ends[-1]) * length, ends


def contaminated(
    docs: DataFrame, items: DataFrame, width: int = 5, containment: float = 0.8, hashes: int = 32, seed: int = 1,
    id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """One row (document id, item_id, containment) for each item of which a document holds at least this share.

    The share is that of the item's distinct `width`-word shingles which stand in one stretch of the document, of two to
    four times the item's length. Items are grouped by size, and documents are searched in overlapping windows for each
    group, so that an item makes up much of some window however long the document is. Items of up to 16 shingles, too
    few for MinHash to find them all, are looked up by so many of their shingles that each match has one. An item of fewer words than
    `width` is found only in texts of the same words. Case does not count. Items or documents without words, null ones included, take no
    part; repeated rows give one result. Clean documents leave the first pass without any row.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.lower(text_column).alias("text"))
    sketches = _item_sketches(items.select(F.col(item_id_column).alias("item_id"), F.lower(item_text_column).alias("item_text")), width, hashes, seed)
    distinct = F.array_sort(F.array_distinct("item"))
    missing = F.floor(F.size(distinct) * (1 - containment) + 1e-9).cast("int")
    sketches = sketches.withColumn("keys", F.when(F.col("size_class") == 0, F.slice(distinct, 1, missing + 1)).otherwise(F.col("keys")))
    places = sketches.select("size_class", F.explode("keys").alias("key")).select("size_class", F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("bit"))
    words = places.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits"), F.collect_set("size_class").alias("classes")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[words["word"].to_numpy(int)] = words["bits"].to_numpy(np.int64)
    table = table.view(np.uint64)
    classes = sorted({int(c) for found in words["classes"] for c in found})
    salts = _salts(hashes, seed)

    def known(keys: np.ndarray) -> np.ndarray:
        bits = keys >> np.uint64(64 - FILTER_BITS)
        return (table[(bits >> np.uint64(6)).astype(np.int64)] >> (bits & np.uint64(63))) & np.uint64(1) > 0

    def found_windows(ids: pa.Array, keys: np.ndarray, counts: np.ndarray, shingles: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
        runs = np.concatenate([shingles[a:b] for a, b in zip(first, last, strict=True)])
        return pa.RecordBatch.from_arrays([ids, _lists(keys, np.append(0, np.cumsum(counts))), _lists(runs, np.append(0, np.cumsum(last - first)))], ["id", "keys", "window"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, offsets = shingle_hashes(*word_hashes(part.column("text")), width)
                if not len(shingles):
                    continue
                starts, ends = _blocks(offsets, LEAST)
                if 0 in classes:
                    text = np.repeat(np.arange(part.num_rows), np.diff(ends))
                    last = np.minimum(starts + 2 * LEAST, offsets[text + 1])
                    hit = known(shingles)
                    before = np.append(0, np.cumsum(hit))
                    counts = before[last] - before[starts]
                    found = np.flatnonzero(counts)
                    if len(found):
                        keys = np.concatenate([shingles[a:b][hit[a:b]] for a, b in zip(starts[found], last[found], strict=True)])
                        yield found_windows(part.column("id").take(pa.array(text[found])), keys, counts[found], shingles, starts[found], last[found])
                longer = [c for c in classes if c]
                if longer:
                    smallest = np.stack([np.minimum.reduceat(mix(shingles ^ salt), starts) for salt in salts])
                for size_class in longer:
                    joined, windows = _blocks(ends, 1 << size_class)
                    least = np.minimum.reduceat(smallest, joined, axis=1)
                    text = np.repeat(np.arange(part.num_rows), np.diff(windows))
                    alone = np.append(text[1:] != text[:-1], True)
                    least = np.where(alone, least, np.minimum(least, np.roll(least, -1, 1)))
                    keys = _keys(least, size_class, salts[:, None])
                    hit = known(keys)
                    found = np.flatnonzero(hit.any(0))
                    if len(found):
                        first = offsets[text[found]] + (found - windows[text[found]]) * (LEAST << size_class)
                        last = np.minimum(first + 2 * (LEAST << size_class), offsets[text[found] + 1])
                        yield found_windows(part.column("id").take(pa.array(text[found])), keys.T[found][hit.T[found]], hit.sum(0)[found], shingles, first, last)

    kind = docs.schema["id"].dataType.simpleString()
    windows = docs.mapInArrow(search, f"id {kind}, keys array<long>, window array<long>")
    shared = F.size(F.array_intersect("window", "item")) / F.size(F.array_distinct("item"))
    return (
        windows.select("id", "window", F.explode(F.array_distinct("keys")).alias("key"))
        .join(sketches.select("item_id", "item", F.explode("keys").alias("key")), "key")
        .select("id", "item_id", shared.alias("containment"))
        .where(F.col("containment") >= containment)
        .groupBy(F.col("id").alias(id_column), "item_id")
        .agg(F.max("containment").alias("containment"))
    )
