"""Near-duplicate documents by weighted MinHash: consistent weighted samples of TF-IDF shingles, banded and verified."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import connected_components
from streamlens.llm.words import distinct_by_text, mix, shingle_hashes, slices, word_hashes
from streamlens.session import checkpoint_root, job_folder

#: Document frequencies are kept by hash of the shingle in so many buckets, whatever the size of the corpus.
BUCKET_BITS = 16
#: Random draws are shared by shingles that agree in so many hash bits; ties between those go by the rest of the hash.
DRAW_BITS = 14
#: Logarithms of weights are rounded to steps of 1/8, from -2.
LEVEL_STEPS, LEVEL_LEAST, LEVELS = 8, -2.0, 160
#: A pair's texts are compared unless its share of equal samples is so far below the similarity: over five deviations of 48 samples.
SLACK = 0.3
#: A task compares blocks of about so many texts, or so many bytes of text.
BLOCK, BLOCK_BYTES = 2000, 64_000_000
#: Smaller groups of texts are compared together, up to so many bytes of text.
PART_BYTES = 1_000_000


@dataclass
class WeightedShingles:
    """TF-IDF weights of the shingles of a text, the same wherever a shingle occurs as often."""

    width: int
    idf: np.ndarray = field(default_factory=lambda: np.ones(1 << BUCKET_BITS))

    @classmethod
    def of_corpus(cls, docs: DataFrame, text: str, width: int) -> WeightedShingles:
        """Count in how many documents each bucket's shingles occur; one array of fixed size reaches the driver."""

        def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(1 << BUCKET_BITS, np.int64)
            for batch in batches:
                for part in slices(batch, text):
                    shingles, _, _ = distinct_by_text(*shingle_hashes(*word_hashes(part.column(text)), width))
                    found += np.bincount((shingles >> np.uint64(54 - BUCKET_BITS)).astype(np.int64), minlength=len(found))
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], ["bucket", "n"])

        rows = docs.select(text).mapInArrow(buckets, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
        counts = np.ones(1 << BUCKET_BITS)
        counts[rows["bucket"].to_numpy(int)] = rows["n"].to_numpy(float)
        # Halfway between no weighting and the plain logarithm: copies make their own shingles common, and shall still be alike.
        return cls(width, (1 + np.log(counts.sum() / counts) / np.log(len(counts))) / 2)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct shingles, their weights, and the offsets of the texts in them."""
        shingles, counts, offsets = distinct_by_text(*shingle_hashes(*word_hashes(texts), self.width))
        return shingles, counts * self.idf[(shingles >> np.uint64(54 - BUCKET_BITS)).astype(np.int64)], offsets


class ConsistentSamples:
    """Improved consistent weighted sampling: two texts draw the same sample with the probability of their weighted Jaccard."""

    def __init__(self, count: int, seed: int):
        rng = np.random.default_rng(seed)
        shape, scale, shift = rng.gamma(2, 1, 1 << DRAW_BITS), rng.gamma(2, 1, 1 << DRAW_BITS), rng.random(1 << DRAW_BITS)
        logs = (np.arange(LEVELS) / LEVEL_STEPS + LEVEL_LEAST)[:, None]
        steps = np.floor(logs / shape + shift)
        _, ranks = np.unique(np.log(scale) - shape * (steps - shift) - shape, return_inverse=True)
        self.ranks = ranks.reshape(-1).astype(np.uint64) << np.uint64(42)
        self.factors = rng.integers(1, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)
        self.salts = rng.integers(0, 1 << 63, count, np.uint64)

    def of(self, shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """For each hash function, the sample of every text; `starts` are the offsets of texts that have shingles."""
        levels = np.rint((np.log(weights) - LEVEL_LEAST) * LEVEL_STEPS).clip(0, LEVELS - 1).astype(np.int64) << DRAW_BITS
        for factor, salt in zip(self.factors, self.salts, strict=True):
            hashes = (shingles ^ salt) * factor
            draws = self.ranks[levels + (hashes >> np.uint64(64 - DRAW_BITS)).astype(np.int64)]
            yield np.minimum.reduceat(draws | (hashes >> np.uint64(22)), starts)


def _sketches(docs: DataFrame, weigh: WeightedShingles, bands: int, rows: int, seed: int) -> DataFrame:
    """Id, digest and bytes of the text, a hash for each band and a byte for each sample; a text without words has no bands or samples."""
    samples = ConsistentSamples(bands * rows, seed)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, weights, offsets = weigh.of(part.column("text"))
                full = np.flatnonzero(np.diff(offsets))
                hashes = np.zeros((len(full), bands), np.uint64)
                short = np.zeros((len(full), bands * rows), np.int8)
                if len(full):
                    for k, drawn in enumerate(samples.of(shingles, weights, offsets[full])):
                        hashes[:, k // rows] = mix(hashes[:, k // rows] + drawn)
                        short[:, k] = (mix(drawn) >> np.uint64(56)).astype(np.uint8).view(np.int8)
                ends = np.zeros(part.num_rows + 1, np.int32)
                ends[full + 1] = 1
                ends = np.cumsum(ends, dtype=np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends * x.shape[1]), pa.array(x.reshape(-1))) for x in (hashes.view(np.int64), short)]
                yield pa.RecordBatch.from_arrays([*(part.column(x) for x in ("id", "digest", "bytes")), *lists], ["id", "digest", "bytes", "bands", "samples"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("*", F.md5("text").alias("digest"), F.octet_length("text").cast("long").alias("bytes")).mapInArrow(sketch, f"id {kind}, digest string, bytes long, bands array<long>, samples array<tinyint>")


def _alike(rows: pa.Table, weigh: WeightedShingles, similarity: float, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """A row and those that are similar to it, for rows of whole groups in order; rows already in one class are not compared.

    Only a row that `visits` is compared, with those at `home`. Rows that share an earlier bucket too are compared there.
    """
    parts = [weigh.of(part.column("text")) for batch in rows.select(["text"]).combine_chunks().to_batches() for part in slices(batch, "text")]
    shingles, weights = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(part[2]) for part in parts]))])
    totals = np.add.reduceat(weights, offsets[:-1])
    bands, samples = (rows[x].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1) for x in ("bands", "samples"))
    classes = rows["class"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    group, band, visits, home = (rows[x].to_numpy() for x in ("group", "band", "visits", "home"))
    edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [rows.num_rows]])
    for start, end in itertools.pairwise(edges):
        _, codes = np.unique(shingles[offsets[start] : offsets[end]], return_inverse=True)
        own = np.zeros(len(codes))
        for k in start + np.flatnonzero(visits[start:end]):
            others = start + np.flatnonzero((classes[start:end] != classes[k]) & home[start:end] & (~visits[start:end] | (np.arange(start, end) > k)))
            others = others[np.count_nonzero(samples[others] == samples[k], axis=1) >= least]
            others = others[~(bands[others, : band[k]] == bands[k, : band[k]]).any(axis=1)]
            if not len(others):
                continue
            sizes = offsets[others + 1] - offsets[others]
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1]) + np.repeat(offsets[others] - ends + sizes, sizes)
            mine = slice(offsets[k], offsets[k + 1])
            own[codes[mine.start - offsets[start] : mine.stop - offsets[start]]] = weights[mine]
            shared = np.add.reduceat(np.minimum(own[codes[at - offsets[start]]], weights[at]), ends - sizes)
            own[:] = 0
            found = others[shared >= similarity * (totals[k] + totals[others] - shared)]
            if len(found):
                yield k, found
                classes[start:end][np.isin(classes[start:end], classes[found])] = classes[k]


def _links(rows: DataFrame, weigh: WeightedShingles, similarity: float, least: float) -> DataFrame:
    """Pairs (low, high) of similar texts of a group, enough to connect all texts of the group that similar pairs connect."""

    def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Tables of about `PART_BYTES` of text, or one larger group, that end where a group ends."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                group = part.column("group").to_numpy()
                cut = int(np.searchsorted(group, group[-1]))
                if held and (cut or held[-1].column("group")[-1].as_py() != group[0]):
                    yield pa.Table.from_batches([*held, part.slice(0, cut)])
                    held = []
                elif cut:
                    yield pa.Table.from_batches([part.slice(0, cut)])
                held.append(part.slice(cut))
        if held:
            yield pa.Table.from_batches(held)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            found = list(_alike(table, weigh, similarity, least))
            if found:
                low, high = np.repeat([k for k, _ in found], [len(x) for _, x in found]), np.concatenate([x for _, x in found])
                yield pa.RecordBatch.from_arrays([table["id"].take(pa.array(x)).combine_chunks() for x in (low, high)], ["low", "high"])

    kind = rows.schema["id"].dataType.simpleString()
    rows = rows.select("group", "band", "id", "class", "visits", "home", "bands", "samples", "text")
    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(compare, f"low {kind}, high {kind}")


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, similarity: float = 0.8, bands: int = 12, rows: int = 4, seed: int = 1
) -> DataFrame:
    """One row per input row: its id and `class_id`, the smallest id of its class of equal and similar texts.

    Texts are alike if the weighted Jaccard similarity of their `width`-word shingles is at least `similarity`; a class
    is a connected component of such links. Case does not count. Equal texts are one class before any comparison.

    Similar texts share the bucket of a band with a chance of over 0.99, and no link between texts of a bucket is lost: each
    is compared with all others that are not in its class yet. A bucket of more than `BLOCK` texts is first compared in
    blocks. Then its largest class is known, and only the texts outside that class are compared with the whole bucket,
    again in blocks. So a task holds two blocks at most, and a large group of copies takes work in proportion to its size.

    Null texts are alone; texts without words are like equal texts only. Without rows the result is empty. Other columns
    are ignored. Ids are compared by value and name one text each; repeated rows get the same class. The checkpoint
    folder gets a sketch of each row and the texts that are compared.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.lower(text_column).alias("text"))
    weigh = WeightedShingles.of_corpus(docs, "text", width)
    sketched = _sketches(docs, weigh, bands, rows, seed).checkpoint()
    firsts = [F.first(x).alias(x) for x in ("bytes", "bands", "samples")]
    texts = sketched.where("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("id"), *firsts).checkpoint()
    spark, folder, steps = docs.sparkSession, job_folder(docs.sparkSession, "near-duplicates"), count()

    def written(rows: DataFrame) -> DataFrame:
        """The rows as a table, whose known size lets Spark choose how to join it."""
        path = f"{folder}/{next(steps)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def blocks(rows: str, size: str) -> Column:
        return F.ceil(F.greatest(F.expr(rows) / BLOCK, F.expr(size) / BLOCK_BYTES))

    def block(salt: str, most: str) -> Column:
        return F.pmod(F.xxhash64("id", "band", F.lit(salt)), most)

    members = texts.select("id", "bytes", F.posexplode("bands").alias("band", "bucket"))
    buckets = written(members.groupBy("band", "bucket").agg(F.count("*").alias("n"), blocks("count(*)", "sum(bytes)").alias("blocks")).where("n > 1").drop("n"))
    of_text = members.join(buckets, ["band", "bucket"]).groupBy("id").agg(F.collect_list(F.struct("band", "bucket", "blocks")).alias("buckets"))
    compared = written(docs.join(texts.drop("digest", "bytes").join(of_text, "id"), "id").dropDuplicates(["id"]))
    compared = compared.select("*", F.explode("buckets").alias("in")).select("id", "text", "bands", "samples", "in.*")
    least = (similarity - SLACK) * bands * rows

    always = [F.lit(True).alias(x) for x in ("visits", "home")]
    grouped = compared.select("*", F.xxhash64("band", "bucket", block("home", "blocks")).alias("group"), F.col("id").alias("class"), *always)
    links = written(_links(grouped, weigh, similarity, least))
    classes = written(connected_components(links, "low", "high"))
    if not buckets.where("blocks > 1").isEmpty():
        named = compared.where("blocks > 1").join(classes.withColumnRenamed("node", "id"), "id", "left").withColumn("class", F.coalesce("component", "id"))
        sizes = named.groupBy("band", "bucket", "class").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
        rest = sizes.groupBy("band", "bucket").agg(F.max(F.struct("n", "class", "bytes")).alias("most"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
        rest = written(rest.where("n > most.n").select("band", "bucket", F.col("most.class").alias("largest"), blocks("n - most.n", "bytes - most.bytes").alias("guests")))
        named = named.join(rest, ["band", "bucket"])
        every = lambda most: F.explode(F.sequence(F.lit(0).cast("long"), F.col(most) - 1))
        at_home = named.select("*", block("home", "blocks").alias("at"), every("guests").alias("guest"), F.lit(False).alias("visits"), F.lit(True).alias("home"))
        visiting = named.where("class != largest").select("*", every("blocks").alias("at"), block("guest", "guests").alias("guest"), F.lit(True).alias("visits"), F.lit(False).alias("home"))
        both = at_home.unionByName(visiting).withColumn("group", F.xxhash64("band", "bucket", "at", "guest"))
        links = links.union(written(_links(both, weigh, similarity, least)))
        classes = written(connected_components(links, "low", "high"))

    of_text = texts.select("digest", F.col("id").alias("node")).join(classes, "node", "left")
    return (
        sketched.select("id", "digest", F.coalesce("digest", F.concat(F.lit("id "), F.col("id").cast("string"))).alias("key"))
        .join(of_text.select(F.col("digest").alias("key"), F.coalesce("component", "node").alias("class")), "key", "left")
        .select(F.col("id").alias(id_column), F.coalesce("class", "id").alias("class_id"))
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """One row of each class of near duplicates, that with the smallest id, with all columns.

    Of repeated rows one stays. Rows without an id can't be told apart and all stay.
    """
    classes = near_duplicate_classes(docs, id_column, **settings).where(F.col(id_column) == F.col("class_id"))
    kept = classes.groupBy(F.col(id_column).alias("kept_id")).agg(F.count("*").alias("kept_rows"))
    rows = docs.join(kept, F.col(id_column) == F.col("kept_id"))
    once = rows.where("kept_rows = 1").select(docs.columns)
    return once.union(rows.where("kept_rows > 1").dropDuplicates(["kept_id"]).select(docs.columns)).union(docs.where(F.col(id_column).isNull()))
