"""Each operator applied to its whole table: functions of (spark, data_dir) that return a DataFrame."""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.bpe import decode, encode
from streamlens.llm.decontaminate import contaminated
from streamlens.llm.importance import importance_ranks
from streamlens.llm.licenses import scan_licenses
from streamlens.llm.neardup import near_duplicate_classes
from streamlens.llm.pseudonyms import pseudonymize
from streamlens.llm.quality import score_quality, train_quality
from streamlens.llm.sharding import shuffle_into_shards
from streamlens.llm.topk import exact_top_k, quantize
from streamlens.llm.toxicity import score_toxicity, train_chain
from streamlens.llm.urls import judge_urls
from streamlens.llm.vantage import nearest_by_cosine

#: Hosts and path prefixes with whether they are allowed.
URL_RULES = {"com/": True, "example.com/en/": False, "www.example.com/en/": True, "net/es/": False, "net/fr/": False}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_content(folder: str | None = None) -> str:
    """The lower-case word tokenizer of the folder, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def pseudonym_key() -> str:
    """The key that links and undoes pseudonyms: PSEUDONYM_KEY, or a new one that nobody knows, which links values within this run only."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order in eight shards whose row counts differ by one at most.

    `size` is the text's bytes plus 1, `text_crc32` its checksum (0 for null), `law` names what is kept equal.
    """
    docs = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return shuffle_into_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", "law", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, by inner product of components in whole 64ths, of every vector whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", quantize(F.col("embedding"), 64).alias("vector"))
    return exact_top_k(vectors, F.col("vec_id") % 20 == 0, 20).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read(spark, data_dir, "documents"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicate_classes(read(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    return judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a chain trained on the labelled ones."""
    docs = read(spark, data_dir, "documents")
    return score_toxicity(docs, train_chain(docs, read(spark, data_dir, "labels")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document. A fifth of the documents, by checksum of the id, is held out from training."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_quality(docs, read(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item that they hold."""
    return contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of their ids and of the text decoded from them."""
    tokenizer = tokenizer_content()
    rows = decode(encode(read(spark, data_dir, "documents").select("doc_id", "text"), tokenizer), tokenizer)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms, and how many values were."""
    return pseudonymize(read(spark, data_dir, "documents"), pseudonym_key(), count_column="n_replaced")


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document is like the benchmark texts, and the quarter of the longer ones drawn by that."""
    return importance_ranks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors by cosine of every vector whose id is divisible by 50."""
    return nearest_by_cosine(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
