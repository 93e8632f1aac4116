"""Toxicity categories by a classifier chain: each linear model also sees what the earlier ones predict."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.training import fit_logistic, labelled_sample, sigmoid
from streamlens.llm.words import distinct_by_text, slices, word_hashes
from streamlens.session import checkpoint_root

#: Words that put a toxic training document in a category; the last category of the chain is toxicity as labelled.
CATEGORIES = {
    "insult": ["idiot", "moron", "loser", "clown", "scum", "fool", "imbecile"],
    "contempt": ["stupid", "pathetic", "worthless", "disgusting", "trash", "garbage", "useless"],
}
FOLDS = 3
#: Words count whole and by so many first bytes, so that inflected forms which no training document holds still count.
STEM = 5


def _words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every text its words and then their stems, as hashes, with the offsets of the texts in them."""
    (words, offsets), (stems, _) = word_hashes(texts), word_hashes(texts, STEM)
    both = np.concatenate([words, stems])
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return both[np.argsort(np.concatenate([text, text]), kind="stable")], 2 * offsets


@dataclass
class Chain:
    """Models in the order of the categories; a model's weights are for the words, the earlier categories and 1."""

    words: np.ndarray
    categories: list[str]
    models: list[np.ndarray]

    def features(self, texts: pa.Array) -> np.ndarray:
        """Which of the chain's words each text holds."""
        words, offsets = _words_and_stems(texts)
        found = np.zeros((len(texts), len(self.words)))
        if len(words) and len(self.words):
            at = np.minimum(np.searchsorted(self.words, words >> np.uint64(10)), len(self.words) - 1)
            hit = np.flatnonzero(self.words[at] == words >> np.uint64(10))
            found[np.searchsorted(offsets, hit, "right") - 1, at[hit]] = 1
        return found

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Probability of each category, by column."""
        for model in self.models:
            features = np.column_stack([features, sigmoid(features @ model[:-1] + model[-1])])
        return features[:, len(self.words) :]


def train_chain(docs: DataFrame, labels: DataFrame, sample: int = 20_000, most_words: int = 200) -> Chain:
    """A chain from labels (doc_id, toxic 0 or 1), trained on at most `sample` documents; rows without a label don't count.

    Words and stems are the `most_words` that tell toxic documents apart best, by a chi-square test. The later models are trained
    with the predictions that models of the other folds make for a document, as its own labels would make them too good.
    """
    checkpoint_root(docs.sparkSession)
    rows = labelled_sample(docs, labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null"), sample)

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, _, offsets = distinct_by_text(*_words_and_stems(part.column("text")))
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(words.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("toxic"), lists], ["id", "toxic", "words"])

    known = rows.mapInArrow(distinct_words, f"id {rows.schema['id'].dataType.simpleString()}, toxic int, words array<long>").checkpoint()
    toxic, total = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    counts = known.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("hits"), F.count("*").alias("n"))
    expected = F.col("n") * (toxic / max(1, total))
    gain = (F.col("hits") - expected) ** 2 / (expected + 1)
    chosen = counts.where(F.col("n") >= 3).orderBy(F.desc(gain), "word").limit(most_words).where(gain > 10).select("word")
    words = np.sort(chosen.toPandas()["word"].to_numpy(np.int64)).view(np.uint64)

    terms = {name: (word_hashes(pa.array([" ".join(x)]))[0] >> np.uint64(10)).view(np.int64).tolist() for name, x in CATEGORIES.items()}
    wanted = F.array(*[F.lit(int(x)) for x in words.view(np.int64)]).cast("array<long>")
    table = known.select("id", "toxic", F.array_intersect("words", wanted).alias("words"), *[F.arrays_overlap("words", F.array(*map(F.lit, x))).cast("int").alias(name) for name, x in terms.items()])
    table = table.orderBy("id").toPandas()
    features = np.zeros((len(table), len(words)))
    for row, found in zip(features, table["words"], strict=True):
        row[np.searchsorted(words, np.asarray(found, np.int64).view(np.uint64))] = 1
    truth = table["toxic"].to_numpy(float)
    fold = np.arange(len(table)) % FOLDS
    models = []
    for name in [*CATEGORIES, "toxic"]:
        target = truth * table[name].to_numpy(float)
        models.append(fit_logistic(features, target))
        apart = np.zeros(len(table))
        for k in range(FOLDS):
            model = fit_logistic(features[fold != k], target[fold != k])
            apart[fold == k] = sigmoid(features[fold == k] @ model[:-1] + model[-1])
        features = np.column_stack([features, apart])
    return Chain(words, [*CATEGORIES, "toxic"], models)


def score_toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, the probability of each category (p_...), and `toxic`, whether the last one reaches the threshold, for every row.

    Whole texts count. Null and empty texts have no words and get the chain's base rates.
    """
    names = [f"p_{x}" for x in chain.categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                chances = chain.predict(chain.features(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, chances.T), pa.array(chances[:, -1] >= threshold)], ["id", *names, "toxic"])

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, {', '.join(f'{x} double' for x in names)}, toxic boolean"
    return docs.mapInArrow(score, schema).withColumnRenamed("id", id_column)


def without_toxic(docs: DataFrame, chain: Chain, threshold: float = 0.1, text_column: str = "text") -> DataFrame:
    """The rows whose toxicity stays under the threshold, with all columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                yield part.filter(pa.array(chain.predict(chain.features(part.column(text_column)))[:, -1] < threshold))

    return docs.mapInArrow(keep, docs.schema)
