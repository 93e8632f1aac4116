"""Text quality by naive Bayes support vectors: n-gram indicators scaled by class log-count ratios, with a linear hinge loss."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.training import fit_logistic, labelled_sample, sigmoid
from streamlens.llm.words import shingle_hashes, slices, utf8, word_hashes

#: Kinds of characters: 1 lower-case or not ASCII, 2 upper-case, 3 digit, 4 word equal to the one before, then single marks.
_KINDS = np.full(256, 31, np.uint8)
_KINDS[128:], _KINDS[ord("a") : ord("z") + 1], _KINDS[ord("A") : ord("Z") + 1], _KINDS[ord("0") : ord("9") + 1] = 1, 1, 2, 3
for _kind, _mark in enumerate(" \n.,!?'\"-|#$%&*():;/<>=@_+", 5):
    _KINDS[ord(_mark)] = min(_kind, 31)
#: Kinds in an n-gram; 0 stands before the start of a text.
GRAM = 4
#: Words and pairs of words are features as well, numbered by so many bits of their hash, above the n-grams of kinds.
WORD_BITS = 20
FEATURE_BITS = max(WORD_BITS, 5 * GRAM) + 1


def shape_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """n-grams of the kinds of characters, runs of letters or digits as one, with the number of the text of each."""
    data, offsets = utf8(texts)
    kinds = _KINDS[data]
    hashes, words = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    begins = np.append(True, (kinds[1:] != kinds[:-1]) | (kinds[1:] > 3) | (text[1:] != text[:-1]))[: len(kinds)]
    letters = kinds <= 3
    starts = np.flatnonzero(letters & np.append(True, ~letters[:-1] | (text[1:] != text[:-1]))[: len(kinds)])
    if len(starts) == len(hashes):
        again = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
        again[words[:-1][words[:-1] < len(hashes)]] = False
        kinds = kinds.copy()
        kinds[starts[again]] = 4
    kinds, text = kinds[begins].astype(np.int64), text[begins]
    grams = kinds.copy()
    for k in range(1, GRAM):
        same = np.append(np.zeros(min(k, len(text)), bool), text[k:] == text[:-k])[: len(text)]
        grams += np.where(same, np.append(np.zeros(k, np.int64), kinds[:-k])[: len(text)], 0) << (5 * k)
    return grams, text


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of kinds, words and pairs of words of each text, with the number of the text of each, in ascending order."""
    grams, text = shape_grams(texts)
    words, offsets = word_hashes(texts)
    pairs, pair_offsets = shingle_hashes(words, offsets, 2)
    numbers = [grams, *((x >> np.uint64(64 - WORD_BITS)).astype(np.int64) | 1 << (FEATURE_BITS - 1) for x in (words, pairs))]
    owners = [text, *(np.repeat(np.arange(len(texts)), np.diff(x)) for x in (offsets, pair_offsets))]
    found = np.unique(np.concatenate(owners) << FEATURE_BITS | np.concatenate(numbers))
    return found & ((1 << FEATURE_BITS) - 1), found >> FEATURE_BITS


@dataclass
class QualityModel:
    """Feature number of each n-gram (or -1), their weights, the intercept, and the map from margin to probability."""

    places: np.ndarray
    weights: np.ndarray
    intercept: float
    scale: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        found, text = features(texts)
        at = self.places[found]
        return np.bincount(text[at >= 0], self.weights[at[at >= 0]], len(texts)) + self.intercept

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.margins(texts) * self.scale[0] + self.scale[1])


def fit_hinge(rows: list[np.ndarray], values: np.ndarray, truth: np.ndarray, cost: float = 0.1, passes: int = 10, seed: int = 1) -> np.ndarray:
    """Weights (the intercept last) of a linear support vector machine, by dual coordinate descent.

    `rows` lists the features of each example, which have these values; `truth` is -1 or 1.
    """
    weights, intercept = np.zeros(len(values)), 0.0
    dual = np.zeros(len(rows))
    norms = [float(values[row] @ values[row]) + 1 for row in rows]
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for k in rng.permutation(len(rows)):
            row = rows[k]
            slope = truth[k] * (float(weights[row] @ values[row]) + intercept) - 1
            new = min(max(dual[k] - slope / norms[k], 0.0), cost)
            if new != dual[k]:
                weights[row] += (new - dual[k]) * truth[k] * values[row]
                intercept += (new - dual[k]) * truth[k]
                dual[k] = new
    return np.append(weights * values, intercept)


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, least: int = 3) -> QualityModel:
    """A model of labels (doc_id, quality 0 or 1) from at most `sample` documents; features in under `least` don't count.

    Features are n-grams of the kinds of characters, which show the form of a text, and its words and pairs of words. A
    fifth of the documents is kept back to turn margins into probabilities. Repeated rows of a label count once.
    """
    rows = labelled_sample(docs, labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality is not null"), sample)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, text = features(part.column("text"))
                ends = np.searchsorted(text, np.arange(part.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("quality"), lists], ["id", "quality", "grams"])

    table = rows.mapInArrow(grams, f"id {rows.schema['id'].dataType.simpleString()}, quality int, grams array<int>").toArrow()
    order = pc.sort_indices(table, [("id", "ascending")]).to_numpy()
    good = table["quality"].to_numpy()[order] == 1
    # All features in one array, of which the documents are slices, so that the driver holds them once.
    lists = table["grams"].combine_chunks()
    found, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    of_good = np.repeat(table["quality"].to_numpy() == 1, np.diff(ends))
    counts = np.stack([np.bincount(found[of_good == which], minlength=1 << FEATURE_BITS) for which in (False, True)])
    kept = np.flatnonzero(counts.sum(0) >= least)
    places = np.full(counts.shape[1], -1, np.int32)
    places[kept] = np.arange(len(kept))
    bad, fine = (x[kept] + 1 for x in counts)
    ratios = np.log(fine / fine.sum()) - np.log(bad / bad.sum())
    known = places[found] >= 0
    ends = np.append(0, np.cumsum(known))[ends]
    found = places[found[known]]
    del table, lists, known, of_good
    rows = [found[ends[k] : ends[k + 1]] for k in order]
    apart = np.arange(len(rows)) % 5 == 0
    truth = np.where(good, 1.0, -1.0)
    weights = fit_hinge([row for row, out in zip(rows, apart, strict=True) if not out], ratios, truth[~apart])
    model = QualityModel(places, weights[:-1], float(weights[-1]), np.array([1.0, 0.0]))
    margins = np.array([weights[row].sum() + weights[-1] for row, out in zip(rows, apart, strict=True) if out])
    if len(set(good[apart])) == 2:
        scale = fit_logistic(margins[:, None], good[apart].astype(float))
        model.scale = np.array([max(scale[0], 1e-3), scale[1]])
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id and `score`, the probability of good quality, for every row. Whole texts count; null is like an empty text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(model.score(part.column("text")))], ["id", "score"])

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return docs.mapInArrow(score, f"id {docs.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)
