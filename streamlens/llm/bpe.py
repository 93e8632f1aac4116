"""Byte-pair encoding of whole tables: each merge is applied at once wherever its pair occurs among a partition's words."""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from streamlens.llm.words import slices

#: White space by Unicode. Python's own split() also cuts at these four control characters.
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_CONTROL = re.compile("[\x1c-\x1f]")
#: Words that a task encodes together, and words that it keeps before it starts a new list.
TOGETHER, KEPT = 120_000, 400_000


def _joined(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of values with these numbers, end to end, and their lengths."""
    sizes = lengths[numbers]
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[numbers] - ends + sizes, sizes)], sizes


def token_strings(content: str) -> list[str]:
    """The string of every token id of a tokenizer file; ids without a token have an empty one."""
    description = json.loads(content)
    numbered = description["model"]["vocab"] | {x["content"]: x["id"] for x in description["added_tokens"]}
    tokens = [""] * (1 + max(numbered.values()))
    for token, number in numbered.items():
        tokens[number] = token
    return tokens


class PairMerges:
    """The merges of a tokenizer file (BPE with a word-end suffix), applied through an index of where each pair occurs."""

    def __init__(self, content: str):
        description = json.loads(content)
        model = description["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or description["decoder"] is not None:
            raise ValueError("the tokenizer file must hold BPE merges with a word-end suffix and no decoder")
        self.tokenizer = Tokenizer.from_str(content)
        vocabulary = model["vocab"]
        special = {x["content"]: x["id"] for x in description["added_tokens"]}
        self.special = special
        self.split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.size = 1 + max([*vocabulary.values(), *special.values()])
        splits = [x for x in description["pre_tokenizer"].get("pretokenizers", []) if x["type"] == "Split"]
        cuts = len(splits) == 1 and splits[0]["behavior"] == "Removed" and splits[0]["invert"] and "Lowercase" in str(description["normalizer"])
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"]) if cuts else None
        alphabet = {ord(x): k for x, k in vocabulary.items() if len(x) == 1}
        self.inner, self.last = np.zeros((2, max(alphabet) + 1), np.int64)
        for letter, number in alphabet.items():
            self.inner[letter], self.last[letter] = number, vocabulary[chr(letter) + model["end_of_word_suffix"]]
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        codes = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs])
        self.made = np.array([vocabulary[a + b] for a, b in pairs])
        self.double = np.array([a == b for a, b in pairs])
        self.ranks = np.argsort(codes, kind="stable")
        self.codes = codes[self.ranks]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, or -1."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.codes, wanted), len(self.codes) - 1)
        return np.where((self.codes[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], -1)

    def merge(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the letters of words until no pair has a rank; `starts` are the offsets of the words.

        Returns the tokens that are left and their places among the letters.
        """
        size = len(tokens)
        # One place behind the last stands for "no neighbour".
        tokens = np.append(tokens, -1)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        before[starts], after[starts[1:] - 1], after[size - 1 :] = size, size, size
        rank = np.append(self._rank(tokens[:-1], tokens[after[:-1]]), -1)
        alive = np.ones(size, bool)
        places: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            at = at[rank[at] >= 0]
            at = at[np.argsort(rank[at], kind="stable")]
            ranks = rank[at]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)], strict=True):
                if first < last:
                    r = int(ranks[first])
                    if r not in places:
                        heapq.heappush(active, r)
                    places[r].append(at[first:last])

        index(np.arange(size))
        while active:
            r = heapq.heappop(active)
            at = places.pop(r)
            at = np.sort(np.concatenate(at))
            at = at[(rank[at] == r) & np.append(True, at[1:] != at[:-1])]
            if self.double[r] and len(at) > 1:
                # In a run such as aaaa, every second pair counts.
                run = np.append(False, after[at[:-1]] == at[1:])
                order = np.arange(len(at))
                at = at[(order - np.maximum.accumulate(np.where(run, 0, order))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            tokens[at] = self.made[r]
            alive[gone], rank[gone] = False, -1
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            changed = np.concatenate([at, left[left < size]])
            rank[changed] = self._rank(tokens[changed], tokens[after[changed]])
            index(changed)
        kept = np.flatnonzero(alive)
        return tokens[kept], kept

    def _pieces(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """Pieces within which pairs merge, spelt in the byte alphabet, and the number of the word of each, ascending."""
        simple = np.fromiter((x.isascii() and x.isprintable() for x in words), bool, len(words)) & (self.pattern is not None)
        plain, other = np.flatnonzero(simple), np.flatnonzero(~simple)
        # Printable ASCII is spelt as it is, and the file's own pattern means the same to Python.
        quick = self.pattern.findall(" ".join([words[k] for k in plain]).lower()) if len(plain) else []
        lengths = np.cumsum([0, *map(len, quick)])
        ends = np.cumsum([len(words[k]) for k in plain])
        if len(plain) and lengths[-1] != ends[-1]:
            raise ValueError("the tokenizer's pattern skips characters")
        text = self.tokenizer.normalizer.normalize_str(" ".join([words[k] for k in other]))
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(text) if text else []
        starts = np.cumsum([len(x) + 1 for x in text.split(" ")])
        owners = np.concatenate([plain[np.searchsorted(ends, lengths[:-1], "right")], other[np.searchsorted(starts, np.array([x[0] for _, x in found], int), "right")]])
        order = np.argsort(owners, kind="stable")
        pieces = [*quick, *(x for x, _ in found)]
        return [pieces[k] for k in order.tolist()], owners[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words without white space, end to end, and how many each has."""
        parts, owners, fixed = [], [], []
        for k, word in enumerate(words):
            if self.split_special and "<" in word and self.split_special.search(word):
                for part in filter(None, self.split_special.split(word)):
                    fixed.append(self.special.get(part, -1))
                    parts.append("" if part in self.special else part)
                    owners.append(k)
            else:
                parts.append(word)
                owners.append(k)
                fixed.append(-1)
        owners, fixed = np.array(owners, int), np.array(fixed, int)
        plain = np.flatnonzero(fixed < 0)
        pieces, part = self._pieces([parts[k] for k in plain])
        ids, order = np.zeros(0, np.int64), np.zeros(0, int)
        if pieces:
            number: defaultdict[str, int] = defaultdict(count().__next__)
            numbers = np.fromiter(map(number.__getitem__, pieces), int, len(pieces))
            letters = np.frombuffer("".join(number).encode("utf-32-le"), np.uint32)
            lengths = np.fromiter(map(len, number), int, len(number))
            starts = np.cumsum(lengths) - lengths
            tokens = self.inner[letters]
            tokens[starts + lengths - 1] = self.last[letters[starts + lengths - 1]]
            merged, places = self.merge(tokens, starts)
            firsts = np.append(np.searchsorted(places, starts), len(places))
            ids, sizes = _joined(merged, firsts[:-1], np.diff(firsts), numbers)
            order = np.repeat(plain[part], sizes)
        special = np.flatnonzero(fixed >= 0)
        if len(special):
            ids, order = np.concatenate([ids, fixed[special]]), np.concatenate([order, special])
            by_part = np.argsort(order, kind="stable")
            ids, order = ids[by_part], order[by_part]
        return ids.astype(np.int32), np.bincount(owners[order], minlength=len(words))


class _Vocabulary:
    """Words of a partition met so far, by number, with their token ids."""

    def __init__(self, merges: PairMerges):
        self.merges = merges
        self.clear()

    def clear(self) -> None:
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.known, self.ids, self.lengths = 0, np.zeros(0, np.int32), np.zeros(0, np.int64)

    def numbers(self, text: str) -> np.ndarray:
        words = [x for x in _SPACE.split(text) if x] if _CONTROL.search(text) else text.split()
        return np.fromiter(map(self.number.__getitem__, words), np.int32, len(words))

    def learn(self) -> None:
        words = list(self.number)[self.known :]
        found = [self.merges.encode_words(words[k : k + TOGETHER]) for k in range(0, len(words), TOGETHER)]
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        self.lengths = np.concatenate([self.lengths, *(lengths for _, lengths in found)])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.known = len(self.number)

    def lists(self, texts: list[np.ndarray]) -> pa.ListArray:
        numbers = np.concatenate(texts)
        ids, lengths = _joined(self.ids, self.starts, self.lengths, numbers)
        cuts = np.append(0, np.cumsum(lengths))[np.cumsum([0, *map(len, texts)])]
        return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids))


def encode(docs: DataFrame, tokenizer: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """The table with its text column replaced by the token ids of the whole text, without special tokens added.

    `tokenizer` is the content of a tokenizers file, a few MB. Null and empty texts have an empty list. Every row is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Vocabulary(PairMerges(shared.value))
        for batch in batches:
            parts = list(slices(batch, text_column))
            numbers = [[words.numbers(text or "") for text in part.column(text_column).to_pylist()] for part in parts]
            words.learn()
            for part, texts in zip(parts, numbers, strict=True):
                yield pa.RecordBatch.from_arrays([*(part.column(x) for x in rest), words.lists(texts)], [*rest, ids_column])
            if words.known > KEPT:
                words.clear()

    rest = [x for x in docs.columns if x not in (text_column, ids_column)]
    schema = StructType([*(docs.schema[x] for x in rest), StructField(ids_column, ArrayType(IntegerType()))])
    return docs.select(*(F.col(f"`{x}`") for x in rest), text_column).mapInArrow(run, schema)


def decode(rows: DataFrame, tokenizer: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """The table with a text column of the tokens that the ids stand for, separated by spaces; null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(token_strings(shared.value))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = part.column(ids_column)
                lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
                joined = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), tokens.take(pc.list_flatten(lists)))
                yield pa.RecordBatch.from_arrays([*(part.column(x) for x in rest), pc.binary_join(joined, " ")], [*rest, text_column])

    rest = [x for x in rows.columns if x != text_column]
    schema = StructType([*(rows.schema[x] for x in rest), StructField(text_column, StringType())])
    return rows.mapInArrow(run, schema)
