"""Words and word shingles of whole Arrow columns of text, as 64-bit hashes.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters; A-Z count as a-z. All work is
vectorised over the UTF-8 bytes of a column, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Lower-cased byte of a word, or 0 for a byte between words.
_LETTER = np.zeros(256, np.uint8)
_LETTER[128:] = np.arange(128, 256)
for _first, _last in (b"09", b"az"):
    _LETTER[_first : _last + 1] = np.arange(_first, _last + 1)
_LETTER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)

_BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1_000_000
SLICE_TEXTS = 1024


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit of the result depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    factors = np.full(count, _BASE, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return (data[offsets[0] : offsets[-1]], offsets - offsets[0]) if len(offsets) else (data[:0], np.zeros(1, np.int64))


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that a slice holds about `most` bytes of text, or one longer text, and at most 1,024 texts."""
    _, offsets = utf8(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = min(start + SLICE_TEXTS, max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1))
        yield batch.slice(start, end - start)
        start = end


def word_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all words in a row, the length of each, and for each text the offset of its first word (with the total at the end)."""
    data, offsets = utf8(texts)
    letters = _LETTER[data]
    inside = letters != 0
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    first, last = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0] - 1
    begins[first], closes[last] = inside[first], inside[last]
    starts = np.flatnonzero(begins)
    return letters[inside], np.flatnonzero(closes) + 1 - starts, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the offset of its first word (with the total at the end).

    With `prefix`, only so many first bytes of a word count; a word of no more bytes has the same hash either way.
    """
    data, offsets = utf8(texts)
    letters = _LETTER[data]
    begins = letters != 0
    after_letter = begins[:-1].copy()
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[1:] &= ~after_letter
    begins[first] = letters[first] != 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    letters = letters[starts[0] :].astype(np.uint64)
    spans = np.diff(np.append(starts, len(data)))
    within = np.arange(len(letters)) - np.repeat(starts - starts[0], spans)
    letters *= _powers(int(spans.max()))[within]
    if prefix:
        letters[within >= prefix] = 0
    return mix(np.add.reduceat(letters, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `width` words of a text; a text with fewer words, but any, has one shingle of them all."""
    counts = np.diff(offsets)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(made)])
    if not ends[-1]:
        return np.zeros(0, np.uint64), ends
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], made)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    short = np.repeat(counts < width, made)
    left = np.repeat(counts, made)[short]
    for k, power in enumerate(_powers(width + 1)[1:]):
        part = padded[at + k] * power
        part[short] *= (left > k).astype(np.uint64)
        total += part
    return mix(total), ends


def distinct_by_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values of each text in ascending order, how often each occurs, and the offsets of the texts in them.

    Values keep their upper 54 bits, which leaves room to sort the texts of a slice in one go.
    """
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    keys = np.sort((text << np.uint64(54)) | (values >> np.uint64(10)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    ends = np.searchsorted(keys[at], np.arange(len(offsets) - 1, dtype=np.uint64) << np.uint64(54))
    return keys[at] & np.uint64((1 << 54) - 1), np.diff(np.append(at, len(keys))), np.append(ends, len(at))
