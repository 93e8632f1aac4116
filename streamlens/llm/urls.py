"""URL filter: allow and block rules in a sorted array of 64-bit digests that tasks map into memory."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from streamlens.session import checkpoint_root

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path (from its slash on) of a url; both empty without ://."""
    _, found, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest, maxsplit=1)[0].partition("/")
    return (host.translate(_LOWER), slash + path) if found else ("", "")


def pack_rules(rules: dict[str, bool]) -> bytes:
    """File content of a rule set: the count n, n ascending digests, n + 1 text offsets (8 bytes each), then the text.

    A rule's text is its string followed by + if it allows and - if it blocks.
    """
    kept = sorted((xxhash.xxh64_intdigest(rule.encode()), rule.encode() + (b"+" if allows else b"-")) for rule, allows in rules.items())
    ends = np.cumsum([0, *(len(text) for _, text in kept)]).tolist()
    return np.array([len(kept), *(digest for digest, _ in kept), *ends], "<u8").tobytes() + b"".join(text for _, text in kept)


class DigestArray:
    """A rule file mapped into memory: the pages that a search touches are read, and processes share them."""

    def __init__(self, path: str):
        count = int(np.fromfile(path, "<u8", 1)[0])
        head = np.memmap(path, "<u8", "r", shape=2 + 2 * count)
        self.digests, self.offsets, self.text = head[1 : 1 + count], head[1 + count :], np.memmap(path, "u1", "r")[head.nbytes :]

    def find(self, texts: list[str]) -> list[str | None]:
        """The stored rule text of each string, or null; strings that only share a digest with a rule don't match."""
        wanted = np.fromiter((xxhash.xxh64_intdigest(x.encode()) for x in texts), np.uint64, len(texts))
        first, last = np.searchsorted(self.digests, wanted), np.searchsorted(self.digests, wanted, "right")
        found: list[str | None] = [None] * len(texts)
        for k in np.flatnonzero(first < last):
            for place in range(first[k], last[k]):
                rule = self.text[int(self.offsets[place]) : int(self.offsets[place + 1])].tobytes().decode()
                if rule[:-1] == texts[k]:
                    found[k] = rule
        return found


def _ship(spark: SparkSession, content: bytes) -> str:
    """Write a file to the checkpoint folder and have Spark copy it to every executor; returns the copy's name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/url-rules-{uuid.uuid4().hex}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()


def judge_urls(pages: DataFrame, rules: dict[str, bool], id_column: str = "page_id", url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """Id, host, path, the longest fitting rule and the verdict (allow or block) of every row.

    A rule is a host directly followed by a path prefix, such as example.com/en/, with whether it allows. It fits urls of
    its host and of all subdomains whose path starts with its path. Of two rules of equal length, the one with the longer
    host wins. Urls that no rule fits get a null rule and the verdict `otherwise`; so do null urls and those without ://,
    which have an empty host and path. Repeated rows are judged each.
    """
    most_labels = max((rule.partition("/")[0].count(".") + 1 for rule in rules), default=0)
    lengths = sorted({len(rule) - len(rule.partition("/")[0]) for rule in rules}, reverse=True)
    name = _ship(pages.sparkSession, pack_rules(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = DigestArray(SparkFiles.get(name))
        for batch in batches:
            parts = [split_url(url) for url in batch.column(1).to_pylist()]
            asked, owners = [], []
            for k, (host, path) in enumerate(parts):
                # No more labels than the rules have, however long the host is.
                labels = host.rsplit(".", most_labels)[-most_labels:]
                for cut in range(len(labels)):
                    fitting = [".".join(labels[cut:]) + path[:length] for length in lengths if length <= len(path)]
                    asked += fitting
                    owners += [k] * len(fitting)
            best: list[str | None] = [None] * len(parts)
            for k, rule in zip(owners, known.find(asked), strict=True):
                if rule and len(rule) > len(best[k] or ""):
                    best[k] = rule
            verdicts = [otherwise if rule is None else "allow" if rule[-1] == "+" else "block" for rule in best]
            columns = [[host for host, _ in parts], [path for _, path in parts], [rule and rule[:-1] for rule in best], verdicts]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.string()) for x in columns)], [id_column, "host", "path", "rule", "verdict"])

    kind = pages.schema[id_column].dataType.simpleString()
    return pages.select(id_column, url_column).mapInArrow(judge, f"`{id_column}` {kind}, host string, path string, rule string, verdict string")
