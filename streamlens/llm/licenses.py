"""License notices in documents, by votes of matching word runs for the offset between template and document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.words import shingle_hashes, slices, word_hashes

#: Words of a run that is looked up.
RUN = 3

#: Short phrases that name a license wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Usual notices of public licenses, by label.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]


def _runs(texts: DataFrame, key: str) -> DataFrame:
    """Every run of RUN words: the text's key, the run's hash and its place. Texts with fewer words have none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, offsets = word_hashes(part.column("text"))
                runs, ends = shingle_hashes(words, offsets, RUN)
                text = np.repeat(np.arange(part.num_rows), np.diff(ends))
                place = np.arange(len(runs)) - ends[text]
                whole = np.diff(offsets)[text] >= RUN
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(text[whole])), pa.array(runs[whole].view(np.int64)), pa.array(place[whole])], [key, "run", "place"]
                )

    return texts.mapInArrow(cut, f"{key} {texts.schema[key].dataType.simpleString()}, run long, place long")


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.diff(word_hashes(part.column("text"))[1]) for part in slices(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("digest"), pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))], ["id", "digest", "n_words"])

    return texts.mapInArrow(count, f"id {texts.schema['id'].dataType.simpleString()}, digest long, n_words long")


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES, share: float = 0.8, shift: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Licenses of every row: id, n_words, n_base, first_word, last_word, base_labels, labels and score.

    All runs of three words of a document are joined with those of the templates. A hit votes for the diagonal (place in
    the document less place in the template). A phrase, of three words or more, stands wherever a diagonal has all its
    runs: n_base counts these places, first_word and last_word are the smallest and largest (null without any) and
    base_labels their labels. For notices, diagonals up to `shift` words apart count together, so that a notice with a
    few words put in or left out still shows; its label is added to `labels` if the hits in one stretch cover this share
    of its runs. `score` is the best cover of any template, 0 without hits. Labels are distinct, sorted and comma-joined.

    Null and empty texts have no words and empty labels. Rows are judged by id and text, so repeated rows are alike.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("digest"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    templates = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for label, text in notices]
    templates = docs.sparkSession.createDataFrame([(k, *x) for k, x in enumerate(templates)], "template int, text string, label string, exact boolean").coalesce(1)
    runs = _runs(templates, "template").withColumnRenamed("place", "start")
    runs = runs.join(runs.groupBy("template").agg(F.count("*").alias("size")), "template").join(templates.drop("text"), "template")
    keyed = docs.withColumn("key", F.struct("id", "digest")).select("key", "text")
    hits = _runs(keyed, "key").join(F.broadcast(runs), "run").withColumn("diagonal", F.col("place") - F.col("start"))
    votes = hits.groupBy("key", "template", "label", "exact", "size", "diagonal").agg(F.collect_set("start").alias("starts"), F.min("place").alias("first"), F.max("place").alias("last"))

    along = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("exact"), 0).otherwise(shift)) | F.lag("diagonal").over(along).isNull()
    stretches = votes.withColumn("stretch", F.sum(apart.cast("int")).over(along)).groupBy("key", "template", "label", "exact", "size", "stretch")
    spans = stretches.agg((F.size(F.array_distinct(F.flatten(F.collect_list("starts")))) / F.first("size")).alias("cover"), F.min("first").alias("first"))
    base = F.col("exact") & (F.col("cover") == 1)
    labels = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")
    found = spans.groupBy("key").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first"))).alias("first_word"), F.max(F.when(base, F.col("first"))).alias("last_word"),
        labels(base).alias("base_labels"), labels(base | (~F.col("exact") & (F.col("cover") >= share))).alias("labels"), F.max("cover").alias("score"),
    ).select("key.*", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    counts = _word_counts(docs)
    return counts.join(found, counts.id.eqNullSafe(found.id) & counts.digest.eqNullSafe(found.digest), "left").select(
        counts.id.alias(id_column), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        *[F.coalesce(x, F.lit("")).alias(x) for x in ("base_labels", "labels")], F.coalesce("score", F.lit(0.0)).alias("score"),
    )
