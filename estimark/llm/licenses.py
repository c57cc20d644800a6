"""Find licence notices by diagonal voting.

All runs of three words of the corpus are joined to the places where they stand
in known notices.  A match at word p of a text and word t of a notice votes for
diagonal p - t: a literal copy has all its votes on one diagonal, and an edited
copy on neighbouring ones, which are merged.  A merged span counts when it holds
enough of the notice's runs.  The notices are few and broadcast, so only matches
are ever shuffled.

Defined results: words are runs of ASCII letters and digits and of non-ASCII
characters, after folding A-Z; null and empty texts have no words and no labels;
rows without an id are left out; rows that repeat an id are searched as one
document; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from estimark.llm.batches import (cut_lineage, flatten, ids_and_texts, read_documents, run_hashes, slices,
                                  word_hashes, word_starts)

RUN = 3
#: Diagonals this near and matches this near in the text belong to one span.
SHIFT, GAP = 4, 12
#: Share of a notice's runs that a span must hold.
COVER = 0.5

#: Phrases whose literal presence names a licence.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices of common licences, found also when edited.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "licensed under the gnu general public license version 3": "gpl-3",
    "gnu general public license as published by the free software foundation": "gpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
}

_ENDS_WORD = np.zeros(256, bool)
_ENDS_WORD[:128] = True
_ENDS_WORD[48:58] = _ENDS_WORD[97:123] = False


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of the texts (0 where a run would cross into the next), and words per text."""
    flat, bounds = flatten(texts, lower=True)
    inside, first, n_words = word_starts(flat, bounds, _ENDS_WORD)
    runs = np.zeros(int(n_words.sum()), np.uint64)
    found = run_hashes(word_hashes(flat, inside, first), RUN)
    runs[:len(found)] = found | np.uint64(1)
    ends = np.cumsum(n_words)
    for back in range(1, RUN):
        cut = ends - back
        runs[cut[n_words >= back]] = 0
    return runs, n_words


def _places(batches):
    """A row per run, (doc_id, word, run), and a row (doc_id, number of words, 0) per document."""
    for part in slices(batches):
        runs, n_words = _runs(part.column(1))
        ids = part.column(0).to_numpy()
        word = np.arange(len(runs)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
        whole = runs != 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([np.repeat(ids, n_words)[whole], ids])),
             pa.array(np.concatenate([word[whole], n_words])),
             pa.array(np.concatenate([runs[whole], np.zeros(len(ids), np.uint64)]).view(np.int64))],
            ["doc_id", "word", "run"])


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES, cover: float = COVER) -> DataFrame:
    """Rows (doc_id, label, literal, first_word, last_word, cover), and one row with a null label per document.

    ``first_word`` is the word at which the notice starts or would start.  In the row without a label, ``last_word``
    is the text's number of words.  Phrases, of three words or more, count only when they stand literally.
    """
    known = [(text, label, True) for text, label in phrases.items()] + [(t, label, False) for t, label in notices.items()]
    rows = [(0, -1, None, False, 0, 1)]
    for i, (text, label, literal) in enumerate(known):
        runs = _runs(pa.array([text]))[0]
        runs = runs[runs != 0].view(np.int64).tolist()
        rows += [(run, i, label, literal, at, len(runs)) for at, run in enumerate(runs)]
    table = docs.sparkSession.createDataFrame(
        rows, "run long, notice int, label string, literal boolean, at long, n_runs long")
    matches = ids_and_texts(docs, id_col, text_col).mapInArrow(_places, "doc_id long, word long, run long").join(
        F.broadcast(table), "run")
    notice = ["doc_id", "notice", "label", "literal", "n_runs"]
    lines = cut_lineage(matches.withColumn("line", F.col("word") - F.col("at")).groupBy(*notice, "line").agg(
        F.count_distinct("at").alias("votes"), F.min("word").alias("low"), F.max("word").alias("high")))
    whole = lines.where("label is null or literal and votes = n_runs").select(
        "doc_id", "label", "literal", F.col("line").alias("first_word"), F.col("high").alias("last_word"),
        F.lit(1.0).alias("cover"))
    order = W.partitionBy("doc_id", "notice").orderBy("low", "line")
    apart = (F.abs(F.col("line") - F.lag("line").over(order)) > SHIFT) | (
        F.col("low") - F.lag("high").over(order) > GAP)
    spans = (lines.where("label is not null and not literal").withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("new").over(order)).groupBy(*notice, "span")
             .agg(F.min("line").alias("first_word"), (F.max("high") + RUN - 1).alias("last_word"),
                  F.least(F.sum("votes") / F.first("n_runs"), F.lit(1.0)).alias("cover")))
    return whole.union(spans.where(F.col("cover") >= cover).select(whole.columns))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names literally, those whose notices it holds, and where the literal ones stand."""
    spans = license_spans(read_documents(spark, data_dir))
    literal = lambda column: F.when(F.col("literal"), F.col(column))
    listed = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    return spans.groupBy("doc_id").agg(
        F.max(F.when(F.col("label").isNull(), F.col("last_word"))).alias("n_words"),
        F.count(literal("label")).alias("n_base"),
        F.min(literal("first_word")).alias("first_word"), F.max(literal("first_word")).alias("last_word"),
        listed(literal("label")).alias("base_labels"), listed("label").alias("labels"),
        F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("cover"))), F.lit(0.0)).alias("score"))
