"""How the words of each source of a language differ from those of the others and of the language.

Every group (language and source) is a column of counts over the language's common
words.  Most words are rare and most counts equal, so the vocabulary is reordered to
bring words with equal counts side by side, and every column is kept as runs: a count
and the number of words that have it.  Two columns are compared by intersecting the
borders of their runs; the difference between two counts is computed once per run and
multiplied by its length.

Words that have the same counts everywhere become one row in Spark before any column
is built, and every task adds up the comparisons of its part of the vocabulary.  The
list of groups is small enough for every task: the result has a row for each pair of
them.

Defined results: null texts, languages and sources are empty strings; every row is a
document; words are runs of letters A-Z, in any case, and characters beyond ASCII; a
group without common words counts each as absent; a language without common words
has differences of 0; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from estimark.llm.batches import cut_lineage, flatten, mix, read_documents, slices, word_hashes, word_starts

SCALE = 1_000_000_000
#: Text whose words are counted together.
COUNTED_BYTES = 4 << 20
#: Bytes that end a word: all of ASCII but its letters.
NO_LETTERS = np.ones(256, bool)
NO_LETTERS[128:] = False
NO_LETTERS[65:91] = NO_LETTERS[97:123] = False


def _word_counts(batches):
    """Rows (lang, source, text) to counts per group and word; a group's empty word shows that it occurs."""
    for part in slices(batches, "text", COUNTED_BYTES):
        groups = pa.table({"lang": part.column(0), "source": part.column(1)})
        names = groups.group_by(["lang", "source"]).aggregate([])
        number = {row: i for i, row in enumerate(zip(*(c.to_pylist() for c in names.columns)))}
        own = np.array([number[row] for row in zip(part.column(0).to_pylist(), part.column(1).to_pylist())])
        flat, bounds = flatten(part.column(2), lower=True)
        inside, first, n_words = word_starts(flat, bounds, NO_LETTERS)
        hashes = word_hashes(flat, inside, first)
        doc = np.repeat(np.arange(len(n_words)), n_words)
        key = mix(hashes + mix(own[doc].astype(np.uint64)))  # one per group and word
        order = np.lexsort((doc, key))
        key, doc = key[order], doc[order]
        new = np.append(True, key[1:] != key[:-1])[:len(key)]
        new_doc = new | np.append(True, doc[1:] != doc[:-1])[:len(key)]
        head = np.flatnonzero(new)
        at = np.flatnonzero(inside)
        length = np.diff(np.append(np.flatnonzero(first[at]), len(at)))
        start = np.flatnonzero(first)[order[head]]
        stop = start + length[order[head]]
        data = flat.tobytes()
        words = [data[a:b].decode() for a, b in zip(start.tolist(), stop.tolist())] + [""] * len(number)
        of = np.append(own[doc[head]], np.arange(len(number)))
        count = np.append(np.diff(np.append(head, len(key))), np.zeros(len(number), np.int64))
        docs = np.append(np.add.reduceat(new_doc, head, dtype=np.int64) if len(head) else [], np.zeros(len(number)))
        rows = names.take(pa.array(of)).combine_chunks()
        yield pa.RecordBatch.from_arrays(
            [*(c.combine_chunks() for c in rows.columns), pa.array(words, pa.string()), pa.array(count, pa.int64()),
             pa.array(docs.astype(np.int64))], ["lang", "source", "word", "n", "docs"])


def _shares(count: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / total), by long division so that no product overflows."""
    share, rest = np.zeros_like(count), count + 1
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return share + 1


def _runs(rows: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First row and count of every run of equal counts in a column of ``n`` rows; rows that aren't named count 0."""
    column = np.zeros(n, np.int64)
    column[rows] = counts
    start = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
    return start, column[start]


def _compare(groups: dict[str, tuple[dict[str, int], list[int]]]):
    """Sorted rows (lang, counts, n_words) to the summed differences of every two sources over these words.

    ``groups`` gives every language its sources, numbered, and what the counts of each are divided by.
    """
    def compared(batches):
        sums = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            cuts = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a < b:
                    sources, totals = groups[langs[a]]
                    into = sums.setdefault(langs[a], np.zeros((len(sources), len(sources)), np.int64))
                    _add(into, batch.slice(a, b - a), sources, totals)
        for lang, into in sums.items():
            names = np.array(list(groups[lang][0]), object)
            for i, name in enumerate(names):
                others = np.arange(len(names)) != i
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * (len(names) - 1), pa.string()), pa.array([name] * (len(names) - 1), pa.string()),
                     pa.array(names[others], pa.string()), pa.array(into[i][others])], ["lang", "source", "item", "value"])
    return compared


def _add(into: np.ndarray, words: pa.RecordBatch, sources: dict[str, int], totals: list[int]) -> None:
    lists, edges = words.column(1), np.append(0, np.cumsum(words.column(2).to_numpy()))
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    name, count = lists.flatten().flatten()
    name = name.dictionary_encode()
    source = np.array([sources[x] for x in name.dictionary.to_pylist()])[name.indices.to_numpy()]
    order = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[order], np.arange(len(sources) + 1))
    columns = []
    for i, total in enumerate(totals):
        own = order[bounds[i]:bounds[i + 1]]
        start, counts = _runs(row[own], count.to_numpy()[own], len(lists))
        columns.append((start, _shares(counts, total)))
    for i, (start, share) in enumerate(columns):
        for j, (other_start, other_share) in enumerate(columns[:i]):
            border = np.union1d(start, other_start)
            length = np.diff(np.append(edges[border], edges[-1]))
            p = share[np.searchsorted(start, border, "right") - 1]
            q = other_share[np.searchsorted(other_start, border, "right") - 1]
            square = (p - q) * (p - q)
            into[i, j] += (square // q * length).sum()
            into[j, i] += (square // p * length).sum()


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = 3, top: int = 200) -> DataFrame:
    """Differences between word shares p and q, floor((p - q)**2 / q), in billionths; most different first.

    Common words occur in ``min_docs`` documents of their language or more.  A group's share of a word is
    1 + floor(10**9 * (count + 1) / (its common words + different common words of the language)).

    Returns lang, source, part, item, value and rank.  Part ``pair`` compares a source (p) with every other one (q) over
    all common words; part ``term`` has the ``top`` words that the source uses more than its language does (q).
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    counts = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text")).mapInArrow(
        _word_counts, "lang string, source string, word string, n long, docs long")
    counts = counts.groupBy("lang", "source", "word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    words = cut_lineage(counts.groupBy("lang", "word").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"),
    ).where((F.col("docs") >= min_docs) | (F.col("word") == "")))  # the empty word lists all sources and counts nothing

    different = words.groupBy("lang").agg(F.count_if(F.col("word") != "").alias("different"), F.sum("n").alias("in_lang"))
    groups = words.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total")).join(
        different, "lang").orderBy("lang", "source").collect()
    totals = {}
    for g in groups:
        names, sizes = totals.setdefault(g["lang"], ({}, []))
        names[g["source"]] = len(names)
        sizes.append(max(1, g["total"] + g["different"]))

    alike = words.groupBy("lang", "counts").agg(F.count_if(F.col("word") != "").alias("n_words"))
    pairs = alike.sortWithinPartitions("lang", "counts").mapInArrow(
        _compare(totals), "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    share = lambda n, total: F.expr(f"1 + CAST({n} + 1 AS DECIMAL(19, 0)) * {SCALE} div ({total} + different)")
    sizes = docs.sparkSession.createDataFrame(
        groups or [], "lang string, source string, total long, different long, in_lang long")
    terms = words.where("word <> ''").select("lang", F.col("word").alias("item"), F.col("n").alias("n_lang"), F.inline("counts"))
    terms = terms.where("n > 0").join(F.broadcast(sizes), ["lang", "source"]).select(
        "lang", "source", "item", share("n", "total").alias("p"), share("n_lang", "in_lang").alias("q")).where(
        "p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"), F.lit("term").alias("part"))

    place = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", place).select(columns).union(
        terms.withColumn("rank", place).where(F.col("rank") <= top).select(columns))


def source_word_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of every source are from those of the others, and which words set it apart."""
    return source_divergence(read_documents(spark, data_dir))
