"""Ranked search of texts for many queries at once, exact to the last digit.

Terms are runs of letters, digits and characters beyond ASCII; A-Z are
lower-cased. A text's score adds up, over the query's terms, the term's
rarity times how much the text is about it: more for many occurrences, less for long texts.

The index holds only terms that some query has. Each task ranks the texts of its
own part of the index, block by block, and keeps the best of every query. Within a block a
query's short lists are added up term by term. Their sums then count as one more
list with a known highest value, beside the long lists. Lists that even together cannot lift a text to
the query's present last place are not walked through: only texts found in the other
lists are looked up in them, strongest list first, and dropped as soon as what is left cannot suffice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.inputs import read_corpus_table, small_batches, stage_step
from cadenza.llm.word_hashes import hash_words

#: Queries that are sent to the workers at once; more take further passes.
QUERIES_AT_ONCE = 10_000
#: Lists with at most this share of a block's texts are short.
SHORT = 0.05
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def index_terms(docs: DataFrame, vocabulary: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text its number of terms, and which terms of the sorted ``vocabulary`` it has how often."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            words, bounds = hash_words(part.column(1), fold_case=True, gaps=_GAPS)
            at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[at] == words)
            rows = np.searchsorted(bounds, known, side="right") - 1
            found, counts = np.unique(rows * len(vocabulary) + at[known], return_counts=True)
            ends = pa.array(np.searchsorted(found, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32)))
                     for v in (found % len(vocabulary), counts)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(bounds)), *lists],
                                             ["key", "n_terms", "terms", "counts"])

    return (docs.where(docs[key].isNotNull()).select(docs[key].cast("long"), docs[text])
            .mapInArrow(index, "key long, n_terms long, terms array<int>, counts array<int>"))


class _Block:
    """The lists of all terms for the texts of one block."""

    def __init__(self, part: pa.RecordBatch, n_vocabulary: int, n_texts: int, n_terms: int):
        keys, sizes, terms, counts = part.columns
        self.keys = keys.to_numpy()
        order = np.argsort(self.keys, kind="stable")
        self.keys = self.keys[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        lengths = np.diff(terms.offsets.to_numpy())
        rows = np.repeat(place, lengths)
        terms, times = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        long = 25 + 75 * np.repeat(sizes.to_numpy(), lengths) * n_texts // max(1, n_terms)
        by_term = np.lexsort((rows, terms))
        self.rows = rows[by_term]
        self.values = (1_000_000_000 * times // (1000 * times + 8 * long))[by_term]
        self.bounds = np.searchsorted(terms[by_term], np.arange(n_vocabulary + 1))
        filled = np.flatnonzero(np.diff(self.bounds))
        self.highest = np.zeros(n_vocabulary, np.int64)
        if len(filled):
            self.highest[filled] = np.maximum.reduceat(self.values, self.bounds[filled])

    def best(self, terms: np.ndarray, weights: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Texts that score at least ``least`` and may be among the first ``k``, with their scores."""
        sizes = self.bounds[terms + 1] - self.bounds[terms]
        short = sizes <= max(1, SHORT * len(self.keys))
        lists = [(self.rows[self.bounds[t]:self.bounds[t + 1]], w * self.values[self.bounds[t]:self.bounds[t + 1]],
                  w * self.highest[t]) for t, w in zip(terms[~short].tolist(), weights[~short].tolist())]
        summed = _add_up([(self.rows[self.bounds[t]:self.bounds[t + 1]], w * self.values[self.bounds[t]:self.bounds[t + 1]])
                          for t, w in zip(terms[short].tolist(), weights[short].tolist())])
        if len(summed[0]):
            lists.append((*summed, int(summed[1].max())))
            if len(summed[0]) >= k:  # no text scores less than its short lists give it
                least = max(least, int(np.partition(summed[1], -k)[-k]))
        lists.sort(key=lambda x: x[2])
        reach = np.cumsum([0, *(x[2] for x in lists)])  # what the weakest lists can add together
        needed = int(np.searchsorted(reach, least, side="left"))  # the first ones stay below ``least``
        walked = max(0, needed - 1)
        rows, scores = _add_up([x[:2] for x in lists[walked:]])
        for i in range(walked - 1, -1, -1):
            if len(rows) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            hopeful = scores + reach[i + 1] >= least
            rows, scores = rows[hopeful], scores[hopeful]
            own, values, _ = lists[i]
            at = np.minimum(np.searchsorted(own, rows), len(own) - 1)
            scores = scores + np.where(own[at] == rows, values[at], 0)
        good = scores >= max(1, least)
        return self.keys[rows[good]], scores[good]


def _add_up(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The texts of several lists in ascending order, each with its sum."""
    if not lists:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows, values = (np.concatenate(x) for x in zip(*lists))
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if len(rows) else order
    return rows[first], np.add.reduceat(values[order], first) if len(rows) else values


def _rank(index: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], n_vocabulary: int, k: int) -> DataFrame:
    """Every task's best texts of each query, by the query's number."""
    totals = index.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    n_texts, n_terms = totals
    spread = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    rarity = np.zeros(n_vocabulary, np.int64)
    for term, n in zip(spread["term"].to_pylist(), spread["count"].to_pylist()):
        rarity[term] = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1)))
    shared = index.sparkSession.sparkContext.broadcast([(t, n * rarity[t]) for t, n in queries])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(shared.value)
        for part in batches:
            block = _Block(part, n_vocabulary, n_texts, n_terms)
            for i, (terms, weights) in enumerate(shared.value):
                keys, scores = best[i]
                found = block.best(terms, weights, int(scores[-1]) if len(scores) == k else 1, k)
                if len(found[0]):
                    keys, scores = np.append(keys, found[0]), np.append(scores, found[1])
                    order = np.lexsort((keys, -scores))[:k]
                    best[i] = keys[order], scores[order]
        numbers = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        if len(numbers):
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers), *(pa.array(np.concatenate(x)) for x in zip(*best))], ["query", "key", "score"])

    return index.mapInArrow(rank, "query long, key long, score long")


def search_texts(queries: DataFrame, docs: DataFrame, query_key: str = "item_id", query_text: str = "text",
                 key: str = "doc_id", text: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` best texts of every query: its key, ``rank`` from 1, the text's key and ``score``.

    Equal scores are ranked by the text's key. Only scores above 0 count, so a query without
    known terms has no rows. Rows of ``docs`` without a key take no part; NULL texts have no
    terms. Each row of ``queries`` is a query of its own, repeated keys included.
    """
    results = []
    rows = queries.select(queries[query_key].alias("id"), queries[query_text].alias("text"))
    for some in batched(rows.toLocalIterator(), QUERIES_AT_ONCE):
        words, bounds = hash_words(pa.array([r.text for r in some], pa.string()), fold_case=True, gaps=_GAPS)
        vocabulary, terms = np.unique(words, return_inverse=True)
        if not len(vocabulary):
            continue
        own = [np.unique(terms[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
        index = stage_step(index_terms(docs, vocabulary, key, text), "term-index")
        best = _rank(index, own, len(vocabulary), k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
        names = queries.sparkSession.createDataFrame(
            [(i, r.id) for i, r in enumerate(some)], "query long, id " + queries.schema[query_key].dataType.simpleString())
        results.append(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                       .join(F.broadcast(names), "query")
                       .select(F.col("id").alias(query_key), "rank", F.col("key").alias(key), "score"))
    if not results:
        return rows.limit(0).select(F.col("id").alias(query_key), F.lit(0).alias("rank"),
                                    F.lit(0).cast("long").alias(key), F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.union, results)


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_texts(read_corpus_table(spark, base_dir, "benchmark"),
                        read_corpus_table(spark, base_dir, "documents"))
