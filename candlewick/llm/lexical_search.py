"""Ranked lexical search: the best documents for each item of a query set, by branch and bound over a document tree.

A document is cut down to the query terms it has, the most frequent first.
Sorted, such vectors form a tree whose paths the documents share, as in an
FP-tree.  A subtree's largest term counts and smallest length norm give the
highest score any of its documents can have.  The search goes through the tree
depth first; at each subtree it drops the items that already have enough better
documents, and goes on with the others.

Each task builds trees of bounded size from its own documents and keeps the
best of all of them.  Only those are shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.text_arrays import ALPHANUMERIC, Words, slices

#: Terms of documents that one tree holds, the last document aside.
TREE_TERMS = 1_000_000
#: Subtrees of so few documents are searched without a bound of their own.
FEW = 3
#: Into how many parts an item's candidates are dealt before the last choice.
PARTS = 64


class DocumentTree:
    """Documents in the order of their term vectors, so that every subtree is a run of them.

    The terms of document ``i`` and their counts are at ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, ids: np.ndarray, norms: np.ndarray, lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        first = np.append(0, np.cumsum(lengths))
        raw, bounds = terms.astype(">u4").tobytes(), (4 * first).tolist()
        keys = [raw[a:b] for a, b in zip(bounds, bounds[1:])]
        order = np.array(sorted(range(len(ids)), key=keys.__getitem__), np.int64)
        self.ids, self.norms, self.first = ids[order], norms[order], np.append(0, np.cumsum(lengths[order]))
        moved = np.repeat(first[order] - self.first[:-1], lengths[order]) + np.arange(len(terms))
        self.terms, self.counts = terms[moved], counts[moved]

    def children(self, low: int, high: int) -> list[int]:
        """Where the subtrees of documents ``low`` to ``high`` start, and ``high``."""
        if high - low <= FEW:
            return list(range(low, high + 1))
        a, b = (self.terms[self.first[i] : self.first[i + 1]] for i in (low, high - 1))
        shared = min(len(a), len(b))
        differ = np.flatnonzero(a[:shared] != b[:shared])
        places = self.first[low:high] + (int(differ[0]) if len(differ) else shared)
        following = -np.arange(1, high - low + 1)  # a document that ends here is a subtree of its own
        longer = places < self.first[low + 1 : high + 1]
        following[longer] = self.terms[places[longer]]
        return [*(np.flatnonzero(np.append(True, following[1:] != following[:-1])) + low).tolist(), high]


class Search:
    """The best ``most`` documents of each item so far.

    ``items``, ``terms`` and ``weights`` say which terms an item has, in order of items.
    """

    def __init__(self, items: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_items: int, n_terms: int, most: int):
        self.pairs, self.most = (items, terms, weights), most
        self.best: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
        # What the last of the best has; a document needs more, or as much and a smaller id.
        self.least, self.last_id = np.zeros(n_items, np.int64), np.full(n_items, np.iinfo(np.int64).min)
        self.highest = np.zeros(n_terms, np.int64)

    def add(self, tree: DocumentTree) -> None:
        stack = [(0, len(tree.ids), self.pairs)]
        while stack:
            low, high, (items, terms, weights) = stack.pop()
            if high - low > 1 and high - low <= FEW:
                stack.extend((i, i + 1, (items, terms, weights)) for i in range(low, high))
                continue
            held = slice(tree.first[low], tree.first[high])
            np.maximum.at(self.highest, tree.terms[held], tree.counts[held])
            count = self.highest[terms]
            self.highest[tree.terms[held]] = 0
            has = np.flatnonzero(count)
            if not len(has):
                continue
            count, owner = count[has], items[has]
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            bound = np.add.reduceat(weights[has] * (1_000_000_000 * count // (1000 * count + 8 * int(tree.norms[low:high].min()))), starts)
            owner, least = owner[starts], self.least[owner[starts]]
            open_ = (bound > least) | ((bound == least) & (int(tree.ids[low:high].min()) < self.last_id[owner]))
            if high - low == 1:  # of a single document, the bound is the score
                for item, score in zip(owner[open_].tolist(), bound[open_].tolist()):
                    self.keep(item, score, int(tree.ids[low]))
            elif open_.any():
                left = np.zeros(len(self.best), bool)
                left[owner[open_]] = True
                kept = left[items]
                pairs = (items, terms, weights) if kept.all() else (items[kept], terms[kept], weights[kept])
                starts = tree.children(low, high)
                stack.extend((a, b, pairs) for a, b in zip(starts, starts[1:]))

    def keep(self, item: int, score: int, doc_id: int) -> None:
        best = self.best[item]
        if len(best) < self.most:
            heapq.heappush(best, (score, -doc_id))
        else:
            heapq.heappushpop(best, (score, -doc_id))
        if len(best) == self.most:
            self.least[item], self.last_id[item] = best[0][0], -best[0][1]


def term_vectors(column: pa.Array, known: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, words of each text, number of known terms of each text, these terms, their counts) for runs of rows.

    ``known`` has the terms' hashes in order; a term is its place there.
    """
    for row, data, offsets in slices(column):
        words = Words(data, offsets, ALPHANUMERIC)
        hashes = words.hashes()
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1) if len(known) else np.zeros(0, np.int64)
        found = np.flatnonzero(known[place] == hashes) if len(known) else place
        text = np.searchsorted(words.first, found, "right") - 1
        pairs, counts = np.unique(text * max(len(known), 1) + place[found], return_counts=True)
        text, term = np.divmod(pairs, max(len(known), 1))
        yield row, words.counts(), np.bincount(text, minlength=len(offsets) - 1), term, counts


def corpus_counts(documents: DataFrame, known: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms with repeats, and how many documents have each known term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 2, np.int64)
        for batch in batches:
            for _, n_words, _, terms, _ in term_vectors(batch["text"], known):
                total[:-2] += np.bincount(terms, minlength=len(known))
                total[-2:] += np.count_nonzero(n_words), n_words.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": pa.array(some, pa.int64()), "n": pa.array(total[some])})

    total = np.zeros(len(known) + 2, np.int64)
    for term, n in documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return int(total[-2]), int(total[-1]), total[:-2]


def searched(documents: DataFrame, queries: list[tuple[object, str]], most: int) -> DataFrame:
    """(item, doc_id, score): each task's best documents for each of ``queries`` (item_id, text); an item is its place among the ids."""
    numbers: dict[object, int] = {}
    items = np.array([numbers.setdefault(item, len(numbers)) for item, _ in queries], np.int64)
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for row, data, offsets in slices(pa.array([text for _, text in queries], pa.string())):
        words = Words(data, offsets, ALPHANUMERIC)
        hashes.append(words.hashes())
        owners.append(np.repeat(items[row : row + len(offsets) - 1], words.counts()))
    known, term = np.unique(np.concatenate(hashes), return_inverse=True)
    item, term = np.divmod(np.unique(np.concatenate(owners) * max(len(known), 1) + term), max(len(known), 1))

    n_documents, n_words, holding = corpus_counts(documents, known)
    weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    order = np.empty(len(known), np.int64)  # of each term, the most frequent first
    order[np.argsort(-holding, kind="stable")] = np.arange(len(known))
    sent = documents.sparkSession.sparkContext.broadcast((known, order, item, order[term], weight[term]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, order, *pairs = sent.value
        found, held, size = Search(*pairs, len(numbers), len(known), most), [], 0
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, lengths, kinds, terms, counts in term_vectors(batch["text"], known):
                text = np.repeat(np.arange(len(kinds)), kinds)
                sort = np.lexsort((order[terms], text))
                norms = 10 + 90 * lengths * n_documents // max(n_words, 1)
                held.append((ids[row : row + len(kinds)], norms, kinds, order[terms][sort], counts[sort]))
                size += len(terms)
                if size >= TREE_TERMS:
                    found.add(DocumentTree(*map(np.concatenate, zip(*held))))
                    held, size = [], 0
        if held:
            found.add(DocumentTree(*map(np.concatenate, zip(*held))))
        rows = [(item, -doc_id, score) for item, best in enumerate(found.best) for score, doc_id in best]
        yield pa.RecordBatch.from_pydict({name: pa.array(values, pa.int64()) for name, values in zip(("item", "doc_id", "score"), zip(*rows) if rows else ((), (), ()))})

    return documents.where("doc_id is not null").mapInArrow(search, "item long, doc_id long, score long")


def best_documents(documents: DataFrame, queries: DataFrame, most: int = 10, block_bytes: int = 8 << 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` highest-scoring of ``documents`` (doc_id, text) for each of ``queries`` (item_id, text).

    A rare term counts more, repeats count ever less, and so do all terms of a
    long document.  Equal scores come in order of doc_id.  A document without
    any term of an item is no result for it, so items without terms have none.

    Query rows of one item_id are one item, and so are those without any.
    Repeated documents each have a rank.  Documents without a doc_id count in
    the statistics but are no results; null texts have no terms.  Texts of any
    length are read whole.  Terms are told apart by 64-bit hashes.  Items are
    searched in blocks of about ``block_bytes`` of text, which each task holds.
    """
    spark = documents.sparkSession
    documents, queries = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), queries.select("item_id", "text").where("text is not null")
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    found = []
    for block in range(blocks):
        part = queries if blocks == 1 else queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        rows = [tuple(row) for row in part.collect()]
        names = spark.createDataFrame([(i, item) for i, item in enumerate(dict.fromkeys(item for item, _ in rows))], T.StructType([T.StructField("item", T.LongType()), queries.schema["item_id"]]))
        found.append(searched(documents, rows, most).join(F.broadcast(names), "item").select("item_id", "doc_id", "score"))
    # An item has candidates from every task, so the choice is made in two steps.
    ranked = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id"))
    out = reduce(DataFrame.unionAll, found).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    out = out.withColumn("rank", ranked("item_id", "part")).where(F.col("rank") <= most)
    return out.withColumn("rank", ranked("item_id")).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item, the ten documents that match its terms best."""
    return best_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
