"""Find benchmark passages in documents by winnowed fingerprints.

A window is ten consecutive words of a benchmark item (all its words if it has
fewer).  Of the five-word grams in each window, only the one with the smallest
hash is kept.  Equal windows keep the same gram, so every shared window has a
shared fingerprint, though only about two grams in seven are looked up.  From
each shared fingerprint the match is extended word by word, which gives the
exact extent of the shared passage.

The benchmark is the query set.  It is split into blocks of bounded size, and
one pass over the documents looks up all blocks in turn, so that neither side
is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.text_arrays import ALPHANUMERIC, Words, shingles, slices, window_argmin, with_fields, within

GRAM = 5


class BenchmarkIndex:
    """Fingerprints of a block of benchmark items, sorted, with the places they stand at."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.ids = np.array([item for item, _ in items], object)
        self.window, self.gram = window, min(GRAM, window)
        words, at, item, prints = [], [], [], []
        self.bounds = [0]
        self.short: dict[int, dict[int, list[str]]] = {}
        total = 0
        for row, data, offsets in slices(pa.array([text for _, text in items], pa.string())):
            found = Words(data, offsets, ALPHANUMERIC)
            hashes = found.hashes()
            for i, (a, b) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist())):
                if 0 < b - a < window:
                    whole = int(shingles(hashes[a:b], b - a)[0])
                    self.short.setdefault(b - a, {}).setdefault(whole, []).append(items[row + i][0])
                elif b > a:
                    grams = shingles(hashes[a:b], self.gram)
                    places = np.unique(window_argmin(grams, window - self.gram + 1))
                    prints.append(grams[places])
                    at.append(places + a + total)
                    item.append(np.full(len(places), row + i))
            words.append(hashes)
            total += len(hashes)
            self.bounds += (found.first[1:] + total - len(hashes)).tolist()
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.words, prints, at, item = join(words, np.uint64), join(prints, np.uint64), join(at, np.int64), join(item, np.int64)
        order = np.argsort(prints, kind="stable")
        self.prints, self.at, self.item = prints[order], at[order], item[order]

    def leaks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[Words, dict[int, tuple[list, set]]]:
        """The words of a slice of documents; by row, the matched word spans and the items they come from."""
        found = Words(data, offsets, ALPHANUMERIC)
        hashes, hits = found.hashes(), {}
        row_of = lambda places: np.searchsorted(found.first, places, "right") - 1
        grams = shingles(hashes, self.gram)
        if len(self.prints):
            chosen = window_argmin(grams, self.window - self.gram + 1)
            chosen = np.unique(chosen[within(found.first, self.window)])
            left = np.searchsorted(self.prints, grams[chosen], "left")
            known = self.prints[np.minimum(left, len(self.prints) - 1)] == grams[chosen]
            chosen, left = chosen[known], left[known]
            right = np.searchsorted(self.prints, grams[chosen], "right")
            done: dict[tuple[int, int], int] = {}
            for place, a, b, row in zip(chosen.tolist(), left.tolist(), right.tolist(), row_of(chosen).tolist()):
                for k in range(a, b):
                    there, item = int(self.at[k]), int(self.item[k])
                    if done.get((item, there - place), -1) > place:
                        continue  # an earlier match went on past this one
                    start, end = self.extended(hashes, found.first[row], found.first[row + 1], place, there, item)
                    done[item, there - place] = end
                    if end - start >= self.window:
                        spans, items = hits.setdefault(row, ([], set()))
                        spans.append((start - int(found.first[row]), end - int(found.first[row])))
                        items.add(self.ids[item])
        for size, wholes in self.short.items():
            grams = shingles(hashes, size)
            places = np.flatnonzero(np.isin(grams, np.fromiter(wholes, np.uint64, len(wholes))) & within(found.first, size))
            for place, row in zip(places.tolist(), row_of(places).tolist()):
                spans, items = hits.setdefault(row, ([], set()))
                spans.append((place - int(found.first[row]), place - int(found.first[row]) + size))
                items.update(wholes[int(grams[place])])
        return found, hits

    def extended(self, hashes: np.ndarray, low: int, high: int, place: int, there: int, item: int) -> tuple[int, int]:
        """The longest run of equal words around a shared gram, as positions in ``hashes``."""
        first, last = self.bounds[item], self.bounds[item + 1]
        back = min(place - low, there - first)
        differ = np.flatnonzero(hashes[place - back : place] != self.words[there - back : there])
        start = place - back + (int(differ[-1]) + 1 if len(differ) else 0)
        ahead = min(high - place, last - there)
        differ = np.flatnonzero(hashes[place : place + ahead] != self.words[there : there + ahead])
        return start, place + (int(differ[0]) if len(differ) else int(ahead))


def merged(spans: list) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 8 << 20, keep_text: bool = True) -> DataFrame:
    """``documents`` with n_words, leak_spans (start, end in words) and leak_items (sorted item ids as strings).

    ``benchmark`` has item_id and text.  Texts that are null have no words.  Rows
    with equal ids or texts are each searched; a null item_id reads ``null``.  A
    document column that has a new column's name is replaced.  ``block_bytes``
    bounds what one task holds of the benchmark at once, one longer item aside.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text").where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-2 * size // block_bytes))
    state = "n_words long, leak_spans array<struct<start: int, end: int>>, leak_items array<string>"
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    documents = documents.drop("n_words", "leak_spans", "leak_items")
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        sent = documents.sparkSession.sparkContext.broadcast([tuple(row) for row in part.distinct().collect()])
        last = block == blocks - 1

        def search(batches: Iterator[pa.RecordBatch], sent=sent, last=last) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(sent.value, window)
            for batch in batches:
                names, known = batch.schema.names, {}
                if "leak_spans" in names:
                    before = zip(batch["leak_spans"].to_pylist(), batch["leak_items"].to_pylist())
                    known = {i: ([(x["start"], x["end"]) for x in spans], set(ids)) for i, (spans, ids) in enumerate(before) if ids}
                counts = []
                for row, data, offsets in slices(batch["text"]):
                    found, hits = index.leaks(data, offsets)
                    counts.append(found.counts())
                    for i, (spans, ids) in hits.items():
                        old = known.setdefault(row + i, ([], set()))
                        old[0].extend(spans)
                        old[1].update(ids)
                rows = [known.get(i, ((), ())) for i in range(len(batch))]
                new = {
                    "n_words": pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                    "leak_spans": pa.array([[{"start": a, "end": b} for a, b in merged(spans)] for spans, _ in rows], span_type),
                    "leak_items": pa.array([sorted(ids) for _, ids in rows], pa.list_(pa.string())),
                }
                drop = set(new) | ({"text"} if last and not keep_text else set())
                yield pa.RecordBatch.from_pydict({name: batch[name] for name in names if name not in drop} | new)

        documents = documents.mapInArrow(search, with_fields(documents.schema, {"text"} if last and not keep_text else set(), state))
    return documents


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark windows, and of which items."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_leaks(documents, spark.read.parquet(f"{folder}/benchmark.parquet"), keep_text=False)
    hit = F.aggregate("leak_spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak_items", ","), 256).alias("items_sha256"),
        (F.size("leak_items") > 0).alias("contaminated"),
    )
