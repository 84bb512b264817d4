"""Remove every byte that stands in a 100-byte string found earlier in the corpus.

Each window of 100 bytes has an anchor, the 28-byte gram in it with the
smallest hash.  Equal windows have equal anchors, so windows meet by anchor, and
those that share one anchor in a row travel together as one context.  A context
that is known from an earlier place is a repeat as a whole.  Only contexts that
share an anchor but differ need their bytes: they are put in suffix order, in
which equal windows are neighbours, and of each window only the earliest
stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.suffix_order import suffix_array
from candlewick.llm.text_arrays import BYTE_VALUES, mixed, powers, signed, slices, window_argmin, with_fields, within
from candlewick.plans.tables import work_dir

WINDOW = 100
GRAM = 28
#: Contexts of one anchor that a task puts in order together; more are split by what their windows have in common.
CROWD = 1000
#: Neighbouring windows that stay together when contexts are split.
PART = 16
CHUNK_BYTES = 1 << 15
CONTEXTS = "anchor long, doc_id long, start int, lead int, bytes binary"


def anchored_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, context, doc_id, start, n, lead, late) for each run of ``n`` windows with one anchor, ``lead`` bytes after the start.

    ``late`` marks a context that the same slice has at an earlier place.  It is a
    repeat for certain and needs no comparison, so it gets a key of its own,
    and common contexts don't gather in one task.
    """
    for batch in batches:
        for row, data, offsets in slices(batch["text"], 1 << 20):
            power = powers(len(data) + 1)
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[0][data] * power[0, : len(data)], out=total[1:])
            part = lambda a, b: mixed((total[b] - total[a]) * power[1][a] + (b - a).astype(np.uint64))
            places = np.arange(max(len(data) - GRAM + 1, 0))
            grams = part(places, places + GRAM)
            starts = np.flatnonzero(within(offsets, WINDOW))
            anchors = window_argmin(grams, WINDOW - GRAM + 1)[starts]
            first = np.flatnonzero(np.diff(anchors, prepend=-1))
            n = np.diff(np.append(first, len(starts)))
            begin = starts[first]
            docs = np.searchsorted(offsets, begin, "right") - 1
            ids, at = batch["doc_id"].to_numpy()[docs + row], begin - offsets[docs]
            anchor, context = grams[anchors[first]], part(begin, begin + n + WINDOW - 1)
            order = np.lexsort((at, ids, context))
            new = np.append(True, np.diff(context[order]) != 0)[: len(order)]
            earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            late = np.zeros(len(order), bool)
            late[order] = (ids[order] != ids[earliest]) | (at[order] != at[earliest])
            anchor = np.where(late, mixed(context + begin.astype(np.uint64) + ids.astype(np.uint64)), anchor)
            yield pa.RecordBatch.from_pydict({
                "anchor": pa.array(signed(anchor)), "context": pa.array(signed(context)), "late": pa.array(late),
                "doc_id": pa.array(ids), "start": pa.array(at.astype(np.int32)), "n": pa.array(n.astype(np.int16)),
                "lead": pa.array((anchors[first] - begin).astype(np.int16)),
            })


def later_windows(docs: np.ndarray, starts: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of every window in ``texts`` that an earlier place of them has too."""
    sizes = np.array([len(x) for x in texts])
    joined = np.frombuffer(b"\0".join(texts) + b"\0" * WINDOW, np.uint8)
    offset = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    counts = sizes - WINDOW + 1
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    place, doc, at = np.repeat(offset, counts) + inner, np.repeat(docs, counts), np.repeat(starts, counts) + inner
    rank = np.empty(len(joined), np.int64)
    rank[suffix_array(joined)] = np.arange(len(joined))
    order = np.argsort(rank[place])
    windows = np.lib.stride_tricks.sliding_window_view(joined, WINDOW)[place[order]]
    kind = np.zeros(len(order), np.int64)
    kind[order] = np.cumsum(np.append(False, (windows[1:] != windows[:-1]).any(1)))
    order = np.lexsort((at, doc, kind))
    later = order[1:][np.diff(kind[order]) == 0]
    return doc[later], at[later]


def ordered_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, start, end) of repeats among contexts that come sorted by anchor, a bounded chunk at a time."""

    def found(table: pa.Table) -> pa.RecordBatch:
        doc, at = later_windows(table["doc_id"].to_numpy(), table["start"].to_numpy(), table["bytes"].to_pylist())
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        first = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(at) > WINDOW))[: len(doc)])
        last = np.append(first[1:], len(doc)) - 1 if len(doc) else first
        return pa.RecordBatch.from_pydict({"doc_id": pa.array(doc[first]), "start": pa.array(at[first].astype(np.int32)), "end": pa.array((at[last] + WINDOW).astype(np.int32))})

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = (pa.concat_tables([held, rows]) if held else rows).combine_chunks()
        anchors = held["anchor"].to_numpy()
        size = np.cumsum([len(x) for x in held["bytes"].to_pylist()])
        edges, start = np.flatnonzero(np.diff(anchors)) + 1, 0
        for edge in edges.tolist():
            if size[edge - 1] - (size[start - 1] if start else 0) >= CHUNK_BYTES:
                yield found(held.slice(start, edge - start))
                start = edge
        held = held.slice(start)
    if held and len(held):
        yield found(held)


def split_contexts(contexts: DataFrame) -> DataFrame:
    """(anchor, doc_id, start, bytes) of the parts of ``contexts``, with an anchor of their own.

    Equal windows have their anchor at the same place.  The up to PART windows that have it at
    neighbouring places share all but their outer bytes, and these shared bytes are the part's anchor.
    """
    parts = F.expr(f"sequence(int((lead + {WINDOW} - octet_length(bytes)) div {PART}), int(lead div {PART}))")
    split = contexts.select("*", F.explode(parts).alias("part")).withColumn("last", F.col("lead") - F.col("part") * PART)
    first = F.greatest(F.lit(0), F.col("last") - PART + 1)
    end = F.least(F.octet_length("bytes"), F.col("last") + WINDOW)
    shared = F.substring("bytes", F.col("last") + 1, F.lit(WINDOW - PART + 1))
    return split.select(F.xxhash64("anchor", "part", shared).alias("anchor"), "doc_id", (F.col("start") + first).alias("start"), F.substring("bytes", first + 1, end - first).alias("bytes"))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, start, end) in bytes: spans that together cover all repeats of ``documents`` (doc_id, text); they can overlap."""
    spark, path = documents.sparkSession, work_dir(documents.sparkSession, "suffix_dedup")
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    contexts = documents.mapInArrow(anchored_contexts, "anchor long, context long, late boolean, doc_id long, start int, n short, lead short")
    shared = Window.partitionBy("anchor")
    # rank() leaves a row that is there twice at the same place.
    nth = F.rank().over(Window.partitionBy("anchor", "context").orderBy("doc_id", "start"))
    known = contexts.withColumns({"mixed": F.min("context").over(shared) != F.max("context").over(shared), "nth": nth})
    known = known.withColumn("repeat", F.expr("late or nth > 1"))
    known.where("mixed or repeat").select("anchor", "doc_id", "start", "n", "lead", "repeat").write.parquet(path)
    known = spark.read.parquet(path)

    crowd = known.where("not repeat").distinct().withColumn("crowd", F.count("*").over(shared) > CROWD)
    asked = crowd.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n", "lead", "crowd")).alias("asked"))
    data = documents.join(asked, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", F.encode("text", "UTF-8").alias("data"), F.explode("asked").alias("x"))
    data = data.select("x.anchor", "doc_id", "x.start", F.col("x.lead").cast("int").alias("lead"), "x.crowd", F.substring("data", F.col("x.start") + 1, F.col("x.n") + WINDOW - 1).alias("bytes"))
    data.write.partitionBy("crowd").parquet(f"{path}-contexts")
    data = spark.read.schema(f"{CONTEXTS}, crowd boolean").parquet(f"{path}-contexts")
    names = ["anchor", "doc_id", "start", "bytes"]
    nth = F.rank().over(Window.partitionBy("anchor", "bytes").orderBy("doc_id", "start"))
    parts = split_contexts(data.where("crowd")).withColumn("nth", nth)
    texts = parts.where("nth = 1").distinct().withColumn("texts", F.count("*").over(shared)).where("texts > 1")
    few = data.where("not crowd").select(names).union(texts.where(F.col("texts") <= CROWD).select(names))
    few = few.repartition("anchor").sortWithinPartitions("anchor")
    ordered = few.mapInArrow(ordered_repeats, "doc_id long, start int, end int")

    places = F.sequence(F.lit(0), F.octet_length("bytes") - WINDOW)
    windows = texts.where(F.col("texts") > CROWD).select("doc_id", "start", "bytes", F.explode(places).alias("i"))
    windows = windows.select("doc_id", (F.col("start") + F.col("i")).alias("start"), F.substring("bytes", F.col("i") + 1, F.lit(WINDOW)).alias("bytes"))
    later = windows.withColumn("nth", F.rank().over(Window.partitionBy("bytes").orderBy("doc_id", "start"))).where("nth > 1")
    span = lambda frame, length: frame.select("doc_id", "start", (F.col("start") + length).cast("int").alias("end"))
    whole = span(known.where("repeat"), F.col("n") + WINDOW - 1).union(span(parts.where("nth > 1"), F.octet_length("bytes")))
    return whole.union(ordered).union(span(later, WINDOW))


def cut_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with n_bytes, n_spans (maximal removed runs) and kept, the remaining bytes.

    What repeats is judged on the texts as given, with smaller doc_ids first.  A
    null text is an empty one.  A row without a doc_id keeps all its bytes; rows
    that repeat an id must repeat the text, and each gets that text's result.  A
    document column that has a new column's name is replaced.
    """
    spans = repeated_spans(documents).distinct().groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, kept = [], [], []
            for text, spans in zip(batch["text"], batch["_spans"].to_pylist()):
                data = (text.as_py() or "").encode()
                at, parts, n = 0, [], 0
                for start, end in sorted((x["start"], x["end"]) for x in spans or ()):
                    if start > at or not n:
                        parts.append(data[at:start])
                        n += 1
                    at = max(at, end)
                sizes.append(len(data))
                runs.append(n)
                kept.append(b"".join([*parts, data[at:]]))
            new = {"n_bytes": pa.array(sizes, pa.int64()), "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())}
            yield pa.RecordBatch.from_pydict({name: batch[name] for name in batch.schema.names if name not in new and name not in ("_spans", "text")} | new)

    joined = documents.drop("n_bytes", "n_spans", "kept").join(spans, "doc_id", "left")
    return joined.mapInArrow(cut, with_fields(joined.schema, {"_spans", "text"}, "n_bytes long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    found = cut_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
