"""Pack documents into training sequences of a fixed length, cutting only those that are longer.

Pieces of equal length are interchangeable, so the plan needs only the number
of pieces of each length, whatever the size of the corpus.  Dominance comes
first (after Martello and Toth): where one small set of lengths fills a
sequence at least as well as every alternative for its longest piece, it is
fixed for good.  The remaining lengths are placed best-fit, longest first.
Then every piece takes the place that the plan has for its rank among the
pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.word_encoder import WordEncoder
from candlewick.plans.tables import work_dir

#: A number of equal sequences, and how often each length stands in one of them.
Pattern = tuple[int, list[tuple[int, int]]]


def dominant_sets(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Fix the sets that dominate all alternatives for their longest piece, and take them out of ``counts``.

    The longest piece stands alone if nothing fits beside it.  The longest
    partner is best if it fills the sequence, or if no two pieces would fit in
    its stead.
    """
    fixed: list[Pattern] = []
    for longest in sorted(counts, reverse=True):
        while n := counts.get(longest, 0):
            room = capacity - longest
            others = sorted(length for length, m in counts.items() if m > (length == longest))
            partner = max((length for length in others if length <= room), default=0)
            if not partner:
                fixed.append((n, [(longest, 1)]))
                del counts[longest]
                break
            shortest = [length for length in others[:2] for _ in range(min(2, counts[length] - (length == longest)))][:2]
            if partner < room and not (len(shortest) < 2 or sum(shortest) > room):
                break
            if partner == longest:
                m, used = n // 2, [(longest, 2)]
            else:
                m, used = min(n, counts[partner]), [(longest, 1), (partner, 1)]
            fixed.append((m, used))
            for length, times in used:
                counts[length] -= m * times
                if not counts[length]:
                    del counts[length]
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit decreasing: each piece goes where it leaves the least room, or else into a new sequence.

    Sequences filled alike are handled together, as a pattern with a number.
    """
    by_room: dict[int, list[Pattern]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, open_ in by_room.items() if open_ and r >= length), default=None)
            if room is None:
                room, (m, used) = capacity, (left, [])
            else:
                m, used = by_room[room].pop()
            times = min(room // length, left)
            filled = min(m, left // times)
            by_room[room - times * length].append((filled, [*used, (length, times)]))
            if filled < m and room < capacity:
                by_room[room].append((m - filled, used))
            left -= filled * times
    return [pattern for patterns in by_room.values() for pattern in patterns]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Sequences for ``counts[length]`` pieces of each length, none above ``capacity``."""
    counts = {length: n for length, n in counts.items() if n}
    return dominant_sets(counts, capacity) + best_fit(counts, capacity)


def piece_places(patterns: list[Pattern], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length and pattern: where its ranks begin, as a sorted key, and (first rank, times, first sequence, offset)."""
    rows, ranks, sequence = [], defaultdict(int), 0
    for n, used in patterns:
        offset = 0
        for length, times in used:
            rows.append((length, ranks[length], times, sequence, offset))
            ranks[length] += n * times
            offset += length * times
        sequence += n
    places = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return places[:, 0] << 44 | places[:, 1], places[:, 1:]


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document's ids are those of its ``text`` and ``end_id``; a null text is an
    empty one.  Only a document of more than ``capacity`` ids is cut, from its
    end, so that its first piece takes what is left over.  Rows with equal
    or null doc_ids are packed one by one.  The checksum is of the ids as
    little-endian unsigned 32-bit integers.
    """
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder.of(definition.value), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc, found in zip(batch[0].to_pylist(), encoder.encode(batch[1])):
                ids = np.append(found, np.uint32(end_id))
                n, start, piece = len(ids), 0, 0
                stop = n % capacity or capacity
                while start < n:
                    length = stop - start
                    rows.append((part, doc, piece, start, length, zlib.crc32(ids[start:stop]), seen[length]))
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows) if rows else [()] * 7, schema)], schema=schema)

    fields = [("part", pa.int32()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("nth", pa.int64())]
    schema, ddl = pa.schema(fields), "part int, doc_id long, piece int, start long, length long, ids_crc32 long, nth long"
    path = work_dir(spark, "packing")
    documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, ddl).write.parquet(path)
    table = spark.read.schema(ddl).parquet(path)

    # At most one row for each part and length, and one number for each length on the driver.
    by_part = table.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {row["length"]: row["n"] for row in table.groupBy("length").agg(F.count("*").alias("n")).collect()}
    keys, places = piece_places(plan_sequences(counts, capacity), capacity)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            first, times, sequence, offset = places[np.searchsorted(keys, length << 44 | rank, "right") - 1].T
            new = {"sequence_id": pa.array(sequence + (rank - first) // times), "offset": pa.array(offset + (rank - first) % times * length)}
            yield pa.RecordBatch.from_pydict({name: batch[name] for name in batch.schema.names if name != "rank"} | new)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = table.join(before, ["part", "length"]).select(*columns, (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place in sequences of 2048 ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
