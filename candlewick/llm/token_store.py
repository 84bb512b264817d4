"""Token ids on disk: one concatenated id array per block, with Elias-Fano document boundaries.

Documents are dealt to tasks by ranges of their key and encoded in order.  Each
task cuts its ids into blocks.  A block is one row of a Parquet table, so Spark
commits the files and any store that Spark writes to can hold them.  Ids take
two bytes if the vocabulary allows it, else four.  The boundaries are a rising
sequence; Elias-Fano coding keeps them in about two bits more per document
than the average length needs, and still finds any one of them directly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.word_encoder import WordEncoder
from candlewick.plans.tables import work_dir

#: One in so many set bits of the upper half has its position noted.
SAMPLE = 256


class EliasFano:
    """A rising sequence of integers in near-minimal space.

    The lower ``width`` bits of each value are packed side by side.  The upper
    bits are unary: value ``i`` sets bit ``(value >> width) + i``.
    """

    def __init__(self, n: int, width: int, lower: bytes, upper: bytes, samples: bytes):
        self.n, self.width = n, width
        self.lower, self.upper = np.frombuffer(lower, np.uint8), np.frombuffer(upper, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        width = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        lower = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(n)
        upper = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        upper[ones] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(n, width, pack(lower), pack(upper), ones[::SAMPLE].astype("<u4").tobytes())

    def parts(self) -> tuple[int, bytes, bytes, bytes]:
        return self.width, self.lower.tobytes(), self.upper.tobytes(), self.samples.tobytes()

    def __getitem__(self, i: int) -> int:
        """Value ``i``, from the nearest noted position on."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        left, at = i % SAMPLE, int(self.samples[i // SAMPLE])
        byte = at >> 3
        window = int(self.upper[byte]) >> (at & 7) << (at & 7)
        while (ones := window.bit_count()) <= left:
            left, byte = left - ones, byte + 1
            window = int(self.upper[byte])
        for _ in range(left):
            window &= window - 1
        high = 8 * byte + (window & -window).bit_length() - 1 - i
        first = i * self.width
        low = int.from_bytes(self.lower[first >> 3 : (first + self.width + 7) >> 3].tobytes(), "little") >> (first & 7)
        return high << self.width | low & ((1 << self.width) - 1)

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.upper, bitorder="little"))[: self.n]
        bits = np.unpackbits(self.lower, bitorder="little")[: self.n * self.width].reshape(self.n, self.width)
        return (ones - np.arange(self.n) << self.width) + bits.astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))


STORE = "part int, block int, doc_ids array<long>, n_ids long, id_bytes int, ids binary, width int, lower binary, upper binary, samples binary"


def write_token_store(documents: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", block_ids: int = 1 << 21) -> None:
    """Encode ``text`` in rising order of ``key``, add ``end_id`` to each document, and write the blocks to ``path``.

    ``tokenizer`` is a tokenizer's JSON file.  A null text is an empty one, null
    keys come first, and rows with equal keys stay next to each other.  A block
    ends with the document that takes it to ``block_ids`` ids.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = WordEncoder.of(definition.value), TaskContext.get().partitionId(), 0
        kind = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        ids, keys, held = [], [], 0

        def row() -> pa.RecordBatch:
            bounds = EliasFano.of(np.cumsum([len(x) for x in ids]))
            values = part, block, keys, held, int(kind[-1]), np.concatenate(ids).tobytes(), *bounds.parts()
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(values, schema)], schema=schema)

        for batch in batches:
            for doc, found in zip(batch[0].to_pylist(), encoder.encode(batch[1])):
                keys.append(doc)
                ids.append(np.append(found, np.uint32(end_id)).astype(kind))
                held += len(ids[-1])
                if held >= block_ids:
                    yield row()
                    ids, keys, held, block = [], [], 0, block + 1
        if keys:
            yield row()

    binary = pa.binary()
    schema = pa.schema(
        [("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("id_bytes", pa.int32())]
        + [("ids", binary), ("width", pa.int32()), ("lower", binary), ("upper", binary), ("samples", binary)]
    )
    ordered = documents.select(F.col(key).cast("long").alias("key"), "text").repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(blocks, STORE).write.option("compression", "zstd").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, and ids (little-endian, id_bytes each)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                x = {name: batch[name][row].as_py() for name in batch.schema.names}
                ends = EliasFano(len(x["doc_ids"]), x["width"], x["lower"], x["upper"], x["samples"]).all()
                starts = np.concatenate([[0], ends[:-1]])
                size, ids = x["id_bytes"], memoryview(x["ids"])
                n = len(ends)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([x["part"]] * n, pa.int32()), "block": pa.array([x["block"]] * n, pa.int32()), "doc_id": pa.array(x["doc_ids"], pa.int64()),
                    "offset": pa.array(starts), "n_tokens": pa.array(ends - starts), "id_bytes": pa.array([size] * n, pa.int32()),
                    "ids": pa.array([ids[size * a : size * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                })

    return spark.read.schema(STORE).parquet(path).mapInArrow(documents, "part int, block int, doc_id long, offset long, n_tokens long, id_bytes int, ids binary")


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """Each block's number of ids in all blocks before it; parts are summed first, so no window spans all blocks."""
    blocks = spark.read.schema(STORE).parquet(path).select("part", "block", "n_ids")
    before = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(before("part")), F.lit(0)).alias("part_start"))
    own = F.coalesce(F.sum("n_ids").over(before("part", "block")), F.lit(0))
    return blocks.withColumn("own", own).join(parts, "part").select("part", "block", (F.col("part_start") + F.col("own")).alias("block_start"))


def stored_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' ids to a new token store and describe each document as read back from it."""
    path = work_dir(spark, "token_store")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_store(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer, end_id=2)

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(np.frombuffer(x, f"<u{size}").astype("<u4")) for x, size in zip(batch["ids"].to_pylist(), batch["id_bytes"].to_pylist())]
            names = ["part", "block", "doc_id", "offset", "n_tokens"]
            yield pa.RecordBatch.from_pydict({name: batch[name] for name in names} | {"ids_crc32": pa.array(sums, pa.int64())})

    found = read_token_store(spark, path).mapInArrow(checked, "part int, block int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return found.join(block_starts(spark, path), ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
