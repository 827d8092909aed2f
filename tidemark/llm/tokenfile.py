"""Token files: ids of whole documents as compressed byte planes, with an index of their chunks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tokens import read_tokenizer, run_encoder

CHUNKS = ("shard int, chunk int, start long, n_ids long, doc_ids array<long>, lengths array<long>, "
          "blocks array<array<binary>>")


def to_planes(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """Byte k of every id goes to plane k; each plane is compressed on its own."""
    pack = zstandard.ZstdCompressor(level=level)
    return [pack.compress(p.tobytes()) for p in ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor()
    return np.stack([np.frombuffer(unpack.decompress(p), np.uint8) for p in planes], axis=1).reshape(-1).view("<u4")


def write_token_file(documents: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                     text_col: str = "text", block_ids: int = 1 << 16, chunk_ids: int = 1 << 19) -> None:
    """Encode every text, append ``end_id`` and write all ids in ascending order of ``id_col``.

    ``path/chunks`` holds chunks of whole documents, closed once they reach
    ``chunk_ids`` ids.  Inside, ids lie in blocks of ``block_ids``, each split
    into byte planes.  ``path/shards`` is the index: where each shard's first
    id lies in the whole file.

    A null text counts as empty, repeated rows are all written (rows with
    equal ids by the hash of their text), a null id sorts first, and a table
    without rows gives an empty file.  Other columns are ignored.
    """
    model, run = read_tokenizer(tokenizer), uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids = TaskContext.get().partitionId(), run_encoder(model, run)
        end, schema = np.uint32(end_id).astype("<u4").tobytes(), CHUNK_ARROW
        held, docs, lengths, size, start, chunk = [], [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            flat = np.frombuffer(b"".join(held), "<u4")
            blocks = [to_planes(flat[i:i + block_ids]) for i in range(0, len(flat), block_ids)]
            row = dict(shard=shard, chunk=chunk, start=start, n_ids=size, doc_ids=docs, lengths=lengths, blocks=blocks)
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc, own in zip(batch.column(0).to_pylist(), ids.encode(x.as_py() for x in batch.column(1)), strict=True):
                held += own, end
                docs.append(doc)
                lengths.append(len(own) // 4 + 1)
                size += lengths[-1]
                if size >= chunk_ids:
                    yield close()
                    start, chunk = start + size, chunk + 1
                    held, docs, lengths, size = [], [], [], 0
        if docs:
            yield close()

    spark = documents.sparkSession
    order = (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"),
                              F.xxhash64(text_col).alias("tie")))
    (order.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
     .mapInArrow(encode, CHUNKS).write.option("compression", "uncompressed").parquet(f"{path}/chunks"))
    # One row for each task that wrote chunks.
    totals = spark.read.schema(CHUNKS).parquet(f"{path}/chunks").groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (totals.select("shard", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id"))
     .write.parquet(f"{path}/shards"))


CHUNK_ARROW = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                         ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                         ("blocks", pa.list_(pa.list_(pa.binary())))])


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers, the end id included.
    """
    chunks = spark.read.schema(CHUNKS).parquet(f"{path}/chunks")
    shards = spark.read.schema("shard int, n_ids long, first_id long").parquet(f"{path}/shards")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                flat = np.concatenate([from_planes(x) for x in row["blocks"]]).tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["shard"]] * len(starts), pa.int32()),
                     pa.array(starts + row["start"], pa.int64()), pa.array(row["lengths"], pa.int64()),
                     pa.array([flat[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    names=["doc_id", "shard", "at", "n_tokens", "ids"])

    found = chunks.select("shard", "start", "doc_ids", "lengths", "blocks").mapInArrow(
        decode, "doc_id long, shard int, at long, n_tokens long, ids binary")
    return (found.join(shards.select("shard", "first_id"), "shard")
            .select("doc_id", (F.col("first_id") + F.col("at")).alias("start"), "n_tokens", "ids"))
