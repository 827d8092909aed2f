"""Exact top-k search by inner product over a vector-approximation file."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored
from tidemark.session import run_folder

#: Queries sent to the tasks at a time, and vectors whose bounds are held at a time.
QUERY_BLOCK, VECTOR_BLOCK = 4096, 1024


def approximate(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """The approximation file: id, is_query, shift, cells and exact components of each usable vector.

    Components are floor(scale * x).  Cells drop their lowest ``shift`` bits,
    as few as leave one byte for each.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, query, x in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if x is None or None in x or not np.isfinite(x).all():
                    continue
                exact = np.floor(np.asarray(x, np.float64) * scale).astype("<i8")
                far = int(np.abs(exact).max(initial=0))
                shift = max(1, far.bit_length() - 7)
                rows.append((key, query, len(x), shift, (exact >> shift).astype(np.int8).tobytes(), exact.tobytes()))
            kinds = [pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 6, kinds, strict=True)],
                names=["id", "is_query", "dims", "shift", "cells", "exact"])

    return (vectors.select(F.col(id_col).cast("long"), F.col("is_query"), F.col(vector_col).cast("array<double>"))
            .mapInArrow(work, "id long, is_query boolean, dims int, shift int, cells binary, exact binary"))


def _bounded(queries: np.ndarray, ids: np.ndarray, k: int):
    """A task's vectors that may be among the k best of a query (one row of integers each), with the most they can score."""
    dims = queries.shape[1]
    above, below = np.maximum(queries, 0).sum(1), np.minimum(queries, 0).sum(1)
    never = np.iinfo(np.int64).min

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sure = np.full((len(queries), k), never)  # the k highest scores that vectors so far are sure to reach
        for batch in (b.slice(i, VECTOR_BLOCK) for b in batches for i in range(0, b.num_rows, VECTOR_BLOCK)):
            keys, shift = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(np.int64)
            cells = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int8).reshape(-1, dims).astype(np.int64) << shift[:, None]
            # Products of whole numbers below 2**53 are exact as doubles, whose matrix product is much faster.
            small = float(np.abs(queries).max(initial=0)) * float(np.abs(cells).max(initial=0)) * dims < 2**52
            kind = np.float64 if small else np.int64
            low = (queries.astype(kind) @ cells.astype(kind).T).astype(np.int64)
            width, own = (1 << shift) - 1, ids[:, None] == keys
            least = np.where(own, never, low + below[:, None] * width)
            sure = np.partition(np.hstack([sure, least]), -k, axis=1)[:, -k:]
            most = low + above[:, None] * width
            q, v = np.nonzero((most >= sure.min(axis=1)[:, None]) & ~own)
            yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(keys[v]), pa.array(most[q, v])], names=["query_id", "id", "most"])

    return work


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact inner products of (query_id, id, query, exact)."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<i8") for i in (2, 3))
        ends = np.cumsum([len(x) // 8 for x in batch.column(2).to_pylist()], dtype=np.int64)
        sums = np.concatenate([[0], np.cumsum(a * b)])[np.concatenate([[0], ends])]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(sums))], names=["query_id", "id", "score"])


def read_exact(file: DataFrame, pairs: DataFrame) -> DataFrame:
    """The score of each (query_id, id), from the exact vectors of these ids alone.

    The pairs are a stored table, so Spark sends them to the vectors if they
    are few and shuffles both if not.
    """
    exact = file.select("id", "exact")
    queries = file.where("is_query").select(F.col("id").alias("query_id"), F.col("exact").alias("query"))
    return (pairs.select("query_id", "id").join(exact, "id").join(queries, "query_id")
            .select("query_id", "id", "query", "exact").mapInArrow(_scores, "query_id long, id long, score long"))


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, id, score.

    Queries are searched in blocks against all rows but those with their own
    id; ties go to the smaller id.  The first pass reads cells only and keeps
    what may be among the best.  Exact vectors are then read from the highest
    bound down: first 2 * k of each query, then those whose bound still
    reaches the kth score.

    Vectors that are null, or hold nulls or values that aren't finite, take no
    part; a query meets only vectors of its own length.  Repeated rows count
    once; of different vectors with one id, the first in byte order counts.
    An empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = approximate(vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False))), scale, id_col, vector_col)
    row = F.struct("exact", "dims", "shift", "cells")
    one = (usable.where("id is not null").groupBy("id").agg(F.max("is_query").alias("is_query"), F.min(row).alias("row"))
           .select("id", "is_query", "row.*"))
    file = stored(one, "approximations")
    # A vector with k + 1 equals of smaller ids is no query's neighbour: one of them may be the query, the others win the tie.
    equals = Window.partitionBy("exact").orderBy("id")
    cells = stored(file.withColumn("equal", F.row_number().over(equals)).where(F.col("equal") <= k + 1)
                   .select("id", "dims", "shift", "cells"), "cells")
    bounds, schema = run_folder(spark, "bounds"), "query_id long, id long, most long"
    spark.createDataFrame([], schema).write.parquet(bounds)
    for dims in sorted(x.dims for x in file.where("is_query and dims > 0").select("dims").distinct().collect()):
        same, last = file.where(F.col("is_query") & (F.col("dims") == dims)), None
        while True:
            rest = same if last is None else same.where(F.col("id") > last)
            block = rest.select("id", "exact").orderBy("id").limit(QUERY_BLOCK).collect()
            if not block:
                break
            last = block[-1].id
            exact = np.frombuffer(b"".join(bytes(x.exact) for x in block), "<i8").reshape(-1, dims)
            work = _bounded(exact, np.array([x.id for x in block], np.int64), k)
            cells.where(F.col("dims") == dims).select("id", "shift", "cells").mapInArrow(work, schema).write.mode("append").parquet(bounds)
    turn = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("most"), "id"))
    ranked = spark.read.schema(schema).parquet(bounds).withColumn("turn", turn)
    first = stored(read_exact(file, stored(ranked.where(F.col("turn") <= 2 * k), "first-turn")), "first-scores")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    certain = first.withColumn("rank", rank).where(F.col("rank") == k).select("query_id", F.col("score").alias("certain"))
    rest = stored(ranked.where(F.col("turn") > 2 * k).join(certain, "query_id").where("most >= certain"), "second-turn")
    return (first.unionByName(read_exact(file, rest)).withColumn("rank", rank)
            .where(F.col("rank") <= k).select("query_id", "rank", "id", "score"))
