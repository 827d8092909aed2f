"""Removal of runs of lines that occur elsewhere in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stored import stored

#: A line of at least this many words is a passage by itself; so is one of so many bytes, as not all languages put spaces.
LONG_LINE_WORDS, LONG_LINE_BYTES = 20, 200
#: A line of at least this many words or bytes is a chunk by itself.  Over 50 words hold such a line, or five lines.
CHUNK_LINE_WORDS, CHUNK_LINE_BYTES = 13, 130
#: Odd, so that it has an inverse among 64-bit numbers.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2**bits powers."""
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _kind(line: bytes) -> int:
    """0 for a line without text, 3 for a long one, 2 for another that is a chunk by itself, 1 for the rest."""
    if not line.strip():
        return 0
    words = line.count(b" ") + 1
    return 1 + (words >= CHUNK_LINE_WORDS or len(line) >= CHUNK_LINE_BYTES) + (words >= LONG_LINE_WORDS or len(line) >= LONG_LINE_BYTES)


def chunks(hashes: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Where chunks of lines start, and at the end where the last one ends.

    A hash rolls over each two lines in a row.  A boundary lies between them
    unless their hash is above both neighbouring ones, and on either side of a
    line that stands alone.  So boundaries depend on the lines around them
    only, and of two places in a row one is a boundary at least: text before a
    passage shifts none of its chunks, and five lines hold a whole chunk.
    """
    rolling = hashes[:-1] * np.uint64(BASE) + hashes[1:]
    rolling ^= rolling >> np.uint64(32)
    peak = np.ones(len(rolling), bool)
    peak[1:] &= rolling[1:] > rolling[:-1]
    peak[:-1] &= rolling[:-1] > rolling[1:]
    return np.concatenate([[0], np.flatnonzero(~peak | alone[:-1] | alone[1:]) + 1, [len(hashes)]])


def windows(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, number of lines and hash of each chunk, alone and with up to two lines before or after it, and of each two lines that a boundary parts.

    Only lines with text count; those between them belong to the window.  A
    repeated passage starts and ends at most two lines from a chunk that is
    whole in every copy, so these windows cover all of it.  A window that is
    no passage, neither a long line nor several lines, is left out.
    """
    lines = text.split(b"\n")
    kind = np.fromiter(map(_kind, lines), np.int64, len(lines))
    full = np.flatnonzero(kind)
    n = len(full)
    own = np.fromiter(map(xxhash.xxh64_intdigest, lines), np.uint64, len(lines))
    sums = np.zeros(len(lines) + 1, np.uint64)
    np.cumsum(own * _powers(BASE, len(lines).bit_length())[:len(lines)], out=sums[1:])
    cuts = chunks(own[full], kind[full] > 1)
    start, end = cuts[:-1], cuts[1:]
    a = np.concatenate([start, start - 1, start - 2, start, start, start - 1])
    b = np.concatenate([end, end, end, end + 1, end + 2, start + 1])
    whole = (a >= 0) & (b <= n) & (a < b)
    a, b = np.divmod(np.unique(a[whole] * (n + 1) + b[whole]), n + 1)
    passage = (b - a > 1) | (kind[full[a]] == 3) if n else a > b
    first, last = full[a[passage]], full[b[passage] - 1] + 1
    return first, last - first, (sums[last] - sums[first]) * _powers(UNBASE, len(lines).bit_length())[first]


def grown(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Windows as (first line, lines, document and first line of the earliest place), joined to whole runs.

    Windows that follow each other in both places become one run.  Of the
    runs, so many are returned that they cover every line of a window, and
    none more than twice.
    """
    runs: list[list[int]] = []
    for first, n, doc, kept in sorted(found, key=lambda x: (x[2], x[3] - x[0], x[0])):
        last = runs[-1] if runs else None
        if last and last[2:] == [doc, kept - first] and first <= last[1]:
            last[1] = max(last[1], first + n)
        else:
            runs.append([first, first + n, doc, kept - first])
    out: list[list[int]] = []
    for run in sorted(runs, key=lambda x: (x[0], -x[1])):
        if out and run[1] <= out[-1][1]:
            continue
        while len(out) > 1 and run[0] <= out[-2][1]:
            out.pop()
        out.append(run)
    return [(a, b - a, doc, a + shift) for a, b, doc, shift in out]


def doc_key(id_col: str, text_col: str) -> Column:
    """What tells documents apart: the id, and a hash for different texts with one id."""
    return F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text"))


def repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` (the id and a hash of the text) and ``removed``, the 0-based numbers of lines in passages that an earlier place already has.

    The first place (smallest id, then line) of each passage stays.  Hashes
    only choose candidates: shared windows grow to the whole repeated run,
    and that is removed if its text equals the first one byte for byte.  A
    passage that overlaps its own repetition stays once.  Documents without
    such lines, and rows without an id or text, don't occur.  Repeated rows
    count as one place; different texts with one id are told apart.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [windows(x) for x in batch.column(1).to_pylist()]
            docs = batch.column(0).take(pa.array(np.repeat(np.arange(len(each)), [len(x[0]) for x in each])))
            first, lines, hashes = (np.concatenate(x) for x in zip(*each, strict=True)) if each else [np.empty(0, np.uint64)] * 3
            yield pa.RecordBatch.from_arrays([docs, pa.array(first.astype(np.int32)), pa.array(lines.astype(np.int32)),
                                              pa.array(hashes.view(np.int64))], names=["doc", "first", "lines", "hash"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for a, n, other, b in grown([(x["first"], x["lines"], tuple(x["kept_doc"].values()), x["kept_first"]) for x in found]):
                    rows += (tuple(doc.values()), a, n), (other, b, n)
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.int32(), pa.int32()), strict=True)],
                                             names=["doc", "first", "lines"])

    kind = pa.struct([("id", pa.int64()), ("text", pa.int64())])
    rows_of = "doc struct<id: bigint, text: bigint>, first int, lines int"
    texts = (documents.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
             .select(doc_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")))
    each = stored(texts.select("doc", F.col("text").cast("binary")).mapInArrow(cut, f"{rows_of}, hash long"), "windows")
    place = F.struct("doc", "first")
    earliest = (each.groupBy("hash").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1")
                .select("hash", F.col("kept.doc").alias("kept_doc"), F.col("kept.first").alias("kept_first")))
    later = each.join(earliest, "hash").where("doc != kept_doc or first >= kept_first + lines")
    runs = (later.groupBy("doc").agg(F.collect_list(F.struct("first", "lines", "kept_doc", "kept_first")).alias("found"))
            .mapInArrow(grow, rows_of))
    marks = runs.groupBy("doc").agg(F.collect_set(F.struct("first", "lines")).alias("marks"))
    part = lambda m: F.struct(m["first"].alias("first"), m["lines"].alias("lines"),
                              F.array_join(F.slice("_lines", m["first"] + 1, m["lines"]), "\n").alias("text"))
    repeated = stored(texts.join(marks, "doc").withColumn("_lines", F.split("text", "\n", -1))
                      .select("doc", F.explode(F.transform("marks", part)).alias("run")).select("doc", "run.*"), "repeated")
    kept = stored(repeated.groupBy("text").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"), "kept")
    numbers = F.sequence("first", F.col("first") + F.col("lines") - 1)
    return (repeated.join(kept, "text").where(place != F.col("kept"))
            .groupBy("doc").agg(F.flatten(F.collect_set(numbers)).alias("removed")))


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines of the given numbers."""
    lines = F.split(text, "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")


def dedup_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns, with repeated passages taken out of the text, and n_removed lines.

    Rows without an id or text stay as they are; an empty table gives no
    rows.  Other columns may have any name but n_removed, which is replaced.
    """
    each = documents.select(F.struct(*documents.columns).alias("row"), doc_key(id_col, text_col).alias("key"))
    found = each.join(repeated_lines(documents, id_col, text_col), F.col("key") == F.col("doc"), "left")
    old = F.col("row")[text_col]
    text = F.when(F.col("removed").isNull(), old).otherwise(without_lines(old, F.col("removed"))).alias(text_col)
    return found.select(*[text if c == text_col else F.col("row")[c].alias(c) for c in documents.columns if c != "n_removed"],
                        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))
