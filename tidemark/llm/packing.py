"""Best-fit packing of documents into sequences of a fixed number of tokens.

The packing is planned over the histogram of lengths, never over documents:
at most one count for each length, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stored import numbered, stored
from tidemark.llm.tokens import Encoder, read_tokenizer


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The token ids of every text plus ``end_id``, cut into pieces of ``capacity`` where they are longer.

    Returns doc_id, piece (from 0), start (ids of the document before the
    piece), length and ids (little-endian unsigned 32-bit integers).  A null
    text counts as empty and gives one piece with the end id alone.  Repeated
    rows each give their own pieces.
    """
    model = read_tokenizer(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(model), np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            out, size = [], 0
            for doc, own in zip(batch.column(0).to_pylist(), encoder.encode(x.as_py() for x in batch.column(1)), strict=True):
                own += end
                n = len(own) // 4
                out += [(doc, i, at, min(capacity, n - at), own[4 * at:4 * (at + capacity)])
                        for i, at in enumerate(range(0, n, capacity))]
                size += len(own)
                if size >= 1 << 23:
                    yield _pieces(out)
                    out, size = [], 0
            yield _pieces(out)

    return (documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds.values(), strict=True)], names=[*kinds])


def plan_slots(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over counts of lengths.

    Returns rows (length, first rank, first sequence, pieces per sequence,
    offset): from that rank on, pieces of the length fill the sequences in
    turn.  Sequences that are filled alike are one interval.  Whenever an
    interval takes pieces, its free room at least halves, so the plan has at
    most a few rows for each length and doubling of ``capacity``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> intervals (first sequence, how many)
    free = 0  # bit r is set if room has r
    plan, fresh = [], 0

    def put(r: int, first: int, n: int) -> None:
        nonlocal free
        if r and n:
            room.setdefault(r, []).append((first, n))
            free |= 1 << r

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            fits = free >> length
            if fits:
                r = length + (fits & -fits).bit_length() - 1  # the tightest room
                first, n = room[r].pop()
                if not room[r]:
                    free ^= 1 << r
            else:
                r, first, n = capacity, fresh, -(-left // (capacity // length))
                fresh += n
            each = r // length
            whole = min(n, left // each)
            rest = left - whole * each if whole < n else 0
            if whole:
                plan.append((length, rank, first, each, capacity - r))
                put(r - each * length, first, whole)
            if rest:
                plan.append((length, rank + whole * each, first + whole, rest, capacity - r))
                put(r - rest * length, first + whole, 1)
            put(r, first + whole + bool(rest), n - whole - bool(rest))
            left -= whole * each + rest
            rank += whole * each + rest
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces with doc_id, piece and length (1 to ``capacity``).

    The pieces' other columns stay.  Pieces of a length take the planned slots
    by their rank within the length; a length that most pieces share is ranked
    in many parts.  No pieces give no sequences.
    """
    pieces = stored(pieces, "pieces")
    counts = {x.length: x["count"] for x in pieces.groupBy("length").count().collect()}  # a row per length
    plan = plan_slots(counts, capacity)
    lengths = np.array(sorted(counts, reverse=True), dtype=np.int64)
    first = np.cumsum([0, *(counts[x] for x in lengths.tolist())])[:-1]
    keys = first[np.searchsorted(-lengths, -plan[:, 0])] + plan[:, 1] if len(plan) else plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length, rank):
        import pandas as pd

        at = first[np.searchsorted(-lengths, -length.to_numpy())] + rank.to_numpy()
        row = plan[np.searchsorted(keys, at, side="right") - 1]
        turn = at - (first[np.searchsorted(-lengths, -row[:, 0])] + row[:, 1])
        return pd.DataFrame({"sequence_id": row[:, 2] + turn // row[:, 3],
                             "offset": row[:, 4] + turn % row[:, 3] * row[:, 0]})

    ranked = numbered(pieces, ["length"], ["doc_id", "piece"], "_rank")
    return ranked.withColumn("_slot", slot("length", "_rank")).select(
        *pieces.columns, "_slot.sequence_id", "_slot.offset")
