"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.stored import stored

#: Rows compared at a time; whole buckets, so a block can hold more.
BLOCK_ROWS = 1 << 16
#: Buckets above this size are cut into parts, and every two parts are compared in a task of their own.
BUCKET_ROWS = 1 << 13


def fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """A bit is 1 if it is set in over half of the XXH64 hashes of the text's word shingles.

    A-Z count as lower case, words end at ASCII white space, and repeated
    shingles count each time.  A shorter text is one shingle; no word gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    counts, n = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for at in range(0, n, BLOCK_ROWS):
        some = words[at:min(at + BLOCK_ROWS, n) + shingle - 1]
        runs = zip(*(some[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(x), seed) for x in runs], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int, seed: int = 42, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (long) of every row; a null text has no words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py() or b"", shingle, seed) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return (documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary"))
            .mapInArrow(work, "doc_id long, fingerprint long"))


def _masks(radius: int) -> list[int]:
    """Masks of which one at least leaves two fingerprints equal if they differ in up to ``radius`` bits.

    The 64 bits lie in radius + 2 fields; that many flips leave two fields whole.
    """
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    fields = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(fields, 2)]


def near_in_buckets(prints: np.ndarray, bucket: np.ndarray, radius: int) -> np.ndarray:
    """For each row, a row of its bucket that it is linked to, directly or over others, or itself.

    Equal ``bucket`` values must adjoin.  Bit b of all fingerprints is one
    long integer, so shifting it by s sets every row against the row s places
    on.  Carry-save counters add up the differing bits of all these pairs at
    once; a pair whose counter overflows is out, and once all are, the
    remaining bits are skipped.
    """
    _, own, size = np.unique(bucket, return_inverse=True, return_counts=True)
    order = np.lexsort((own, -size[own]))  # large buckets first
    size, n = size[own][order], len(order)
    place = np.arange(n) - np.maximum.accumulate(np.where(np.r_[True, np.diff(own[order]) != 0], np.arange(n), 0))
    bits = np.unpackbits(prints[order].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1).T
    number = lambda x: int.from_bytes(np.packbits(x, bitorder="little").tobytes(), "little")
    planes = [number(x) for x in bits]
    digits = radius.bit_length()
    spare = (1 << digits) - 1 - radius  # counters start here, so they overflow just beyond the radius
    roots, wide = np.arange(n), n
    for shift in range(1, int(size[0]) if n else 0):
        active = int(np.searchsorted(-size, -shift))  # rows in buckets of more than shift rows
        if 2 * active < wide:
            planes, wide = [x & ((1 << active) - 1) for x in planes], active
        alive = number(place[:active] + shift < size[:active])
        counter = [alive if spare >> i & 1 else 0 for i in range(digits)]
        for plane in planes:
            carry = (plane ^ plane >> shift) & alive
            for i in range(digits):
                counter[i], carry = counter[i] ^ carry, counter[i] & carry
            alive ^= carry
            if not alive:
                break
        if alive:
            left = np.flatnonzero(np.unpackbits(np.frombuffer(alive.to_bytes(active // 8 + 1, "little"), np.uint8), bitorder="little"))
            _unite(roots, left, left + shift)
    found = np.empty(n, np.int64)
    found[order] = order[roots]
    return found


def _unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the same, smallest root."""
    while (apart := roots[a] != roots[b]).any():
        a, b = a[apart], b[apart]
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        np.minimum.at(roots, high, low)
        while (further := roots[roots] != roots).any():
            roots[further] = roots[roots[further]]


def _links(radius: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: np.ndarray) -> pa.RecordBatch:
            new = np.r_[True, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)]
            prints = rows[:, 4]
            to = prints[near_in_buckets(prints.view(np.uint64), np.cumsum(new), radius)]
            far = to != prints
            return pa.RecordBatch.from_arrays([pa.array(prints[far]), pa.array(to[far])], names=["a", "b"])

        held = np.empty((0, 5), np.int64)
        for batch in batches:
            held = np.vstack([held, np.stack([x.to_numpy(zero_copy_only=False).astype(np.int64) for x in batch.columns], axis=1)])
            if len(held) >= BLOCK_ROWS:
                last = int(np.argmax((held[:, :4] == held[-1, :4]).all(axis=1)))  # the last bucket may go on
                if last:
                    yield block(np.ascontiguousarray(held[:last]))
                    held = held[last:]
        if len(held):
            yield block(np.ascontiguousarray(held))

    return work


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all of the distinct fingerprints within ``radius`` bits of each other.

    Not every close pair is returned, but whatever is reachable over close
    pairs is reachable over the links.
    """
    masks = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(x)) for x in _masks(radius)))
    index = prints.select("fingerprint", F.posexplode(masks).alias("mask", "key"))
    shared = index.groupBy("mask", "key").count().where("count > 1")
    parts = F.ceil(F.col("count") / BUCKET_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = (index.join(shared, ["mask", "key"]).withColumn("parts", parts).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("mask", "key", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "fingerprint"))
    keys = ["mask", "key", "one", "two"]
    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_links(radius), "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int, radius: int, seed: int = 42, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """doc_id, fingerprint and component_id of every row.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    component_id is the smallest id reachable over links.  Repeated rows and
    equal texts share a fingerprint.  Rows with a null id are returned and
    never name a component.  Extra columns are ignored; an empty table gives
    no rows.
    """
    each = stored(fingerprints(documents, shingle, seed, id_col, text_col), "fingerprints")
    distinct = stored(each.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    member = (distinct.join(connected_components(fingerprint_links(distinct, radius)).toDF("fingerprint", "root"), "fingerprint"))
    smallest = member.groupBy("root").agg(F.min("first_id").alias("reached_id"))
    reached = member.join(smallest, "root").select("fingerprint", "reached_id")
    classes = stored(distinct.join(reached, "fingerprint", "left")
                     .select("fingerprint", F.coalesce("reached_id", "first_id").alias("component_id")), "components")
    return each.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
