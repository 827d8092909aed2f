"""Phrases whose words stand together far more often than chance would have it.

Texts are counted in blocks.  A phrase can only be frequent if each pair of
neighbours in it is, so all pairs are counted first, by hash, in a fixed number
of slots.  One bit for each slot tells every task which pairs may be frequent;
only phrases made of those are counted as text, and exactly.
The counts then form two streams, one in the order of the phrases' first
words and one in that of their last.  A phrase directly follows its own
beginnings there, so one pass over each stream meets the counts of all its
parts and of the phrases it is part of, without a lookup table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import spread, stored

#: Texts are counted in blocks of about this many bytes.
BLOCK_BYTES = 16 << 20
#: Texts are split into words in slices of this many bytes, which bounds the lists in memory.
SLICE_BYTES = 1 << 20
#: Pairs of words are counted in 2 ** SLOT_BITS slots, a bit each (16 MB) for every task.  Pairs that share a slot only
#: let more phrases through to the exact count, which few do below some billions of words.
SLOT_BITS = 27
#: Bits in each value of Spark's ``bitmap_construct_agg``.
BITMAP_BITS = 1 << 15
NO_LANG = "und"
#: A byte that UTF-8 never has; it stands where a piece of text ends.
END = b"\xff"
#: Upper-case A-Z to lower case; punctuation and line ends to ``END``; tabs to spaces.
PLAIN = bytes(32 if b == 9 else 255 if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Odd, so that multiplying by it loses nothing.
MIX = np.uint64(0x9E3779B97F4A7C15)


class _Numbers(dict):
    """Numbers words in the order in which they first occur."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _numbered(texts: list[bytes | None]) -> tuple[np.ndarray, list[bytes]]:
    """The words of all texts in a row as numbers, 0 where a piece ends, and the words."""
    numbers = _Numbers({END: 0})
    found, held, size = [np.zeros(1, np.int32)], [], 0
    for i, text in enumerate(texts):
        held.append(text or b"")
        size += len(held[-1])
        if size >= SLICE_BYTES or i == len(texts) - 1:
            words = END.join([*held, b""]).translate(PLAIN).replace(END, b" \xff ").split()
            found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            held, size = [], 0
    return np.concatenate(found), list(numbers)


def _slots(lang: str, words: np.ndarray, names: list[bytes]) -> np.ndarray:
    """The slot of each word with the next one, -1 where a piece ends between or at them."""
    seed = xxhash.xxh32_intdigest(lang)
    own = np.array([xxhash.xxh64_intdigest(w, seed) for w in names], np.uint64)
    slots = (own[words[:-1]] * MIX + own[words[1:]]) >> np.uint64(64 - SLOT_BITS)
    return np.where((words[:-1] == 0) | (words[1:] == 0), -1, slots.astype(np.int64))


def _by_lang(langs: list[str], texts: list[bytes | None]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    for lang in sorted(set(langs)):
        yield lang, *_numbered([t for x, t in zip(langs, texts, strict=True) if x == lang])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes | None]]]:
    """Languages and texts of a task's rows, ``BLOCK_BYTES`` of text at a time."""
    langs, texts, size = [], [], 0
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            langs.append(lang)
            texts.append(text)
            size += len(text or b"")
            if size >= BLOCK_BYTES:
                yield langs, texts
                langs, texts, size = [], [], 0
    if texts:
        yield langs, texts


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pairs of words each block has in each slot."""
    for langs, texts in _blocks(batches):
        for lang, words, names in _by_lang(langs, texts):
            slots, n = np.unique(_slots(lang, words, names), return_counts=True)
            keep = slots >= 0
            yield pa.RecordBatch.from_arrays([pa.array(slots[keep]), pa.array(n[keep])], names=["slot", "n"])


def _count_phrases(most: int, frequent: Broadcast):
    """A function that counts the phrases of each block, up to ``most`` words, all of whose pairs have a ``frequent`` slot."""

    def count(langs: list[str], texts: list[bytes | None]) -> pa.RecordBatch:
        out: list[tuple[pa.Array, ...]] = []

        def add(lang: str, size: int, phrases: list[str | None], n: np.ndarray) -> None:
            out.append((pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()),
                        pa.array(np.full(len(phrases), size, np.int32)), pa.array(n.astype(np.int64))))

        for lang, words, names in _by_lang(langs, texts):
            slots = _slots(lang, words, names)
            joined = (slots >= 0) & (frequent.value[slots >> 3] >> (slots & 7) & 1).astype(bool)
            names = [x.decode("utf-8", "replace") for x in names]
            each = np.bincount(words, minlength=len(names))[1:]
            add(lang, 0, [None], each.sum(keepdims=True))
            add(lang, 1, names[1:], each)
            starts, codes = np.arange(len(words)), words.astype(np.int64)
            for size in range(2, most + 1):
                # A longer phrase is a shorter one and a word, all of them numbered anew each time.
                keep = starts + size - 2 < len(joined)
                starts, codes = starts[keep], codes[keep]
                keep = joined[starts + size - 2]
                starts, codes = starts[keep], codes[keep]
                if not len(starts):
                    break
                _, first, codes, n = np.unique(codes * len(names) + words[starts + size - 1], return_index=True, return_inverse=True, return_counts=True)
                add(lang, size, [" ".join(names[w] for w in words[s:s + size]) for s in starts[first]], n)
        return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*out, strict=True)], names=["lang", "phrase", "size", "n"])

    return lambda batches: (count(*block) for block in _blocks(batches))


def _meet_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From phrases in the order of their words: the counts of each one's beginnings, and of its most frequent extension.

    Only the phrases that the present one starts with are held.
    """

    def met() -> Iterator[tuple]:
        open_: list[list] = []
        for batch in batches:
            for lang, phrase, words, count, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                while open_ and (open_[-1][0] != lang or open_[-1][2] != words[:len(open_[-1][2])]):
                    yield tuple(open_.pop())
                if open_:
                    open_[-1][5] = max(open_[-1][5], count)
                open_.append([lang, phrase, words, count, [first, *(x[3] for x in open_)], 0])
        while open_:
            yield tuple(open_.pop())

    held = []
    for row in met():
        held.append((row[0], row[1], row[4], row[5]))
        if len(held) == 10_000:
            yield _part_batch(held)
            held = []
    if held:
        yield _part_batch(held)


def _part_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"lang": pa.string(), "phrase": pa.string(), "parts": pa.list_(pa.int64()), "extended": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds.values(), strict=True)], names=list(kinds))


def _stream(counts: DataFrame, backwards: bool) -> DataFrame:
    """lang, phrase, ``parts`` (counts of its first, or last, 1, 2, ... words) and ``extended``, from one ordered pass.

    The pass is split between phrases that differ in their first two words,
    so a very common word is spread over tasks.
    """
    words = F.split("phrase", " ", -1)
    phrases = counts.where("size > 1").withColumn("words", F.reverse(words) if backwards else words).withColumn("word", F.col("words")[0])
    single = counts.where("size = 1").select("lang", F.col("phrase").alias("word"), F.col("n").alias("first"))
    return (phrases.join(single.hint("merge"), ["lang", "word"])
            .repartitionByRange(spread(counts), "lang", "word", F.col("words")[1]).sortWithinPartitions("lang", "words")
            .select("lang", "phrase", "words", "n", "first")
            .mapInArrow(_meet_parts, "lang string, phrase string, parts array<long>, extended long"))


def _frequent_slots(texts: DataFrame, least: int) -> np.ndarray:
    """A bit for each slot, set where its pairs of words occur ``least`` times or more in all."""
    pairs = texts.mapInArrow(_count_pairs, "slot long, n long").repartition(spread(texts), "slot")
    number = F.col("slot") + 1  # Spark numbers bitmaps and their bits from 1.
    found = (pairs.groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
             .groupBy(F.bitmap_bucket_number(number).alias("bitmap")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")))
    bits = np.zeros(((1 << SLOT_BITS) // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for bitmap, each in found.collect():
        bits[bitmap - 1] = np.frombuffer(each, np.uint8)
    return bits.ravel()


def frequent_phrases(documents: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """lang, phrase, size (in words) and n of all words and phrases that occur ``least`` times or more.

    Rows of size 0, with a null phrase, hold the number of all words of each language.
    """
    texts = stored(documents.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), F.col("text").cast("binary").alias("text")), "texts")
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent_slots(texts, least))
    counted = texts.mapInArrow(_count_phrases(longest, frequent), "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, covered: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    Words are what stands between spaces and tabs, in lower case (A-Z); no
    phrase reaches over punctuation or the end of a line.  Candidates have 2
    to ``longest`` words and occur a >= ``least`` times.  Each way to cut one
    in two, into parts that occur l and r times among n words, scores
    1000 * a * n / (l * r), rounded down; the lowest score counts, and the
    earliest such cut.  Candidates go if a longer one around them occurs at
    least ``covered`` percent as often.  Ties in score go by a, then phrase.

    A null text is empty, a null lang is ``und``.  Repeated rows count each
    time.  Only the columns lang and text matter; an empty table gives no rows.
    """
    counts = stored(frequent_phrases(documents, least, longest), "phrase-counts")
    right = _stream(counts, backwards=True).toDF("lang", "phrase", "last_parts", "extended_left")
    met = _stream(counts, backwards=False).join(right.hint("merge"), ["lang", "phrase"])
    # One language may have most phrases, so they meet its total in many parts.
    parts = spread(documents)
    total = counts.where("size = 0").select("lang", F.col("n").alias("total"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    found = (met.join(counts.where("size > 1").withColumnRenamed("n", "a").hint("merge"), ["lang", "phrase"])
             .withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)).cast("int")).join(total, ["lang", "part"]))
    found = found.where(100 * F.greatest("extended", "extended_left") < covered * F.col("a"))
    # Products of three counts may pass 64 bits; decimals of 38 digits hold them.
    cut = F.expr("""array_min(transform(sequence(1, size - 1), k -> struct(
        (cast(1000 * a as decimal(20)) * cast(total as decimal(18)))
          div (cast(parts[k - 1] as decimal(19)) * cast(last_parts[size - k - 1] as decimal(18))) as score,
        k, parts[k - 1] as l, last_parts[size - k - 1] as r)))""")
    scored = found.withColumn("cut", cut).select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
