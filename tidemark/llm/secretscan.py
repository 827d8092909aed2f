"""Secrets in texts: patterns, and a small convolutional network for what they miss."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stored import stored

log = logging.getLogger(__name__)

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: What may be a secret: a run with a digit, or with capitals inside.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
MIXED = re.compile(r"[0-9]|[a-z][A-Z].*[a-z][A-Z]")

#: The network sees this many characters before a candidate's start, and from it on.
BEFORE, AFTER = 24, 72
#: Of a longer candidate it sees another such window every so many characters.
STRIDE = 48
#: It learns from at least this many made-up keys, however few secrets the patterns find.
LEAST_DRAWN = 400
#: Unlabelled candidates with at least this score may be secrets themselves, so they are no counterexamples.
DOUBTFUL = 0.2
WIDTH, FILTERS = 5, 16
#: Candidates are learnt from in blocks of about this many.  Several blocks start from the same network, and their
#: networks are averaged after each of these rounds.
BLOCK, ROUNDS, EPOCHS = 20_000, 4, 12
#: All candidates of a block that no pattern knows weigh at most as much as its secrets, or as this many secrets.
LEAST_WEIGHT = 2000
#: Held-out candidates are counted by their log odds, from -20 to 20 in steps of 0.01.
ODDS = np.arange(-2000, 2001) / 100
FOUND = "array<struct<kind:string,start:int,end:int>>"
SEEN = "array<struct<start:int,end:int,window:binary,known:boolean>>"


def patterns(text: str) -> list[tuple[str, int, int]]:
    """Secrets by pattern: (kind, start, end) by start, then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def window(text: str, start: int) -> bytes:
    """A code for each character around a candidate: 0 beyond the text, 1 outside ASCII, else its ASCII code."""
    left = text[max(0, start - BEFORE):start].rjust(BEFORE, "\0")
    return (left + text[start:start + AFTER].ljust(AFTER, "\0")).encode("ascii", "replace").replace(b"?", b"\1")


class Network:
    """Filters over characters, the highest answer of each before and after the candidate's start, and a weighted sum."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.3, (WIDTH, 128, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.weights = rng.normal(0, 0.3, 2 * FILTERS).astype(np.float32)
        self.shift = np.zeros(1, np.float32)
        self.threshold = 1.0
        self.precision: float | None = None

    def _pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest answers and their places, for the context and the candidate."""
        n = x.shape[1] - WIDTH + 1
        answer = sum(self.filters[k][x[:, k:k + n]] for k in range(WIDTH)) + self.bias
        at = np.stack([answer[:, :BEFORE].argmax(1), BEFORE + answer[:, BEFORE:].argmax(1)], axis=1)
        return np.maximum(np.take_along_axis(answer, at, axis=1), 0), at

    @property
    def parts(self) -> tuple[np.ndarray, ...]:
        return self.filters, self.bias, self.weights, self.shift

    def with_parts(self, flat: np.ndarray) -> Network:
        """A network with the same shape and the given numbers."""
        net, ends = Network(), np.cumsum([p.size for p in self.parts])
        for p, new in zip(net.parts, np.split(flat, ends[:-1]), strict=True):
            p[...] = new.reshape(p.shape)
        return net

    def odds(self, x: np.ndarray) -> np.ndarray:
        out = [self._pooled(x[i:i + 1024])[0].reshape(-1, 2 * FILTERS) @ self.weights + self.shift for i in range(0, len(x), 1024)]
        return np.concatenate(out) if out else np.empty(0)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.odds(x)))

    def fit(self, x: np.ndarray, y: np.ndarray, weigh: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01, seed: int = 0) -> None:
        rng, parts = np.random.default_rng(seed), self.parts
        mean, square, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for rows in np.array_split(order, max(1, len(x) // 128)):
                top, at = self._pooled(x[rows])
                flat = top.reshape(len(rows), -1)
                error = ((1 / (1 + np.exp(-(flat @ self.weights + self.shift))) - y[rows]) * weigh[rows] / len(rows)).astype(np.float32)
                back = (error[:, None] * self.weights).reshape(top.shape) * (top > 0)
                filters = np.zeros_like(self.filters)
                for k in range(WIDTH):
                    np.add.at(filters[k], (x[rows][np.arange(len(rows))[:, None, None], at + k], np.arange(FILTERS)), back)
                slopes, step = (filters, back.sum((0, 1)), error @ flat, error.sum(keepdims=True)), step + 1
                for p, g, m, s in zip(parts, slopes, mean, square, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def _examples(secret: np.ndarray, other: np.ndarray, seed: int) -> tuple[np.ndarray, ...]:
    """Windows with labels and weights, and the places of those held out (a quarter) and of the rest.

    So that the network learns what a key looks like and not only the words
    before it, half as many keys again are drawn at random and set in other
    contexts.  Ordinary compound names and numbers are drawn as further
    counterexamples.  Where few secrets are labelled, drawn keys stand in.
    """
    rng = np.random.default_rng(seed)
    alphabets = [np.frombuffer(a, np.uint8) for a in (
        b"0123456789abcdef", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", b"abcdefghijklmnopqrstuvwxyz0123456789")]
    contexts = np.vstack([secret, other])
    words = [w for x in contexts for w in bytes(x[:BEFORE]).replace(b"\0", b" ").split()[1:] if w.isalpha() and len(w) > 2] or [b"name", b"value", b"list"]

    def placed(value: bytes | np.ndarray, quote: bool) -> np.ndarray:
        """A value in the place of another candidate, followed by what came after that and by more text."""
        one, more = (contexts[rng.integers(len(contexts))] if len(contexts) else np.frombuffer((b"text " * (BEFORE + AFTER))[:BEFORE + AFTER], np.uint8) for _ in range(2))
        tail = bytes(one[BEFORE:]).partition(b" ")[2].rstrip(b"\0") + b" " + bytes(more[:BEFORE]).strip(b"\0")
        row = np.frombuffer((bytes(one[:BEFORE]) + bytes(value) + b" " + tail).ljust(BEFORE + AFTER, b"\0")[:BEFORE + AFTER], np.uint8).copy()
        if quote:
            row[BEFORE - 1] = ord('"')
        return row

    n_drawn = max(len(secret) // 2, LEAST_DRAWN - len(secret))
    drawn = [placed(rng.choice(alphabets[rng.integers(len(alphabets))], rng.integers(10, 60)), bool(rng.integers(2))) for _ in range(n_drawn)]
    joint = lambda: bytes([b"-_/"[rng.integers(3)]]).join(words[i] for i in rng.integers(len(words), size=rng.integers(3, 7)))
    number = lambda: str(rng.integers(10**15, 10**18)).encode()
    short = lambda: words[rng.integers(len(words))] + b"%d" % rng.integers(3000)
    plain = [placed((number, short, joint, lambda: joint() + b"-%d" % rng.integers(3000))[rng.integers(4)](), bool(rng.integers(2)))
             for _ in range(3 * n_drawn)]
    x = np.vstack([secret, *[r[None] for r in drawn], other, *[r[None] for r in plain]])
    y = np.r_[np.ones(len(secret) + len(drawn)), np.zeros(len(other) + len(plain))]
    weigh = np.ones(len(x))
    weigh[len(secret) + len(drawn):][:len(other)] = min(1, max(len(secret), LEAST_WEIGHT) / max(1, len(other)))
    order = rng.permutation(len(x))
    return x, y, weigh, order[:len(x) // 4], order[len(x) // 4:]


def _train(total: Callable[[Callable[..., np.ndarray]], np.ndarray], rounds: int, recall: float, seed: int) -> Network:
    """A network from all blocks of examples; ``total`` applies a function to each block and adds up the results.

    The scores are calibrated on what all blocks hold out, and the threshold
    is the highest one that still finds ``recall`` of the secrets there,
    however low.  The precision it has there is kept with the network and logged.
    """

    def learnt(first: Network | None = None) -> Network:
        net = Network(seed)
        for turn in range(rounds):
            def step(x, y, weigh, held, rest, net=net, turn=turn):
                if first is not None:
                    rest = rest[(y[rest] == 1) | (first.scores(x[rest]) < DOUBTFUL)]
                own = net.with_parts(np.concatenate([p.ravel() for p in net.parts]))
                own.fit(x[rest], y[rest], weigh[rest], EPOCHS // rounds, seed=seed + turn)
                return len(rest) * np.concatenate([*(p.ravel() for p in own.parts), [1.0]])

            found = total(step)
            net = net.with_parts(found[:-1] / found[-1])
        return net

    # Some windows that no pattern knows hold secrets all the same.  The first network finds the likely ones, and the second doesn't learn from them.
    net = learnt(learnt())

    def held_out(x, y, weigh, held, rest):
        at = np.clip(np.floor(100 * net.odds(x[held])) + 2000, 0, len(ODDS) - 1).astype(int)
        return np.concatenate([np.bincount(at[y[held] == label], minlength=len(ODDS)) for label in (0, 1)]).astype(float)

    others, secrets = total(held_out).reshape(2, -1)
    # Calibration: one factor and one shift for the log odds, by Newton steps.
    odds = np.stack([np.clip(ODDS, -14, 14), np.ones(len(ODDS))], axis=1)
    fit = np.array([1.0, 0.0])
    for _ in range(20):
        q = 1 / (1 + np.exp(-odds @ fit))
        slope = odds.T @ (q * (others + secrets) - secrets) + 0.1 * (fit - [1, 0])
        fit -= np.linalg.solve((odds * (q * (1 - q) * (others + secrets))[:, None]).T @ odds + 0.1 * np.eye(2), slope)
    fit[0] = max(fit[0], 1e-3)  # higher odds never mean a lower score
    least = int(np.searchsorted(np.cumsum(secrets), int((1 - recall) * secrets.sum()), side="right"))
    net.weights, net.shift = net.weights * fit[0], net.shift * fit[0] + fit[1]
    net.threshold = float(1 / (1 + np.exp(-(ODDS[least] * fit[0] + fit[1])))) if least else 0.0
    net.precision = float(secrets[least:].sum() / (secrets + others)[least:].sum())
    log.info("secrets are reported from a score of %.3f on; held-out precision: %s", net.threshold, net.precision)
    return net


def train(secret: np.ndarray, other: np.ndarray, recall: float = 0.98, seed: int = 0) -> Network:
    """A network fitted to windows of labelled findings and of made-up keys and names, all in one block."""
    block = _examples(secret, other, seed)
    return _train(lambda step: step(*block), 1, recall, seed)


def _windows(joined: bytes) -> np.ndarray:
    return np.frombuffer(joined, np.uint8).reshape(-1, BEFORE + AFTER)


def train_on_all(survey: DataFrame, recall: float = 0.98, seed: int = 0) -> Network:
    """A network fitted to every candidate of a survey, in blocks that Spark's tasks learn from side by side."""
    each = survey.select("doc_id", F.posexplode("seen").alias("place", "x"))
    blocks = -(-each.count() // BLOCK)
    if not blocks:
        return train(_windows(b""), _windows(b""), recall, seed)

    def join(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("draw", "ascending"), ("window", "ascending")])
        sides = [b"".join(rows.filter(pc.equal(rows["known"], known))["window"].to_pylist()) for known in (True, False)]
        return pa.table({"block": [key[0].as_py()], "secret": pa.array([sides[0]], pa.binary()), "other": pa.array([sides[1]], pa.binary())})

    block = F.pmod(F.xxhash64("doc_id", "place"), F.lit(blocks)).alias("block")
    joined = stored(each.select(block, "x.window", "x.known", F.xxhash64("doc_id", "x.start").alias("draw")).repartition(blocks, "block")
                    .groupBy("block").applyInArrow(join, "block long, secret binary, other binary"), "windows")

    def total(step: Callable[..., np.ndarray]) -> np.ndarray:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    found = step(*_examples(_windows(row["secret"]), _windows(row["other"]), seed + row["block"]))
                    yield pa.RecordBatch.from_arrays([pa.array([row["block"]]), pa.array([found.tobytes()])], names=["block", "found"])

        # One vector of a fixed length for each block, added up in a fixed order.
        rows = joined.mapInArrow(work, "block long, found binary").collect()
        return np.sum([np.frombuffer(r.found) for r in sorted(rows, key=lambda r: r.block)], axis=0)

    return _train(total, 1 if blocks == 1 else ROUNDS, recall, seed)


def _survey(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Of each document: secrets by pattern, and every candidate with its window and whether a pattern knows it."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, seen = [], []
            for text in (x.as_py() or "" for x in batch.column(1)):
                found = patterns(text)
                known.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                seen.append([])
                next_known = 0
                for m in CANDIDATE.finditer(text):
                    if MIXED.search(m[0]):
                        a, b = m.span()
                        while next_known < len(found) and max(x[2] for x in found[next_known:next_known + 3]) <= a:
                            next_known += 1
                        near = list(takewhile(lambda x: x[1] < b, islice(found, next_known, None)))
                        for at in range(a, b, STRIDE):
                            inside = any(x[1] < min(at + STRIDE, b) and x[2] > at for x in near)
                            seen[-1].append({"start": a, "end": b, "window": window(text, at), "known": inside})
            span = [("start", pa.int32()), ("end", pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(known, pa.list_(pa.struct([("kind", pa.string()), *span]))),
                 pa.array(seen, pa.list_(pa.struct([*span, ("window", pa.binary()), ("known", pa.bool_())])))],
                names=["doc_id", "found", "seen"])

    return (documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
            .mapInArrow(work, f"doc_id long, found {FOUND}, seen {SEEN}"))


def scan_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, secrets by pattern (``found``) and by the network (``learned``) of every row.

    The patterns label the candidates.  The network learns from all of them and judges all
    that no pattern knows, from six characters on; long ones are judged piece by piece, each
    with the text after it, and reported whole.  Spans count code points, ends exclusive.  A null text counts as
    empty; repeated rows are all returned; other columns are ignored.
    """
    survey = stored(_survey(documents, id_col, text_col), "candidates")
    net = train_on_all(survey)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [[x for x in row if not x["known"]] for row in batch.column(2).to_pylist()]
            windows = np.frombuffer(b"".join(x["window"] for row in seen for x in row), np.uint8).reshape(-1, BEFORE + AFTER)
            secret = iter(net.scores(windows) >= net.threshold)
            spans = [dict.fromkeys((x["start"], x["end"]) for x in row if next(secret)) for row in seen]
            learned = [[{"kind": "learned", "start": a, "end": b} for a, b in row] for row in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(learned, kind)], names=["doc_id", "found", "learned"])

    return survey.mapInArrow(judge, f"doc_id long, found {FOUND}, learned {FOUND}")
