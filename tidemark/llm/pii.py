"""Personal data in texts, disguised or not, with the places of the source characters."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

#: Letters of other alphabets and signs that look like an ASCII character.
LOOKALIKES = dict(zip(
    "аеорсухіјѕԁԛԝһАВЕКМНОРСТУХІЈЅαοιρυνκΑΒΕΖΗΙΚΜΝΟΡΤΥΧ․‧・。｡‐‑‒–−",
    "aeopcyxijsdqwhABEKMHOPCTYXIJSaoipuvkABEZHIKMNOPTYX.....-----", strict=True))
#: The full-width forms follow ASCII in order.
LOOKALIKES |= {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}
PLAIN = str.maketrans(LOOKALIKES)
HIDDEN = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

NUMBERS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
NUMBER = "(?:" + "|".join(NUMBERS) + ")"
TOKENS = re.compile(rf"{NUMBER}|plus|dot|point|(?<=[a-z])\.(?=[a-z])", re.I | re.A)
#: Blanks before the bracket are left to the caller, as a search would start anew at each of them.
IN_BRACKETS = r"[\[({{<][ \t]*+{}[ \t]*+[\])}}>][ \t]*+".format
DOT = rf"(?:[ \t]*+{IN_BRACKETS('dot')}|[ \t]++dot[ \t]++)"
LABEL = "[a-z0-9-]++"
POINT = rf"(?:\.|{DOT})"
#: A whole address follows, so the "at" before it is none of its parts.
ADDRESS = (rf"[a-z0-9._%+-]++(?:{DOT}[a-z0-9._%+-]++){{0,8}}+"
           rf"(?:@|[ \t]*+{IN_BRACKETS('at')}|[ \t]++at[ \t]++{LABEL}{POINT}[a-z0-9])")
DISGUISES = re.compile(
    rf"(?P<hidden>[{HIDDEN}]+)"
    rf"|(?P<at>{IN_BRACKETS('at')}|(?<=[a-z0-9])[ \t]++at[ \t]++(?!{ADDRESS})(?=(?:{LABEL}{POINT}){{1,8}}[a-z0-9-]*[a-z]))"
    rf"|(?P<dot>{IN_BRACKETS('dot')}|(?<=[a-z0-9])[ \t]++dot[ \t]++(?=[a-z0-9]))"
    rf"|(?P<digits>(?<![a-z_])(?:plus[ ,-]++)?{NUMBER}(?:(?:[ ,.-]++(?:dot|point))*[ ,.-]++{NUMBER})*(?![a-z_]))", re.I | re.A)
HINTS = re.compile(rf"[{HIDDEN}{re.escape(''.join(LOOKALIKES))}]")
AT = re.compile(rf"[\[({{<][ \t]*at[ \t]*[\])}}>]|[ \t]at[ \t]++{LABEL}\.[a-z0-9]", re.I | re.A)
#: What may stand between two digits of a number.
BETWEEN = " ().,-"
SPELLED = re.compile(rf"\b{NUMBER}[ ,.-]++(?:{NUMBER}|dot|point)\b|[0-9][{BETWEEN}]{{0,3}}{NUMBER}(?![a-z_])|(?<![a-z_]){NUMBER}[{BETWEEN}]{{0,3}}[0-9]", re.I | re.A)
#: Words before "at" and a plain domain that name no mailbox, even where someone is asked to write.
PLACED = frozenset("me us them him her available online found hosted visit look is are was".split())
#: What shows that the word before "at" and a plain domain is a mailbox: a sign that names of people or places lack, or a call to write.
MAILBOX = re.compile(r"[a-z0-9][._%+-][a-z0-9]|[0-9]", re.I)
CUE = re.compile(r"\b(?:e-?mail|mail|write|contact|reach|address)\b[^.!?\n]{0,12}$", re.I)
PLAIN_HOST = re.compile(rf"{LABEL}\.[a-z0-9]", re.I | re.A)


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """Undisguised identifiers: (kind, start, end) by kind, then place; each in time linear in the text."""
    found, past = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > past and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, past := m.end()))
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(n := x.lstrip("0")) < 4 and int(n or 0) < 256 for x in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return found


def _names_mailbox(before: str) -> bool:
    """Whether the last word of the text before an "at" is the name of a mailbox."""
    rest, _, name = before.replace("\t", " ").rpartition(" ")
    return name.lower() not in PLACED and bool(MAILBOX.search(name) or CUE.search(rest))


def _adjoins_digit(text: str, a: int, b: int) -> bool:
    before, after = text[max(0, a - 4):a].rstrip(BETWEEN), text[b:b + 4].lstrip(BETWEEN)
    return bool(DIGIT.match(before[-1:]) or DIGIT.match(after[:1]))


def plain(text: str) -> tuple[str, np.ndarray, np.ndarray] | None:
    """The text with its disguises undone, and where each new character starts and ends in ``text``.

    None if there is no disguise.  Look-alike characters are replaced one by
    one; invisible ones go; "at" and "dot" become signs where they are in
    brackets or stand between parts of an address; spelled digits become
    digits next to others, spelled or not.  An "at" before a plain domain stays
    unless the word before it names a mailbox.
    """
    same = text.translate(PLAIN) if HINTS.search(text) else text
    if same is text and not ("dot" in same.lower() or AT.search(same) or SPELLED.search(same)):
        return None
    out, starts, ends, at = [], [], [], 0

    def put(new: str, a: int, b: int) -> None:
        out.append(new)
        whole = len(new) == b - a
        starts.append(np.arange(a, b) if whole else np.full(len(new), a))
        ends.append(np.arange(a, b) + 1 if whole else np.full(len(new), b))

    for m in DISGUISES.finditer(same):
        if m["digits"]:
            tokens = list(TOKENS.finditer(same, *m.span()))
            if len(tokens) == 1 and not _adjoins_digit(same, *m.span()):
                continue
            if sum(x[0] == "." for x in tokens) > 3:  # more than an IP address has
                tokens = [x for x in tokens if x[0] != "."]
        elif m["at"] and m["at"].strip().lower() == "at" and PLAIN_HOST.match(same, m.end()):
            if not _names_mailbox(same[max(0, m.start() - 64):m.start()]):
                continue
        start = m.start()
        while (m["at"] or m["dot"]) and start > at and same[start - 1] in " \t":
            start -= 1
        put(same[at:start], at, start)
        at = m.end()
        if m["digits"]:
            for x in tokens:
                put(NUMBERS.get(x[0].lower(), "+" if x[0].lower() == "plus" else "."), *x.span())
        elif not m["hidden"]:
            put("@" if m["at"] else ".", start, m.end())
    put(same[at:], at, len(same))
    new = "".join(out)
    return None if new == text else (new, np.concatenate(starts), np.concatenate(ends))


def disguised(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Identifiers that only show in whole once disguises are undone, as places in ``text``.

    None lies within a known one of its kind, but it may hold one that is a
    part of it.
    """
    if not (changed := plain(text)):
        return []
    new, starts, ends = changed
    spans = {kind: [(a, b) for k, a, b in known if k == kind] for kind in KINDS}
    found = []
    for kind, a, b in identifiers(new):
        a, b = int(starts[a]), int(ends[b - 1])
        i = bisect_right(spans[kind], a, key=lambda x: x[0])
        if not i or spans[kind][i - 1][1] < b:
            found.append((kind, a, b))
    return found


def personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, plain and disguised spans of every row, in one pass without a shuffle.

    Spans count code points, ends exclusive, by kind and then place.  A null
    text counts as empty; repeated rows are all returned; other columns are
    ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = lambda rows: pa.array([[dict(zip(("kind", "start", "end"), x, strict=True)) for x in r] for r in rows], SPANS_ARROW)
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column(1)]
            known = [identifiers(x) for x in texts]
            more = [disguised(x, k) for x, k in zip(texts, known, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), spans(known), spans(more)], names=["doc_id", "plain", "disguised"])

    return (documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
            .mapInArrow(work, f"doc_id long, plain {SPANS}, disguised {SPANS}"))
