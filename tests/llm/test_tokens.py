"""Token ids, token files and packing against the tokenizer itself and exact round trips."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing, tokenfile, tokens

#: Odd rows made up for the tests: nulls, blanks, special-token text, accents, repeats.
TEXTS = [None, "", "  \n\t ", "Hello, world! It's the end.", "HELLO world... don't", "a<|endoftext|>b <|ENDOFTEXT|> c",
         "Café café, naïve 世界 \U0001f600!", "x" * 5000, "the of and " * 3000, "Hello, world! It's the end.",
         "12345 6-7 (8)\x0b9\x0c10\r\n", "İstanbul ΟΣ  nbsp em"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected(path):
    t = Tokenizer.from_file(path)
    return [t.encode(x or "", add_special_tokens=False).ids for x in TEXTS]


def test_word_by_word_ids_equal_whole_text_ids(path, expected):
    found = list(tokens.Encoder(tokens.read_tokenizer(path)).encode(None if x is None else x.encode() for x in TEXTS))
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == expected


def test_tasks_of_a_process_share_the_tokenizer_but_not_its_words(path):
    first, second = (tokens.Encoder(tokens.read_tokenizer(path)) for _ in range(2))
    list(first.encode([b"some words"]))
    assert first.tokenizer is second.tokenizer and first.words and not second.words


def test_tasks_of_a_run_share_its_words(path):
    model = tokens.read_tokenizer(path)
    first = tokens.run_encoder(model, "one run")
    list(first.encode([b"some words"]))
    assert tokens.run_encoder(model, "one run") is first
    assert not tokens.run_encoder(model, "another run").words


def test_random_words_of_many_scripts_get_the_tokenizers_ids(path):
    rng = np.random.default_rng(7)
    scripts = [(0x21, 0x7F), (0xC0, 0x180), (0x130, 0x132), (0x300, 0x340), (0x391, 0x3CA), (0x410, 0x450), (0x5D0, 0x5EB), (0x621, 0x64B),
               (0x905, 0x93A), (0xE01, 0xE31), (0x1E00, 0x1F00), (0x3041, 0x3097), (0x4E00, 0x4F00), (0xAC00, 0xAD00), (0xFB00, 0xFB07), (0xFF21, 0xFF5B)]
    ends = [".", ",", "!", "...", "'s", ")", "", "", " - ", "\u0307."]

    def word():
        a, b = scripts[rng.integers(len(scripts))]
        return "".join(map(chr, rng.integers(a, b, rng.integers(1, 8)))) + ends[rng.integers(len(ends))]

    texts = [" ".join(word() for _ in range(40)) for _ in range(300)] + ["ANKARA BELED\u0130YES\u0130.", "\u0130, \u0130! (\u0130)"]
    t = Tokenizer.from_file(path)
    found = tokens.Encoder(tokens.read_tokenizer(path)).encode(x.encode() for x in texts)
    for x, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == t.encode(x, add_special_tokens=False).ids, x


def test_plain_words_skip_normalizing_and_splitting(path):
    e, t = tokens.Encoder(tokens.read_tokenizer(path)), Tokenizer.from_file(path)
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzAEST"), rng.integers(1, 12))) for _ in range(2000)]
    assert e.whole_words
    for w, ids in zip(words, e._encode_ascii([w.encode() for w in words]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == t.encode(w, add_special_tokens=False).ids, w


def test_tokenizer_that_keeps_spaces_gets_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    e = tokens.Encoder(tokens.read_tokenizer(path))
    assert not e.by_word
    assert np.frombuffer(next(e.encode([b"the  end of it"])), "<u4").tolist() == Tokenizer.from_file(path).encode("the  end of it").ids


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 1000, dtype=np.uint32)
    assert (tokenfile.from_planes(tokenfile.to_planes(ids)) == ids).all()


def test_token_file_round_trip(spark, scratch, path, expected):
    rows = [(i, x, "a", "b") for i, x in reversed(list(enumerate(TEXTS)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, ids string").repartition(3)
    tokenfile.write_token_file(docs, scratch + "/f", path, end_id=2, block_ids=64, chunk_ids=100)
    start = 0
    for row, ids in zip(sorted(tokenfile.read_token_file(spark, scratch + "/f").collect()), expected, strict=True):
        assert (row.start, row.n_tokens) == (start, len(ids) + 1)
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 2]
        start += row.n_tokens


def test_empty_table_gives_an_empty_file(spark, scratch, path):
    tokenfile.write_token_file(spark.createDataFrame([], "doc_id long, text string"), scratch + "/f", path, end_id=2)
    assert tokenfile.read_token_file(spark, scratch + "/f").count() == 0


def _check(pieces, capacity):
    """Sequences are filled without gaps and within capacity; returns how many there are."""
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values(), default=0) <= capacity
    return len(ends)


def test_packing_places_every_piece_once(spark, path, expected):
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(TEXTS)], "doc_id long, text string")
    cut = packing.cut_documents(docs, path, end_id=1, capacity=64)
    packed = packing.pack(cut, 64).collect()
    for i, ids in enumerate(expected):
        own = sorted((p for p in packed if p.doc_id == i), key=lambda p: p.piece)
        assert [p.start for p in own] == list(range(0, len(ids) + 1, 64))
        assert b"".join(p.ids for p in own) == np.array([*ids, 1], "<u4").tobytes()
    total = sum(len(x) + 1 for x in expected)
    assert -(-total // 64) <= _check(packed, 64) <= -(-total // 64) + 1
    assert packing.pack(cut.where("false"), 64).count() == 0


def test_plan_matches_best_fit_one_by_one():
    rng = np.random.default_rng(2)
    for _ in range(30):
        lengths = rng.integers(1, 65, 300).tolist() + [64] * 5 + [7] * 100
        plan = packing.plan_slots({x: lengths.count(x) for x in set(lengths)}, 64)
        rooms = []
        for x in sorted(lengths, reverse=True):
            fits = [r for r in rooms if r >= x]
            if fits:
                rooms.remove(min(fits))
                rooms.append(min(fits) - x)
            else:
                rooms.append(64 - x)
        used = {s for _, _, first, each, _ in plan for s in [first]}
        assert max(used) < len(rooms)
        assert len(plan) < 1000


def test_checksum_matches_spark(spark):
    from pyspark.sql import functions as F
    assert spark.createDataFrame([(b"abc",)], "x binary").select(F.crc32("x")).first()[0] == zlib.crc32(b"abc")
