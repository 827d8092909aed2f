"""Token ids of whole texts, with each distinct word encoded once per task or, in a process, once per run."""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np

#: Texts are encoded in slices of about this many bytes, which bounds the lists of words in memory.
SLICE_BYTES = 1 << 20
#: The word cache is emptied when it holds this many words; it only saves time.
CACHED_WORDS = 1_000_000
#: ASCII punctuation without the apostrophe, which starts contractions.
PUNCTUATION = string.punctuation.replace("'", "").encode()

#: Words of letters are encoded in lines of this many.
LINE_WORDS = 1000


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read where the job starts and sent to the tasks with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def _load(model: str) -> tuple:
    """The tokenizer, and which of its ids end a word.

    A process loads a tokenizer once: a tokenizer's memory is not all given
    back when it goes, so one for each task would fill an executor in time.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    suffix, vocabulary = json.loads(model)["model"].get("end_of_word_suffix"), tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
    return tokenizer, ends_word


class Encoder:
    """Encodes UTF-8 texts to little-endian unsigned 32-bit ids, without special tokens added.

    Where the tokenizer drops white space, no token reaches over it, so a
    text's ids are those of its words in a row.  Other tokenizers get the
    whole text.  Its word cache lives as long as the encoder: make a new one in
    each task, or share one between the tasks of a run (:func:`run_encoder`).
    """

    def __init__(self, model: str):
        self.tokenizer, self.ends_word = _load(model)
        self.words: dict[bytes, bytes] = {}
        apart, joined = self._encode([b"a", b"b"]), self._encode([b"a b", b" a\n\t b\r", b"A b"])
        self.by_word = all(x == b"".join(apart) for x in joined)
        self.letters: dict[str, bool] = {}
        # Every pair of letters, alone and in longer words, shows whether the tokenizer changes or splits such words.
        pairs = [(a + b).encode() for a in string.ascii_lowercase for b in string.ascii_lowercase]
        tried = [*pairs, *(x + y for x, y in zip(pairs, reversed(pairs)))]
        self.whole_words = self._encode_ascii(tried) == self._encode(tried)

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([x.decode("utf-8", "replace") for x in texts], add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _encode_ascii(self, words: list[bytes]) -> list[bytes]:
        """The ids of words of ASCII letters, which need no normalizing or splitting before the model gets them."""
        tokenize = self.tokenizer.model.tokenize
        return [array("I", [x.id for x in tokenize(w.decode().lower())]).tobytes() for w in words]

    def _encode_letters(self, words: list[bytes]) -> list[bytes]:
        """The ids of words of letters, encoded a line at a time and cut where a token ends a word."""
        lines = [words[i:i + LINE_WORDS] for i in range(0, len(words), LINE_WORDS)]
        out = []
        for line, ids in zip(lines, self._encode([b" ".join(x) for x in lines]), strict=True):
            ends = (4 * np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) + 4).tolist()
            # Lower case can split a letter into two tokens' worth; such a line is encoded word by word.
            out += [ids[a:b] for a, b in zip([0, *ends], ends)] if len(ends) == len(line) else self._encode(line)
        return out

    def _ends_in_letter(self, word: bytes) -> bool:
        """Whether a word is all letters and its last sign is one as the tokenizer sees it.

        Lower case turns a Turkish capital I with a dot into a letter and a
        combining dot, which the tokenizer joins to punctuation after it.
        """
        if word.isascii():
            return word.isalpha()
        text = word.decode("utf-8", "replace")
        if not text.isalpha() or self.tokenizer.normalizer is None:
            return text.isalpha()
        last = text[-1]
        if last not in self.letters:
            self.letters[last] = self.tokenizer.normalizer.normalize_str(last)[-1:].isalpha()
        return self.letters[last]

    def _learn(self, words: set[bytes]) -> None:
        """Cache new words.  Letters and the punctuation after them are separate tokens, so they are looked up apart."""
        ends: dict[bytes, tuple[bytes, bytes]] = {}
        plain, letters, others = set(), set(), set()
        for w in words:
            if w.isalpha():  # of bytes, true for ASCII letters only
                plain.add(w)
                continue
            core = w.rstrip(PUNCTUATION)
            if core.isalpha():
                plain.add(core)
            elif self._ends_in_letter(core):
                letters.add(core)
            else:
                others.add(w)
                continue
            if len(core) < len(w):
                ends[w] = core, w[len(core):]
                others.add(ends[w][1])
        if not self.whole_words:
            plain, letters = set(), letters | plain
        for encode, fresh in (self._encode_ascii, plain), (self._encode_letters, letters), (self._encode, others):
            new = list(fresh.difference(self.words))
            self.words.update(zip(new, encode(new), strict=True))
        for w, (core, end) in ends.items():
            self.words[w] = self.words[core] + self.words[end]

    def _slice(self, texts: list[bytes]) -> list[bytes]:
        if not self.by_word:
            return self._encode(texts)
        # Lower case is safe but for the strings of special tokens, which are told by their case.
        split = [(x if b"<|" in x else x.lower()).split() for x in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        known = self.words
        self._learn(set(chain.from_iterable(split)).difference(known))
        return [b"".join(map(known.__getitem__, x)) for x in split]

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """The ids of each text; a null text has none."""
        held, size = [], 0
        for x in texts:
            held.append(x or b"")
            size += len(held[-1])
            if size >= SLICE_BYTES:
                yield from self._slice(held)
                held, size = [], 0
        yield from self._slice(held)


@lru_cache(maxsize=1)
def run_encoder(model: str, run: str) -> Encoder:
    """The encoder that a run's tasks share in a process, so that later tasks find most of their words encoded.

    ``run`` is a name that no other run has: the next run starts without words.
    """
    return Encoder(model)
