"""Token ids of whole texts, for tokenizer files of the ``tokenizers`` library.

A tokenizer that drops white space encodes a text as the ids of its words, one word
after another.  For these, the Python worker encodes distinct words and remembers those
that come often, which is several times cheaper than encoding every text: most words of
a corpus are repeats.  Tokenizers that keep white space encode whole texts.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barlake.llm.words import split_words

# Distinct words that one Python worker remembers, about 250 bytes each.
REMEMBERED_WORDS = 450_000
# New words are encoded in lines of so many, a control character between them.
LINE_WORDS = 64
MARK = "\x01"
# Texts or lines encoded at once: the tokenizer's results take far more memory than their ids.
BATCH_TEXTS = 64


class TextEncoder:
    """Encodes batches of texts without special tokens."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = self._plain("a  b\n.c") == [i for w in ("a", "b", ".c") for i in self._plain(w)]
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.first = self.sizes = self.uses = np.empty(0, np.int64)

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of each text's ids."""
        ids, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for i in range(0, len(texts), BATCH_TEXTS):
            encoded = self.tokenizer.encode_batch_fast(texts[i : i + BATCH_TEXTS], add_special_tokens=False)
            found = [e.ids for e in encoded]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32, int(sizes[-1].sum())))
        return np.concatenate(ids), np.concatenate(sizes)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode_all``, at less than half the cost for short texts without white space."""
        mark = self._plain(MARK)
        if len(mark) != 1 or any(MARK in w for w in words):
            return self._encode_all(words)
        lines = [words[i : i + LINE_WORDS] for i in range(0, len(words), LINE_WORDS)]
        ids, _ = self._encode_all([f" {MARK} ".join([*line, ""]) for line in lines])
        ends = np.flatnonzero(ids == mark[0])
        return ids[ids != mark[0]], np.diff(ends, prepend=-1) - 1

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Where each word stands in ``first`` and ``sizes``, after encoding the new ones."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget_rare(REMEMBERED_WORDS // 2)
        known = self.known
        new = [w for w in words if w not in known]
        if new:
            ids, sizes = self._encode_words(new)
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            self.first = np.append(self.first, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.ids = np.append(self.ids, ids)
            self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        numbers = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        self.uses[numbers] += 1
        return numbers

    def _forget_rare(self, kept: int) -> None:
        """Keep the ``kept`` words that most batches used, recent batches counting more."""
        at = np.sort(np.argsort(self.uses)[-kept:])
        # Words stand in the order of their numbers.
        words = list(self.known)
        self.known = {words[i]: n for n, i in enumerate(at.tolist())}
        self.uses, sizes = self.uses[at] // 2, self.sizes[at]
        first = np.cumsum(sizes) - sizes
        self.ids = self.ids[np.arange(sizes.sum()) + np.repeat(self.first[at] - first, sizes)]
        self.first, self.sizes = first, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and bounds: text i has ids[bounds[i]:bounds[i + 1]]."""
        if not self.by_word:
            ids, sizes = self._encode_all(texts.to_pylist())
            return ids, np.concatenate(([0], np.cumsum(sizes)))
        words = split_words(texts)
        numbers = self._numbers(words.vocabulary.to_pylist())[words.codes]
        counts = self.sizes[numbers]
        ends = np.concatenate(([0], np.cumsum(counts)))
        at = np.arange(ends[-1]) + np.repeat(self.first[numbers] - ends[:-1], counts)
        return self.ids[at], ends[words.bounds]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        if not self.by_word:
            return self._encode_all(texts.to_pylist())[1]
        words = split_words(texts)
        numbers = self._numbers(words.vocabulary.to_pylist())
        sizes = self.sizes[numbers[words.codes]]
        return np.diff(np.concatenate(([0], np.cumsum(sizes)))[words.bounds])


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file's content, kept between tasks."""
    return TextEncoder(definition)


def read_definition(tokenizer_file: str) -> str:
    """Content of a tokenizer file, read where the job starts and sent along with it."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()
