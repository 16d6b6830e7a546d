"""Token ids of texts, for lower-case vocabularies of words."""

from __future__ import annotations

import os
import threading
import time
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from landscore.llm.words import ALNUM, PLAIN, Texts, slices

#: Words whose ids a process remembers; each takes some 200 bytes.
REMEMBERED = 1_000_000
#: A tokenizer is dropped when it was not used for so long.
IDLE_SECONDS = 30
WORD_VOCABULARY = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None, name: str = WORD_VOCABULARY) -> str:
    """A vocabulary file of ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_SPACE, _LETTER, _MARK = ~PLAIN, ALNUM & (np.arange(256) < 128), np.zeros(256, bool)
_MARK[33:127] = ~_LETTER[33:127]
_MARK[39] = False  # an apostrophe can begin a contraction


def _part_marks(texts: Texts) -> Texts:
    """A space before each single mark that ends a word: vocabularies of words never join the two."""
    data = texts.data
    at = np.flatnonzero(_LETTER[data[:-2]] & _MARK[data[1:-1]] & _SPACE[data[2:]]) + 1
    return Texts(texts.first, np.insert(data, at, 32), texts.bounds + np.searchsorted(at, texts.bounds))


class WordTokenizer:
    """Encodes texts word by word, each word once.

    Right for vocabularies that ignore case and whose tokens span neither
    white space nor the border between letters and punctuation. Texts that
    may hold special tokens, which are matched as written, are encoded whole.
    Ids come as bytes: little-endian numbers of ``dtype``, one after the other.
    """

    def __init__(self, path: str) -> None:
        self.used = time.monotonic()
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}

    def _whole(self, text: bytes) -> bytes:
        return self._bytes(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    def _bytes(self, ids: list[int]) -> bytes:
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def _ids(self, words: list[bytes]) -> list[bytes]:
        got = list(map(self.known.get, words))
        if None in got:
            new = list({words[i] for i, ids in enumerate(got) if ids is None})
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
            found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
            more = {w: self._bytes(e.ids) for w, e in zip(new, found)}
            self.known.update(more)
            got = [more[w] if ids is None else ids for w, ids in zip(words, got)]
        return got

    def encode_column(self, column: pa.Array) -> Iterator[bytes]:
        """The ids of each text of a column, about a megabyte of text at a time."""
        for texts in slices(column):
            self.used = time.monotonic()
            parted = _part_marks(texts)
            words = [parted.bytes_of(i).lower().split() for i in range(len(texts))]
            ids, at = self._ids(list(chain.from_iterable(words))), 0
            for i, own in enumerate(words):
                text = texts.bytes_of(i)
                yield self._whole(text) if b"<|" in text else b"".join(ids[at: at + len(own)])
                at += len(own)


_loaded: dict[str, WordTokenizer] = {}


def _forget_unused() -> None:
    """Spark keeps worker processes for later tasks, which may need their memory for something else."""
    while _loaded:
        time.sleep(2)
        for path, tokenizer in list(_loaded.items()):
            if time.monotonic() - tokenizer.used > IDLE_SECONDS:
                del _loaded[path]


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each process that goes on using it."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _loaded:
        idle = not _loaded
        _loaded[path] = tokenizer = WordTokenizer(path)
        if idle:
            threading.Thread(target=_forget_unused, daemon=True).start()
        return tokenizer
    return _loaded[path]
