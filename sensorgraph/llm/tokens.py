"""Token ids of texts, each distinct word encoded once."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

WORD_TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 600_000  # about 150 MB in each Python worker, until ``forget_words``


def tokenizer_path(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Words(dict):
    """The token ids of every word asked for, worked out at the first time."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.encode(word)
        return ids


class TextEncoder:
    """Encodes texts as little-endian 32-bit token ids, without special tokens.

    A tokenizer that drops white space and treats each word alone gives a text the ids of its words
    one after the other. Texts repeat most of their words, so the encoder keeps the ids of words it has
    seen. Any other tokenizer encodes whole texts.
    """

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.bare = Tokenizer(self.full.model)  # for lower-case letters, where nothing else applies
        self.bare.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.words, self.known = _Words(self._word), {}  # as they stand in texts; their letters in lower case
        whole, parts = self._ids("Then one, two été."), ("Then", "one", ",", "two", "été", ".")
        self.by_word = whole == b"".join(map(self._ids, parts)) == b"".join(map(self._letters, (p.lower() for p in parts)))

    def _ids(self, text: str) -> bytes:
        return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        if word.isascii():
            return np.array([t.id for t in self.full.model.tokenize(word)], "<u4").tobytes()
        return np.array(self.bare.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        end = word[-1:] if word[-1:] in (".", ",") else ""
        letters = word[:-1] if end else word
        # Below U+0250 every letter is in composed form and has a lower case that no neighbour changes.
        plain = letters.isalpha() and (letters.isascii() or (max(letters) < "ɐ" and letters.lower().isalpha()))
        if not plain:
            return self._ids(word)
        letters = letters.lower()
        if letters not in self.known:
            self.known[letters] = self._letters(letters)
        return self.known[letters] + (self._end(end) if end else b"")

    @functools.cache
    def _end(self, mark: str) -> bytes:
        return self._ids(mark)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [np.array(e.ids, "<u4").tobytes() for e in self.full.encode_batch_fast(texts, add_special_tokens=False)]
        for cache in (self.words, self.known):
            if len(cache) > CACHED_WORDS:
                cache.clear()
        return [b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" "))) for text in texts]

    def forget_words(self) -> None:
        """To be called at a task's end, as Python workers live on and later jobs need the memory."""
        self.words.clear()
        self.known.clear()


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """The Python worker's encoder for ``path``, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)
