"""Fast encoding with a word-level BPE tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os

import numpy as np
import regex

# The tokenizer's own split pattern.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Separators on which str.split and the tokenizer disagree, and the start of special tokens.
UNUSUAL = ("\x1c", "\x1d", "\x1e", "\x1f", "\x85", "<|")


def splits_plainly(text: str) -> bool:
    """Whether a text is Western European, where normalising a word needs no context."""
    if any(mark in text for mark in UNUSUAL):
        return False
    for charset in ("latin-1", "cp1252"):
        try:
            text.encode(charset)
            return True
        except UnicodeEncodeError:
            pass
    return False


class WordBpe:
    """Encodes texts to little-endian uint32 ids, remembering the ids of words.

    The tokenizer lower-cases, drops white space and never merges across its
    split pattern, so a text's ids are those of its words.  Texts with unusual
    characters go through the tokenizer whole.
    """

    def __init__(self, path: str, remembered: int = 2_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        vocab = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocab.items() if token.endswith("</w>")]] = True

    @staticmethod
    @functools.cache
    def shared(path: str) -> WordBpe:
        """One instance for all tasks of a Python worker."""
        return WordBpe(path)

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def _learn_words(self, words: list[str]) -> None:
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) != len(words):
            self.words.update((w, self._whole(w)) for w in words)
            return
        data, ends = ids.tobytes(), (ends * 4).tolist()
        self.words.update((w, data[a:b]) for w, a, b in zip(words, [0, *ends], ends))

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids of chunks, which hold no white space."""
        split = {chunk: WORDS.findall(chunk) for chunk in chunks}
        if new := list({w for words in split.values() for w in words if w not in self.words}):
            self._learn_words(new)
        self.known.update((chunk, b"".join([self.words[w] for w in words])) for chunk, words in split.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; a few texts at a time, which keeps their words in the CPU's cache."""
        return [ids for i in range(0, len(texts), 64) for ids in self._encode(texts[i:i + 64])]

    def _encode(self, texts: list[str]) -> list[bytes]:
        chunks = [text.lower().split() if splits_plainly(text) else None for text in texts]
        if len(self.known) + len(self.words) > self.remembered:
            self.known.clear()
            self.words.clear()
        ids = {c: self.known.get(c) for some in chunks if some for c in some}
        if new := [c for c, found in ids.items() if found is None]:
            self._learn(new)
            ids.update((c, self.known[c]) for c in new)
        return [self._whole(text) if some is None else b"".join(map(ids.__getitem__, some))
                for text, some in zip(texts, chunks)]
