"""Token ids of texts under a byte-level BPE vocabulary, as packed bytes.

A word that follows a space is always its own piece for this family of
vocabularies, so a text's ids are the ids of its words put together.  Most
words repeat, and only words not met before go through the encoder.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = {"<|endoftext|>": 50256}
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space before a character that no reading of "white space" includes.
_WORD_START = re.compile(" (?=[!-~À-ɏ])")
_PLAIN_WORD = re.compile(r"[^\s<]+")


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder of vocabulary files: the argument, or the TOKENIZER_DIR variable."""
    return folder or os.environ["TOKENIZER_DIR"]


class WordCachedEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering words."""

    def __init__(self, folder: str, max_words: int = 400_000):
        import tiktoken

        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
        self._opens_word = np.zeros(len(ranks) + 1, dtype=bool)
        self._opens_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self._max_words = max_words
        self._words: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        plain = [w for w in words if _PLAIN_WORD.fullmatch(w)]
        if plain:
            ids = self._encoding.encode_to_numpy(" " + " ".join(plain), allowed_special="all")
            starts = np.append(np.flatnonzero(self._opens_word[ids]), len(ids)) * 4
            packed = ids.astype("<u4").tobytes()
            self._words.update(
                (w, packed[a:b]) for w, a, b in zip(plain, starts[:-1].tolist(), starts[1:].tolist()))
        for word in words.difference(plain):
            self._words[word] = self._encode(" " + word)

    def encode(self, text: str | None) -> bytes:
        """The ids of one text, four bytes each; a null text has none."""
        if not text:
            return b""
        first, *words = _WORD_START.split(text)
        unseen = set(words).difference(self._words)
        if unseen:
            if len(self._words) + len(unseen) > self._max_words:
                self._words = {}
                unseen = set(words)
            self._learn(unseen)
        return self._encode(first) + b"".join(map(self._words.__getitem__, words))
