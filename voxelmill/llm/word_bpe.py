"""Byte-pair encoding and decoding of documents, many words at a time.

A vocabulary file of the tokenizers library says how a text is normalised and
cut into words and which pairs of symbols merge, best first.  The symbols of
all words not met before lie in one flat array.  Each round looks every pair of
neighbours up among the sorted pair keys and merges the best pair of each word,
until no word has a pair left to merge.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelmill.llm.tokens import tokenizer_folder

VOCABULARY_FILE = "word_bpe_49k.json"
# White space by the Unicode property, which \s and str.split() extend by four control characters.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Characters of text whose words are looked up together.
GROUP_CHARS = 1 << 20

_CHUNK = re.compile(f"[^{WHITE_SPACE}]+")
_SPLIT_APART = re.compile("[\x1c-\x1f]")
_NO_RANK = np.iinfo(np.int64).max


class PairMerger:
    """Merges the symbols of many words at once; ``pairs`` holds (left, right, merged) ids, best first."""

    def __init__(self, pairs: np.ndarray):
        self._base = int(pairs.max(initial=0)) + 1
        keys = pairs[:, 0] * self._base + pairs[:, 1]
        self._rank = np.argsort(keys, kind="stable")
        self._keys = keys[self._rank]
        self._merged = pairs[:, 2]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._base + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._rank[at], _NO_RANK)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The final ids of all words in one array, and how many each word has; no word is empty."""
        names = np.arange(len(lengths))
        ranks = np.append(self._ranks(symbols[:-1], symbols[1:]), _NO_RANK)
        ranks[np.cumsum(lengths) - 1] = _NO_RANK
        done_names, done_symbols = [names[:0]], [symbols[:0]]
        while len(names):
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(ranks, starts)
            final = best == _NO_RANK
            if final.any():
                gone = np.repeat(final, lengths)
                done_names.append(np.repeat(names[final], lengths[final]))
                done_symbols.append(symbols[gone])
                symbols, ranks = symbols[~gone], ranks[~gone]
                names, lengths, best = names[~final], lengths[~final], best[~final]
                starts = np.cumsum(lengths) - lengths
                if not len(names):
                    break
            merging = np.flatnonzero(ranks == np.repeat(best, lengths))
            # Of the same pair at overlapping places, as in "aaa", the first merges.
            new_run = np.diff(merging, prepend=-2) != 1
            run_start = merging[new_run][np.cumsum(new_run) - 1]
            merging = merging[(merging - run_start) % 2 == 0]
            symbols[merging] = self._merged[ranks[merging]]
            kept = np.ones(len(symbols), dtype=bool)
            kept[merging + 1] = False
            lengths = np.add.reduceat(kept, starts, dtype=np.int64)
            symbols, ranks = symbols[kept], ranks[kept]
            merged = merging - np.arange(len(merging))
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            ranks[changed] = self._ranks(symbols[changed], symbols[np.minimum(changed + 1, len(symbols) - 1)])
            ranks[np.cumsum(lengths) - 1] = _NO_RANK
        order = np.argsort(np.concatenate(done_names), kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(np.concatenate(done_names))


def token_strings(path: str) -> list[bytes]:
    """The string of every id of a vocabulary file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    strings = [b""] * (1 + max(ids.values()))
    for text, i in ids.items():
        strings[i] = text.encode()
    return strings


def decode(ids: bytes, strings: list[bytes]) -> str:
    """The tokens of packed ids, joined by spaces, as this kind of vocabulary decodes them."""
    return b" ".join(map(strings.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode()


class WordEncoder:
    """Encoder of one vocabulary file; remembers about ``max_words`` words."""

    def __init__(self, path: str, max_words: int = 300_000):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary, word_end = model["vocab"], model["end_of_word_suffix"]
        pairs = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]]
        self._merger = PairMerger(np.array(pairs, dtype=np.int64))
        letters = [t for t in vocabulary if len(t) == 1]
        self._inner = np.zeros(1 + max(map(ord, letters)), dtype=np.int64)
        self._last = self._inner.copy()
        for letter in letters:
            self._inner[ord(letter)] = vocabulary[letter]
            self._last[ord(letter)] = vocabulary[letter + word_end]
        tokenizer = Tokenizer.from_file(path)
        self._normalise, self._cut = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {text: np.array([i], dtype="<u4").tobytes() for text, i in special.items()}
        self._any_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._max_words = max_words
        self._words: dict[str, bytes] = {}

    def _chunks(self, text: str) -> list[str]:
        """The text's parts between white space; special tokens stand alone, marked by a leading space."""
        if self._any_special and self._any_special.search(text):
            parts = self._any_special.split(text)
            return [c for i, part in enumerate(parts) for c in ([" " + part] if i % 2 else self._plain_chunks(part))]
        return self._plain_chunks(text)

    @staticmethod
    def _plain_chunks(text: str) -> list[str]:
        return _CHUNK.findall(text) if _SPLIT_APART.search(text) else text.split()

    def _encode_chunks(self, chunks: list[str]) -> dict[str, bytes]:
        """Packed ids of each chunk, which may hold several words."""
        found = {c: self._special[c[1:]] for c in chunks if c[0] == " "}
        plain = [c for c in chunks if c[0] != " "]
        text = self._normalise(" ".join(plain))
        words = self._cut(text)
        if not words:
            return found | dict.fromkeys(plain, b"")
        lengths = np.fromiter((len(word) for word, _ in words), dtype=np.int64, count=len(words))
        letters = np.frombuffer("".join([word for word, _ in words]).encode("utf-32-le"), dtype="<u4")
        symbols, last = self._inner[letters], np.cumsum(lengths) - 1
        symbols[last] = self._last[letters[last]]
        ids, counts = self._merger.merge(symbols, lengths)
        # A chunk's ids are those of the words that end in it.
        word_ends = np.fromiter((end for _, (_, end) in words), dtype=np.int64, count=len(words))
        chunk_ends = np.cumsum([len(c) + 1 for c in text.split(" ")]) - 1
        ends = np.append(0, np.cumsum(counts))[np.searchsorted(word_ends, chunk_ends, side="right")] * 4
        packed = ids.astype("<u4").tobytes()
        found.update((c, packed[a:b]) for c, a, b in zip(plain, [0, *ends.tolist()], ends.tolist()))
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; a null text has none."""
        found: list[bytes] = []
        group: list[list[str]] = []
        size = 0
        for i, text in enumerate(texts):
            group.append(self._chunks(text or ""))
            size += len(text or "")
            if size > GROUP_CHARS or i + 1 == len(texts):
                unseen = {c for chunks in group for c in chunks}.difference(self._words)
                if len(self._words) + len(unseen) > self._max_words:
                    self._words = {}
                    unseen = {c for chunks in group for c in chunks}
                self._words.update(self._encode_chunks(list(unseen)))
                found += [b"".join(map(self._words.__getitem__, chunks)) for chunks in group]
                group, size = [], 0
        return found


def _slices(batches: Iterator[pa.Array]) -> Iterator[list]:
    """The values of Arrow batches, about ``GROUP_CHARS`` bytes at a time, so that no whole batch becomes Python objects."""
    for batch in batches:
        rows = max(1, len(batch) * GROUP_CHARS // max(1, batch.nbytes))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows).to_pylist()


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(tokenizer_folder(), VOCABULARY_FILE)


def encode_column(vocabulary: str | None = None):
    """A function from a text column to its packed token ids (little-endian unsigned 32-bit numbers)."""
    path = _vocabulary(vocabulary)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(path)
        for texts in _slices(batches):
            yield pa.array(encoder.encode(texts), pa.binary())

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "binary")


def decode_column(vocabulary: str | None = None):
    """A function from packed token ids back to text."""
    path = _vocabulary(vocabulary)

    def decode_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        strings = token_strings(path)
        for packed in _slices(batches):
            yield pa.array([None if ids is None else decode(ids, strings) for ids in packed], pa.string())

    decode_all.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode_all, "string")


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document: the id column, ``n_tokens`` and ``token_ids`` (packed, see :func:`encode_column`).

    One row per input row, repeated rows and null ids included.  Null and empty
    texts, and those of white space only, have no tokens.  An empty input gives no rows.
    """
    encoded = docs.select(F.col(id_col), encode_column(vocabulary)(F.col(text_col).cast("string")).alias("token_ids"))
    return encoded.select(F.col(id_col), (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Adds ``decoded``, the text of ``token_ids``, to what :func:`encode_documents` returned."""
    return encoded.select("*", decode_column(vocabulary)("token_ids").alias("decoded"))
