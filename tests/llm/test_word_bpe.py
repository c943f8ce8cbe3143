import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from voxelmill.llm.tokens import tokenizer_folder
from voxelmill.llm.word_bpe import (
    GROUP_CHARS, VOCABULARY_FILE, PairMerger, WordEncoder, _slices, decode_documents, encode_documents)


def library():
    return Tokenizer.from_file(os.path.join(tokenizer_folder(), VOCABULARY_FILE))


def made_up_texts(n):
    """Random strings of awkward pieces, made up for the test."""
    pick = random.Random(9)
    pieces = [" ", "  ", "\n", "\t", "don't", "I'LL", "ÉTÉ", "é", "́", "123", "4.5", "...", "<|endoftext|>", "<|EndOfText|>",
              "<|startoftext|>", "<|", "\x1c", "\x1f", "\x85", "\xa0", " ", "​", "日本", "🙂", "a", "aaaa", "The", "ing", "_", "ΑΣ",
              "Σ", "İ", "ß", "ﬁ", "Ⅷ", "½", "Ᲊ", "𐵐", "'s", "'", "supercalifragilistic", "\0"]
    return ["".join(pick.choices(pieces, k=pick.randint(1, 40))) for _ in range(n)]


def test_ids_and_texts_equal_the_library(make_docs, odd_texts):
    texts = odd_texts + made_up_texts(3000) + ["same again"] * 20 + ["日本語" * 3000 + "q" * 5000]
    rows = {r.doc_id: r for r in decode_documents(encode_documents(make_docs(list(enumerate(texts))).repartition(3))).collect()}
    tokenizer = library()
    for i, (text, expected) in enumerate(zip(texts, tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False))):
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == expected.ids, repr(text)
        assert rows[i].n_tokens == len(expected.ids)
        assert rows[i].decoded == tokenizer.decode(expected.ids, skip_special_tokens=False)
    assert len(rows) == len(texts)


def test_a_text_may_hold_more_words_than_are_remembered():
    texts = ["a b", "a b c d e f g", None, "b c", "h"]
    encoder = WordEncoder(os.path.join(tokenizer_folder(), VOCABULARY_FILE), max_words=3)
    got = [np.frombuffer(ids, "<u4").tolist() for text in texts for ids in encoder.encode([text])]
    assert got == [library().encode(t or "", add_special_tokens=False).ids for t in texts]


def test_merging_rounds_against_one_merge_at_a_time():
    """Random merges over three letters, made up for the test; a merge's result is a new symbol."""
    pick = random.Random(4)
    pairs, symbols = [], 3
    while len(pairs) < 40:
        pair = (pick.randrange(symbols), pick.randrange(symbols))
        if pair not in [p[:2] for p in pairs]:
            pairs.append((*pair, symbols))
            symbols += 1
    ranks = {p[:2]: (i, p[2]) for i, p in enumerate(pairs)}

    def slowly(word):
        while True:
            found = [(ranks[pair], i) for i, pair in enumerate(zip(word, word[1:])) if pair in ranks]
            if not found:
                return word
            (_, merged), i = min(found)
            word = [*word[:i], merged, *word[i + 2:]]

    words = [pick.choices(range(3), k=pick.randint(1, 30)) for _ in range(500)]
    ids, counts = PairMerger(np.array(pairs)).merge(np.concatenate(words), np.array([len(w) for w in words]))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [slowly(w) for w in words]


def test_empty_table(make_docs):
    assert decode_documents(encode_documents(make_docs([(1, "x")]).limit(0))).count() == 0


def test_a_large_batch_is_taken_in_parts():
    texts = [None, "", *["made up " * 20_000] * 40]
    parts = list(_slices(iter([pa.array(texts), pa.array([], pa.string())])))
    assert [text for part in parts for text in part] == texts
    assert max(sum(len(text or "") for text in part) for part in parts) <= 2 * GROUP_CHARS
