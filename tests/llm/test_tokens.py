import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voxelmill.llm.packing import LevelPacker, pack_documents
from voxelmill.llm.token_lengths import length_quantiles, token_length_histogram, tokens_within_limits
from voxelmill.llm.tokens import WordCachedEncoder, tokenizer_folder


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def made_up_texts(n):
    """Random strings of awkward pieces, made up for the test."""
    pick = random.Random(5)
    pieces = [" ", "  ", "\n", "\n\n", "\t", "don't", "I'll", "été", "Ñu", "123", "4.5", "...", "<|endoftext|>", "<|", "\x1c", "\x85",
              " ", " ", "日本", "🙂", "a", "The", "ing", "!", "_", "\r\n", "é"]
    return ["".join(pick.choices(pieces, k=pick.randint(1, 40))) for _ in range(n)]


def test_word_by_word_encoding_equals_whole_text_encoding(odd_texts):
    texts = odd_texts + made_up_texts(3000)
    encoder = WordCachedEncoder(tokenizer_folder(), max_words=50)
    for text, expected in zip(texts, reference_ids(texts)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, repr(text)


def test_a_text_may_hold_more_words_than_are_remembered():
    texts = ["a b c", "a b c d e f g h", "b i"]
    encoder = WordCachedEncoder(tokenizer_folder(), max_words=3)
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == reference_ids(texts)


def test_packing_is_an_exact_round_trip(make_docs, odd_texts):
    texts = odd_texts + made_up_texts(300) + ["same again"] * 100
    rows = pack_documents(make_docs(list(enumerate(texts))).repartition(3), size=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
        assert row.ids_crc32 == zlib.crc32(np.array(row.token_ids, "<u4").tobytes())
        assert row.length == len(row.token_ids) > 0
    for doc_id, ids in enumerate(reference_ids(texts)):
        pieces = sorted(by_doc[doc_id], key=lambda r: r.start)
        assert [x for p in pieces for x in p.token_ids] == [*ids, 0]
        assert [p.start for p in pieces] == np.cumsum([0] + [p.length for p in pieces])[:-1].tolist()
        assert {p.doc_tokens for p in pieces} == {len(ids) + 1}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == np.cumsum([0] + [p.length for p in pieces])[:-1].tolist()
        total = sum(p.length for p in pieces)
        assert total <= 64 and total.bit_count() == 1


def test_level_choice_minimises_the_sum_of_squares():
    pick = random.Random(1)
    packer = LevelPacker(16, max_open=10**6)
    for i in range(500):
        length = pick.randint(1, 15)
        counts = packer._count[:16].copy()

        def squares(level):
            after = counts.copy()
            if level:
                after[level] -= 1
            if level + length < 16:
                after[level + length] += 1
            return (after[1:] ** 2).sum()

        open_levels = [0] + [h for h in range(1, 17 - length) if counts[h]]
        assert squares(packer.level_for(length)) == min(map(squares, open_levels))
        packer.add(i, 0, b"\0" * 4 * length)


def test_open_windows_stay_bounded():
    packer = LevelPacker(16, max_open=8)
    windows = [w for i in range(1000) for w in packer.add(i, 0, b"\0" * 36)]
    assert packer._n_open <= 9
    windows += packer.close()
    assert sum(len(ids) // 4 for w in windows for _, _, ids in w) == 9000


def test_length_histogram_against_brute_force(make_docs, odd_texts):
    texts = odd_texts + made_up_texts(200)
    lengths = np.array([len(ids) for ids in reference_ids(texts)])
    histogram = token_length_histogram(make_docs(list(enumerate(texts)))).cache()
    rows = histogram.collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths.tolist()))
    for r in rows:
        assert r.n_docs == (lengths == r.n_tokens).sum()
        assert r.docs_longer == (lengths > r.n_tokens).sum()
        assert r.tokens_longer == lengths[lengths > r.n_tokens].sum()
        assert r.tokens_kept == np.minimum(lengths, r.n_tokens).sum()
    limits = {r.context_limit: r.tokens_kept for r in tokens_within_limits(histogram, [0, 5, 10**6]).collect()}
    assert limits == {n: np.minimum(lengths, n).sum() for n in (0, 5, 10**6)}
    median = length_quantiles(histogram, [0.5]).first().n_tokens
    assert median == np.sort(lengths)[int(np.ceil(len(lengths) / 2)) - 1]


def test_empty_tables(make_docs):
    empty = make_docs([(1, "x")]).filter(F.lit(False))
    assert token_length_histogram(empty).count() == 0
    assert pack_documents(empty).count() == 0
