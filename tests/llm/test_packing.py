import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cadenza.llm import packing
from cadenza.llm.tokens import Encoder, tokenizer_file

ODD = [None, "", " ", "\n\n", "Hello, World's  it's\ttabs\x0b", "naïve Σας ΣΑΣ İx y", "a\x1cb ́x é", "<|endoftext|>x <|startoftext|>", "日本語 テキスト", "1234 56", "É. é, A|B. <|ENDOFTEXT|>. x’s. it's. 's. ²! (a). .,; a.,\u0301 ٣.", "Über ÜBER u\u0308ber Ελληνικός ΣΊΣΥΦΟΣ ǅ ﬁ ß ẞ ÿ ­x İstanbul 漢字 한국어 ª ʰ"]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("word_bpe_49k.json")


def test_ids_equal_those_of_whole_texts(vocabulary, monkeypatch):
    plain = Tokenizer.from_file(vocabulary)
    monkeypatch.setattr("cadenza.llm.tokens.BYTES_AT_ONCE", 20)
    monkeypatch.setattr("cadenza.llm.tokens.REMEMBERED", 5)
    encoder = Encoder(plain.to_str())
    for text, ids in zip(ODD * 2, encoder.encode(pa.array(ODD * 2)), strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_every_id_lies_in_one_piece_and_sequences_are_gapless(documents, vocabulary):
    rng = np.random.default_rng(1)
    texts = ODD + [" ".join(["word"] * int(n)) for n in rng.integers(1, 9000, 150)] + ["same text here"] * 100
    rows = packing.pack_documents(documents(texts), vocabulary).collect()
    plain, of, sequences = Tokenizer.from_file(vocabulary), defaultdict(list), defaultdict(list)
    for r in rows:
        of[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert len(of) == len(texts)
    for doc_id, text in enumerate(texts, 1):
        ids, end = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(of[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (end, len(ids))
            end += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : end].tobytes())
        assert end == len(ids)
    for own in sequences.values():
        end = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 4096
    assert sum(r.length for r in rows) / (4096 * len(sequences)) > 0.95


def test_repeated_ids_and_empty_tables(documents, vocabulary):
    rows = packing.pack_documents(documents([(1, "a b"), (1, "a b"), (1, "c"), (None, "d")]), vocabulary).collect()
    assert sorted((r.offset, r.length) for r in rows) == [(0, 2), (2, 2), (4, 3), (7, 3)]
    assert {r.sequence_id for r in rows} == {0}
    assert packing.pack_documents(documents([]), vocabulary).count() == 0


def test_least_squares_solution_is_optimal():
    rng = np.random.default_rng(3)
    a, b = rng.random((20, 60)), rng.random(20) * 10
    x = packing.non_negative_least_squares(a, b)
    slope = a.T @ (b - a @ x)
    assert (x >= 0).all() and slope.max() < 1e-6 and abs(slope[x > 0]).max() < 1e-6


@pytest.mark.parametrize("counts", [[5, 0, 0, 0], [0, 0, 7, 0], [3, 4, 5, 6], [1000, 1, 0, 2], [0, 0, 0, 0]])
def test_plan_takes_every_piece_once_and_never_overfills(counts):
    rows, full = packing.plan(np.array(counts)), defaultdict(int)
    taken = defaultdict(list)
    for r in rows.itertuples(index=False):
        for rank in range(r.first, r.last + 1):
            taken[r[0]].append(rank)
            full[r.sequence + (rank - r.first) // r.each] += r[0]
    assert all(sorted(taken[c]) == list(range(n)) for c, n in enumerate(counts, 1))
    assert all(n <= 4 for n in full.values())
