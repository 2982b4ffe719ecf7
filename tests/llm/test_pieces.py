import hashlib
import random

from sentencepiece import SentencePieceProcessor

from cadenza.llm import pieces
from cadenza.llm.tokens import tokenizer_file


def test_ids_equal_those_of_the_model_and_decode_to_the_text(documents):
    path = tokenizer_file("piece_bpe_32k.model")
    plain, rng = SentencePieceProcessor(model_file=path), random.Random(3)
    texts = [None, "", " ", "   x", "Hello  world ﬁ é ½", " a\n\nb\tc  ", "日本語𝄞 \x00", "the.the, internationalization's", "ñandú über ça", "a▁b"]
    texts += ["".join(rng.choices(["the", " ", "  ", "ing", "é", "Qu", "12", ".", "\n", "tion"], k=12)) for _ in range(60)]
    texts += [mark * n for mark in "x=- " for n in (61, 80, 300)]
    coded = pieces.encode(documents(texts), path).checkpoint()
    found = {r.doc_id: r.ids for r in coded.collect()}
    assert [found[i] for i in range(1, len(texts) + 1)] == [plain.encode(t or "") for t in texts]
    back = {r.doc_id: r.text for r in pieces.decode(coded, path).collect()}
    assert [back[i] for i in range(1, len(texts) + 1)] == [(t or "").replace("▁", " ") for t in texts]


def test_long_texts_without_spaces_merge_as_in_the_model():
    path, rng = tokenizer_file("piece_bpe_32k.model"), random.Random(5)
    plain, encoder = SentencePieceProcessor(model_file=path), pieces.PieceEncoder(path)
    texts = ["".join(rng.choices(letters, k=n)) for letters in ("ab", "x=x-", "etaoinshrdlu", "abcdefghijklmnopqrstuvwxyz0123456789+/") for n in (70, 700, 20_000)]
    assert encoder.encode(texts).to_pylist() == [plain.encode(t) for t in texts]


def test_repeated_ids_and_empty_tables(documents):
    path = tokenizer_file("piece_bpe_32k.model")
    assert sorted(len(r.ids) for r in pieces.encode(documents([(1, "a"), (1, "a"), (None, "a b")]), path).collect()) == [1, 1, 2]
    assert pieces.encode(documents([]), path).count() == 0
    assert [r.ids for r in pieces.encode(documents([None, ""]), path).collect()] == [[], []]


def test_rows_with_one_id_are_decoded_apart(documents, spark, tmp_path):
    rows = [(1, "the first text"), (1, "another  é"), (1, "another  é"), (None, None), (None, "x")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    path = tokenizer_file("piece_bpe_32k.model")
    coded = pieces.encode(spark.read.parquet(f"{tmp_path}/documents.parquet"), path)
    assert sorted(((r.doc_id, r.text) for r in pieces.decode(coded, path).collect()), key=str) == sorted(((i, t or "") for i, t in rows), key=str)
    found = pieces.encoded_documents(spark, str(tmp_path)).collect()
    assert sorted(r.text_sha256 for r in found) == sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t in rows)
