import base64
import random
import re
import string

import pytest
import tiktoken
from pyspark.sql import functions as F

from cadenza.llm import secrets
from cadenza.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def ranks_file():
    return tokenizer_file("byte_bpe_50k.tiktoken")


def plain_spans(text):
    text = text or ""
    rules = [
        (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    return [(k, a, b) for a, k, b in sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m))]


def test_known_formats_and_random_strings(documents, ranks_file):
    # made-up secrets, and strings that only look like some
    rng = random.Random(8)
    noise = "".join(rng.choices(string.ascii_letters + string.digits, k=40))
    pieces = ["token", "API_KEY", "apikey", "secret", "ſecret", "Passwd", '"', "'", " ", "  ", ":", "=", "ab12", "abcdef", "AKIA", "AKIA" + "B2" * 8, "0f" * 12, "é", "\n", "x.y/z"]
    texts = [None, "", f"key {noise} end", f"key {noise} and {noise}", f"sha256: {noise}", "123e4567-e89b-12d3-a456-426614174000", "the_first_name_of_column_2_in_table",
             "1" * 50, "a1" * 3000, f"token = {noise}"]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(2, 16))) for _ in range(300)]
    found = {r.doc_id: r for r in secrets.find_secrets(documents(texts), ranks_file).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts, 1):
        assert [tuple(s) for s in found[i].known] == plain_spans(text), text
        assert {*map(tuple, found[i].known)} <= {*map(tuple, found[i].secrets)}
    added = {i: [tuple(s) for s in found[i].secrets if s.kind == 3] for i in range(1, 11)}
    assert added[3] == [(3, 4, 44)] and added[4] == [(3, 4, 44), (3, 49, 89)]
    assert not any(added[i] for i in (1, 2, 5, 6, 7, 8, 10))
    assert secrets.find_secrets(documents([]), ranks_file).count() == 0


def test_random_strings_of_letters_alone(documents, ranks_file):
    # made-up secrets; the last texts hold none
    rng = random.Random(5)
    noise = ["".join(rng.choices(string.ascii_letters, k=k)) for k in (20, 32, 40, 64) for _ in range(20)]
    plain = ["internationalization", "thequickbrownfoxjumpsoverthelazydog", "+---+---+---+---+---+---+", f"digest: {noise[-1]}"]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(documents([*(f"key {n}." for n in noise), *plain]), ranks_file).collect()}
    assert [found[i] for i in range(1, len(found) + 1)] == [*([(3, 4, 4 + len(n))] for n in noise), *([] for _ in plain)]


def test_token_counts_equal_those_of_the_tokenizer(spark, ranks_file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(ranks_file, "rb"))}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    values = {"".join(rng.choices(string.ascii_letters + string.digits + "+/_=-", k=rng.randrange(1, 50))) for _ in range(300)}
    values |= {"internationalization", "the_quick_brown_fox_2024", "aaaaaaaaaaaaaaaa", "x", "------", "20240101123456"}
    table = spark.createDataFrame([(v,) for v in values], "value string")
    found = {r.value: r.tokens for r in secrets.token_counts(table, secrets.vocabulary(spark, ranks_file)).collect()}
    assert found == {v: len(plain.encode_ordinary(v)) for v in values}
