import random
import re

import pytest
from pyspark.sql import functions as F

from cadenza.llm import private


def luhn(digits):
    each = [int(d) for d in reversed(digits)]
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(each)) % 10 == 0


def plain_spans(text):
    text, n = text or "", lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(n(m)) <= 19 and luhn(n(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(n(m)) <= 15),
    ]
    return [(k, *m.span()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m)]


@pytest.fixture(scope="module")
def found(spark):
    """Finds the strict and all spans in texts."""

    def run(texts):
        docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, strict string, kind int")
        return [([tuple(s) for s in r.strict], [tuple(s) for s in r.private]) for r in private.find_private(docs).orderBy("doc_id").collect()]

    return run


def test_strict_spans_match_the_formats(found):
    # made-up texts from pieces of addresses and numbers
    rng = random.Random(6)
    pieces = ["a.b", "@", "x-y", ".", ".com", "_", " ", " ", "é", "𝄞", "+1", "(555) ", "010", "-", "192.168", ".1.1", ".0.256", "4111 1111 1111 1111", "4111111111111111", "--", "5500-0000-0000-0004", "\n", "00"]
    texts = [None, "", "a@b.c_d@e.f", "+1 (961) 555-6946", "1.2.3.4.5.6.7.8", "0" * 4000, "a" * 30_000, "a.b@c" + ".d" * 5000, "1 " * 9000]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(2, 14))) for _ in range(600)]
    for text, (strict, every) in zip(texts, found(texts), strict=True):
        assert strict == plain_spans(text), text
        assert set(strict) <= set(every) and every == sorted(every)


def test_looser_formats_are_judged_by_context_on_held_out_examples(found):
    rows = private.examples(seed=99, count=400)  # made up like those that train, with another seed
    right = [bool(every) == bool(label) for (_, label), (_, every) in zip(rows, found([t for t, _ in rows]))]
    assert sum(right) / len(right) > 0.85
    clean = ["the year 2019 saw 1,000,000 visitors in 12 places", "chapter 3.4.5 of 10", "x = 5; y = 6"]
    assert found(clean) == [([], [])] * 3


def test_redacted_texts_keep_the_rest(spark, documents):
    texts = ["Write to a.b@c.org, or +1 (961) 555-6946!", "𝄞 é x@y.z", "nothing here", "", None]
    docs = documents(texts)
    clean = private.redact(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == ["Write to [email], or [phone]!", "𝄞 é [email]", "nothing here", "", None]
    assert private.redact(documents([])).count() == 0


def test_what_only_looks_personal_stays(spark, documents):
    # made-up sentences, some for each kind
    clean = [
        "from 10, 20, 30, 40 boxes", "the host scored 12, 14, 15, 20 today", "ip 1,000,000,000 rows", "section 3, 4, 5, 6 of the report",  # addresses
        "we met at noon (at last) near town", "a price @ 5 dollars",  # e-mail
        "serial 1234-5678-9012-3456", "model 1111_2222_3333_4444",  # cards
        "since 2019-123-456", "isbn 123-456-7890",  # phones
    ]
    assert [r.text for r in private.redact(documents(clean)).orderBy("doc_id").collect()] == clean
    hidden = ["server 10[.]0[.]0[.]1 is down", "host 192(.)168(.)1(.)20", "mail ann (at) example (dot) org", "call (555) 010-1234 now"]
    assert [r.text for r in private.redact(documents(hidden)).orderBy("doc_id").collect()] == ["server [ip] is down", "host [ip]", "mail [email]", "call [phone] now"]
