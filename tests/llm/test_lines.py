import random
import re
from collections import defaultdict

import pytest

from cadenza.llm import lines

BLANKS = " \t\n\x0b\x0c\r"


def plain_drop(docs):
    """The same, document by document, for distinct ids."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and i != max(holders[key(line)])
    out = {}
    for i, text in docs:
        own = (text or "").split("\n")
        stay = [x for x in own if not gone(i, x)]
        out[i] = (len(own), len(own) - len(stay), "\n".join(stay))
    return out


@pytest.mark.parametrize("fan_in", [2, 3])
def test_matches_a_line_by_line_search(documents, monkeypatch, fan_in):
    monkeypatch.setattr(lines, "FAN_IN", fan_in)
    rng = random.Random(2)
    pool = ["", " ", "short", "exactly twenty chars", "only nineteen chars", "A line that is Shared by many documents", "É cómo está usted, señor mío de aquí",
            " \tA LINE that is shared by many documents\r", "é cómo está usted, señor mío de aquí", *(f"line number {k} of the shared ones" for k in range(9))]
    docs = [(i * 7 % 101, "\n".join(rng.choices(pool, k=rng.randrange(1, 9)) + [f"line that only document {i} holds"] * rng.randrange(3))) for i in range(60)]
    docs += [(500, None), (501, ""), (502, "\n\n"), (503, pool[5]), (504, "\n".join([pool[5]] * 3000))]
    found = lines.drop_shared_lines(documents(docs))
    assert found.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"] and len(found.columns) == 10
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found.collect()} == plain_drop(docs)


def test_rows_that_repeat_an_id_count_once_and_null_ids_lose_shared_lines(documents):
    line = "a line of more than twenty characters"
    docs = [(1, line), (1, line), (2, line), (2, f"{line}\nother"), (None, line)]
    assert {r.n_dropped for r in lines.drop_shared_lines(documents(docs)).collect()} == {0}
    found = sorted((r.doc_id or 0, r.n_dropped) for r in lines.drop_shared_lines(documents([*docs, (3, line)])).collect())
    assert found == [(0, 1), (1, 1), (1, 1), (2, 1), (2, 1), (3, 0)]
    assert lines.drop_shared_lines(documents([])).count() == 0
