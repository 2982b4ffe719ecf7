import math
import random
from collections import Counter

import pytest

from cadenza.llm import language_model as lm


def plain_scores(texts, corpus):
    """(number of words, mean score) of each text by counts in plain dictionaries."""
    split = lambda ts: [(t or "").lower().split() for t in ts]
    single, double = Counter(w for s in split(corpus) for w in s), Counter(p for s in split(corpus) for p in zip(s, s[1:]))
    total = sum(single.values())

    def score(before, word):
        if n := double[before, word]:
            return math.log(n / single[before])
        return math.log(0.4 * max(single[word], 1) / total)

    each = [[score(b, w) for b, w in zip([None, *s], s)] for s in split(texts)]
    return {i: (len(e), pytest.approx(sum(e) / len(e)) if e else None) for i, e in enumerate(each, 1)}


def made_up(seed):
    rng = random.Random(seed)
    return [None, "", " \n", "Once", *(" ".join(rng.choices("the of and é x y z rare".split(), [9, 8, 7, 5, 3, 2, 2, 0.1], k=rng.randrange(1, 40))) for _ in range(40))]


def found(scores):
    return {r.doc_id: (r.n_words, r.score) for r in scores.collect()}


def test_scores_match_plain_counts(documents):
    texts = made_up(4)
    assert found(lm.scores(documents(texts))) == plain_scores(texts, texts)


def test_scores_under_another_corpus(documents):
    texts, corpus = [*made_up(5), "unknown words the of"], made_up(6)[:9]
    assert found(lm.scores(documents(texts), documents(corpus))) == plain_scores(texts, corpus)


def test_words_and_pairs_count_however_rare_they_are(documents):
    texts = ["the " * 1_500_000, "a rare pair", "another rare pair"]
    assert found(lm.scores(documents(texts))) == plain_scores(texts, texts)


def test_repeated_ids_and_empty_tables(documents):
    assert lm.scores(documents([(1, "a b"), (1, "a b"), (None, "c")])).count() == 3
    assert lm.scores(documents([])).count() == 0
    assert found(lm.scores(documents([None, ""]))) == {1: (0, None), 2: (0, None)}
