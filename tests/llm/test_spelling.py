import random
import re
from collections import Counter

import pytest

from cadenza.llm.spelling import near_words, spelling_variants


def one_letter_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(texts):
    """The same from every pair of words."""
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= 7)
    n = {w: k for w, k in n.items() if k >= 2}
    near = {w: [v for v in n if one_letter_apart(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if n[b] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_matches_a_comparison_of_all_pairs(documents):
    rng = random.Random(8)
    changed = lambda w: rng.choice([w[: (k := rng.randrange(len(w)))] + w[k + 1 :], w[:k] + rng.choice("abné") + w[k:], w[:k] + rng.choice("tzÿ") + w[k + 1 :]])
    words = ["government", "Government", "señorías", "abcdefgh", "aaaaaaaa", "É" * 9]
    for _ in range(250):
        words.append(changed(rng.choice(words)))
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(150)]
    # a chain: the second word is a variant of the first, the third of the second
    texts += ["chainedword " * 2000, "chainedwort " * 200, "chainetwort, " * 20, "chaimetwort\n" * 2]
    texts += [None, "", "shorts only", "x" * 100_000, "x" * 100_000, "x" * 99_999 + "y " + "x" * 99_999 + "y"]
    found = {r.word: tuple(r)[1:] for r in spelling_variants(documents(texts)).collect()}
    expected = plain_variants(texts)
    assert found == expected
    assert expected["chaimetwort"][:2] == ("chainetwort", "chainedword")


@pytest.mark.parametrize("tree_size", [2, 7, 1000])
def test_pairs_do_not_depend_on_how_the_trie_is_dealt_out(spark, tree_size):
    rng = random.Random(tree_size)
    words = sorted({"".join(rng.choices("etq", k=rng.randrange(7, 9))) for _ in range(300)})
    rows = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), tree_size).collect()
    assert sorted((r.word, r.near) for r in rows) == sorted((a, b) for a in words for b in words if one_letter_apart(a, b))


def test_no_words(documents):
    assert spelling_variants(documents([None, "a b c"])).count() == 0
    assert spelling_variants(documents([])).count() == 0
