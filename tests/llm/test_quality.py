import random
import re

from pyspark.sql import functions as F

from cadenza.llm import quality
from cadenza.llm.text import whole

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    longest = 0
    for i in range(len(words)):
        for j in range(i):
            k = 0
            while i + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            longest = max(longest, k)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), longest if longest >= 5 else 0)


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " \n\t\x0b", "one", "é" * 9, "a a a a a a a", "\x85x\xa0y z", "a\n\na\n \n \na b\na", " lead", "trail "]
    for _ in range(80):
        words = rng.choices(["a", "bb", "é", "ccc#", "<d>", "e\n", "f\t"], k=rng.randrange(60))
        texts.append(" ".join(words + words[5:20] * rng.randrange(3)))
    return texts


def test_measures_match_a_comparison_of_all_places(documents):
    texts = made_up_texts()
    found = documents(texts).select("doc_id", quality.repetition(whole("text")).alias("m")).orderBy("doc_id").collect()
    assert [tuple(r.m) for r in found] == [plain_measures(t) for t in texts]


def test_suffix_order_gives_each_place_its_longest_common_prefix(spark):
    rng = random.Random(2)
    for n, values in ((1, 1), (30, 1), (120, 2), (150, 20)):
        words = [f"w{rng.randrange(values)}" for _ in range(n)]
        rows = spark.createDataFrame([(words,)], "w array<string>")
        found = rows.select(F.inline(quality.suffix_array(F.col("w"), F.sequence(F.lit(0), F.size("w") - 1)))).collect()
        assert sorted(r["at"] for r in found) == list(range(n))
        shared = lambda a, b: next((k for k in range(n) if max(a, b) + k >= n or words[a + k] != words[b + k]), n)
        after = [r.common for r in found[1:]] + [0]
        for r, following in zip(found, after):
            assert max(r.common, following) == max((shared(r["at"], b) for b in range(n) if b != r["at"]), default=0)


def test_clean_texts_are_kept_and_repetitive_ones_are_not(documents):
    fresh = lambda n, at=0: " ".join(f"w{k}" for k in range(at, at + n))
    texts = [fresh(9), fresh(10), "buy now " * 50, fresh(3000), fresh(3000) + " " + fresh(250), fresh(3000) + " " + fresh(150), None]
    found = quality.judged(documents(texts)).orderBy("doc_id").collect()
    assert [r.rules.kept for r in found] == [False, True, False, True, False, True, False]
    assert found[4].rules.base_failed is False and found[4].code == "x"
    assert quality.judged(documents([])).count() == 0
