import random
import time
import re

import regex

from cadenza.llm import licenses


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_phrases(words):
    return [
        (label, i)
        for i in range(len(words))
        for phrase, label in licenses.PHRASES.items()
        if words[i : i + len(phrase.split())] == phrase.split()
    ]


# made-up texts around license lines, some of them misspelt on purpose
TEXTS = [
    None, "", "...", "MIT-License! mit license mit\x00license", "cc by CC_BY cc by cc", "éCC by", "ÉMIT License",
    "Licensed under the Apache Licence, Version 2.0.", "Relesed under the MIT license", "licensed under cc by-nc 4.0",
    "Permission is hereby granted, free of charge, to any persom obtaining a copy", "a license to permit",
    "GNU GENERAL PUBLIC LICENSE " * 300,
]


def test_phrases_match_a_word_by_word_search(documents):
    found = {r.doc_id: r for r in licenses.license_scan(documents(TEXTS)).collect()}
    for i, text in enumerate(TEXTS, 1):
        words = words_of(text)
        assert found[i].n_words == len(words)
        assert [tuple(p) for p in found[i].phrases] == plain_phrases(words)


def test_misspelt_notices_are_found_where_they_stand():
    (label, first, last, edits, likeness), = licenses.scan("So. Licensed under teh Apache Licence, Version 2.0. End")["notices"]
    assert (label, first, last) == ("apache-2.0", 1, 8) and edits <= 3 and 0.9 < likeness < 1
    assert licenses.scan("he got a license to print and to permit others")["notices"] == []
    assert [n[0] for n in licenses.scan(TEXTS[10])["notices"]] == ["mit"]


def test_seeds_miss_no_notice_that_a_full_search_finds():
    rng = random.Random(4)
    for notice in licenses.NOTICES:
        for edits in range(licenses.edits_allowed(notice) + 1):
            letters = list(notice)
            for at in rng.sample([i for i, c in enumerate(notice) if c != " "][1:-1], edits):
                letters[at] = "#"
            text = " some words " + "".join(letters).replace("#", "x") + " and more "
            full = regex.search(rf"\b(?:{notice}){{e<={licenses.edits_allowed(notice)}}}\b", text)
            assert full and licenses.fuzzy_notices(text)


def test_summary_of_repeated_null_and_no_rows(documents, spark, tmp_path):
    documents([(1, "MIT License"), (1, "MIT License"), (None, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = [tuple(r)[:8] for r in licenses.license_summary(spark, str(tmp_path)).collect()]
    assert sorted(rows, key=str) == [(1, 2, 1, 0, 0, "mit", "mit", 1.0)] * 2 + [(None, 0, 0, None, None, "", "", 0.0)]
    assert licenses.license_scan(documents([])).count() == 0


def test_neighbouring_notices_are_all_found_at_their_places():
    text = "Released undr the MIT license; released under the MIT license, licensed under CC by, Licensed under the Mozila public license"
    found = [(label, first, last, edits) for label, first, last, edits, _ in licenses.scan(text)["notices"]]
    assert found == [("mit", 0, 4, 1), ("mit", 5, 9, 0), ("mpl", 13, 18, 1)]


def test_time_grows_with_the_text_and_not_faster():
    def seconds(times):
        begin = time.process_time()
        licenses.scan("cc by licensed undr cc by 4 0 " * times)
        return time.process_time() - begin

    seconds(100)
    assert seconds(16_000) < 20 * max(seconds(2_000), 0.01)  # eight times the text; the square would be 64
