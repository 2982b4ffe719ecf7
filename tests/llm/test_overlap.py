import random
import re

from cadenza.llm.overlap import shared_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(text, items):
    """(number of words, places of shared words, ids of items) by trying every passage at every place."""
    own, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        theirs = words_of(item_text)
        size = min(10, len(theirs))
        for k in range(len(theirs) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == theirs[k : k + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(own), hit, sorted(found)


def test_finds_every_passage_that_a_search_of_all_places_finds(documents, spark):
    rng = random.Random(4)
    draw = lambda n, k=6: " ".join(rng.choice(["one", "Two", "drei", "été", "5"][:k]) + rng.choice(["", ",", ".\n"]) for _ in range(n))
    items = [(k, draw(rng.randrange(12, 40))) for k in range(12)]
    items += [(100, "Only four words, here"), (101, "solo"), (102, None), (103, "?!"), (100, items[0][1]), (104, items[0][1])]
    part = lambda: " ".join(words_of(rng.choice(items)[1])[rng.randrange(9) :][: rng.randrange(25)]).upper()
    texts = [f"{draw(rng.randrange(12))} {part()} {draw(3)} {part()}" for _ in range(80)]
    texts += [None, "", "...", "only FOUR words here", "a solo; and solo", items[1][1], items[1][1], f"{draw(2000, 2)} {items[2][1]}"]
    found = shared_passages(documents(texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        ranges = [range(r.start, r.end) for r in row.ranges]
        n, hit, ids = plain_overlap(texts[row.doc_id - 1], items)
        assert (row.n_words, row["items"]) == (n, ids)
        assert [i for r in ranges for i in r] == sorted(hit)
        assert all(a.stop < b.start for a, b in zip(ranges, ranges[1:]))


def test_repeated_rows_null_ids_and_empty_tables(documents, spark):
    passage = " ".join(f"w{k}" for k in range(10))
    items = spark.createDataFrame([(None, passage), (7, f"{passage} more")], "item_id long, text string")
    rows = shared_passages(documents([(1, passage), (1, passage), (None, passage), (2, passage[:-1])]), items).collect()
    assert sorted((r.doc_id or 0, len(r.ranges), r["items"]) for r in rows) == [(0, 1, ["7"]), (1, 1, ["7"]), (1, 1, ["7"]), (2, 0, [])]
    assert [r.ranges for r in shared_passages(documents([passage]), items.limit(0)).collect()] == [[]]
    assert shared_passages(documents([]), items).count() == 0
