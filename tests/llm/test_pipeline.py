from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run


def test_each_stage_takes_effect(documents, spark, tmp_path):
    words = lambda k: " ".join(f"w{k}x{i}" for i in range(40))
    shared = "this line stands in several documents"
    # made-up documents, one with an invented address
    texts = [words(1), words(1), f"{words(2)} a.b@example.com", "buy now " * 40, None, *(f"{words(k)}\n{shared}" for k in (3, 4, 5))]
    docs = documents(texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert [sorted(k) for k in kept] == [[1, 2, 3, 6, 7, 8]] * 2 + [[1, 3, 6, 7, 8]] * 2
    assert [i for i, t in kept[1].items() if shared in t] == [8]
    assert kept[3][3].endswith(" [email]")
    assert {r.doc_id for r in run(spark, str(tmp_path)).collect()} == {1, 3, 6, 7, 8}


def test_stages_keep_columns_that_bear_names_of_their_own(documents, spark, tmp_path):
    names = ["_id", "_gone", "_kept", "_hash", "_stay", "_text_hash", "_found", "rules", "private", "strict", "rest", "n_lines", "n_dropped", "c1", "component_id", "Row"]
    words = lambda k: " ".join(f"w{k}x{i}" for i in range(40))
    docs = documents([f"{words(k)}\nthis line stands in several documents" for k in range(4)]).withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    before = {r.doc_id: [r[n] for n in names] for r in docs.collect()}
    for name, stage in STAGES[:-1]:
        docs, columns = stage(spark, docs, str(tmp_path)).checkpoint(), docs.columns
        assert docs.columns == columns, name
        assert {r.doc_id: [r[n] for n in names] for r in docs.collect()} == before, name
    assert STAGES[-1][1](spark, docs, str(tmp_path)).count() >= 4
