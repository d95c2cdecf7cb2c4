"""The corpus stages on odd documents."""

from __future__ import annotations

from corpus_pipeline import drop_contaminated, keep_known_languages, keep_one_of_near_duplicates
from tests.llm.conftest import made_up_texts

COLUMNS = "doc_id long, text string, lang string"


def test_documents_without_labels_are_kept(spark):
    texts = ["ka lo", "Ünï", "語", None, "", "12 !"]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], COLUMNS)
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [0, 1, 2]


def test_null_and_repeated_ids_do_not_tie_documents(spark, tmp_path):
    a, b, c, d, e, f = (" ".join(made_up_texts(8, seed)) for seed in range(6))
    item = " ".join(made_up_texts(3, 9))
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, a), (None, item), (7, b), (7, item), (8, c)]
    docs = spark.createDataFrame([(i, text, "en") for i, text in rows], COLUMNS)
    left = drop_contaminated(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(r.text for r in left.collect()) == sorted([a, b, c])

    # Copies over several lines are near duplicates; a null id loses, and 9 is less than 10.
    lines = lambda text: text.replace(" ", "\n")
    rows = [(None, a), (None, lines(a)), (None, b), (7, c), (7, lines(c)), (7, d)]
    rows += [(10, e), (9, lines(e)), (None, e), (3, f), (3, f)]
    docs = spark.createDataFrame([(i, text, "en") for i, text in rows], COLUMNS)
    left = keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text.replace("\n", " ") for r in left) == sorted([a, b, c, d, e, f])
    assert [r.doc_id for r in left if r.text == lines(e)] == [9]
