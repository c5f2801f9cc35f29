"""The corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(500)]
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(20)]
    texts[3] = texts[7] = texts[1]
    # A made-up credential for this test.
    texts[5] += " password=4000dade4a62e3c1d6"
    rows = [(i, t, "en", rng.choice(["a", "b", None]), len(t), "s") for i, t in enumerate(texts)]
    rows += [rows[9], rows[9], (None, texts[5], None, None, None, None), (50, None, None, "a", None, None), (51, "", "", "", 0, "")]
    return spark.createDataFrame(rows, SCHEMA)


def test_one_document_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    ids = sorted((r["doc_id"] for r in kept.collect()), key=lambda i: (i is None, i or 0))
    assert ids == [*(i for i in range(20) if i not in (3, 7)), 50, 51, None]


def test_secrets_go_from_rows_with_and_without_an_id(spark, docs):
    clean = corpus_pipeline.remove_secrets(spark, docs, "").collect()
    assert len(clean) == docs.count()
    assert not any("4000dade" in (r["text"] or "") for r in clean)
    assert sorted(r["doc_id"] is None for r in clean if "[secret]" in (r["text"] or "")) == [False, True]


def test_all_stages_on_odd_and_empty_tables(spark, docs, tmp_path):
    labels = spark.createDataFrame([(0, 1, 0), (2, 1, None), (51, 0, 0), (None, None, None)], "doc_id long, quality int, toxic int")
    for name, rows in (("odd", docs), ("empty", docs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        packed = corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()
        assert {r["doc_id"] for r in packed} <= {r["doc_id"] for r in rows.collect()}
        assert sum(r["length"] for r in packed) == sum(r["doc_tokens"] for r in packed if r["start"] == 0)
