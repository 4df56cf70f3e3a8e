"""Pipeline stages on rows without an id. All texts are made up for the test."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, source string, text string"


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """Made-up documents, half of them with rude words, and the folder of their labels."""
    rng = np.random.default_rng(3)
    words, rows = [f"w{i}" for i in range(300)], []
    for i in range(400):
        text = list(rng.choice(words, 60))
        if i % 2:
            text[5:50:9] = rng.choice(["vile", "nasty", "awful"], 5)
        rows.append((i if i < 360 else None, "a", " ".join(text)))
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.range(360).selectExpr("id doc_id", "int(id % 2) toxic", "int(1 - id % 2) quality").write.parquet(f"{folder}/labels.parquet")
    return spark.createDataFrame(rows, SCHEMA), folder


@pytest.mark.parametrize("stage", [corpus_pipeline.not_toxic, corpus_pipeline.good_quality])
def test_rejected_rows_without_id_are_dropped(spark, labelled, stage):
    docs, folder = labelled
    kept = [r.text for r in stage(spark, docs, folder).where("doc_id is null").collect()]
    rude = sum("vile" in t or "nasty" in t or "awful" in t for t in kept)
    assert rude <= 2 and len(kept) - rude >= 15


def test_rows_without_id_are_deduplicated_and_mixed(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, "a", text), (1, "a", text), (None, "a", text), (None, "a", "other words"), (3, "a", "more")], SCHEMA)
    assert sorted(r.text for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == ["more", "other words", text]
    # The only source is taken one and a half times.
    many = spark.range(1_000).selectExpr("cast(null as long) doc_id", "'a' source", "'one two' text")
    assert abs(corpus_pipeline.mixed_sources(spark, many, "").count() - 1_500) <= 1


def test_columns_named_like_those_of_the_mix_stay(spark):
    docs = spark.range(40).selectExpr("id doc_id", "'a' source", "'one two' text", "int(id) copies", "'mine' copy", "1 size")
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.where("copies != doc_id OR copy != 'mine'").isEmpty() and mixed.count() >= 40
