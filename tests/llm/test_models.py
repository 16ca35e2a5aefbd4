"""Learnt operators on held-out documents of the test tables."""

import os

from pyspark.sql import functions as F

from cadenza.llm import language_id, queries


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _with_labels(spark, scored):
    return scored.where("held_out").join(spark.read.parquet(f"{_folder()}/labels.parquet"), "doc_id")


def test_toxic_documents_score_higher(spark):
    rows = _with_labels(spark, queries.toxicity_scores(spark, _folder())).select("score", "toxic").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    wins = sum((a > b) + 0.5 * (a == b) for a in toxic for b in clean)
    assert wins / (len(toxic) * len(clean)) > 0.85


def test_grades_agree_with_ratings(spark):
    rows = _with_labels(spark, queries.quality_grades(spark, _folder())).select("kept", "quality").collect()
    assert sum(r.kept == (r.quality == 1) for r in rows) / len(rows) > 0.85


def test_languages_are_recognised(spark):
    known = spark.read.parquet(f"{_folder()}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    found = queries.document_languages(spark, _folder()).where("held_out").join(known, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(spark):
    texts = [(i, "the cat sat on the mat", "en") for i in range(9)] + [(9, "①②③ ½", "en"), (10, "12 _ !", None), (11, "½ cat", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.predict_languages(docs, language_id.vocabulary_bytes()).collect()}
    assert [found[i] for i in (0, 9, 10, 11)] == ["en", "und", "und", "en"]
