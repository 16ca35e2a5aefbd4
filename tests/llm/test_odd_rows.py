"""Every operator on empty tables and on odd rows: nulls, empty and long texts, repeats, clashing columns."""

import pytest
from pyspark.sql import functions as F

from cadenza.llm import decontamination, language_id, licences, main_text, mixing, near_duplicates, quality_model, quality_rules, secret_scan, toxicity

LONG = " ".join(f"word{i % 977} is here" for i in range(60_000))
DOCS = "doc_id long, text string, lang string, source string, class_id string, size string, rate string, keys string, place string"
ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \n\t ", "en", "a"),
    (4, LONG, "en", "a"),
    (5, "the same few words stand here twice", "en", None),
    (6, "the same few words stand here twice", None, "b"),
    (6, "the same few words stand here twice", None, "b"),
    (None, "a text without an id", "en", "b"),
]

KEEPING = {
    "near duplicates": lambda docs, items, scratch: near_duplicates.keep_first_of_each_class(docs, scratch),
    "quality rules": lambda docs, items, scratch: quality_rules.drop_low_quality(docs, scratch),
    "leaks": lambda docs, items, scratch: decontamination.drop_leaking_documents(docs, items, scratch),
    "secrets": lambda docs, items, scratch: secret_scan.redact_secrets(docs),
    "mixing": lambda docs, items, scratch: mixing.mix_sources(docs, scratch),
}
LABELS = "doc_id long, toxic int, grade int"
SCORING = {
    "toxicity": lambda docs: toxicity.score_toxicity(docs, docs.sparkSession.createDataFrame([], LABELS)),
    "quality grades": lambda docs: quality_model.grade_documents(docs, docs.sparkSession.createDataFrame([], LABELS)),
    "language": lambda docs: language_id.predict_languages(docs, language_id.vocabulary_bytes()),
    "main text": lambda docs: main_text.extract_main_text(docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))),
}


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", "x", "x", "x") for r in rows], DOCS)


def _items(spark, texts=()):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@pytest.mark.parametrize("name", KEEPING)
def test_filters_keep_all_columns(spark, scratch, name):
    docs = _docs(spark, ROWS)
    kept = KEEPING[name](docs, _items(spark, [None, "", "few", "no document holds this line of text"]), scratch)
    assert kept.schema.names == docs.schema.names
    expected = {
        "near duplicates": [None, 1, 2, 3, 4, 5],
        "quality rules": [None],
        "leaks": [None, 1, 2, 3, 4, 5, 6, 6],
        "secrets": [None, 1, 2, 3, 4, 5, 6, 6],
    }.get(name)
    found = sorted((r.doc_id for r in kept.select("doc_id").collect()), key=lambda i: i or 0)
    assert expected is None or found == expected


@pytest.mark.parametrize("name", KEEPING)
def test_filters_on_empty_tables(spark, scratch, name):
    assert KEEPING[name](_docs(spark, []), _items(spark), scratch).isEmpty()


@pytest.mark.parametrize("name", SCORING)
def test_scores_cover_every_row(spark, name):
    assert SCORING[name](_docs(spark, ROWS)).count() == len(ROWS)
    assert SCORING[name](_docs(spark, [])).isEmpty()


def test_licences_on_odd_rows(spark):
    assert licences.find_licences(_docs(spark, ROWS)).isEmpty()
    assert licences.find_licences(_docs(spark, [])).isEmpty()
