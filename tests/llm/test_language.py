from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from panelwright.llm import language, queries
from panelwright.llm.language import (
    drop_unidentified,
    identify_language,
    train_dictionaries,
)
from panelwright.sources.literals import literal_table
from panelwright.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)

LABELLED_TEXTS = [
    (generate_text(n, language=lang), lang)
    for lang in SYLLABLES
    for n in range(100, 140)
]


def labelled(spark, rows):
    return literal_table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_rows = [(None, "dd"), ("123", "dd"), (generate_text(1), None)]
    return train_dictionaries(labelled(spark, LABELLED_TEXTS + invalid_rows))


def test_identifies_unseen_texts_regardless_of_case(spark, dictionaries):
    assert list(dictionaries) == list(SYLLABLES)
    texts = [
        (generate_text(n, 12, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    uppercase_texts = [(text.upper().replace(" ", "!! "), lang) for text, lang in texts]
    predictions = identify_language(
        labelled(spark, texts + uppercase_texts), dictionaries
    )
    assert predictions.filter("lang != lang_pred OR rejected OR score > 1").isEmpty()


def test_unknown_and_evenly_mixed_languages_are_rejected(spark, dictionaries):
    unknown = "αυτό είναι ένα κείμενο σε μια γλώσσα που κανένα λεξικό δεν γνωρίζει"
    mixed = generate_text(1, 3000) + " " + generate_text(1, 3000, "bb")
    docs = documents(spark, enumerate([unknown, mixed, generate_text(1, 3000)]))
    predictions = (
        identify_language(docs, dictionaries, min_margin=0.1)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rejected for row in predictions] == [True, True, False]
    assert {row.lang_pred for row in predictions} <= set(SYLLABLES)


def test_long_text_is_not_truncated(spark, dictionaries):
    docs = documents(
        spark, [(1, generate_text(1, 20_000) + " " + generate_text(1, 60_000, "bb"))]
    )
    assert identify_language(docs, dictionaries).first().lang_pred == "bb"


def test_handles_edge_case_rows_and_conflicting_columns(spark, dictionaries):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "Score", "rejected", "verdict"
    )
    predictions = identify_language(docs, dictionaries).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        has_no_letters = not any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred == "und") == has_no_letters
        assert 0 <= row.score <= 1 and (row.rejected or not has_no_letters)
    filtered_df = drop_unidentified(docs, dictionaries)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs.columns,
        sum(not row.rejected for row in predictions),
    )


def test_tie_resolves_to_first_dictionary(spark, dictionaries):
    identical_dictionaries = dict.fromkeys(["zz", "aa"], dictionaries["aa"])
    predictions = identify_language(
        documents(spark, [(1, generate_text(1))]), identical_dictionaries
    )
    assert predictions.first()[2:] == ("zz", 0, True)


def test_handles_single_language_and_empty_inputs(spark, dictionaries):
    docs = documents(spark, [(1, generate_text(1))])
    assert not identify_language(docs, {"aa": dictionaries["aa"]}).first().rejected
    assert train_dictionaries(labelled(spark, [])) == {}
    assert identify_language(docs, {}).first()[2:] == ("und", 0, True)
    assert identify_language(docs.limit(0), dictionaries).collect() == []


def test_sampling_ignores_duplicates_and_row_order(spark):
    baseline = train_dictionaries(labelled(spark, LABELLED_TEXTS), texts_per_language=5)
    duplicated_df = labelled(
        spark, LABELLED_TEXTS[::-1] + LABELLED_TEXTS[:1] * 500
    ).repartition(5)
    assert train_dictionaries(duplicated_df, texts_per_language=5) == baseline
    small_dictionaries = train_dictionaries(
        labelled(spark, LABELLED_TEXTS), dictionary_bytes=300
    )
    assert all(250 < len(content) <= 300 for content in small_dictionaries.values())


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="over 2 languages"):
        train_dictionaries(labelled(spark, LABELLED_TEXTS))


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    rows = (
        queries.language_predictions(spark, medium_dir).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(correct) >= 0.98 * len(correct)
    assert not any(row.rejected for row in rows if len(set(row.text.split())) >= 20)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    corrupted_lang = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, "xx"
    ).otherwise(F.col("lang"))
    actual = queries.train_corpus_dictionaries(docs.withColumn("lang", corrupted_lang))
    assert actual == queries.train_corpus_dictionaries(docs)
