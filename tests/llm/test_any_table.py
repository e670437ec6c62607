"""Check that all operators and stages accept arbitrary extra columns, ID types and nulls."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelwright.llm.decontamination import find_contamination
from panelwright.llm.html_text import extract_text
from panelwright.llm.language import identify_language, train_dictionaries
from panelwright.llm.packing import pack_documents
from panelwright.llm.quality import drop_low_quality, score_quality
from panelwright.llm.sharding import HashRing, assign_shards
from panelwright.llm.simhash import drop_near_duplicates, group_near_duplicates
from panelwright.llm.token_counts import count_tokens
from panelwright.operators.schema import SchemaError
from panelwright.sources.literals import literal_table
from tests.llm.corpus import generate_text

OPERATORS = {
    "tokens": count_tokens,
    "packing": lambda docs, file: pack_documents(docs, file, window=1024, end_id=0),
    "contamination": lambda docs, _: find_contamination(
        docs, docs.withColumn("item_id", F.lit(1))
    ),
    "html": lambda docs, _: extract_text(docs, html="text"),
    "language": lambda docs, _: identify_language(docs, train_dictionaries(docs)),
    "quality": lambda docs, _: score_quality(docs),
    "shards": lambda docs, _: assign_shards(docs, HashRing(2)),
    "copies": lambda docs, _: group_near_duplicates(docs),
}


@pytest.fixture
def exotic(spark):
    """Build documents with string IDs, mixed-case columns and unhashable or ungroupable types."""
    rows = [(f"id{n}", generate_text(n)) for n in (1, 2, 2)]
    docs = literal_table(spark, rows, "DOC_ID string, Text string")
    extras = (
        "map('a', 1) AS key",
        "NULL AS digest",
        "array(named_struct('x', 0.5D)) AS row",
    )
    return docs.selectExpr("*", "'aa' AS LANG", *extras)


@pytest.fixture
def only_nulls(spark):
    return spark.range(3).selectExpr("NULL AS doc_id", "NULL AS text", "NULL AS lang")


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row(
    exotic, only_nulls, tokenizer_file, as_if_large, name
):
    for docs, expected_ids in (
        (exotic, ["id1", "id2", "id2"]),
        (only_nulls, [None] * 3),
    ):
        results = OPERATORS[name](docs, tokenizer_file).collect()
        assert sorted((row[0] for row in results), key=str) == expected_ids


@pytest.mark.parametrize(
    ("keep", "rows"), [(drop_low_quality, 3), (drop_near_duplicates, 2)]
)
def test_filters_return_rows_unchanged(exotic, as_if_large, keep, rows):
    assert sorted(keep(exotic).collect(), key=str) == exotic.collect()[:rows]


def test_each_stage_accepts_all_null_input(spark, only_nulls, sample_dir):
    counts = [
        stage(spark, only_nulls, sample_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, 0, 1, 3, 3]


def test_schema_error_names_missing_column(exotic):
    with pytest.raises(SchemaError, match="column body is missing"):
        score_quality(exotic, text="body")
