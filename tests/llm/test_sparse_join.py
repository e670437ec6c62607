from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelwright.llm import sparse_join as joins
from tests.comparison import assert_tables_equal


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("filter_words", [1, 8, 2**20])
def test_matches_regular_join_for_any_filter_size(
    spark, as_if_large, monkeypatch, how, filter_words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", filter_words)
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 7 > 0, F.col("id"))
    left_df = spark.range(3000).select(join_key.alias("key"), "id")
    right_df = spark.range(100).selectExpr("id % 90 * 40 AS key", "id AS value")
    assert_tables_equal(
        joins.sparse_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how),
    )
