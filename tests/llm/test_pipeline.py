from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from panelwright.sources.literals import literal_table
from panelwright.sources.versions import read_published
from panelwright.sources.workspace import checkpoint
from tests.llm.corpus import LONG_TEXT, generate_text, add_conflicting_columns
from tests.support import inject_failure

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_TEXT = generate_text(999, 40)

CLEAN_ROWS = [
    (n, generate_text(n + 1, 300, ["aa", "bb"][n % 2]), ["aa", "bb"][n % 2])
    for n in range(80)
]
CLEAN_ROWS += [
    (80, LONG_TEXT, "aa"),
    (81, generate_text(500), None),
    (None, generate_text(501), "aa"),
]

# Synthetic documents that the first four stages must remove, grouped in stage order.
BAD_ROW_GROUPS = [
    [
        (100, None, "aa"),
        (101, "", None),
        (102, "12 + 34", "aa"),
        (103, "ξένη γλώσσα " * 30, None),
    ],
    [
        (110, generate_text(502).replace(" ", "### "), "aa"),
        (111, generate_text(503, 15), "aa"),
    ],
    [
        CLEAN_ROWS[0],
        (120, CLEAN_ROWS[1][1], "bb"),
        (121, CLEAN_ROWS[2][1].replace(" ", "  "), "aa"),
    ],
    [(130, f"{generate_text(504)} {BENCHMARK_TEXT}", "aa")],
]


def write_input_tables(spark, data_dir, rows):
    docs = literal_table(spark, [(*row, None, None) for row in rows], DOCUMENT_SCHEMA)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    items = literal_table(
        spark, [(1, BENCHMARK_TEXT), (None, None)], "item_id bigint, text string"
    )
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


def sorted_ids(rows):
    return sorted((row[0] for row in rows), key=str)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path, either_route):
    docs = write_input_tables(spark, tmp_path, sum(BAD_ROW_GROUPS, CLEAN_ROWS))
    docs = add_conflicting_columns(docs, "kept", "score", "key", "digest", "length")
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        filtered_df = checkpoint(stage(spark, docs, str(tmp_path)))
        assert filtered_df.dtypes == docs.dtypes
        assert sorted_ids(filtered_df.collect()) == sorted_ids(
            sum(BAD_ROW_GROUPS[stage_number:], CLEAN_ROWS)
        )
        docs = filtered_df
    pieces = corpus_pipeline.packed(spark, docs, str(tmp_path))
    assert sorted_ids(pieces.filter("start = 0").collect()) == sorted_ids(CLEAN_ROWS)


@pytest.mark.parametrize(
    "rows",
    [[], BAD_ROW_GROUPS[0], sum(BAD_ROW_GROUPS, CLEAN_ROWS)],
    ids=["empty", "bad", "all"],
)
def test_run_packs_only_clean_documents(spark, tmp_path, rows):
    write_input_tables(spark, tmp_path, rows)
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert set(sorted_ids(pieces.collect())) == {
        row[0] for row in rows if row in CLEAN_ROWS
    }


def test_resumes_after_failure_and_recomputes_on_new_input(
    spark, tmp_path, monkeypatch
):
    def run_pipeline():
        corpus_pipeline.main(
            [str(tmp_path), f"{tmp_path}/out", "--stages", str(stages_dir)]
        )
        pieces = read_published(spark, f"{stages_dir}/packing", "rows").filter(
            "start = 0"
        )
        version_counts = [
            len(list((stages_dir / name).iterdir()))
            for name, _ in corpus_pipeline.STAGES
        ]
        return sorted_ids(pieces.collect()), version_counts

    write_input_tables(spark, tmp_path, sum(BAD_ROW_GROUPS, CLEAN_ROWS[:70]))
    stages_dir = tmp_path / "stages"
    failing_stage = (
        "simhash_near_dedup",
        lambda spark, docs, sf_dir: inject_failure(docs),
    )
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:2], failing_stage]
        )
        run_pipeline()
    assert run_pipeline() == (sorted_ids(CLEAN_ROWS[:70]), [1, 1, 2, 1, 1])

    new_docs = literal_table(
        spark, [(*row, None, None) for row in CLEAN_ROWS[70:80]], DOCUMENT_SCHEMA
    )
    new_docs.write.parquet(f"{tmp_path}/documents.parquet", mode="append")
    assert run_pipeline() == (sorted_ids(CLEAN_ROWS[:80]), [2, 2, 3, 2, 2])


def test_cli_writes_full_length_sequences(spark, tmp_path, encode):
    write_input_tables(spark, tmp_path, CLEAN_ROWS[:80])
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
    sequences = read_published(spark, str(tmp_path / "out"), "sequences").collect()
    assert {len(sequence.ids) for sequence in sequences} == {4 * 1024}
    n_tokens = sum(len(encode(text)) + 1 for _, text, _ in CLEAN_ROWS[:80])
    assert sum(sum(sequence.lengths) for sequence in sequences) == n_tokens
