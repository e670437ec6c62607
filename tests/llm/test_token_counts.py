from __future__ import annotations

from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

from panelwright.llm import queries
from panelwright.llm.pre_tokens import load_tokenizer, tokenizer_path
from panelwright.llm.token_counts import count_tokens
from panelwright.sources.tables import read_table
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    add_conflicting_columns,
)

FRAGMENTS = [*" \n\t\r'a1!é\u00a0\u0301\x1c", "  ", "'s", "'ll"]
FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>", "\u2581"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
    "".join
)
TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


@cache
def splitter(name):
    return load_tokenizer((name, Path(tokenizer_path(name)).read_bytes()))


@cache
def library(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=1500, deadline=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_pre_token_ids_match_full_text_encoding(name, texts):
    pre_tokens, codes, offsets = splitter(name).split(pa.array(texts, pa.string()))
    ids = splitter(name).ids(pre_tokens).to_pylist()
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        assert [
            token_id for code in codes[start:end] for token_id in ids[code]
        ] == library(name)(text)


def test_splits_text_into_individual_pre_tokens():
    pre_tokens, codes, _ = splitter(TOKENIZER_FILES[0]).split(
        pa.array(["It's  42°C, été\n\nok "])
    )
    expected = ["It", "'s", " ", " 42", "°", "C", ",", " été", "\n", "\n", "ok", " "]
    assert pre_tokens.take(codes).to_pylist() == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 2**23])
def test_counts_edge_case_rows_at_any_broadcast_size(
    spark, tokenizer_file, encode, broadcast_bytes, as_if_large
):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "row", "n_tokens", "pre_token"
    )
    counts = count_tokens(docs, tokenizer_file, broadcast_bytes=broadcast_bytes)
    expected = [
        (i, len((text or "").encode()), len(encode(text))) for i, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(counts.collect()) == sort_rows(expected)


@pytest.mark.parametrize("ranking_documents", [0, 3])
def test_counts_are_independent_of_ranking_sample(
    spark, tokenizer_file, encode, ranking_documents
):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n % 7, f"word{n % 5} and {n % 11} and " * n) for n in range(40)],
    ]
    docs = documents(spark, rows)
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        counts = count_tokens(docs, tokenizer_file, ranking_documents=ranking_documents)
        actual = counts.drop("n_bytes").collect()
    assert sort_rows(actual) == sort_rows([(i, len(encode(text))) for i, text in rows])


def test_rare_pre_tokens_are_deduplicated_across_adjacent_documents(
    spark, tokenizer_file, encode
):
    text = "quince medlar quince sorb"
    docs = documents(spark, [(n, text) for n in range(100)]).coalesce(1)
    counts = count_tokens(docs, tokenizer_file, broadcast_bytes=0)
    assert [row.n_tokens for row in counts.collect()] == [len(encode(text))] * 100
    token_sums_df = spark.read.parquet(
        *[path for path in counts.inputFiles() if "token-sums" in path]
    )
    assert token_sums_df.selectExpr("inline(rare)").count() == 4


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_table_and_null_or_empty_text(spark, tokenizer_file, rows):
    counts = count_tokens(documents(spark, rows), tokenizer_file)
    assert sort_rows(counts.collect()) == [(doc_id, 0, 0) for doc_id, _ in rows]


def test_invalid_utf8_counts_as_replacement_character(spark, tokenizer_file, encode):
    docs = spark.sql("SELECT 1L AS doc_id, cast(X'61FF62' AS string) AS text")
    assert count_tokens(docs, tokenizer_file).first().n_tokens == len(
        encode("a\ufffdb")
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES[1:])
def test_supports_word_splitting_tokenizers(spark, name):
    counts = count_tokens(documents(spark, EDGE_CASE_ROWS), tokenizer_path(name)).drop(
        "n_bytes"
    )
    expected = [
        (doc_id, len(library(name)(text or ""))) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(counts.collect()) == sort_rows(expected)


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    model = BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    Tokenizer(model).save(path := str(tmp_path / "phrases.json"))
    with pytest.raises(ValueError, match="splits words"):
        count_tokens(documents(spark, []), path)


def test_token_counts_query(spark, sample_dir, encode):
    docs = read_table(spark, sample_dir, "documents").collect()
    counts = [
        (doc.doc_id, len(doc.text.encode()), len(encode(doc.text))) for doc in docs
    ]
    expected = [(*row, row[-1] > 512) for row in counts]
    assert sort_rows(queries.token_counts(spark, sample_dir).collect()) == sort_rows(
        expected
    )
