from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwright.llm import quality, queries
from panelwright.llm.label_model import fit_label_model
from panelwright.llm.quality import drop_low_quality, score_quality
from panelwright.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic corruptions that turn clean text into low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: " | ".join(word for word in text.split() if len(word) > 3),
    lambda text: " ".join(f"{word}###" for word in text.split()),
    lambda text: " ".join(f"{word}!!" for word in text.upper().split()),
    lambda text: " ".join(word for word in text.split()[:9] for _ in range(6)),
]


def compute_base_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeats = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 20 or 100 * repeats > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def test_base_metrics_match_python_reference(spark):
    rng = random.Random(3)
    parts = ["a ", "b ", "a ", "b\n", "#\r\n", "\n", "\u00a0 "]
    rows = [(n, "".join(rng.choices(parts[: 2 + n % 6], k=n))) for n in range(200)]
    rows += [*EDGE_CASE_ROWS, (0, "again " * 100_000)]
    docs = add_conflicting_columns(
        documents(spark, rows), "kept", "n_words", "_words", "votes"
    )
    scored = score_quality(docs)
    expected = [(doc_id, *compute_base_metrics(text)) for doc_id, text in rows]
    assert sort_rows(
        scored.select("doc_id", *BASE_METRIC_COLUMNS).collect()
    ) == sort_rows(expected)
    assert scored.filter(
        "kept AND base_failed OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


def test_additional_metrics_match_known_values(spark):
    text = "We saw it it in été too, on a DAY ?!\n42 | ok.\n\nno end"
    counts = score_quality(documents(spark, [(1, text)])).first().asDict()
    expected = {
        "n_words": 16,
        "n_distinct_words": 15,
        "n_lines": 3,
        "n_closed_lines": 2,
        "n_stutters": 1,
        "n_little_words": 9,
        "n_capitals": 4,
        "n_non_letters": 7,
        "n_sign_runs": 1,
        "n_letterless_words": 3,
    }
    assert {name: counts[name] for name in expected} == expected


def test_pattern_counts_match_regexp_count_on_full_text(spark):
    # Synthetic menu lines and random fragments.
    rng = random.Random(5)
    parts = [
        " home",
        " é",
        " ",
        " ",
        "\n",
        " \n",
        "\t",
        "\r",
        ".",
        ":",
        "?!",
        "#",
        "X",
        "x",
        "7",
    ]
    texts = [
        f"Menu:{' home' * n} {end}" for n in range(9) for end in ("\n", "\r\n", "")
    ]
    texts += ["".join(rng.choices(parts, k=n % 40)) for n in range(2000)]
    docs = documents(spark, enumerate(texts))
    patterns = quality._COUNTED_PATTERNS
    expected_counts = F.array(
        *[F.regexp_count("text", F.lit(pattern)) for pattern in patterns.values()]
    )
    metrics_df = quality.add_text_metrics(docs, F.col("text")).select(
        "text", F.array(*patterns), expected_counts
    )
    assert [
        text for text, actual, expected in metrics_df.collect() if actual != expected
    ] == []


@pytest.mark.parametrize("copies", [0, 300])
def test_drops_low_quality_but_tolerates_one_failed_rule(spark, copies):
    clean = [(n, generate_text(n, 30 + n)) for n in range(300)]
    unpunctuated = [(400 + n, generate_text(n).replace(".", "")) for n in range(5)]
    corrupted = [
        (500 + n, TEXT_CORRUPTIONS[n % 4](generate_text(n))) for n in range(60)
    ]
    docs = add_conflicting_columns(
        documents(spark, clean + unpunctuated + corrupted + corrupted[1:2] * copies),
        "kept",
    )
    assert score_quality(docs).filter("doc_id = 400").first().votes.count(-1) == 1
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        clean + unpunctuated
    )


@pytest.mark.parametrize("size", [0, 1, 200])
def test_keeps_all_rows_of_clean_corpus(spark, size):
    texts = [generate_text(n, 20 + 3 * n) for n in range(size)]
    assert drop_low_quality(documents(spark, enumerate(texts))).count() == size


@pytest.mark.parametrize(("good", "bad"), [(0, 1), (50, 200)])
def test_filters_mostly_low_quality_corpus(spark, good, bad):
    clean = [(n, generate_text(n)) for n in range(good)]
    corrupted = [(n, TEXT_CORRUPTIONS[n % 4](generate_text(n))) for n in range(bad)]
    assert sort_rows(
        drop_low_quality(documents(spark, clean + corrupted)).collect()
    ) == sort_rows(clean)


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    tpr = np.array([0.95, 0.9, 0.8, 0.7, 0.99])
    tnr = np.array([0.9, 0.6, 0.85, 0.7, 0.4])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(is_good, tpr, tnr)
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(tpr, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(tnr, abs=0.03)


def test_query_agrees_with_held_out_labels(spark, medium_dir):
    labels = read_table(spark, medium_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    scored = queries.quality_verdicts(spark, medium_dir).join(labels, "doc_id")
    outcomes = Counter(
        (row.label, row.kept) for row in scored.filter("NOT base_failed").collect()
    )
    assert outcomes[1, False] <= 0.01 * outcomes[1, True]
    assert outcomes[0, True] <= 0.05 * outcomes[0, False]
