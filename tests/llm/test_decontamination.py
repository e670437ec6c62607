from __future__ import annotations

import random
import re

import pytest

from panelwright.llm import decontamination, queries
from panelwright.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    tokenize_with_template,
)
from panelwright.sources.literals import literal_table
from panelwright.sources.tables import read_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)

# The benchmark questions are synthetic.
QUESTION_TEMPLATE = (
    "{0} walks {4} {6} to the shop and {1} walks {5} {6} to the lake. If {2} turns back after "
    "{4} {6} and meets {3} on the way, who is left with {5} {6} to go?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", "Tom", "Ann", 3, 5, "miles")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "which planet has the shortest day"),
    (3, "yes or no"),
    (4, generate_text(77, 60)),
]
INSTRUCTION = (
    "read the question below and think step by step before you give the final answer"
)
ITEMS_WITH_INSTRUCTION = [
    (100 + n, f"{INSTRUCTION} {generate_text(100 + n, 30)}") for n in range(12)
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return literal_table(spark, items, "item_id bigint, text string")


def run_contamination_check(spark, texts, items=BENCHMARK_ITEMS):
    # The "fence" delimiter prevents the surrounding text from accidentally extending a match.
    wrapped_texts = [
        f"{generate_text(n)} fence {text} fence {generate_text(n + 500)}"
        for n, text in enumerate(texts)
    ]
    docs = documents(spark, enumerate(wrapped_texts))
    return find_contamination(docs, benchmark(spark, items)).orderBy("doc_id").collect()


def test_template_replaces_values_with_placeholders(spark):
    text = "Ada paid $1,250.50 for twelve kg of her tea"
    template = tokenize_with_template(documents(spark, [(1, text)])).first().template
    assert (
        " ".join(template)
        == "<name> paid <unit> <number> for <number> <unit> of <pronoun> tea"
    )


def test_matching_ignores_case_punctuation_and_whitespace(spark, either_route):
    texts = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper(),
        ORIGINAL_QUESTION.lower().replace(" ", " ,\n "),
    ]
    rows = run_contamination_check(spark, texts)
    actual = [
        (row.contaminated, row.item_id, row.coverage, row.reparameterised)
        for row in rows
    ]
    assert actual == [(True, 1, 1.0, False)] * 3


def test_reparameterised_match_requires_consistent_substitutions(spark, either_route):
    variant = QUESTION_TEMPLATE.format("Mia", "Raj", "Mia", "Raj", "twelve", 0.5, "km")
    swapped = QUESTION_TEMPLATE.format("Ann", "Tom", "Ann", "Tom", 5, 3, "yards")
    split_roles = QUESTION_TEMPLATE.format("Mia", "Raj", "Eve", "Bob", 12, 7, "km")
    merged_roles = QUESTION_TEMPLATE.format("Mia", "Mia", "Mia", "Mia", 7, 7, "km")
    rows = run_contamination_check(
        spark, [variant, swapped, f"{variant} {swapped}", split_roles, merged_roles]
    )
    assert [row.contaminated for row in rows] == [True, True, True, False, False]
    assert all(row.reparameterised and row.coverage == 1 for row in rows[:3])


def test_handles_placeholder_heavy_questions(spark):
    # The questions and their variants are synthetic.
    items = [
        (1, "Tom has $5. Ann has $7. How many dollars do Tom and Ann have?"),
        (2, "Bob ran 3 km, Eve 4 km. Who won?"),
        (3, "Ada, Bob, Eve and Tom: 1, 2, 3, 4"),
    ]
    cases = {
        "Mia has $9. Raj has $4. How many dollars do Mia and Raj have?": (1, 1.0, True),
        "Mia has $9. Raj has $4. How many dollars do Eve and Bob have?": (
            None,
            0.0,
            None,
        ),
        "Raj ran 8 miles, Mia 6 miles. Who won?": (2, 1.0, True),
        "Oslo, Rome, Bern and Riga: 5, 6, 7, 8": (None, 0.0, None),
    }
    actual = [
        (row.item_id, row.coverage, row.reparameterised)
        for row in run_contamination_check(spark, cases, items)
    ]
    assert actual == list(cases.values())


def test_long_placeholder_runs_match_when_aligned_with_literals(
    spark, either_route, monkeypatch
):
    def format_numbers(start):
        return ", ".join(map(str, range(start, start + 20)))

    # The questions are synthetic.
    templates = ["Find the mean of {}.", "{}: which is largest?"]
    items = [
        (n, template.format(format_numbers(30 * n)))
        for n, template in enumerate(templates)
    ]
    texts = [
        template.format(format_numbers(100)) for template in (*templates, "{}")
    ] + [templates[0].format("7, " * 20)]
    rows = run_contamination_check(spark, texts, items)
    assert [(row.item_id, row.coverage) for row in rows] == [
        (0, 1),
        (1, 1),
        (None, 0),
        (None, 0),
    ]
    monkeypatch.setattr(decontamination, "MAX_DIRECT_HITS", 0)
    assert run_contamination_check(spark, texts, items) == rows


def test_handles_partial_matches_edits_and_short_items(spark):
    words = BENCHMARK_ITEMS[3][1].split()
    cases = {
        " ".join(words[20:33]): True,
        " ".join(words[20:32]): False,
        " ".join([*words[:9], "inserted", *words[9:18]]): True,
        "Which planet has the shortest day?": True,
        "which planet has the longest day": False,
        "yes or no": False,
    }
    assert [row.contaminated for row in run_contamination_check(spark, cases)] == list(
        cases.values()
    )


def test_placeholders_alone_do_not_match(spark):
    items = [(1, " ".join(map(str, range(40)))), (2, generate_text(5).upper())]
    rows = run_contamination_check(
        spark,
        [" ".join(map(str, range(100, 140))), generate_text(6).upper(), items[0][1]],
        items,
    )
    assert [row.contaminated for row in rows] == [False, False, True]


def test_handles_ties_nulls_and_duplicates_in_benchmark(spark):
    shared_text = generate_text(78, 60)
    items = [
        (9, shared_text),
        (8, shared_text),
        (None, generate_text(77, 60)),
        (5, None),
        (6, ""),
        (9, ORIGINAL_QUESTION),
    ]
    tied_match, null_id_match = run_contamination_check(
        spark, [f"{generate_text(77, 60)} {shared_text}", generate_text(77, 60)], items
    )
    assert (tied_match.n_items, tied_match.item_id, tied_match.matched_tokens) == (
        2,
        8,
        60,
    )
    assert (null_id_match.contaminated, null_id_match.item_id) == (True, None)


def test_handles_edge_case_rows_and_many_duplicates(spark, either_route):
    leaked_rows = [
        (11, ORIGINAL_QUESTION),
        (None, f"{LONG_TEXT} {ORIGINAL_QUESTION}"),
        *[(12, ORIGINAL_QUESTION * 3)] * 50,
    ]
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + leaked_rows),
        "digest",
        "item_id",
        "hash",
        "words",
    )
    result_df = find_contamination(
        docs, add_conflicting_columns(benchmark(spark), "item", "hash")
    )
    expected = [(*row, False) for row in EDGE_CASE_ROWS] + [
        (*row, True) for row in leaked_rows
    ]
    assert sort_rows(
        result_df.select("doc_id", "text", "contaminated").collect()
    ) == sort_rows(expected)
    filtered_df = drop_contaminated(docs, benchmark(spark))
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        EDGE_CASE_ROWS
    )


def test_passage_shared_by_many_items_is_matched_once_per_document_group(
    spark, monkeypatch
):
    def judge_spy(windows, *args):
        digest_counts.append(windows.select("digest").distinct().count())
        return original_judge(windows, *args)

    digest_counts = []
    original_judge = decontamination._judge
    monkeypatch.setattr(decontamination, "_judge", judge_spy)
    repeated = [
        f"{INSTRUCTION} fence {generate_text(n, 60 + n)} {INSTRUCTION}"
        for n in range(20)
    ]
    variants = [
        QUESTION_TEMPLATE.format("Mia", "Raj", "Mia", "Raj", n, n + 50, "km")
        for n in range(10, 30)
    ]
    rows = run_contamination_check(
        spark,
        [INSTRUCTION] * 20 + repeated + variants,
        BENCHMARK_ITEMS + ITEMS_WITH_INSTRUCTION,
    )
    assert {(row.n_items, row.item_id, row.matched_tokens) for row in rows[:40]} == {
        (12, 100, 15)
    }
    assert {(row.item_id, row.reparameterised) for row in rows[40:]} == {(1, True)}
    assert digest_counts == [3]


def test_grouped_and_direct_matching_agree(spark, either_route, monkeypatch):
    rng = random.Random(3)
    items = BENCHMARK_ITEMS + ITEMS_WITH_INSTRUCTION

    def generate_passage():
        names = rng.choices(["Mia", "Raj", "Tom"], k=4)
        numbers = rng.choices([3, 5, 7, 9], k=2)
        question = QUESTION_TEMPLATE.format(
            *names, *numbers, rng.choice(["km", "miles"])
        )
        words = rng.choice(
            [question, question, INSTRUCTION, rng.choice(items)[1]]
        ).split()
        middle = len(words) // 2
        return " ".join(
            words[:middle] + ["inserted"] * rng.choice([0, 0, 1, 70]) + words[middle:]
        )

    texts = [
        " ".join(generate_passage() for _ in range(rng.randint(0, 2)))
        for _ in range(120)
    ]
    grouped = run_contamination_check(spark, texts, items)
    monkeypatch.setattr(decontamination, "MAX_DIRECT_HITS", len(items))
    assert grouped == run_contamination_check(spark, texts, items)
    assert {row.reparameterised for row in grouped} == {True, False, None}


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_grouping_keeps_clean_rows_and_drops_all_contaminated_rows(spark, rows):
    leaked_rows = (
        [(None, INSTRUCTION), *[(12, f"{INSTRUCTION} " * 300)] * 5] if rows else []
    )
    docs = add_conflicting_columns(
        documents(spark, rows + leaked_rows), "trace", "digest"
    )
    filtered_df = drop_contaminated(docs, benchmark(spark, ITEMS_WITH_INSTRUCTION))
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(rows)


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), ([(1, ORIGINAL_QUESTION)], [])]
)
def test_empty_tables(spark, rows, items):
    filtered_df = drop_contaminated(documents(spark, rows), benchmark(spark, items))
    assert sort_rows(filtered_df.collect()) == rows


def test_query_matches_brute_force_substring_search(spark, medium_dir):
    def normalise(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalise(row.text)
        for row in read_table(spark, medium_dir, "benchmark").collect()
    ]
    rows = read_table(spark, medium_dir, "documents").collect()
    docs = {row.doc_id: normalise(row.text) for row in rows}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in docs.items()
    }
    actual = (
        queries.benchmark_overlap(spark, medium_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert any(expected.values()) and dict(actual) == expected
