"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from panelwright.llm.chat_audit import audit_chats
from panelwright.llm.chat_format import ChatTemplate, format_chats
from panelwright.sources.literals import literal_table
from tests.llm.corpus import LONG_TEXT, sort_rows, add_conflicting_columns
from tests.support import get_max_partition_fraction


def table(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return literal_table(spark, rows, schema).repartition(3)


def compute_reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_text_and_loss_mask_match_known_values(spark):
    rows = [
        (1, 1, "assistant", "é<|im_end|>"),
        (1, 0, "user", r"</s>[INST] <\s> \ [x]"),
    ]
    (row,) = format_chats(table(spark, rows)).collect()
    assert row.text == (
        r"<|im_start|>user<|im_sep|><\/s>[\INST] <\\s> \ [x]<|im_end|>"
        r"<|im_start|>assistant<|im_sep|>é<\|im_end|><|im_end|>"
    )
    assert [row.text.encode()[a:b].decode() for a, b in row.loss_spans] == [
        r"é<\|im_end|>"
    ]
    assert (row.start, row.end) == (0, row.total_bytes) == (0, len(row.text.encode()))
    assert audit_chats(format_chats(table(spark, rows))).first().formatted_chars == len(
        row.text
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<s>", "[INST]", "</s>", ("«x»",))]
)
def test_text_round_trips_without_control_token_injection(spark, template):
    rng = random.Random(4)
    fragments = [
        part for control in template.controls for part in (control[0], control[1:])
    ]
    parts = [
        *template.controls,
        *fragments,
        "\\",
        "\\\\",
        "\n",
        "$0",
        "é",
        "\U0001f600",
        "\0",
        " ",
    ]

    def random_text():
        return "".join(rng.choices(parts, k=rng.randrange(8)))

    rows = [
        (n // 4, n, rng.choice(["user", "assistant", random_text()]), random_text())
        for n in range(2000)
    ]
    formatted = format_chats(table(spark, rows), template)
    counts = {
        tuple(map(row.text.count, template.controls)) for row in formatted.collect()
    }
    assert counts == {(4, 4, 4, *[0] * len(template.reserved))}
    digests = audit_chats(formatted, template).drop("formatted_chars")
    assert sort_rows(digests.collect()) == sort_rows(compute_reference_digests(rows))


def test_handles_edge_case_rows_and_conflicting_columns(spark, either_route):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (2, 0, None, None),
        (3, 5, "assistant", None),
        (None, 1, "assistant", LONG_TEXT * 3),
        (None, 0, "user", ""),
    ]
    turns = add_conflicting_columns(
        table(spark, rows), "said", "bytes", "start", "loss_spans"
    )
    digests = audit_chats(format_chats(turns)).drop("formatted_chars")
    assert sort_rows(digests.collect()) == sort_rows(compute_reference_digests(rows))


def test_long_conversation_is_split_across_partitions(spark, as_if_large):
    rows = [
        (n % 2 * n, n, "assistant" if n % 3 else "user", f"turn {n}")
        for n in range(4000)
    ]
    formatted = format_chats(table(spark, rows), part_bytes=500)
    parts = formatted.filter("conv_id = 0")
    assert get_max_partition_fraction(parts) < 0.5
    ordered_parts = parts.orderBy("start").collect()
    assert max(len(part.text) for part in ordered_parts) < 600
    full_text = format_chats(table(spark, rows)).filter("conv_id = 0").first().text
    assert "".join(part.text for part in ordered_parts) == full_text
    digests = audit_chats(formatted).drop("formatted_chars")
    assert sort_rows(digests.collect()) == sort_rows(compute_reference_digests(rows))


def test_empty_table(spark):
    assert audit_chats(format_chats(table(spark, []))).collect() == []


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>", "<b>"), ("<<", "<a", "<b"), ("", "<a", "<b")]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
