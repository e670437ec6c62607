"""Quality filtering by weak supervision, using built-in Spark functions.

Each rule evaluates one metric and votes good, votes bad or abstains. A `LabelModel` estimates each
rule's accuracy from the whole corpus, and documents are filtered on its posterior probability. This
keeps a good document that fails one rule, unlike a filter that requires every rule to pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.columns import AliasedTable, let, window_starts
from panelwright.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from panelwright.sources.workspace import materialise

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Distinct vote patterns are collected to the driver; there are at most 3 ** MAX_RULES of them.
MAX_RULES = 12

# Patterns counted in the condensed text from `_outline`. In Java, \s matches the space and the
# characters from tab to carriage return.
_COUNTED_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\s]",
    "n_sign_runs": r"[!?#*$%&|<>=~^@]{2,}",
    "n_letterless_words": r"(?<!\S)[^\s\p{L}]++(?!\S)",
    "n_closed_lines": r"""[.!?:;"'”»)…。！？।؟][ \t\r]*+(?:\n|\z)""",
}


@dataclass(frozen=True)
class Rule:
    """A labelling function that thresholds a SQL expression over the `add_text_metrics` columns.

    It votes good at or beyond `good`, bad at or beyond `bad`, and abstains in between or on null.
    """

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        sign = 1 if self.good > self.bad else -1
        value = F.expr(self.measure) * sign
        vote = F.when(value >= self.good * sign, GOOD).when(
            value <= self.bad * sign, BAD
        )
        return vote.otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", good=0.02, bad=0.1),
    Rule("capitals", "try_divide(n_capitals, word_chars)", good=0.1, bad=0.3),
    Rule("non_letters", "try_divide(n_non_letters, word_chars)", good=0.08, bad=0.25),
    Rule("sign_runs", "try_divide(n_sign_runs, n_words)", good=0.01, bad=0.1),
    Rule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        good=0.05,
        bad=0.2,
    ),
    Rule("function_words", "try_divide(n_little_words, n_words)", good=0.2, bad=0.08),
    Rule("word_length", "abs(try_divide(word_chars, n_words) - 6)", good=2, bad=3.5),
    Rule("closed_lines", "try_divide(n_closed_lines, n_lines)", good=0.95, bad=0.3),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.4),
    Rule("repeated_passages", "try_divide(n_repeat_words, n_words)", good=0.1, bad=0.4),
    Rule("stutter", "try_divide(n_stutters, n_words)", good=0.03, bad=0.2),
    Rule("variety", "try_divide(n_distinct_words, sqrt(n_words))", good=5, bad=3.5),
)


def add_text_metrics(df: DataFrame, text: Column) -> DataFrame:
    """Add the metrics used by the rules as bigint columns. `text` must not be null.

    Words are split on ASCII whitespace and lines on line feeds. Blank lines are ignored.

    - `n_words`, `n_distinct_words`, `word_chars` (code points in words) and `n_lines`;
    - `n_dup_lines`: lines that duplicate an earlier line;
    - `n_stutters`: words that duplicate the previous word;
    - `n_little_words`: words of up to three lowercase letters, a proxy for function words;
    - `n_repeat_words`: words covered by repeated n-grams of `REPEAT_WINDOW` words;
    - a match count for each pattern in `_COUNTED_PATTERNS`.
    """
    words, lines = F.col("_words"), F.col("_lines")
    tokenized_df = df.withColumn("_text", text).withColumns(
        {
            "_words": F.regexp_extract_all("_text", F.lit(r"\S+"), 0),
            "_lines": F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"\S")),
            "_outline": _outline(F.col("_text")),
        }
    )
    metrics = {
        "n_words": F.size(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "word_chars": F.length(F.array_join(words, "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_stutters": let(words, _count_adjacent_duplicates),
        "n_little_words": F.size(F.filter(words, _is_short_lowercase_word)),
        "n_repeat_words": let(words, _count_repeated_ngram_words),
        **{
            name: F.regexp_count("_outline", F.lit(p))
            for name, p in _COUNTED_PATTERNS.items()
        },
    }
    return tokenized_df.select(
        *df.columns, *[v.cast("bigint").alias(k) for k, v in metrics.items()]
    )


def fit_rules(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from all rows.

    Rows are deduplicated by `text_hash` so that heavily duplicated texts can't dominate the
    model.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    patterns = (
        metrics_df.groupBy(_build_vote_array(rules))
        .agg(F.count_distinct("text_hash"))
        .collect()
    )
    return fit_label_model(
        {tuple(votes): count for votes, count in patterns}, len(rules)
    )


def score_quality(
    docs: DataFrame,
    *,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, the `add_text_metrics` columns and the quality result for each input row.

    `votes` follows the order of `rules`, and `quality` is the probability that the text is good.
    `base_failed` flags texts too short or too repetitive to score: fewer than `MIN_WORDS` words, or
    more than `MAX_REPEAT_PERCENT` percent of words repeated. `kept` is true when `base_failed` is
    false and `quality` is at least `min_probability`.

    Null and empty texts have zero counts and are not kept. Identical texts get identical results
    regardless of id. Other columns are ignored.
    """
    source = AliasedTable(docs)
    metrics_df = _hash_and_measure(source, text)
    projected_df = metrics_df.select(source[doc_id].alias("doc_id"), "*").drop(
        *source.columns
    )
    return _judge(projected_df, rules, min_probability)


def drop_low_quality(
    docs: DataFrame,
    *,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`.

    Metrics are computed once per row, and the text is never shuffled.
    """
    source = AliasedTable(docs)
    return source.restore(
        _judge(_hash_and_measure(source, text), rules, min_probability).filter("kept")
    )


def _hash_and_measure(source: AliasedTable, text: str) -> DataFrame:
    hashed_df = source.rows.withColumn("text_hash", F.xxhash64(source.text(text)))
    return add_text_metrics(hashed_df, source.text(text))


def _judge(
    metrics_df: DataFrame, rules: Sequence[Rule], min_probability: float
) -> DataFrame:
    materialised_df = materialise(metrics_df, "text-counts")
    model = fit_rules(materialised_df, rules)
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return (
        materialised_df.drop("text_hash")
        .withColumn("votes", _build_vote_array(rules))
        .withColumns(
            {"quality": model.probability(F.col("votes")), "base_failed": failed}
        )
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
        )
    )


def _build_vote_array(rules: Sequence[Rule]) -> Column:
    return F.array(*[rule.vote() for rule in rules])


def _outline(text: Column) -> Column:
    """Condense text by collapsing lowercase runs to one letter and dropping most lowercase words.

    The result is much shorter but has the same `_COUNTED_PATTERNS` match counts. A word is dropped
    only if the next starts with a lowercase letter, so the last word of a run still separates a
    punctuation mark from the end of the line.
    """
    condensed = F.regexp_replace(text, r"\p{Ll}+", "a")
    for _ in range(2):
        condensed = F.replace(condensed, F.lit(" a a"), F.lit(" a"))
    return condensed


def _is_short_lowercase_word(word: Column) -> Column:
    return (F.length(word) <= 3) & ~word.rlike(r"[^\p{Ll}\p{Lo}\p{M}]")


def _count_adjacent_duplicates(words: Column) -> Column:
    return F.size(F.filter(window_starts(words, 2), lambda i: words[i] == words[i - 1]))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no duplicate n-gram hashes and skip the exact comparison.
    """
    starts = window_starts(words, REPEAT_WINDOW)

    def build_ngram(start: Column) -> Column:
        window = F.slice(words, start, REPEAT_WINDOW)
        return F.struct(F.array_join(window, " ").alias("words"), start.alias("start"))

    def find_repeat_starts(ngrams: Column) -> Column:
        def matches_neighbour(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *[F.get(ngrams, i + offset)["words"] for offset in (-1, 1)]
            )

        return F.sort_array(F.filter(ngrams, matches_neighbour)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        gaps = F.transform(
            repeat_starts, lambda start, i: start - F.get(repeat_starts, i - 1)
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    def double_hash_window(hashes: Column, width: int) -> Column:
        def hash_pairs(values: Column) -> Column:
            shifted = F.slice(values, width + 1, F.size(values))
            return F.zip_with(
                values, shifted, lambda left, right: F.xxhash64(left, right)
            )

        return let(hashes, hash_pairs)

    # Double the hashed window while it fits within REPEAT_WINDOW. The truncated windows at the end
    # of the text never match another window.
    hashes = reduce(
        double_hash_window, [2**n for n in range(REPEAT_WINDOW.bit_length() - 1)], words
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(words)
    exact_count = let(
        let(F.sort_array(F.transform(starts, build_ngram)), find_repeat_starts),
        count_covered_words,
    )
    return F.when(all_distinct, 0).otherwise(exact_count)
