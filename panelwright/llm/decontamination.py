"""Detect benchmark items in a corpus, including copies with different numbers, names and units.

A text's *template* replaces slot values with typed placeholders, so "Tom runs 3 miles" and "Ada
runs 12 km" both become "<name> runs <number> <unit>". Template windows (n-grams) are hash-joined
with those of the benchmark. Aligned matches are then checked for slot consistency: a
re-parameterised question substitutes each value consistently, while a coincidental match does not.

Names are detected by capitalisation, so changing a text's case changes its template. Windows of the
plain lower-cased words therefore go through the same join.

A passage shared by many items, such as an instruction, would cause a many-to-many join with every
document containing it. In that case, documents with the same matching windows are grouped first and
only one representative per group is scored. Everything uses built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.columns import AliasedTable, let, text_digest, window_starts
from panelwright.llm.sparse_join import sparse_join
from panelwright.operators.skew import skew_aware_join, task_count
from panelwright.sources.workspace import materialise

# Up to this many hits per window, grouping the documents would cost more than it saves.
MAX_DIRECT_HITS = 8

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"

# Spelled-out English numbers.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
thousand million billion half twice dozen
""".split()

# Units of currency, percentage, length, mass, volume, time, speed and temperature.
UNIT_WORDS = """
$ € £ ¥ cent cents dollar dollars euro euros yen % percent
mm cm km meter meters metre metres kilometer kilometers kilometre kilometres
inch inches ft foot feet yard yards mile miles
mg kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
ml liter liters litre litres cup cups gallon gallons
second seconds minute minutes hour hours day days week weeks month months year years
mph kph ° degree degrees celsius fahrenheit
""".split()

# Pronouns change with names but don't map one-to-one, so their consistency isn't checked.
PRONOUNS = "he she him her his hers himself herself".split()

# Matches a kana or Han character, a word, a number, or a unit symbol.
_TOKEN = r"[\u3040-\u9fff]|\p{IsAlphabetic}+|[0-9]+(?:[.,][0-9]+)*+|[$€£¥%°]"
_NO_MATCH = {"contaminated": False, "n_items": 0, "matched_tokens": 0, "coverage": 0.0}


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Tokens are words, numbers, unit symbols and single CJK characters; case and punctuation are
    ignored. Each window has `window` tokens, or spans the whole item if that is shorter. Items with
    fewer than `min_item_tokens` tokens are skipped as too generic.

    Matching windows must cover `min_tokens` tokens or a `min_coverage` fraction of the item.
    Windows with different slot values count only if at least `min_consistency` of the distinct
    (item value, document value) pairs fit a one-to-one mapping, checked in both directions.
    Placeholders alone are not evidence, so the aligned windows must also contain a total of at
    least `window` / 2 literal words, or `min_item_tokens` / 2 if they reach `min_coverage`.
    """

    window: int = 8
    min_item_tokens: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.85


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    *,
    text: str = "text",
) -> DataFrame:
    """Flag documents `contaminated` by `benchmark` (item_id, text) and add match details.

    `n_items` counts the distinct item texts found. `coverage` and `reparameterised` describe the
    best match: the item with the most `matched_tokens`, with ties broken by lowest `item_id`.
    Null or empty texts in either table never match. Items are deduplicated by text, keeping the
    lowest ID, and documents with identical text get identical results.
    """
    source = AliasedTable(docs)
    rows = source.rows.withColumn("digest", text_digest(source.text(text)))
    matches = materialise(
        _find_best_matches(source, text, benchmark, matching), "contaminated"
    )
    annotated = sparse_join(rows, matches, ["digest"], "left").fillna(_NO_MATCH)
    return source.restore(annotated, *_NO_MATCH, "item_id", "reparameterised")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    *,
    text: str = "text",
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag."""
    source = AliasedTable(docs)
    rows = source.rows.withColumn("digest", text_digest(source.text(text)))
    matches = _find_best_matches(source, text, benchmark, matching).select("digest")
    clean = sparse_join(
        rows, materialise(matches, "contaminated"), ["digest"], "left_anti"
    )
    return source.restore(clean)


def tokenize_with_template(texts: DataFrame) -> DataFrame:
    """Replace the `text` column with two token arrays: lower-cased `words` and their `template`."""

    def to_template_token(token: Column, word: Column) -> Column:
        placeholder = F.when(word.isin(NUMBER_WORDS), NUMBER).when(
            word.isin(UNIT_WORDS), UNIT
        )
        starts_with_digit = (word < ":") & (word >= "0")
        return (
            F.when(
                word.isin(NUMBER_WORDS + UNIT_WORDS + PRONOUNS),
                placeholder.otherwise(PRONOUN),
            )
            .when(token != word, NAME)
            .when(starts_with_digit, NUMBER)
            .otherwise(word)
        )

    return (
        texts.withColumn("tokens", F.regexp_extract_all("text", F.lit(_TOKEN), 0))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("tokens", "words", to_template_token))
        .drop("text", "tokens")
    )


def _find_best_matches(
    source: AliasedTable, text: str, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the best benchmark match for each contaminated text, keyed by `digest`."""
    index = materialise(
        _build_benchmark_index(benchmark, matching), "benchmark-windows"
    )
    counts = (
        index.filter("NOT bare")
        .groupBy("hash", F.size("item_words").alias("width"))
        .count()
    )
    widths, max_hits = counts.agg(F.collect_set("width"), F.max("count")).first()

    def build_windows(texts: DataFrame) -> DataFrame:
        width = F.explode(F.lit(sorted(widths)).cast("array<int>"))
        return _hash_windows(tokenize_with_template(texts), width, matching.window)

    content = source.text(text)
    texts = source.rows.select(
        text_digest(content).alias("digest"), content.alias("text")
    )

    def rebuild_windows(digests: DataFrame) -> DataFrame:
        return build_windows(sparse_join(texts, digests, ["digest"]))

    if (max_hits or 0) <= MAX_DIRECT_HITS:
        return _judge(build_windows(texts), index, matching, rebuild_windows)

    candidates = materialise(
        _compute_match_signatures(build_windows(texts), index), "suspects"
    )
    reps = candidates.groupBy("trace").agg(F.min("digest").alias("digest"))
    reps = materialise(reps, "stand-ins")
    rep_docs = sparse_join(texts, reps, ["digest"]).drop("trace").distinct()
    # This small input fans out into many hits, so prevent AQE from coalescing its partitions.
    rep_docs = rep_docs.repartition(task_count(index.sparkSession), "digest")
    matches = _judge(build_windows(rep_docs), index, matching, rebuild_windows).join(
        reps, "digest"
    )
    matches_by_signature = materialise(matches.drop("digest"), "trace-verdicts")
    return skew_aware_join(candidates, matches_by_signature, "trace").drop("trace")


def _compute_match_signatures(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Compute a match signature (`trace`) for each `digest` with a window in the index.

    The signature captures everything `_judge` depends on: the matching windows, the gaps between
    them, and which of their words are equal. Texts that fill the same slots in the same pattern
    share a signature. Gaps are capped at the longest item's length, which no alignment can span.
    """
    max_gap = F.lit(index.agg(F.max("item_tokens")).first()[0])
    hashes = materialise(index.select("hash").distinct(), "benchmark-hashes")
    tokens = F.when(F.col("templated"), F.col("template")).otherwise(F.col("words"))
    hit = F.struct("start", F.xxhash64("hash", tokens).alias("content"), "words")

    def hash_hit_with_gap(current: Column, previous: Column) -> Column:
        return F.xxhash64(
            F.least(current["start"] - previous["start"], max_gap), current["content"]
        )

    def hash_repeat(current: Column, previous: Column) -> Column:
        return F.xxhash64(
            current["at"], F.when(current["word"] == previous["word"], previous["at"])
        )

    def encode_hits(hits: Column) -> Column:
        words = F.flatten(hits["words"])
        indexed = F.transform(
            words, lambda word, i: F.struct(word.alias("word"), i.alias("at"))
        )
        repeats = F.sort_array(_map_with_previous(F.sort_array(indexed), hash_repeat))
        return F.concat(_map_with_previous(hits, hash_hit_with_gap), repeats)

    signature = text_digest(
        let(F.sort_array(F.collect_set(hit)), encode_hits).cast("string")
    )
    return (
        sparse_join(windows, hashes, ["hash"])
        .groupBy("digest")
        .agg(signature.alias("trace"))
    )


def _map_with_previous(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply `combine` to each array element and its predecessor (null for the first element)."""
    return let(
        items, lambda arr: F.transform(arr, lambda x, i: combine(x, F.get(arr, i - 1)))
    )


def _judge(
    windows: DataFrame,
    index: DataFrame,
    matching: MatchConfig,
    rebuild_windows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Match windows against the index and aggregate match statistics per contaminated text."""
    hits = _match_windows(windows, index, rebuild_windows)
    matched = F.col("matched_tokens")
    sort_key = F.struct(-matched, F.isnull("item_id"), "item_id", "item")
    match_details = F.struct("matched_tokens", "coverage", "item_id", "reparameterised")
    return (
        _count_covered_tokens(_filter_consistent_windows(hits, matching))
        .withColumn("coverage", matched / F.col("item_tokens"))
        .filter(
            (matched >= matching.min_tokens)
            | (F.col("coverage") >= matching.min_coverage)
        )
        .groupBy("digest")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by(match_details, sort_key).alias("best"),
        )
        .select("digest", F.lit(True).alias("contaminated"), "n_items", "best.*")
    )


def _match_windows(
    windows: DataFrame,
    index: DataFrame,
    rebuild_windows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join windows to the index. `rebuild_windows` recomputes the windows for given digests.

    Placeholder-only (`bare`) windows would match every number sequence with every other. They only
    count when aligned with literal words, so they are looked up only at the positions implied by
    another hit on the same item.
    """
    hits = sparse_join(windows.drop("templated"), index.filter("NOT bare"), ["hash"])
    bare_windows = index.filter("bare")
    if bare_windows.isEmpty():
        return hits
    hits = materialise(hits, "window-hits")
    offsets = hits.select(
        "digest", "item", (F.col("start") - F.col("item_start")).alias("shift")
    )
    expected = sparse_join(offsets.distinct(), bare_windows, ["item"])
    expected = expected.withColumn("start", F.col("item_start") + F.col("shift")).drop(
        "shift"
    )
    expected = materialise(expected, "bare-windows")
    candidates = rebuild_windows(
        materialise(expected.select("digest").distinct(), "revisited")
    )
    bare_hits = sparse_join(
        candidates.drop("templated"), expected, ["digest", "start", "hash"]
    )
    return hits.unionByName(bare_hits)


def _build_benchmark_index(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Index the windows of each distinct item text, with the item positions of their `literals`.

    Template windows containing only placeholders are marked `bare`. Those with no placeholders
    duplicate the corresponding word window and are dropped.
    """
    source = AliasedTable(benchmark)
    items = (
        source.rows.groupBy(source.text("text").alias("text"))
        .agg(F.min(source["item_id"]).alias("item_id"))
        .withColumn("item", F.xxhash64("text"))
    )
    tokens = tokenize_with_template(items).withColumn("item_tokens", F.size("words"))
    windows = _hash_windows(
        tokens, F.least("item_tokens", F.lit(matching.window)), matching.window
    )
    start = F.col("start")
    positions = F.transform(
        "template", lambda token, i: F.when(~token.startswith("<"), start + i)
    )
    is_informative = ~F.col("templated") | (F.size("literals") < F.size("template"))
    return (
        windows.withColumn("literals", F.array_compact(positions))
        .filter(
            is_informative & (F.col("item_tokens") >= max(matching.min_item_tokens, 1))
        )
        .withColumn("bare", F.col("templated") & (F.size("literals") == 0))
        .drop("templated")
        .withColumnsRenamed(
            {name: f"item_{name}" for name in ("start", "words", "template")}
        )
    )


def _hash_windows(texts: DataFrame, width: Column, max_width: int) -> DataFrame:
    """Emit two rows per window: one with the `hash` of its words, one with that of its template."""
    forms = ("words", "template")
    hashes = F.array(
        *[F.transform(form, lambda token: F.xxhash64(token)) for form in forms]
    )
    start = F.col("start")
    ngram = [
        F.when(F.col("width") > i, F.col("hashes")[start + (i - 1)])
        for i in range(max_width)
    ]
    return (
        texts.withColumn("width", width)
        .select("*", F.posexplode(hashes).alias("form", "hashes"))
        .withColumn("start", F.explode(window_starts(F.col("hashes"), F.col("width"))))
        .withColumns(
            {"hash": F.xxhash64("form", *ngram), "templated": F.col("form") == 1}
        )
        .withColumns({form: F.slice(form, "start", "width") for form in forms})
        .drop("width", "form", "hashes")
    )


def _filter_consistent_windows(hits: DataFrame, matching: MatchConfig) -> DataFrame:
    """Collect the item positions (`starts`) of the accepted windows for each item-text alignment.

    Each occurrence of an item has its own alignment, and therefore its own slot values. An
    alignment has at most two hits per item token.
    """
    # As a filter, this check would be pushed into the join and materialise every window's tokens.
    verbatim = F.col("words") == F.col("item_words")
    confirmed = verbatim | (F.col("template") == F.col("item_template"))
    zipped_tokens = F.arrays_zip("item_template", "item_words", "words")
    slots = F.filter(
        zipped_tokens, lambda slot: slot["item_template"].isin(NUMBER, NAME, UNIT)
    )
    alignment = (F.col("start") - F.col("item_start")).alias("shift")
    width = F.size("words").alias("width")
    aligned = hits.groupBy(
        "digest", "item", "item_id", "item_tokens", width, alignment
    ).agg(
        F.array_distinct(F.flatten(F.collect_set(F.when(confirmed, slots)))).alias(
            "slots"
        ),
        F.flatten(F.collect_set(F.when(confirmed, F.col("literals")))).alias(
            "literals"
        ),
        F.collect_set(F.when(confirmed, F.col("item_start"))).alias("starts"),
        F.collect_set(F.when(verbatim, F.col("item_start"))).alias("verbatim_starts"),
    )
    counts = [
        F.size(F.array_distinct(F.col("slots")[side]))
        for side in ("item_words", "words")
    ]
    is_consistent = F.least(*counts) >= matching.min_consistency * F.size("slots")
    meets_coverage = (
        _count_tokens_in_windows() / F.col("item_tokens") >= matching.min_coverage
    )
    min_length = F.when(meets_coverage, matching.min_item_tokens).otherwise(
        matching.window
    )
    is_accepted = is_consistent & (
        2 * F.size(F.array_distinct("literals")) >= min_length
    )
    return aligned.withColumns(
        {
            "starts": F.when(is_accepted, F.col("starts")).otherwise(
                F.col("verbatim_starts")
            ),
            "reparameterised": is_accepted
            & (F.size("starts") > F.size("verbatim_starts")),
        }
    )


def _count_covered_tokens(alignments: DataFrame) -> DataFrame:
    """Count the item tokens covered across all alignments of each (text, item) pair."""
    return (
        alignments.withColumn("start", F.explode("starts"))
        .groupBy("digest", "item", "item_id", "item_tokens", "width")
        .agg(
            F.collect_set("start").alias("starts"),
            F.max("reparameterised").alias("reparameterised"),
        )
        .withColumn("matched_tokens", _count_tokens_in_windows())
    )


def _count_tokens_in_windows() -> Column:
    positions = F.transform(
        "starts", lambda start: F.sequence(start, start + F.col("width") - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))
