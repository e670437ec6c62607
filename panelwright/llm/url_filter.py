"""URL allowlist and blocklist filtering using hashed host-suffix and path-prefix lookup keys.

Each URL is exploded into the (host suffix, path prefix) pairs that a rule could match. These are
equi-joined to the rules on a prefix of their SHA-256 digests, so the work per URL doesn't grow with
the number of rules. Matches are verified against the full digest, then resolved by precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.columns import AliasedTable
from panelwright.llm.sparse_join import sparse_join
from panelwright.llm.url_forms import canonical_host, canonical_path, lower_ascii
from panelwright.operators.skew import salted_join
from panelwright.sources.workspace import materialise

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ADDRESS_COLUMNS = ["host", "path"]


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url: str = "url",
    default: str = ALLOW,
    canonical: bool = False,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add each URL's `host` and `path`, its highest-precedence `rule`, and the `verdict`.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased; the path then runs
    to `?` or `#`. Both are empty if the URL is null or has no `://`. With `canonical`, hosts and
    paths are canonicalised in both URLs and rules (see `url_forms`), so a port, username,
    percent-encoded letter or `..` segment can't bypass a rule.

    `rules` has the columns host, path and verdict. A rule matches its host and all subdomains when
    its path is a prefix of the URL's. Precedence is longest rule, then longest host, then `block`.
    If no rule matches, `rule` is null and the verdict is `default`. A rule without a path covers
    its whole host. Rules with no host, or with a verdict other than allow or block, are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    source = AliasedTable(pages)
    parsed_df = _with_address(source, url, canonical)
    matches_df = _match_rules(parsed_df, rules, prefix_bytes, canonical)
    result_df = salted_join(parsed_df, matches_df, _ADDRESS_COLUMNS, "left").fillna(
        {"verdict": default}
    )
    return source.restore(result_df, *_ADDRESS_COLUMNS, "rule", "verdict")


def drop_blocked(
    pages: DataFrame, rules: DataFrame, *, url: str = "url", canonical: bool = False
) -> DataFrame:
    """Return the pages that `apply_url_rules` allows, shuffling only candidate blocklist matches."""
    source = AliasedTable(pages)
    parsed_df = _with_address(source, url, canonical)
    blocked_df = _match_rules(parsed_df, rules, PREFIX_BYTES, canonical).filter(
        F.col("verdict") == BLOCK
    )
    blocked_keys_df = materialise(blocked_df.select(*_ADDRESS_COLUMNS), "blocked-urls")
    return source.restore(
        sparse_join(parsed_df, blocked_keys_df, _ADDRESS_COLUMNS, "left_anti")
    )


def _with_address(source: AliasedTable, url: str, canonical: bool) -> DataFrame:
    host, path = (
        F.regexp_extract(source.text(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return source.rows.withColumns(_build_address_columns(host, path, canonical))


def _build_address_columns(
    host: Column, path: Column, canonical: bool
) -> dict[str, Column]:
    if not canonical:
        return {"host": lower_ascii(host), "path": path}
    normalised_path = F.when(host != "", canonical_path(path)).otherwise(path)
    return {"host": canonical_host(host), "path": normalised_path}


def _match_rules(
    df: DataFrame, rules: DataFrame, prefix_bytes: int, canonical: bool
) -> DataFrame:
    """Return the highest-precedence rule and its verdict for each matched (host, path) pair."""
    index_df = materialise(
        _build_rule_index(rules, prefix_bytes, canonical), "url-rules"
    )
    # n distinct lengths require about n * n / 2 characters of rules, so both lists stay small.
    host_lengths, path_lengths = index_df.agg(
        F.collect_set("host_length"), F.collect_set("path_length")
    ).first()
    digests_df = _explode_lookup_keys(
        df.select(*_ADDRESS_COLUMNS), host_lengths, path_lengths
    )
    keyed_df = digests_df.withColumn("prefix", F.substring("digest", 1, prefix_bytes))
    matches_df = sparse_join(keyed_df, index_df, ["prefix"]).filter(
        F.col("digest") == F.col("rule_digest")
    )
    precedence = F.struct(F.length("rule"), "host_length", "verdict", "rule")
    return (
        matches_df.groupBy(*_ADDRESS_COLUMNS)
        .agg(F.max(precedence).alias("winner"))
        .select(*_ADDRESS_COLUMNS, "winner.rule", "winner.verdict")
    )


def _build_rule_index(
    rules: DataFrame, prefix_bytes: int, canonical: bool
) -> DataFrame:
    source = AliasedTable(rules)
    host, path = _build_address_columns(
        source.text("host"), source.text("path"), canonical
    ).values()
    digest = _hash_address(host, path)
    valid_df = source.rows.filter(
        (host != "") & source.text("verdict").isin(ALLOW, BLOCK)
    )
    return valid_df.select(
        F.substring(digest, 1, prefix_bytes).alias("prefix"),
        digest.alias("rule_digest"),
        F.concat(host, path).alias("rule"),
        F.length(host).alias("host_length"),
        F.length(path).alias("path_length"),
        source.text("verdict").alias("verdict"),
    ).distinct()


def _explode_lookup_keys(
    df: DataFrame, host_lengths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Return a digest for each (host suffix, path prefix) pair whose lengths occur in the rules."""
    host, path = F.col("host"), F.col("path")

    def to_sorted_array(values: list[int]) -> Column:
        return F.lit(sorted(values)).cast("array<int>")

    def is_label_boundary(length: Column) -> Column:
        dotted_host = F.concat(F.lit("."), host)
        return (length <= F.length(host)) & F.right(dotted_host, length + 1).startswith(
            "."
        )

    suffix_lengths = F.filter(to_sorted_array(host_lengths), is_label_boundary)
    prefix_lengths = F.filter(
        to_sorted_array(path_lengths), lambda length: length <= F.length(path)
    )
    digest = _hash_address(
        F.right(host, F.col("host_length")), F.left(path, F.col("path_length"))
    )
    return (
        df.withColumn("host_length", F.explode(suffix_lengths))
        .withColumn("path_length", F.explode(prefix_lengths))
        .select(*_ADDRESS_COLUMNS, digest.alias("digest"))
    )


def _hash_address(host: Column, path: Column) -> Column:
    # "#" is an unambiguous delimiter because it never appears in a URL's host or path.
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))
