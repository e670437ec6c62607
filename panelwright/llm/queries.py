"""Queries that run the corpus operators on a data directory with the corpus pipeline's settings.

Each query takes `(spark, data_dir)`. Where the result can be expressed in SQL, an accompanying
constant holds a DuckDB reference query, which is not designed to scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.columns import AliasedTable
from panelwright.llm.decontamination import find_contamination
from panelwright.llm.html_text import extract_text
from panelwright.llm.language import identify_language, train_dictionaries
from panelwright.llm.packing import pack_documents
from panelwright.llm.pre_tokens import tokenizer_path
from panelwright.llm.quality import score_quality
from panelwright.llm.sharding import HashRing, write_shards
from panelwright.llm.simhash import SimHash, group_near_duplicates
from panelwright.llm.token_counts import count_tokens
from panelwright.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from panelwright.operators.skew import repartition_if_few_files
from panelwright.sources.literals import literal_table
from panelwright.sources.tables import read_table
from panelwright.sources.workspace import work_folder

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024
END_ID = 0
SHARD_RING = HashRing(40)
RECORD_OVERHEAD_BYTES = 16
NEAR_DUPLICATE_CONFIG = SimHash(shingle_words=3, max_distance=2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching URL rule and allow/block verdict."""
    rules_df = literal_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT a.page_id, a.host, a.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict FROM rules r
    WHERE ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
    ORDER BY length(r.host || r.path) DESC LIMIT 1) best ON true
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts_df = count_tokens(read_documents(spark, data_dir), tokenizer_path(TOKENIZER))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs.select("doc_id", "text"), benchmark).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    return pack_with_checksums(read_documents(spark, data_dir)).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics, filter result and quality probability."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = score_quality(read_documents(spark, data_dir))
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards balanced by row count and return a manifest of their contents.

    `law` identifies the balancing guarantee. `grown_shard` is null because, with bounded loads, the
    key alone doesn't determine a row's shard in a larger ring.
    """
    docs = read_table(spark, data_dir, "documents")
    sharded_df = write_shards(docs, SHARD_RING, work_folder(spark, "shards"))
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return sharded_df.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that aren't held out."""
    docs = read_documents(spark, data_dir)
    predictions_df = identify_language(docs, train_corpus_dictionaries(docs))
    held_out = _is_held_out(F.col("doc_id")).alias("held_out")
    return predictions_df.select("doc_id", held_out, "lang_pred", "score", "rejected")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups_df = group_near_duplicates(
        read_documents(spark, data_dir), NEAR_DUPLICATE_CONFIG
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning to use all cores if it has too few files."""
    return repartition_if_few_files(read_table(spark, data_dir, "documents"))


def train_corpus_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Train language dictionaries on the labelled documents that aren't held out."""
    source = AliasedTable(docs)
    return train_dictionaries(
        source.restore(source.rows.filter(~_is_held_out(source["doc_id"])))
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Run `pack_documents` and add the CRC-32 of each chunk's token ids."""
    chunks_df = pack_documents(
        docs, tokenizer_path(TOKENIZER), window=SEQUENCE_TOKENS, end_id=END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ("doc_tokens", "sequence_id", "offset")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, *position_cols, "ids"
    )


def _is_held_out(doc_id: Column) -> Column:
    """Assign a third of the ids to the holdout set by hash. Null ids are never held out."""
    return (F.crc32(doc_id.cast("string")) % 3).eqNullSafe(1)
