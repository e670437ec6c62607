"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`: the session, the previous stage's output, and the data
directory. Every stage but the last filters rows and preserves the input schema, whatever the column
names are. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from panelwright.llm import queries
from panelwright.llm.decontamination import drop_contaminated
from panelwright.llm.language import drop_unidentified
from panelwright.llm.packing import assemble_sequences
from panelwright.llm.quality import drop_low_quality
from panelwright.llm.simhash import drop_near_duplicates
from panelwright.session import build_session
from panelwright.sources.tables import fingerprint_files, read_table, table_path
from panelwright.sources.versions import VersionedFolder, publish, read_published
from panelwright.sources.workspace import materialise


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages.

    Null or empty texts and ties between languages are dropped. Rows with a null `lang` or id are
    classified normally, but if no row has a `lang`, the result is empty.
    """
    return drop_unidentified(docs, queries.train_corpus_dictionaries(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass an accuracy-weighted vote of the quality rules.

    Only the text is used, so duplicates get the same result. Null, empty and very short texts fail.
    """
    return drop_low_quality(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Null ids sort last, and duplicate rows collapse to one. Null and empty texts form one cluster.
    """
    return drop_near_duplicates(docs, queries.NEAR_DUPLICATE_CONFIG)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    Only the text is used, so duplicates get the same result. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence.

    A null or empty text yields only the EOS token. Rows with null or duplicate ids are all packed.
    """
    return queries.pack_with_checksums(docs)


STAGES = [
    ("language_id", known_language),
    ("quality_rules", good_quality),
    ("simhash_near_dedup", one_of_each),
    ("benchmark_decontamination", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each in the shared workspace."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Like `run`, but checkpoint to `checkpoint_dir` and resume after the last completed stage.

    All stages are recomputed if the `documents` or `benchmark` files have changed. Use a new
    directory after changing the configuration or the tokenizer.
    """
    docs = queries.read_documents(spark, sf_dir)
    fingerprint = fingerprint_files(
        spark, [table_path(sf_dir, name) for name in ("documents", "benchmark")]
    )
    for name, stage in STAGES:
        checkpoint = VersionedFolder(spark, f"{checkpoint_dir}/{name}")
        if not checkpoint.is_reusable(fingerprint):
            publish(spark, checkpoint.path, {"rows": stage(spark, docs, sf_dir)})
            checkpoint.annotate(checkpoint.require(), fingerprint)
        docs = read_published(spark, checkpoint.path, "rows")
        fingerprint += f" {name}-{checkpoint.require().number}"
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and publish the `sequences` table, padded with the EOS token."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the result")
    parser.add_argument(
        "--stages", help="folder that keeps each stage, to resume after a stop"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    chunks = (
        run_with_checkpoints(spark, args.data_dir, args.stages)
        if args.stages
        else run(spark, args.data_dir)
    )
    sequences = assemble_sequences(
        chunks, window=queries.SEQUENCE_TOKENS, pad_id=queries.END_ID
    )
    publish(spark, args.output, {"sequences": sequences})


if __name__ == "__main__":
    main()
