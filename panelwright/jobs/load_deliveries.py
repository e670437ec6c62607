"""Load all panel CSV files in a bucket into one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright.bucket.files import Bucket
from panelwright.bucket.panel_files import select_valid_rows, checked_records, rejected
from panelwright.sources.versions import publish
from panelwright.sources.workspace import checkpoint


def load_panel_files(bucket: Bucket, output: str) -> dict[str, DataFrame]:
    """Publish the `panel` and `quarantine` tables, routing each record to exactly one of them.

    Files that can't be decompressed are listed in `unreadable`. Rerunning overwrites all three
    tables together, so rows are never loaded twice.
    """
    records = checkpoint(checked_records(bucket))
    tables = {"panel": select_valid_rows(records), "quarantine": rejected(records)}
    return publish(
        records.sparkSession, output, tables | {"unreadable": bucket.unreadable}
    )
