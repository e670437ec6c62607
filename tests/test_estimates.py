"""Tests that approximate queries match the exact results within their error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from panelwright.plans import evaluation
from tests import awkward_tables
from tests.comparison import run_sql, sorted_rows


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    """Write the edge-case observations plus a synthetic variable that exceeds sketch capacity."""
    edge_cases = awkward_tables.build_tables()["observations"]
    rng = np.random.default_rng(4)
    num_rows = 80_000
    columns = [
        rng.zipf(1.05, num_rows).astype(str),
        ["Long_Tail"] * num_rows,
        np.arange(num_rows).astype(str),
        rng.lognormal(0, 3, num_rows),
        [awkward_tables.START] * num_rows,
    ]
    observations = pa.concat_tables(
        [edge_cases, pa.table(columns, schema=edge_cases.schema)]
    )
    return awkward_tables.write(
        tmp_path_factory.mktemp("feed"), {"observations": observations}
    )


@pytest.fixture(scope="module")
def feed(feed_dir):
    pdf = pd.read_parquet(f"{feed_dir}/observations.parquet")
    return pdf.assign(value=pdf.value.where(np.isfinite(pdf.value)))


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_binned_roc_curve(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_points = sorted(
        row[2:] for row in sorted_rows(run_sql(data_dir, evaluation.ROC_CURVE_SQL))
    )
    exact_auc = {
        row[0]: row[3]
        for row in sorted_rows(run_sql(data_dir, evaluation.AREA_UNDER_ROC_SQL))
    }
    curve = sorted_rows(evaluation.binned_roc_curve(spark, data_dir))
    binned_points = [row[1:3] for row in curve]
    assert binned_points == [
        point for point in exact_points if point in set(binned_points)
    ]
    assert len(binned_points) == pytest.approx(min(len(exact_points), 1000), rel=0.1)
    assert all(row[3] == pytest.approx(exact_auc["all"], abs=0.001) for row in curve)
