"""Matrix profiling and correlations against pandas on the stored training matrix."""

import numpy as np
import pytest

from basketflow.operators.evaluation import feature_correlation, profile_columns
from basketflow.plans.feature_jobs import stored_matrix
from basketflow.schema import MATRIX_FEATURES


@pytest.fixture(scope="module")
def matrix(spark, sf001):
    return stored_matrix(spark, sf001)


@pytest.fixture(scope="module")
def frame(matrix):
    return matrix.select(*MATRIX_FEATURES).toPandas().astype(float)


def test_correlations_match_pandas(spark, matrix, frame):
    ref = frame.corr()
    got = feature_correlation(spark, matrix, MATRIX_FEATURES).toPandas()
    assert len(got) == 73 * 72 // 2
    order = {c: i for i, c in enumerate(MATRIX_FEATURES)}
    for r in got.itertuples(index=False):
        assert order[r.column_a] < order[r.column_b]
        expected = ref.loc[r.column_a, r.column_b]
        if np.isnan(expected):
            assert r.pearson is None or np.isnan(r.pearson)
        else:
            assert abs(r.pearson - expected) < 1e-9


def test_profiles_match_pandas(matrix, frame):
    prof = profile_columns(matrix, MATRIX_FEATURES).toPandas().set_index("column")
    n = len(frame)
    for c in MATRIX_FEATURES:
        col = frame[c]
        row = prof.loc[c]
        assert row["count"] == col.count() and row["nulls"] == col.isna().sum()
        assert np.isclose(row["min"], col.min()) and np.isclose(row["max"], col.max())
        assert np.isclose(row["mean"], col.mean())
        assert np.isclose(row["stddev"], col.std(), rtol=1e-9, atol=1e-12)
        ordered = np.sort(col.to_numpy())
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            lo = np.searchsorted(ordered, row[name], "left") + 1
            hi = np.searchsorted(ordered, row[name], "right")
            assert row[name] in set(ordered)
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1
