"""Tests for isotonic calibration against a hand-computed curve."""

import pytest
from pyspark.sql import functions as F

from starsmith.llm.calibration import Calibration
from tests.support import make_df


def test_tied_scores_are_weighted_by_row_count(spark):
    # Positive rates are 0, 1, 1/9 and 1. The middle two violate monotonicity and pool to 2/10.
    rows = [(0.0, 0)] * 500 + [(0.25, 1)] + [(0.5, 0)] * 8 + [(0.5, 1)] + [(1.0, 1)] * 2
    calibration = Calibration.fit(make_df(spark, "score double, label int", rows))
    expected = {
        -1.0: 0,
        0.0: 0,
        0.125: 0.1,
        0.25: 0.2,
        0.5: 0.2,
        0.75: 0.6,
        1.0: 1,
        2.0: 1,
    }
    scores = make_df(spark, "score double", [(score,) for score in expected])
    actual = scores.select("score", calibration.probability(F.col("score"))).collect()
    assert dict(actual) == pytest.approx(expected)
