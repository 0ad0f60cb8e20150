import numpy as np
import pandas as pd
import pytest

from quakesift.operators.association import pairwise_chi_squared

pytestmark = pytest.mark.side_by_side


def test_chi_squared_on_2x2_contingency_table(spark):
    rows = (
        [("p", 0)] * 10
        + [("p", 1)] * 20
        + [("q", 0)] * 30
        + [("q", 1)] * 40
        + [(None, 1)] * 99
    )
    result = pairwise_chi_squared(
        spark.createDataFrame(rows, "a string, b int"), ["a", "b"]
    ).first()
    assert (result.n, result.dof, result.statistic, result.p_value) == pytest.approx(
        (100, 1, 0.793651, 0.372998), abs=1e-6
    )
