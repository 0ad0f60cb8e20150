import re

import pytest

from quakesift.operators.assembly import FeatureAssembler
from quakesift.operators.ordinal import OrdinalModel


def test_wide_projection_codegen_stays_below_jit_method_size_limit(spark, capsys):
    feature_cols = [f"x{i}" for i in range(95)]
    df = spark.createDataFrame(
        [(1,) * len(feature_cols)], ", ".join(f"{name} int" for name in feature_cols)
    )
    assembled_df = FeatureAssembler(feature_cols, []).transform(df).select("features")
    scored_df = OrdinalModel([0.2] * len(feature_cols), [19.0], [1, 2]).transform(
        assembled_df
    )
    scored_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
    assert scored_df.first().probabilities == pytest.approx([0.5, 0.5])
