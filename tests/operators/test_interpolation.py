import numpy as np
import pytest

from quakesift.operators.smote import smote
from tests.support import get_physical_plan

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("width", [3, 101])
def test_interpolation_is_exact_and_uses_zip_with_only_for_long_vectors(spark, width):
    features_sql = (
        f"transform(sequence(1, {width}), place -> id * id / (place + 6D)) AS features"
    )
    balanced_df = smote(
        spark.range(24, numPartitions=1).selectExpr(
            "id", "int(id < 7) AS y", features_sql
        ),
        "id",
        "y",
    )
    assert ("zip_with" in get_physical_plan(balanced_df)) == (width > 100)
    rows = balanced_df.collect()
    originals = {row.id: np.array(row.features) for row in rows if row.copy_no == 0}
    assert len(rows) == 34
    for row in filter(lambda row: row.copy_no > 0, rows):
        assert row.features == list(
            originals[row.id]
            + row.gap * (originals[row.neighbour_id] - originals[row.id])
        )
