from quakesift.plans.models import oversample_grades
from quakesift.schema import GRADE_COLUMN, KEY_COLUMN
from tests.support import get_physical_plan


def test_selecting_oversampled_keys_prunes_features_column(spark):
    encoded = spark.range(30).selectExpr(
        f"id AS {KEY_COLUMN}",
        f"IF(id < 8, 1, 2) AS {GRADE_COLUMN}",
        "array(double(id)) features",
    )
    keys = oversample_grades(encoded, probes=None).select(KEY_COLUMN)
    assert keys.count() == 44 and "features" not in get_physical_plan(keys)
