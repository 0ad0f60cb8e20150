"""Tests for CSV schema inference."""

import pytest

from quakesift.plans.loading import load_csv_inferred_types
from quakesift.runtime import create_small_df
from quakesift.sources.csv_types import infer_types
from quakesift.sources.store import Store
from tests.support import assert_same_rows

pytestmark = pytest.mark.side_by_side

VALUES_BY_WIDENED_TYPE = {
    "bigint": [None, "-9223372036854775808", "007", "+7"],
    "double": ["9223372036854775808", "1.5", ".5", "2.", "-1e5"],
    "string": ["", " 1", "1\n", "1d", "NaN", "true", "2024-02-05", "-", ".", "٣"],
}


def write_inputs(input_dir, **contents: str) -> str:
    for name, content in contents.items():
        (input_dir / f"{name}.csv").write_text(content)
    return str(input_dir)


@pytest.mark.parametrize("kind, fields", VALUES_BY_WIDENED_TYPE.items())
def test_single_value_can_determine_column_type(spark, kind, fields):
    schema = ", ".join(f"field_{i} string" for i in range(len(fields)))
    df = create_small_df(
        spark, [["1"] * len(fields)] * 20 + [fields], schema
    ).repartition(4)
    assert list(infer_types(df).values()) == [kind] * len(fields)


def test_types_are_reported_per_input_and_widened_on_union(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        train_values='building_id,age,note,position,count_families\n1,5,"",,\n2,,"a, ""b""",,\n',
        train_labels="damage_grade,building_id\n9,1\n2,77\n",
        test_values="building_id,age,note,position,count_families\n1,2.5,007,,\n",
    )
    store = Store(spark, str(tmp_path / "output"))
    result = load_csv_inferred_types(spark, input_dir, store.folder)
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
        "string",
        "bigint",
        "bigint",
    ]
    expected = [
        ("train_values", 1, 5.0, "", None, None, 9),
        ("train_values", 2, None, 'a, "b"', None, None, None),
        ("test_values", 1, 2.5, "007", None, None, None),
    ]
    assert_same_rows(result, expected)
    expected_age_types = [
        ("train_values", 2, "age", "bigint"),
        ("test_values", 2, "age", "double"),
    ]
    assert_same_rows(
        store.read("column_types").where("column_name = 'age'"), expected_age_types
    )


def test_input_without_key_column_raises(spark, tmp_path):
    valid_csv = "building_id\n1\n"
    input_dir = write_inputs(
        tmp_path, train_values=valid_csv, train_labels="id\n1\n", test_values=valid_csv
    )
    with pytest.raises(
        ValueError, match="train_labels.csv is missing the columns: building_id"
    ):
        load_csv_inferred_types(spark, input_dir)
