"""Jobs that load and clean building data from tables and raw CSV exports."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakesift.operators.columns import (
    fill_missing,
    recode_values,
    require_columns,
    select_columns,
    union_tables,
)
from quakesift.operators.frequencies import build_level_table, with_codes
from quakesift.operators.joins import attach_labels, lookup_join, require_unique_key
from quakesift.operators.ordering import head_rows
from quakesift.operators.profile import distinct_rows, table_shape
from quakesift.plans.buildings import read_valid_labels
from quakesift.runtime import (
    materialize,
    measure_size,
    materialize_aggregate,
    create_small_df,
    run_concurrently,
)
from quakesift.schema import (
    BUILDING_SCHEMA,
    CATEGORY_COLUMNS,
    FEATURE_COLUMNS,
    FLAG_COLUMNS,
    GRADE_COLUMN,
    GRADE_LABELS,
    KEY_COLUMN,
    MEASURE_COLUMNS,
)
from quakesift.sources.csv_files import read_csv
from quakesift.sources.csv_lines import OK, SKIPPED, infer_column_types, parse_lines
from quakesift.sources.csv_types import (
    NULL_TYPE,
    infer_common_types,
    infer_types,
    cast_columns,
)
from quakesift.sources.files import join_path
from quakesift.sources.store import Store
from quakesift.sources.tables import read_table

log = logging.getLogger(__name__)

FILL_CONSTANTS = dict.fromkeys(MEASURE_COLUMNS + FLAG_COLUMNS, 0) | dict.fromkeys(
    CATEGORY_COLUMNS, "unknown"
)
CODE_COLUMNS = {
    "count_families": "families_code",
    "count_floors_pre_eq": "floors_code",
    "geo_level_3_id": "region_code",
}


def load_labelled_buildings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join features to damage grades on building id, add ``damage_label`` and write the result.

    Raises on a null or duplicate building id. Rows with an invalid grade are kept with a null ``damage_label``.
    Writes ``labelled_buildings`` and its ``shape``. Other jobs reuse this table instead of repeating the join only if
    ``spark.quakesift.labelledTable`` points to its directory.
    """
    store = Store.for_job(spark, output_dir, "load_labelled_buildings")
    features = read_table(spark, data_dir, "train_values", all_cores=True)
    labels = read_table(spark, data_dir, "train_labels")
    tables = {"train_values": features, "train_labels": labels}
    run_concurrently(
        spark,
        [
            partial(require_unique_key, df, KEY_COLUMN, name)
            for name, df in tables.items()
        ],
    )
    labelled_df = recode_values(
        attach_labels(features, labels, KEY_COLUMN),
        GRADE_COLUMN,
        GRADE_LABELS,
        into="damage_label",
    )
    stored_df = store.write("labelled_buildings", labelled_df)
    shape = store.write("shape", table_shape(stored_df, KEY_COLUMN)).first()
    log.info("Stored %d labelled buildings with %d columns besides the key", *shape)
    return stored_df


def load_csv_inferred_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    key: str = KEY_COLUMN,
) -> DataFrame:
    """Read the training, label and scoring CSV files, taking column names from the headers and inferring types.

    Returns the union of the training buildings (left-joined to their grades) and the scoring buildings. Each column is
    cast to its widest type across the three inputs. An all-null column becomes string if it is a known categorical
    column, and bigint otherwise. Raises if an input has no ``key`` column. Writes the per-input ``column_types``.
    """
    paths = {
        name: join_path(data_dir, f"{name}.csv")
        for name in ("train_values", "train_labels", "test_values")
    }
    raw_dfs = {
        name: read_csv(spark, path, as_text=True) for name, path in paths.items()
    }
    for name, df in raw_dfs.items():
        require_columns(df, [key], paths[name])
    schemas = dict(
        zip(
            raw_dfs,
            run_concurrently(
                spark, [partial(infer_types, df) for df in raw_dfs.values()]
            ),
        )
    )
    report_rows = [
        (name, position, *column)
        for name, schema in schemas.items()
        for position, column in enumerate(schema.items(), 1)
    ]
    report_df = create_small_df(
        spark,
        report_rows,
        "source string, position int, column_name string, inferred_type string",
    )
    Store.for_job(spark, output_dir, "load_csv_inferred_types").write(
        "column_types", report_df
    )

    types = infer_common_types(schemas.values())
    types |= {
        name: "string" if name in CATEGORY_COLUMNS else "bigint"
        for name, dtype in types.items()
        if dtype == NULL_TYPE
    }
    features, labels, scoring_df = (cast_columns(df, types) for df in raw_dfs.values())
    return union_tables(
        {"train_values": features.join(labels, key, "left"), "test_values": scoring_df},
        "source",
    )


def parse_exports(lines_df: DataFrame) -> DataFrame:
    """Parse raw export lines, adding a status to every line and typed building columns to the valid ones."""
    return parse_lines(lines_df, "line_text", BUILDING_SCHEMA)


def split_valid_and_quarantine(parsed_df: DataFrame) -> dict[str, DataFrame]:
    """Split parsed lines into typed ``buildings`` and a ``quarantine`` of rejected lines with their file and line number."""
    rejected_df = parsed_df.where(f"status NOT IN ('{OK}', '{SKIPPED}')")
    return {
        "buildings": select_columns(
            parsed_df.where(f"status = '{OK}'"),
            ["line_id", KEY_COLUMN, *FEATURE_COLUMNS],
        ),
        "quarantine": rejected_df.select(
            "line_id", "file_name", "line_no", "line_text", "status"
        ),
    }


def load_survey_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV exports into typed building records, quarantining lines that do not match the schema.

    Returns every line with its status, excluding headers and empty lines. Writes ``buildings`` and ``quarantine``.
    """
    parsed_df = materialize(
        parse_exports(read_table(spark, data_dir, "survey_csv_lines", all_cores=True))
    )
    Store.for_job(spark, output_dir, "load_survey_csv").write_all(
        split_valid_and_quarantine(parsed_df)
    )
    return select_columns(
        parsed_df.where(f"status <> '{SKIPPED}'"),
        ["line_id", "status", KEY_COLUMN, *FEATURE_COLUMNS],
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per raw export file, to identify files that do not match the expected schema."""
    lines_df = read_table(spark, data_dir, "survey_csv_lines", all_cores=True)
    return infer_column_types(lines_df, "line_text", "file_name", BUILDING_SCHEMA.names)


def preview_buildings(
    spark: SparkSession, data_dir: str, *, rows: int = 5
) -> DataFrame:
    """Return the first ``rows`` training and scoring buildings by id, with the raw grade for the training rows."""
    training_head = materialize_aggregate(
        head_rows(read_table(spark, data_dir, "train_values"), KEY_COLUMN, rows)
    )
    labels = read_table(spark, data_dir, "train_labels").join(
        training_head.for_join(), KEY_COLUMN, "semi"
    )
    previews = {
        "train_values": lookup_join(
            training_head.frame, training_head.derive(labels), [KEY_COLUMN]
        ),
        "test_values": head_rows(
            read_table(spark, data_dir, "test_values"), KEY_COLUMN, rows
        ),
    }
    return select_columns(
        union_tables(previews, "source"),
        ["source", "row_no", KEY_COLUMN, *FEATURE_COLUMNS, GRADE_COLUMN],
    )


def fill_missing_features(
    spark: SparkSession, data_dir: str, *, constants: Mapping = FILL_CONSTANTS
) -> DataFrame:
    """Impute missing training features with a constant per column, and count the imputed cells in each row."""
    return fill_missing(
        read_table(spark, data_dir, "train_values"),
        constants,
        count_into="filled_cells",
    )


def distinct_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate buildings on their features, counting the rows and distinct grades in each group."""
    joined_df = read_table(spark, data_dir, "train_values").join(
        read_valid_labels(spark, data_dir), KEY_COLUMN, "left"
    )
    # Count distinct grades with a bitmask to avoid the second shuffle that COUNT(DISTINCT) needs.
    distinct_grades = F.expr(
        f"coalesce(bit_count(bit_or(shiftleft(1, {GRADE_COLUMN}))), 0) AS distinct_grades"
    )
    deduplicated_df = distinct_rows(
        joined_df, FEATURE_COLUMNS, F.min(KEY_COLUMN).alias(KEY_COLUMN), distinct_grades
    )
    return select_columns(
        deduplicated_df, [KEY_COLUMN, *FEATURE_COLUMNS, "copies", "distinct_grades"]
    )


def categorical_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode family count, floor count and level 3 region id as dense codes in sorted value order.

    Nulls are encoded as -1. Writes ``levels``, which maps the codes back to values.
    """
    features = read_table(spark, data_dir, "train_values")
    store = Store.for_job(spark, output_dir, "categorical_codes")
    levels = measure_size(
        store.write("levels", build_level_table(features, list(CODE_COLUMNS)))
    )
    return with_codes(
        features.select(KEY_COLUMN, *CODE_COLUMNS), levels, CODE_COLUMNS
    ).drop(*CODE_COLUMNS)
