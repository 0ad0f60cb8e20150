"""Column names, schemas and documented value ranges of the building tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY_COLUMN = "building_id"
GRADE_COLUMN = "damage_grade"

# The damage grades and their labels.
GRADE_LABELS = {1: "Low", 2: "Medium", 3: "High"}
GRADES = list(GRADE_LABELS)

# The 38 building features in schema order: hierarchical region ids, integer measures, string categories, 0/1 flags.
REGION_COLUMNS = ["geo_level_1_id", "geo_level_2_id", "geo_level_3_id"]
MEASURE_COLUMNS = [
    "count_floors_pre_eq",
    "age",
    "area_percentage",
    "height_percentage",
    "count_families",
]
CATEGORY_COLUMNS = [
    "land_surface_condition",
    "foundation_type",
    "roof_type",
    "ground_floor_type",
    "other_floor_type",
    "position",
    "plan_configuration",
    "legal_ownership_status",
]
FLAG_COLUMNS = [
    "has_superstructure_adobe_mud",
    "has_superstructure_mud_mortar_stone",
    "has_superstructure_stone_flag",
    "has_superstructure_cement_mortar_stone",
    "has_superstructure_mud_mortar_brick",
    "has_superstructure_cement_mortar_brick",
    "has_superstructure_timber",
    "has_superstructure_bamboo",
    "has_superstructure_rc_non_engineered",
    "has_superstructure_rc_engineered",
    "has_superstructure_other",
    "has_secondary_use",
    "has_secondary_use_agriculture",
    "has_secondary_use_hotel",
    "has_secondary_use_rental",
    "has_secondary_use_institution",
    "has_secondary_use_school",
    "has_secondary_use_industry",
    "has_secondary_use_health_post",
    "has_secondary_use_gov_office",
    "has_secondary_use_use_police",
    "has_secondary_use_other",
]
FEATURE_COLUMNS = REGION_COLUMNS + MEASURE_COLUMNS + CATEGORY_COLUMNS + FLAG_COLUMNS

# Documented inclusive ranges of the numeric features; None means no upper bound.
VALID_RANGES = {
    "geo_level_1_id": (0, 30),
    "geo_level_2_id": (0, 1427),
    "geo_level_3_id": (0, 12567),
    "count_floors_pre_eq": (1, None),
    "age": (0, 995),
    "area_percentage": (1, 100),
    "height_percentage": (2, 32),
    "count_families": (0, None),
    **dict.fromkeys(FLAG_COLUMNS, (0, 1)),
}

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_FEATURE_TYPES = {
    **dict.fromkeys(REGION_COLUMNS, _LONG),
    **dict.fromkeys(MEASURE_COLUMNS, _INT),
    **dict.fromkeys(CATEGORY_COLUMNS, _TEXT),
    **dict.fromkeys(FLAG_COLUMNS, _INT),
}


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BUILDING_SCHEMA = _table(building_id=_LONG, **_FEATURE_TYPES)
GRADE_SCHEMA = _table(building_id=_LONG, damage_grade=_INT)

TABLE_SCHEMAS = {
    "train_values": BUILDING_SCHEMA,
    "train_labels": GRADE_SCHEMA,
    "test_values": BUILDING_SCHEMA,
    "submission_format": GRADE_SCHEMA,
    "survey_csv_lines": _table(
        line_id=_LONG, file_name=_TEXT, line_no=_INT, line_text=_TEXT
    ),
    "survey_feed": _table(
        survey_id=_LONG,
        building_id=_LONG,
        surveyed_at=_TIME,
        received_at=_TIME,
        **_FEATURE_TYPES
    ),
    "grade_feed": _table(
        report_id=_LONG,
        building_id=_LONG,
        graded_at=_TIME,
        received_at=_TIME,
        damage_grade=_INT,
    ),
    "grade_estimates": _table(building_id=_LONG, estimator=_TEXT, estimated_grade=_INT),
    "geo_regions": _table(
        geo_level_3_id=_LONG, geo_level_2_id=_LONG, geo_level_1_id=_LONG
    ),
    "events": _table(
        event_id=_LONG, user_id=_LONG, event_type=_TEXT, value=DoubleType()
    ),
}

# The four source tables of the study.
CORE_TABLES = ["train_values", "train_labels", "test_values", "submission_format"]
