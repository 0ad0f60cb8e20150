"""Damage grade distributions by region, target encoding of region ids, and target leakage checks."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakesift.functions.sql_text import array_literal, literal
from quakesift.operators.class_shares import (
    ClassShareModel,
    class_counts,
    class_probabilities,
)
from quakesift.operators.columns import recode_values, select_columns, union_tables
from quakesift.operators.frequencies import pivot_wide
from quakesift.operators.joins import fill_template, lookup_join
from quakesift.operators.ordering import with_rank
from quakesift.operators.outliers import fit_outlier_limits, within_limits_sql
from quakesift.plans.buildings import (
    REGION_SHARES,
    SHARE_NAMES,
    fit_region_shares,
    labelled_buildings,
    get_stage,
    with_holdout,
)
from quakesift.plans.reporting import write_submission
from quakesift.runtime import materialize, materialize_aggregate, run_concurrently
from quakesift.schema import (
    GRADE_COLUMN,
    GRADE_LABELS,
    GRADES,
    KEY_COLUMN,
    REGION_COLUMNS,
)
from quakesift.sources.store import Store
from quakesift.sources.tables import read_table

_FINEST_REGION_COLUMN = REGION_COLUMNS[-1]
_REGION_KEY_EXPRS = [
    f"int(array_position({array_literal(REGION_COLUMNS)}, key_column)) AS geo_level",
    "key AS region_id",
]


def format_region_lookup(lookup_df: DataFrame) -> DataFrame:
    """Format ``build_share_lookup`` output as one row per level and region, with a probability column per grade."""
    share_exprs = [
        f"shares[{index}] AS p_{name}"
        for index, name in enumerate(SHARE_NAMES.values())
    ]
    return lookup_df.selectExpr(*_REGION_KEY_EXPRS, "rows AS buildings", *share_exprs)


def _count_grades_by_region(labelled_df: DataFrame) -> DataFrame:
    """Count buildings per level and region, in total (``buildings``) and by grade (``grade_<n>``)."""
    counts_df = (
        class_counts(labelled_df, REGION_COLUMNS, GRADE_COLUMN)
        .where("key IS NOT NULL")
        .selectExpr(*_REGION_KEY_EXPRS, "label", "rows")
    )
    column_by_grade = {grade: f"grade_{grade}" for grade in GRADES}
    pivoted_df = pivot_wide(
        counts_df, ["geo_level", "region_id"], "label", "rows", column_by_grade
    ).fillna(0)
    return pivoted_df.selectExpr(
        "*", f"{' + '.join(column_by_grade.values())} AS buildings"
    )


def region_grade_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the marginal, joint and conditional probabilities for each region and grade, at all three levels."""
    probabilities_df = class_probabilities(
        class_counts(labelled_buildings(spark, data_dir), REGION_COLUMNS, GRADE_COLUMN)
    )
    share_exprs = ["key_share AS region_share", "joint_share", "probability"]
    return probabilities_df.selectExpr(
        *_REGION_KEY_EXPRS,
        f"label AS {GRADE_COLUMN}",
        "rows AS buildings",
        *share_exprs,
    )


def region_probability_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the lookups from region id to grade probabilities, save them as ``encoder`` and return the saved rows.

    The probability is null for grades that do not occur in a region.
    """
    store = Store.for_job(spark, output_dir, "region_probability_lookup")
    store.save_model(
        "encoder",
        PipelineModel([fit_region_shares(labelled_buildings(spark, data_dir))]),
    )
    lookup_df = format_region_lookup(
        get_stage(store.load_model("encoder"), ClassShareModel).lookup.frame
    )
    return lookup_df.withColumns(
        {f"p_{name}": F.expr(f"nullif(p_{name}, 0D)") for name in SHARE_NAMES.values()}
    )


def encode_regions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode the three region ids as nine grade shares fitted on the labelled buildings.

    Writes ``labelled`` and ``scoring`` with the other features unchanged, and returns the shares for both tables.
    """
    encoder = fit_region_shares(labelled_buildings(spark, data_dir))
    input_dfs = {
        "labelled": labelled_buildings(spark, data_dir, all_cores=True),
        "scoring": read_table(spark, data_dir, "test_values", all_cores=True),
    }
    encoded_dfs = {
        name: encoder.transform(df).drop(*REGION_COLUMNS, "unseen_regions")
        for name, df in input_dfs.items()
    }
    written_dfs = Store.for_job(spark, output_dir, "encode_regions").write_all(
        encoded_dfs
    )
    return select_columns(
        union_tables(written_dfs, "source"),
        ["source", KEY_COLUMN, GRADE_COLUMN, *REGION_SHARES],
    )


def region_risk_typical_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level-3 region's grade probabilities for each building whose age is not an outlier."""
    labelled_df = labelled_buildings(spark, data_dir).select(
        KEY_COLUMN, _FINEST_REGION_COLUMN, "age", GRADE_COLUMN
    )
    encoder, age_limits = run_concurrently(
        spark,
        [
            lambda: fit_region_shares(labelled_df, [_FINEST_REGION_COLUMN]),
            lambda: fit_outlier_limits(labelled_df, [], ["age"]),
        ],
    )
    inliers_df = recode_values(
        labelled_df.where(within_limits_sql(age_limits)),
        GRADE_COLUMN,
        GRADE_LABELS,
        into="damage_label",
    )
    return encoder.transform(inliers_df).drop(GRADE_COLUMN, "unseen_regions")


def holdout_safe_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the regions, fitting on the training split only so that holdout labels cannot leak."""
    split_df = with_holdout(
        materialize(
            labelled_buildings(spark, data_dir).select(
                KEY_COLUMN, GRADE_COLUMN, *REGION_COLUMNS
            )
        )
    )
    return (
        fit_region_shares(split_df.where("NOT is_holdout"))
        .transform(split_df)
        .drop("unseen_regions")
    )


def most_damaged_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    min_buildings: int = 20,
    first_rank: int = 1,
    last_rank: int = 20,
) -> DataFrame:
    """Rank the regions of each level by descending probability of heavy damage and return the given rank range."""
    counts_df = _count_grades_by_region(labelled_buildings(spark, data_dir)).where(
        f"buildings >= {min_buildings}"
    )
    damage_rates = materialize_aggregate(
        counts_df.selectExpr(
            "geo_level", "region_id", "buildings", "grade_3 / buildings AS p_high"
        )
    )
    ranked_df = with_rank(
        damage_rates,
        ["geo_level"],
        [F.desc("p_high"), F.desc("buildings"), "region_id"],
        "place",
    )
    return ranked_df.where(f"place BETWEEN {first_rank} AND {last_rank}").selectExpr(
        "geo_level", "int(place) AS region_rank", "region_id", "buildings", "p_high"
    )


def _is_leave_one_out_mode(grade: int) -> str:
    """Build a SQL predicate for whether ``grade`` is the region's leave-one-out mode; ties go to the lower grade."""
    comparisons = [
        f"grade_{grade} - 1 {'>' if other < grade else '>='} grade_{other}"
        for other in GRADES
        if other != grade
    ]
    return " AND ".join(["buildings > 1", *comparisons])


def encoding_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much target leakage inflates accuracy when a building's own grade contributes to its encoding.

    Predicts each building's grade as the mode of its region, both in-sample and leave-one-out.
    """
    leave_one_out_correct_expr = " + ".join(
        f"IF({_is_leave_one_out_mode(grade)}, grade_{grade}, 0)" for grade in GRADES
    )
    all_levels_df = spark.sql(
        f"SELECT explode(sequence(1, {len(REGION_COLUMNS)})) AS geo_level, 0L AS buildings"
    )
    return (
        _count_grades_by_region(labelled_buildings(spark, data_dir))
        .unionByName(all_levels_df, allowMissingColumns=True)
        .groupBy("geo_level")
        .agg(
            F.expr("sum(buildings) AS buildings"),
            F.expr("count(region_id) AS regions"),
            F.expr("count_if(buildings = 1) AS lone_buildings"),
            F.expr(
                "try_divide(sum(greatest(grade_1, grade_2, grade_3)), sum(buildings)) AS accuracy_with_self"
            ),
            F.expr(
                f"try_divide(sum({leave_one_out_correct_expr}), sum(buildings)) AS accuracy_without_self"
            ),
        )
    )


def region_rule_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Fill the template with each level-3 region's most frequent grade, as a baseline for the random forests.

    Buildings with a missing or unseen region fall back to the global mode. Writes ``submission`` as CSV.
    """
    counts = materialize_aggregate(
        labelled_buildings(spark, data_dir)
        .groupBy(_FINEST_REGION_COLUMN, GRADE_COLUMN)
        .count()
    )
    mode_expr = F.expr(
        f"max_by({GRADE_COLUMN}, struct(count, -{GRADE_COLUMN})) AS region_grade"
    )
    global_mode = (
        counts.frame.groupBy(GRADE_COLUMN)
        .agg(F.expr("sum(count) AS count"))
        .select(mode_expr)
        .collect()[0][0]
    )
    region_modes = counts.derive(
        counts.frame.groupBy(_FINEST_REGION_COLUMN).agg(mode_expr)
    )

    scoring_df = read_table(spark, data_dir, "test_values").select(
        KEY_COLUMN, _FINEST_REGION_COLUMN
    )
    template_df = read_table(spark, data_dir, "submission_format")
    submission_df = materialize(
        fill_template(
            template_df,
            lookup_join(scoring_df, region_modes, [_FINEST_REGION_COLUMN]),
            KEY_COLUMN,
        ).selectExpr(
            KEY_COLUMN,
            f"coalesce(region_grade, {literal(global_mode)}) AS {GRADE_COLUMN}",
            "IF(region_grade IS NULL, 'overall', 'region') AS basis",
        )
    )
    write_submission(
        Store.for_job(spark, output_dir, "region_rule_submission"),
        submission_df,
        GRADE_COLUMN,
        single_file,
    )
    return submission_df
