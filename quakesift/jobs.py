"""Registry of jobs that can be run by name, grouped by topic."""

from quakesift.plans import (
    balancing,
    evaluation,
    events,
    exploration,
    families,
    loading,
    matrices,
    models,
    profiling,
    regions,
    reuse,
    scoring,
    search,
    selection,
    splitting,
    steps,
    study,
    trimming,
    updates,
    validation,
)
from quakesift.streaming import exports, forms, reports

JOBS_BY_TOPIC = {
    "The whole study": [study.damage_study],
    "Loading": [
        loading.load_labelled_buildings,
        loading.load_survey_csv,
        loading.infer_csv_schema,
        loading.load_csv_inferred_types,
        loading.preview_buildings,
        loading.fill_missing_features,
        loading.distinct_surveys,
        loading.categorical_codes,
    ],
    "Checking the inputs": [
        validation.check_input_keys,
        validation.validate_feature_values,
        validation.check_region_nesting,
        validation.unseen_scoring_levels,
        validation.train_scoring_shift,
    ],
    "Exploring": [
        exploration.explore_buildings,
        exploration.column_info,
        exploration.grade_shares,
        exploration.feature_value_shares,
        exploration.grade_mix_by_feature_value,
        exploration.measure_quantiles,
        exploration.measure_histograms,
        exploration.measure_densities,
    ],
    "Profiling": [
        profiling.full_profile_report,
        profiling.column_profile,
        profiling.approx_column_profile,
        profiling.profile_alerts,
        profiling.duplicate_report,
    ],
    "Outliers": [
        trimming.iqr_fences,
        trimming.remove_outliers,
        trimming.outlier_chain_report,
        trimming.trim_until_stable,
    ],
    "Regions": [
        regions.region_grade_shares,
        regions.region_probability_lookup,
        regions.encode_regions,
        regions.region_risk_typical_age,
        regions.holdout_safe_encoding,
        regions.most_damaged_regions,
        regions.encoding_leakage_check,
        regions.region_rule_submission,
    ],
    "Feature matrices": [
        matrices.one_hot_categories,
        matrices.prepare_training_matrix,
        matrices.prepare_scoring_matrix,
    ],
    "Splitting": [
        splitting.train_holdout_split,
        splitting.approx_holdout_split,
        splitting.stratified_folds,
    ],
    "Balancing": [
        balancing.same_grade_neighbours,
        balancing.approx_same_grade_neighbours,
        balancing.smote_balance,
        balancing.approx_smote_balance,
    ],
    "Selecting features": [
        selection.rank_features,
        selection.top_feature_forest,
        selection.encoded_correlations,
        selection.drop_correlated_features,
        selection.category_chi_squared,
        selection.rank_features_by_chi_squared,
    ],
    "Modelling": [
        models.baseline_damage_model,
        models.engineered_damage_model,
        models.engineered_model_clean_holdout,
        models.compare_preparation_steps,
        families.compare_model_families,
        families.ordinal_damage_model,
        search.forest_grid_search,
        scoring.score_with_saved_model,
        reuse.reuse_study_models,
        scoring.predicted_damage_by_region,
    ],
    "Evaluating": [
        evaluation.micro_f1_ranking,
        evaluation.confusion_matrix,
        evaluation.confusion_report,
        evaluation.micro_f1_by_region,
    ],
    "Updating": [
        updates.upsert_buildings,
        updates.refresh_region_lookup,
        updates.retrain_on_updates,
    ],
    "Streaming": [
        exports.stream_survey_csv,
        forms.stream_encode_surveys,
        forms.stream_score_surveys,
        forms.stream_outlier_gate,
        reports.stream_daily_grade_mix,
        reports.stream_attach_grades,
        reports.stream_micro_f1,
    ],
    "Event logs": [
        events.iqr_filter_event_values,
        events.approx_event_value_fences,
        events.encode_users_by_event_type,
    ],
    "Single steps": [
        steps.export_labelled_csv,
        steps.labelled_shape,
        steps.building_measures,
        steps.measures_with_short_names,
        steps.buildings_without_regions,
        steps.named_grades,
        steps.ordinary_buildings,
        steps.buildings_of_typical_age,
        steps.buildings_by_age,
        steps.largest_buildings,
        steps.registered_regions,
        steps.surveyed_regions,
        steps.foundation_grade_shares,
        steps.foundation_grade_table,
        steps.buildings_with_indicators,
    ],
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
