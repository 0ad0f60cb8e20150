"""DuckDB reference queries for the evaluation jobs."""

_PAIRS_CTE = """pairs AS (
    FROM (SELECT DISTINCT * FROM grade_estimates) JOIN train_labels USING (building_id)
    WHERE estimated_grade IN (1, 2, 3) AND damage_grade IN (1, 2, 3))"""

MICRO_F1_RANKING = f"""
WITH {_PAIRS_CTE}, scores AS (
    SELECT estimator, count(*) AS pairs, count(*) FILTER (estimated_grade = damage_grade) AS correct,
           correct / count(*) AS micro_f1, list_max(map_values(histogram(damage_grade))) / count(*) AS majority_f1
    FROM pairs GROUP BY estimator)
SELECT *, rank() OVER (ORDER BY micro_f1 DESC)::INT AS f1_rank FROM scores"""

CONFUSION_MATRIX = f"""
WITH {_PAIRS_CTE}, per_cell AS (
    SELECT *, unnest([1, 1, 1, 2, 2, 2, 3, 3, 3]) AS actual_grade,
           unnest([1, 2, 3, 1, 2, 3, 1, 2, 3]) AS predicted_grade
    FROM pairs)
SELECT estimator, actual_grade, predicted_grade,
       count(*) FILTER (damage_grade = actual_grade AND estimated_grade = predicted_grade) AS pairs,
       avg((damage_grade = actual_grade AND estimated_grade = predicted_grade)::INT) AS share
FROM per_cell GROUP BY ALL"""

CONFUSION_REPORT = f"""
WITH {_PAIRS_CTE}, per_label AS (
    SELECT *, unnest(['Low', 'Medium', 'High', 'All']) AS grade_label, unnest([[1], [2], [3], [1, 2, 3]]) AS grades
    FROM pairs)
SELECT estimator, grade_label, count(*) FILTER (list_contains(grades, damage_grade)) AS actual,
       count(*) FILTER (list_contains(grades, estimated_grade)) AS predicted,
       count(*) FILTER (list_contains(grades, damage_grade) AND estimated_grade = damage_grade) AS correct,
       correct / nullif(predicted, 0) AS "precision", correct / nullif(actual, 0) AS recall,
       2 * correct / nullif(actual + predicted, 0) AS f1
FROM per_label GROUP BY estimator, grade_label"""

MICRO_F1_BY_REGION = f"""
WITH {_PAIRS_CTE}
SELECT estimator, geo_level_2_id, count(*) AS pairs, count(*) FILTER (estimated_grade > damage_grade) AS too_high,
       count(*) FILTER (estimated_grade < damage_grade) AS too_low,
       avg((estimated_grade = damage_grade)::INT) AS micro_f1,
       avg(abs(estimated_grade - damage_grade)) AS mean_grade_error
FROM pairs JOIN train_values USING (building_id) WHERE geo_level_2_id IS NOT NULL GROUP BY ALL"""
