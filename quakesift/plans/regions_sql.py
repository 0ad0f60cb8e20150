"""DuckDB SQL for the results of the region jobs."""

from quakesift.plans.buildings_sql import (
    GRADE_FRACTIONS,
    GRADE_NAME,
    LABELLED_CTE,
    PER_REGION_CTE,
    fences_sql,
    with_region_shares,
)

_SHARE_COLUMNS = "COLUMNS('geo_level_._id_')"

LABELLED_WITH_SHARES = f"WITH {LABELLED_CTE} {with_region_shares('labelled')}"

REGION_GRADE_SHARES = f"""
WITH {LABELLED_CTE}, {PER_REGION_CTE}
SELECT geo_level, region_id, damage_grade, count(*) AS buildings,
       sum(count(*)) OVER region / (SELECT count(*) FROM labelled) AS region_share,
       count(*) / (SELECT count(*) FROM labelled) AS joint_share, count(*) / sum(count(*)) OVER region AS probability
FROM per_region GROUP BY geo_level, region_id, damage_grade WINDOW region AS (PARTITION BY geo_level, region_id)"""

REGION_PROBABILITY_LOOKUP = f"""
WITH {LABELLED_CTE}, {PER_REGION_CTE}
SELECT geo_level, region_id, buildings,
       nullif(high, 0) AS p_high, nullif(low, 0) AS p_low, nullif(medium, 0) AS p_medium
FROM (SELECT geo_level, region_id, count(*) AS buildings, {GRADE_FRACTIONS} FROM per_region GROUP BY ALL)"""

ENCODE_REGIONS = f"""
WITH {LABELLED_CTE}
SELECT 'labelled' AS source, building_id, damage_grade, {_SHARE_COLUMNS} FROM ({with_region_shares("labelled")})
UNION ALL SELECT 'scoring', building_id, NULL, {_SHARE_COLUMNS} FROM ({with_region_shares("test_values")})"""

REGION_RISK_TYPICAL_AGE = f"""
WITH {LABELLED_CTE}, limits AS (SELECT {fences_sql("age")} FROM labelled)
SELECT building_id, geo_level_3_id, age, {GRADE_NAME} AS damage_label, COLUMNS('geo_level_3_id_')
FROM ({with_region_shares("labelled")})
WHERE age > (SELECT lower_fence FROM limits) AND age < (SELECT upper_fence FROM limits)"""

MOST_DAMAGED_REGIONS = f"""
WITH {LABELLED_CTE}, {PER_REGION_CTE}, rated AS (
    SELECT geo_level, region_id, count(*) AS buildings, count(*) FILTER (damage_grade = 3) / count(*) AS p_high
    FROM per_region GROUP BY ALL HAVING buildings >= 20)
SELECT geo_level,
       row_number() OVER (PARTITION BY geo_level ORDER BY p_high DESC, buildings DESC, region_id)::INT AS region_rank,
       region_id, buildings, p_high
FROM rated QUALIFY region_rank <= 20"""

ENCODING_LEAKAGE_CHECK = f"""
WITH {LABELLED_CTE}, {PER_REGION_CTE}, counted AS (
    SELECT *, count(*) OVER region AS size,
           [count(*) FILTER (damage_grade = 1) OVER region, count(*) FILTER (damage_grade = 2) OVER region,
            count(*) FILTER (damage_grade = 3) OVER region] AS everyone
    FROM per_region WINDOW region AS (PARTITION BY geo_level, region_id)),
compared AS (SELECT *, [everyone[grade] - (grade = damage_grade)::INT FOR grade IN [1, 2, 3]] AS the_rest FROM counted)
SELECT geo_level, count(region_id) AS buildings, count(DISTINCT region_id) AS regions,
       count(*) FILTER (size = 1) AS lone_buildings,
       avg((list_position(everyone, list_max(everyone)) = damage_grade)::INT) AS accuracy_with_self,
       avg((size > 1 AND list_position(the_rest, list_max(the_rest)) = damage_grade)::INT) AS accuracy_without_self
FROM (SELECT unnest([1, 2, 3]) AS geo_level) LEFT JOIN compared USING (geo_level) GROUP BY geo_level"""

REGION_RULE_SUBMISSION = f"""
WITH {LABELLED_CTE}, per_region AS (
    SELECT geo_level_3_id, damage_grade AS region_grade FROM labelled GROUP BY geo_level_3_id, damage_grade
    QUALIFY row_number() OVER (PARTITION BY geo_level_3_id ORDER BY count(*) DESC, damage_grade) = 1),
overall AS (SELECT damage_grade FROM labelled GROUP BY damage_grade ORDER BY count(*) DESC, damage_grade LIMIT 1)
SELECT building_id, coalesce(region_grade, (FROM overall)) AS damage_grade,
       CASE WHEN region_grade IS NULL THEN 'overall' ELSE 'region' END AS basis
FROM submission_format LEFT JOIN test_values USING (building_id) LEFT JOIN per_region USING (geo_level_3_id)"""
