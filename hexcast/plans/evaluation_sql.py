"""DuckDB reference queries for the evaluation reports."""

from hexcast.plans.inputs_sql import (
    DOMINANT_LABELS,
    HOLDOUT_CELLS,
    error_band_case,
    half_up,
    scored,
    with_ctes,
)

_METRICS = """count(prediction - avg_rsrp) AS n_scored, sqrt(avg(pow(prediction - avg_rsrp, 2))) AS rmse,
    avg(abs(prediction - avg_rsrp)) AS mae,
    CASE WHEN count(DISTINCT avg_rsrp) FILTER (prediction IS NOT NULL) > 1
        THEN 1 - sum(pow(prediction - avg_rsrp, 2)) / regr_syy(avg_rsrp, prediction) END AS r2"""

_ERRORS = f"""errors AS (
    SELECT cell_id, avg_rsrp, prediction, prediction - avg_rsrp AS miss, {DOMINANT_LABELS}
    FROM holdout JOIN scored USING (cell_id)
)"""

HOLDOUT_METRICS = f"""
SELECT count(*) AS n_hexes, avg(avg_rsrp) AS avg_actual_rsrp, avg(prediction) AS avg_predicted_rsrp, {_METRICS}
FROM stored_predictions"""

ACTUAL_VS_PREDICTED = f"""
SELECT cell_id, avg_rsrp, prediction, avg_distance_to_nearest_tower, dominant_network_type_enc,
    {half_up("prediction - avg_rsrp")} AS signed_error, {error_band_case("signed_error")} AS error_band
FROM stored_predictions LEFT JOIN stored_features USING (cell_id)"""

COMPARE_MODEL_VERSIONS = f"""{with_ctes(HOLDOUT_CELLS, scored("holdout", models="model_versions"))}
SELECT model_id, model_name, number AS model_version, number = max(number) OVER (PARTITION BY model_name) AS is_highest,
    {_METRICS}
FROM (SELECT model_id, model_name, model_version::INT AS number FROM model_versions)
LEFT JOIN scored USING (model_id) LEFT JOIN holdout USING (cell_id)
GROUP BY model_id, model_name, number"""

ERROR_BY_SEGMENT = f"""{with_ctes(HOLDOUT_CELLS, scored("holdout"), _ERRORS)}
SELECT network_type, tower_type, freq_band, count(*) AS cell_count, avg(miss) AS mean_error, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse, count(*) FILTER (abs(miss) < 3) AS good_cells,
    count(*) FILTER (abs(miss) >= 3 AND abs(miss) < 6) AS warn_cells, count(*) FILTER (abs(miss) >= 6) AS bad_cells
FROM errors GROUP BY ALL"""

ERROR_BY_TRAIN_NEIGHBOURS = f"""{with_ctes(HOLDOUT_CELLS, scored("holdout"), _ERRORS)},
train AS (SELECT cell_id AS other, avg_rsrp AS target FROM stored_observations WHERE split = 'train'),
around AS (
    SELECT cell_id, miss, count(target) AS train_neighbours, avg(target - avg_rsrp) AS baseline_miss
    FROM errors LEFT JOIN train ON abs(other - cell_id) IN (1, 536870911, 536870912) GROUP BY ALL
)
SELECT train_neighbours, count(*) AS cell_count, sqrt(avg(miss * miss)) AS model_rmse,
    sqrt(avg(baseline_miss * baseline_miss)) AS baseline_rmse
FROM around GROUP BY ALL"""

WORST_PREDICTED_CELLS = f"""{with_ctes(HOLDOUT_CELLS, scored("holdout"), _ERRORS)}
SELECT network_type,
    (row_number() OVER (PARTITION BY network_type ORDER BY abs(miss) DESC, cell_id))::INT AS error_rank,
    cell_id, avg_rsrp, prediction, abs(miss) AS abs_error
FROM errors QUALIFY error_rank <= 20"""

CHAMPION_ERROR_BY_ROUND = f"""{with_ctes(HOLDOUT_CELLS, scored("holdout"))},
staged AS (
    SELECT DISTINCT cell_id, round_no,
        sum(leaf_value) OVER (PARTITION BY cell_id ORDER BY round_no NULLS FIRST) - avg_rsrp AS miss
    FROM scored_leaves JOIN holdout USING (cell_id)
)
SELECT round_no, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (SELECT DISTINCT round_no FROM scored_nodes) LEFT JOIN staged USING (round_no) GROUP BY round_no"""
