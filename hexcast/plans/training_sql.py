"""DuckDB SQL reference queries for the training-related jobs that do not fit a model."""

from hexcast.plans.inputs_sql import FEATURE_LIST, ROLE, SPLIT

SPLIT_CELLS = f"""
SELECT cell_id, {SPLIT} AS split, CASE WHEN split = 'train' THEN {ROLE} ELSE 'holdout' END AS cell_role
FROM stored_features"""

TRAINING_SET = f"""
SELECT {FEATURE_LIST}, avg_rsrp FROM stored_observations LEFT JOIN stored_features USING (cell_id)
WHERE split = 'train'"""

DESCRIBE_TARGETS = """
SELECT split, count(*) AS cell_count, count(avg_rsrp) AS target_count, avg(avg_rsrp) AS mean_rsrp,
    stddev_samp(avg_rsrp) AS stddev_rsrp, min(avg_rsrp) AS min_rsrp, quantile_cont(avg_rsrp, 0.25) AS p25_rsrp,
    quantile_cont(avg_rsrp, 0.5) AS p50_rsrp, quantile_cont(avg_rsrp, 0.75) AS p75_rsrp, max(avg_rsrp) AS max_rsrp
FROM stored_observations GROUP BY split"""

CHAMPION_VERSIONS = """
SELECT model_name, model_version::INT AS champion_version, model_id, val_rmse, val_mae, val_r2,
    count(*) OVER (PARTITION BY model_name) AS version_count
FROM model_versions QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY model_version::INT DESC) = 1"""

FEATURE_IMPORTANCE = """
WITH listed AS (SELECT model_id, unnest(feature_names) AS feature FROM model_versions),
splits AS (SELECT model_id, 1 AS one, unnest(nodes, recursive := true) FROM model_trees)
SELECT model_id, feature, count(one) AS split_count, coalesce(sum(gain), 0) AS total_gain,
    (row_number() OVER (PARTITION BY model_id ORDER BY count(one) DESC, feature))::INT AS importance_rank
FROM listed LEFT JOIN splits USING (model_id, feature) GROUP BY model_id, feature"""
