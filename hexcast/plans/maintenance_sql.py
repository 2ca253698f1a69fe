"""DuckDB reference queries for the audit and repair jobs."""

from hexcast.domain import FEATURES
from hexcast.plans.inputs_sql import with_cell, with_ctes

AUDIT_STORE_KEYS = """
WITH holdout AS (SELECT cell_id FROM stored_observations WHERE split = 'holdout')
SELECT cell_id, 'no_features' AS problem
FROM (SELECT cell_id FROM stored_observations UNION SELECT cell_id FROM stored_predictions)
ANTI JOIN stored_features USING (cell_id)
UNION ALL SELECT cell_id, 'no_observation' FROM stored_features ANTI JOIN stored_observations USING (cell_id)
UNION ALL SELECT cell_id, 'null_target' FROM stored_observations WHERE avg_rsrp IS NULL
UNION ALL SELECT cell_id, 'unscored_holdout' FROM holdout LEFT JOIN stored_predictions USING (cell_id)
    WHERE prediction IS NULL
UNION ALL SELECT cell_id, 'stray_prediction' FROM stored_predictions ANTI JOIN holdout USING (cell_id)"""

_LOCATED = f"located AS ({with_cell('stored_features', 'true_cell_id')})"

REINDEX_CELLS = f"""{with_ctes(_LOCATED)}
SELECT cell_id, true_cell_id,
    CASE cell_id WHEN true_cell_id THEN 'ok' WHEN swapped_id THEN 'swapped' ELSE 'other' END AS verdict
FROM ({with_cell("located", "swapped_id", lat="longitude", lon="latitude")})"""


def _weighted_mean(column: str) -> str:
    if column == "measurement_count":
        return f"sum(weight)::BIGINT AS {column}"
    if column.startswith("dominant_"):
        return f"first({column} ORDER BY weight DESC, weighted.cell_id) AS {column}"
    return f"sum({column} * weight) / sum(weight) FILTER (weighted.{column} IS NOT NULL) AS {column}"


REPAIR_SWAPPED_KEYS = f"""{with_ctes(_LOCATED)},
weighted AS (
    SELECT *, CASE WHEN measurement_count >= 1 THEN measurement_count ELSE 1 END AS weight
    FROM located LEFT JOIN stored_observations USING (cell_id)
)
SELECT true_cell_id AS cell_id, {", ".join(map(_weighted_mean, (*FEATURES, "avg_rsrp")))}, count(*) AS merged_rows
FROM weighted GROUP BY true_cell_id"""

PREVIEW_FEATURES = "SELECT * FROM stored_features ORDER BY cell_id LIMIT 10"
