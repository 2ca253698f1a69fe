"""DuckDB SQL that reproduces the result of `maintain_catalog_tables`."""

from hexcast.plans.inputs_sql import FEATURE_LIST, LATEST_CHANGES, scored, with_ctes

_MERGED = f"""merged AS MATERIALIZED (
    SELECT cell_id, {FEATURE_LIST} FROM last_changes WHERE change_type <> 'delete'
    UNION ALL SELECT cell_id, {FEATURE_LIST} FROM stored_features ANTI JOIN last_changes USING (cell_id)
)"""

MAINTAIN_CATALOG_TABLES = f"""{with_ctes(LATEST_CHANGES, _MERGED, scored("merged"))}
SELECT merged.*, avg_rsrp AS actual_rsrp, split, CASE WHEN split = 'holdout' THEN prediction END AS predicted_rsrp
FROM merged LEFT JOIN stored_observations USING (cell_id) LEFT JOIN scored USING (cell_id)"""
