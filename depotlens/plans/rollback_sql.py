"""Reference SQL (DuckDB dialect) for returning mirrors' channels to an earlier state."""

from depotlens.operators.catalog_sql import CATALOG_CTES

CHANNEL_ROLLBACK_PLAN_SQL = f"""
WITH {CATALOG_CTES},
mirror AS (SELECT registry FROM registries WHERE role = 'mirror'),
earlier AS (
  SELECT registry, ident, target, channels
  FROM (SELECT *, row_number() OVER (PARTITION BY registry, ident, target ORDER BY fetched_at DESC, detail_id DESC) AS rn
        FROM typed WHERE fetched_at <= (SELECT max(fetched_at) - INTERVAL 30 DAY FROM pkg_details))
  WHERE rn = 1
),
now_in AS (SELECT registry, ident, target FROM catalog WHERE list_contains(channels, 'stable') AND registry IN (FROM mirror)),
then_in AS (SELECT registry, ident, target FROM earlier WHERE list_contains(channels, 'stable') AND registry IN (FROM mirror))
SELECT registry, 1 AS phase, 'demote' AS action, ident, target, 'stable' AS channel FROM (FROM now_in EXCEPT FROM then_in)
UNION ALL
SELECT registry, 2, 'promote', ident, target, 'stable' FROM (FROM then_in EXCEPT FROM now_in)
"""
