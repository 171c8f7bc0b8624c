"""Reference SQL (DuckDB dialect) for the promotion delay."""

from depotlens.operators.catalog_sql import CATALOG_CTES

RELEASE_PROMOTION_DELAY_SQL = f"""
WITH {CATALOG_CTES},
d AS (SELECT DISTINCT ON (detail_id) * FROM typed),
r AS (
  SELECT registry, ident, target, any_value(origin) AS origin, min(fetched_at) AS first_seen,
         min(fetched_at) FILTER (WHERE list_contains(channels, 'stable')) AS first_in_channel
  FROM d GROUP BY registry, ident, target
)
SELECT registry, origin, target, count(*) AS releases, count(first_in_channel) AS promoted,
  avg((epoch_us(first_in_channel) - epoch_us(first_seen)) / 3.6e9) AS mean_delay_hours,
  max((epoch_us(first_in_channel) - epoch_us(first_seen)) / 3.6e9) AS max_delay_hours
FROM r GROUP BY registry, origin, target
"""
