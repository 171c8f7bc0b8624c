"""Reference SQL (DuckDB dialect) for the dependency queries."""

from depotlens.operators.catalog_sql import CATALOG_CTES
from depotlens.operators.latest_sql import latest_cte

EDGES_CTE = """
entries AS (
  SELECT registry, ident, target, 'runtime' AS kind, unnest(tdeps) AS d FROM catalog
  UNION ALL
  SELECT registry, ident, target, 'build' AS kind, unnest(build_tdeps) AS d FROM catalog
),
edges AS (
  SELECT registry, ident, target, kind,
    d.origin || '/' || d.name || '/' || d.version || '/' || d.release AS dep_ident,
    d.origin AS dep_origin, d.name AS dep_name
  FROM entries
  WHERE coalesce(d.origin, '') <> '' AND coalesce(d.name, '') <> ''
    AND coalesce(d.version, '') <> '' AND coalesce(d.release, '') <> ''
)"""

DEPENDENCY_EDGES_SQL = f"WITH {CATALOG_CTES}, {EDGES_CTE} SELECT * FROM edges"

DEPENDENCY_INVENTORY_SQL = f"""
WITH {CATALOG_CTES}, {EDGES_CTE},
{latest_cte(None, "registry = 'public' AND target IN ('x86_64-linux', 'x86_64-linux-kernel2', 'x86_64-windows')")}
SELECT DISTINCT e.dep_ident AS ident FROM edges e JOIN latest l USING (registry, ident, target)
"""

DEPENDENTS_PER_RELEASE_SQL = f"""
WITH {CATALOG_CTES}, {EDGES_CTE}
SELECT e.registry, e.dep_ident, e.target,
  count(DISTINCT CASE WHEN e.kind = 'runtime' THEN e.ident END) AS runtime_dependents,
  count(DISTINCT CASE WHEN e.kind = 'build' THEN e.ident END) AS build_dependents,
  count(DISTINCT c.origin || '/' || c.name) AS dependent_packages
FROM edges e JOIN catalog c USING (registry, ident, target)
GROUP BY e.registry, e.dep_ident, e.target
"""

MISSING_DEPENDENCY_REPORT_SQL = f"""
WITH {CATALOG_CTES}, {EDGES_CTE}
SELECT registry, dep_ident, target, kind, count(DISTINCT ident) AS needed_by
FROM edges e
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.registry = e.registry AND c.ident = e.dep_ident AND c.target = e.target)
GROUP BY registry, dep_ident, target, kind
"""
