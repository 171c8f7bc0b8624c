"""Reference SQL (DuckDB dialect) for the bundle and storage queries."""

from depotlens.operators.catalog_sql import CATALOG_CTES
from depotlens.operators.latest_sql import latest_cte
from depotlens.sources.recipes_sql import PLAN_CTES

MANIFEST_CTES = f"""
{PLAN_CTES},
{latest_cte('stable', "registry = 'public' AND origin = 'core'")},
roots AS (SELECT l.* FROM latest l WHERE (name, target) IN (SELECT name, target FROM scanned)),
dep_rows AS (
  SELECT d.origin || '/' || d.name || '/' || d.version || '/' || d.release AS ident, target,
         d.origin AS origin, d.name AS name, d.version AS version, d.release AS release, FALSE AS is_root
  FROM (SELECT target, unnest(tdeps) AS d FROM roots)
  WHERE d.origin IS NOT NULL AND d.name IS NOT NULL AND d.version IS NOT NULL AND d.release IS NOT NULL
),
manifest AS (
  SELECT ident, target, any_value(origin) AS origin, any_value(name) AS name, any_value(version) AS version,
         any_value(release) AS release,
         any_value(origin) || '-' || any_value(name) || '-' || any_value(version) || '-' || any_value(release)
           || '-' || target || '.hart' AS file_name,
         bool_or(is_root) AS is_root
  FROM (SELECT ident, target, origin, name, version, release, TRUE AS is_root FROM roots
        UNION ALL SELECT * FROM dep_rows)
  GROUP BY ident, target
)"""

BUNDLE_MANIFEST_SQL = f"WITH {CATALOG_CTES}, {MANIFEST_CTES} SELECT * FROM manifest"

MISSING_ARTIFACTS_SQL = f"""
WITH {CATALOG_CTES}, {MANIFEST_CTES}
SELECT ident, target, file_name FROM manifest WHERE file_name NOT IN (SELECT file_name FROM artifacts)
"""

BUNDLE_SIZE_ESTIMATE_SQL = f"""
WITH {CATALOG_CTES}, {MANIFEST_CTES}
SELECT m.target, count(*) AS artifacts, count(*) FILTER (WHERE is_root) AS roots,
  coalesce(sum(c.size_bytes) FILTER (WHERE c.size_bytes >= 0), 0) AS known_bytes,
  count(*) FILTER (WHERE c.size_bytes IS NULL OR c.size_bytes < 0) AS unknown
FROM manifest m LEFT JOIN (SELECT * FROM catalog WHERE registry = 'public') c USING (ident, target)
GROUP BY m.target
"""

STORAGE_AUDIT_SQL = f"""
WITH {CATALOG_CTES},
files AS (SELECT DISTINCT ident, target,
            origin || '-' || name || '-' || version || '-' || release || '-' || target || '.hart' AS file_name
          FROM catalog WHERE registry = 'public')
SELECT 'no_artifact' AS problem, file_name, ident, target, NULL AS path FROM files
WHERE file_name NOT IN (SELECT file_name FROM artifacts)
UNION ALL
SELECT 'no_release', file_name, NULL, NULL, path FROM artifacts
WHERE file_name NOT IN (SELECT file_name FROM files)
"""
