"""Reference SQL (DuckDB dialect) for the mirror-against-upstream queries."""

from depotlens.operators.catalog_sql import CATALOG_CTES
from depotlens.operators.latest_sql import EXCLUSION_CASE, latest_cte

SYNC_TARGETS = "('x86_64-linux', 'x86_64-windows', 'aarch64-linux')"

FOREIGN_PACKAGES_SQL = f"""
WITH {CATALOG_CTES}
SELECT m.registry, r.upstream, 'stable' AS channel, m.ident, m.target
FROM memb m JOIN mirrors r USING (registry)
WHERE m.channel = 'stable'
  AND NOT EXISTS (SELECT 1 FROM memb u WHERE u.registry = r.upstream AND u.channel = 'stable' AND u.ident = m.ident)
"""

MISSING_ROOTS_CTE = f"""
missing AS (
  SELECT r.registry, l.target, l.ident, l.origin, l.name
  FROM latest l JOIN mirrors r ON r.upstream = l.registry
  WHERE l.origin IN ('core') AND l.target IN {SYNC_TARGETS}
    AND ({EXCLUSION_CASE.replace('name', 'l.name').replace('package_type', 'l.package_type')}) IS NULL
    AND NOT EXISTS (SELECT 1 FROM memb m WHERE m.registry = r.registry AND m.channel = 'stable' AND m.ident = l.ident)
)"""

MIRROR_MISSING_ROOTS_SQL = f"""
WITH {CATALOG_CTES}, {latest_cte()}, {MISSING_ROOTS_CTE}
SELECT * FROM missing
"""

MIRROR_LAG_SQL = f"""
WITH {CATALOG_CTES}, {latest_cte()},
up AS (SELECT r.registry, l.origin, l.name, l.target, l.ident AS u_ident, l.release_num AS u_num, l.release AS u_rel
       FROM latest l JOIN mirrors r ON r.upstream = l.registry),
mine AS (SELECT registry, origin, name, target, ident AS m_ident, release_num AS m_num, release AS m_rel FROM latest),
j AS (
  SELECT up.*, m_ident, m_num,
    (m_ident IS NULL OR (m_num IS NULL AND u_num IS NOT NULL) OR coalesce(m_num < u_num, FALSE)) AS behind,
    (m_ident IS NOT NULL AND ((u_num IS NULL AND m_num IS NOT NULL) OR coalesce(m_num > u_num, FALSE))) AS ahead,
    CASE WHEN regexp_full_match(u_rel, '[0-9]{{14}}') THEN try_strptime(u_rel, '%Y%m%d%H%M%S') END AS ut,
    CASE WHEN regexp_full_match(m_rel, '[0-9]{{14}}') THEN try_strptime(m_rel, '%Y%m%d%H%M%S') END AS mt
  FROM up LEFT JOIN mine USING (registry, origin, name, target))
SELECT registry, origin, target, count(*) AS packages,
  count(*) FILTER (WHERE m_ident = u_ident) AS current,
  count(*) FILTER (WHERE behind) AS behind,
  count(*) FILTER (WHERE ahead) AS ahead,
  CAST(max(CASE WHEN behind AND m_ident IS NOT NULL AND ut IS NOT NULL AND mt IS NOT NULL
           THEN floor((epoch(ut) - epoch(mt)) / 86400) END) AS BIGINT) AS max_days_behind
FROM j GROUP BY registry, origin, target
"""

CROSS_REGISTRY_CONFLICTS_SQL = f"""
WITH {CATALOG_CTES}
SELECT registry, ident, target, field FROM (
  SELECT m.registry, m.ident, m.target,
    unnest([CASE WHEN m.package_type IS DISTINCT FROM u.package_type THEN 'package_type' END,
            CASE WHEN m.tdeps IS DISTINCT FROM u.tdeps THEN 'tdeps' END,
            CASE WHEN m.build_tdeps IS DISTINCT FROM u.build_tdeps THEN 'build_tdeps' END]) AS field
  FROM catalog m JOIN mirrors r USING (registry)
  JOIN catalog u ON u.registry = r.upstream AND u.ident = m.ident AND u.target = m.target)
WHERE field IS NOT NULL
"""
