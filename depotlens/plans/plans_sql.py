"""Reference SQL (DuckDB dialect) for the planning jobs and the catalog summary."""

from depotlens.operators.catalog_sql import CATALOG_CTES
from depotlens.operators.dependencies_sql import EDGES_CTE
from depotlens.operators.latest_sql import EXCLUSION_CASE, latest_cte
from depotlens.sources.recipes_sql import PLAN_CTES

SYNC_TARGETS = "('x86_64-linux', 'x86_64-windows', 'aarch64-linux')"
L_EXCLUSION = EXCLUSION_CASE.replace("name", "l.name").replace("package_type", "l.package_type")

AIRGAP_PACKAGE_LISTS_SQL = f"""
WITH {CATALOG_CTES}, {latest_cte('stable', f"registry = 'public' AND origin IN ('core') AND target IN {SYNC_TARGETS}")}
SELECT DISTINCT target, ident FROM latest l WHERE ({L_EXCLUSION}) IS NULL
"""

SYNC_CTES = f"""
{latest_cte('stable', f"origin IN ('core') AND target IN {SYNC_TARGETS}")},
roots AS (
  SELECT r.registry, r.upstream, l.ident, l.target, l.tdeps
  FROM latest l JOIN mirrors r ON r.upstream = l.registry
  WHERE ({L_EXCLUSION}) IS NULL
    AND NOT EXISTS (SELECT 1 FROM memb m WHERE m.registry = r.registry AND m.channel = 'stable' AND m.ident = l.ident)
),
foreign_rows AS (
  SELECT m.registry, m.ident, m.target FROM memb m JOIN mirrors r USING (registry)
  WHERE m.channel = 'stable' AND m.origin IN ('core') AND m.target IN {SYNC_TARGETS}
    AND NOT EXISTS (SELECT 1 FROM memb u WHERE u.registry = r.upstream AND u.channel = 'stable' AND u.ident = m.ident)
),
deps AS (
  SELECT registry, upstream, target, d.origin || '/' || d.name || '/' || d.version || '/' || d.release AS ident
  FROM (SELECT registry, upstream, target, unnest(tdeps) AS d FROM roots)
),
uploads AS (
  SELECT registry, ident, target FROM roots
  UNION
  SELECT registry, ident, target FROM deps d
  WHERE EXISTS (SELECT 1 FROM catalog c WHERE c.registry = d.upstream AND c.ident = d.ident AND c.target = d.target)
),
plan AS (
  SELECT registry, 1 AS phase, 'demote' AS action, ident, target, 'stable' AS channel FROM foreign_rows
  UNION ALL SELECT registry, 2, 'upload', ident, target, 'unstable' FROM uploads
  UNION ALL SELECT registry, 3, 'promote', ident, target, 'stable' FROM roots
)"""

MIRROR_SYNC_PLAN_SQL = f"WITH {CATALOG_CTES}, {SYNC_CTES} SELECT * FROM plan"

APPLY_ACTIONS_SQL = f"""
WITH {CATALOG_CTES}, {SYNC_CTES},
snap AS (SELECT registry, ident, target, channels FROM catalog WHERE registry IN (SELECT registry FROM mirrors)),
added AS (
  SELECT DISTINCT p.registry, p.ident, p.target, ['unstable'] AS channels
  FROM plan p JOIN mirrors r USING (registry)
  WHERE p.action = 'upload'
    AND EXISTS (SELECT 1 FROM catalog c WHERE c.registry = r.upstream AND c.ident = p.ident AND c.target = p.target)
    AND NOT EXISTS (SELECT 1 FROM snap s WHERE s.registry = p.registry AND s.ident = p.ident AND s.target = p.target)
),
rows AS (SELECT * FROM snap UNION ALL SELECT * FROM added),
mem AS (SELECT registry, ident, target, unnest(channels) AS ch FROM rows),
kept AS (
  SELECT * FROM mem m WHERE NOT EXISTS (
    SELECT 1 FROM plan p WHERE p.action = 'demote' AND p.registry = m.registry AND p.ident = m.ident
      AND p.target = m.target AND p.channel = m.ch)
),
promoted AS (
  SELECT p.registry, p.ident, p.target, p.channel AS ch FROM plan p
  WHERE p.action = 'promote'
    AND EXISTS (SELECT 1 FROM rows r WHERE r.registry = p.registry AND r.ident = p.ident AND r.target = p.target)
),
all_channels AS (SELECT * FROM kept UNION SELECT * FROM promoted)
SELECT r.registry, r.ident, r.target, list_sort(list_distinct(list(a.ch))) AS channels
FROM rows r LEFT JOIN all_channels a USING (registry, ident, target)
GROUP BY r.registry, r.ident, r.target
"""

REFRESH_PLAN_SQL = f"""
WITH {CATALOG_CTES}, {PLAN_CTES},
kept_plans AS (SELECT DISTINCT name, target FROM scanned WHERE name IN (SELECT name FROM allow)),
{latest_cte('stable', "origin = 'core'")},
pairs AS (
  SELECT r.registry, u.ident, u.target, u.release_num AS u_num, m.ident AS m_ident, m.release_num AS m_num
  FROM latest u JOIN mirrors r ON r.upstream = u.registry
  LEFT JOIN latest m ON m.registry = r.registry AND m.origin = u.origin AND m.name = u.name AND m.target = u.target
  WHERE (u.name, u.target) IN (SELECT name, target FROM kept_plans)
),
kept AS (SELECT DISTINCT registry, ident, target FROM pairs
         WHERE m_ident IS NULL OR (u_num IS NOT NULL AND (m_num IS NULL OR u_num > m_num)))
SELECT registry, 1 AS phase, 'upload' AS action, ident, target, 'unstable' AS channel FROM kept
UNION ALL SELECT registry, 2, 'promote', ident, target, 'stable' FROM kept
"""

CATALOG_SUMMARY_SQL = f"""
WITH {CATALOG_CTES}, {EDGES_CTE}, {latest_cte('stable')},
missing AS (
  SELECT r.registry, l.origin, l.target FROM latest l JOIN mirrors r ON r.upstream = l.registry
  WHERE ({L_EXCLUSION}) IS NULL
    AND NOT EXISTS (SELECT 1 FROM memb m WHERE m.registry = r.registry AND m.channel = 'stable' AND m.ident = l.ident)
)
SELECT c.registry, c.origin, c.target, count(*) AS releases, count(DISTINCT c.name) AS packages,
  (SELECT count(*) FROM latest l WHERE l.registry = c.registry AND l.origin = c.origin AND l.target = c.target) AS latest_stable,
  (SELECT count(*) FROM missing m WHERE m.registry = c.registry AND m.origin = c.origin AND m.target = c.target) AS missing,
  (SELECT count(*) FROM edges e JOIN catalog c2 USING (registry, ident, target)
   WHERE e.registry = c.registry AND c2.origin = c.origin AND e.target = c.target AND e.kind = 'runtime') AS runtime_edges,
  (SELECT count(*) FROM edges e JOIN catalog c2 USING (registry, ident, target)
   WHERE e.registry = c.registry AND c2.origin = c.origin AND e.target = c.target AND e.kind = 'build') AS build_edges
FROM catalog c GROUP BY c.registry, c.origin, c.target
"""

RELEASE_CADENCE_SQL = f"""
WITH {CATALOG_CTES},
r AS (SELECT origin, name, target, ident,
        CASE WHEN regexp_full_match(release, '[0-9]{{14}}') THEN try_strptime(release, '%Y%m%d%H%M%S') END AS t
      FROM catalog WHERE registry = 'public' AND release_num IS NOT NULL),
times AS (SELECT DISTINCT origin, name, target, t FROM r WHERE t IS NOT NULL),
gaps AS (SELECT origin, name, target,
           (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY origin, name, target ORDER BY t))) / 3.6e9 AS gap
         FROM times),
med AS (SELECT origin, name, target, median(gap) AS median_gap_hours FROM gaps WHERE gap IS NOT NULL GROUP BY ALL)
SELECT origin, name, target, count(DISTINCT ident) AS releases, min(t) AS first_release, max(t) AS last_release,
  any_value(med.median_gap_hours) AS median_gap_hours
FROM r LEFT JOIN med USING (origin, name, target)
GROUP BY origin, name, target
"""

MIRROR_FOOTPRINT_SQL = f"""
WITH {CATALOG_CTES}, {SYNC_CTES},
held AS (
  SELECT c.registry, c.ident, c.target, c.size_bytes,
         coalesce(list_contains(c.channels, 'stable'), false) AS in_channel, false AS is_new
  FROM catalog c WHERE c.registry IN (SELECT registry FROM mirrors)
),
fresh AS (
  SELECT DISTINCT p.registry, p.ident, p.target FROM plan p
  WHERE p.action = 'upload'
    AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.registry = p.registry AND c.ident = p.ident AND c.target = p.target)
),
added AS (
  SELECT f.registry, f.ident, f.target, u.size_bytes, false AS in_channel, true AS is_new
  FROM fresh f JOIN mirrors m ON m.registry = f.registry
  LEFT JOIN catalog u ON u.registry = m.upstream AND u.ident = f.ident AND u.target = f.target
),
both_rows AS (SELECT * FROM held UNION ALL SELECT * FROM added)
SELECT registry, target,
  count(*) FILTER (WHERE NOT is_new) AS releases,
  CAST(coalesce(sum(size_bytes) FILTER (WHERE NOT is_new AND size_bytes >= 0), 0) AS BIGINT) AS held_bytes,
  count(*) FILTER (WHERE in_channel) AS stable_releases,
  CAST(coalesce(sum(size_bytes) FILTER (WHERE in_channel AND size_bytes >= 0), 0) AS BIGINT) AS stable_bytes,
  count(*) FILTER (WHERE is_new) AS new_releases,
  CAST(coalesce(sum(size_bytes) FILTER (WHERE is_new AND size_bytes >= 0), 0) AS BIGINT) AS new_bytes,
  count(*) FILTER (WHERE size_bytes IS NULL OR size_bytes < 0) AS unknown_sizes
FROM both_rows GROUP BY registry, target
"""
