"""Reference SQL (DuckDB dialect) for the seed-list queries.

Partial seeds are resolved with a correlated ``ORDER BY ... LIMIT 1``
lookup per line.
"""

from depotlens.operators.catalog_sql import CATALOG_CTES
from depotlens.operators.dependencies_sql import EDGES_CTE
from depotlens.operators.latest_sql import latest_cte

FILE_PATTERN = r"^(.*)_(x86_64-linux-kernel2|x86_64-linux_kernel2|x86_64-linux-2|x86_64-windows|aarch64-linux|x86_64-linux)_([^_]*)$"

SEED_CTES = f"""
c AS (
  SELECT line_id, file_name, line_no, line, t AS text, string_split(t, '/') AS parts,
    CASE WHEN regexp_matches(file_name, '{FILE_PATTERN}') THEN regexp_extract(file_name, '{FILE_PATTERN}', 1) END AS list_name,
    CASE WHEN regexp_matches(file_name, '{FILE_PATTERN}') THEN
      CASE WHEN regexp_extract(file_name, '{FILE_PATTERN}', 2) IN ('x86_64-linux_kernel2', 'x86_64-linux-2')
           THEN 'x86_64-linux-kernel2' ELSE regexp_extract(file_name, '{FILE_PATTERN}', 2) END END AS target,
    CASE WHEN regexp_matches(file_name, '{FILE_PATTERN}') THEN regexp_extract(file_name, '{FILE_PATTERN}', 3) END AS channel
  FROM (SELECT *, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM seed_lines)
),
k AS (
  SELECT *, CASE
      WHEN text = '' OR starts_with(text, '#') THEN 'skipped'
      WHEN len(parts) BETWEEN 2 AND 4 AND NOT list_contains(parts, '') THEN 'ident'
      ELSE 'malformed' END AS kind
  FROM c
),
seeds AS (
  SELECT line_id, file_name, list_name, target, channel, parts[1] AS origin, parts[2] AS name,
         parts[3] AS version, parts[4] AS release
  FROM k WHERE kind = 'ident'
),
resolution AS (
  SELECT s.*,
    CASE WHEN s.release IS NOT NULL THEN
      (SELECT any_value(c2.ident) FROM catalog c2 WHERE c2.registry = 'public' AND c2.target = s.target
         AND c2.ident = s.origin || '/' || s.name || '/' || s.version || '/' || s.release)
    ELSE
      (SELECT c2.ident FROM catalog c2 WHERE c2.registry = 'public' AND c2.origin = s.origin AND c2.name = s.name
         AND c2.target = s.target AND list_contains(c2.channels, s.channel)
         AND (s.version IS NULL OR c2.version = s.version)
       ORDER BY c2.release_num DESC NULLS LAST, c2.version DESC, c2.ident DESC LIMIT 1)
    END AS ident
  FROM seeds s
)"""

PARSE_SEED_LISTS_SQL = f"""
WITH {SEED_CTES}
SELECT line_id, list_name, target, channel, origin, name, version, release FROM seeds
"""

RESOLVE_SEEDS_SQL = f"""
WITH {CATALOG_CTES}, {SEED_CTES}
SELECT DISTINCT list_name, target, channel, ident, origin, name FROM resolution WHERE ident IS NOT NULL
"""

UNRESOLVED_SEEDS_SQL = f"""
WITH {CATALOG_CTES}, {SEED_CTES}
SELECT line_id, list_name, target, channel, concat_ws('/', origin, name, version, release) AS seed
FROM resolution WHERE ident IS NULL
"""

SEED_COVERAGE_SQL = f"""
WITH {CATALOG_CTES}, {SEED_CTES},
r AS (SELECT file_name, count(ident) AS resolved, count(*) - count(ident) AS unresolved FROM resolution GROUP BY file_name)
SELECT file_name, any_value(list_name) AS list_name, any_value(target) AS target, any_value(channel) AS channel,
  count(*) AS lines,
  count(*) FILTER (WHERE kind = 'skipped') AS skipped,
  count(*) FILTER (WHERE kind = 'malformed') AS malformed,
  coalesce(any_value(r.resolved), 0) AS resolved,
  coalesce(any_value(r.unresolved), 0) AS unresolved,
  count(*) - count(DISTINCT text) AS repeated
FROM k LEFT JOIN r USING (file_name)
GROUP BY file_name
"""

DERIVE_SEED_LISTS_SQL = f"""
WITH {CATALOG_CTES}, {EDGES_CTE}, {latest_cte('stable', "registry = 'public'")},
needed AS (SELECT DISTINCT e.target, e.dep_ident FROM edges e JOIN latest USING (registry, ident, target))
SELECT 'full' AS list_name, target, origin, name FROM latest WHERE origin = 'core'
UNION ALL
SELECT 'deps', l.target, l.origin, l.name FROM latest l
WHERE l.origin = 'core' AND EXISTS (SELECT 1 FROM needed n WHERE n.target = l.target AND n.dep_ident = l.ident)
"""
