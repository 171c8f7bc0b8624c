"""Reference SQL (DuckDB dialect) for key revisions, replication and rotation."""

KEY_CTES = """
revs AS (
  SELECT registry, origin, kind, rev AS revision,
    CASE WHEN regexp_full_match(rev, '[0-9]{14}') THEN try_strptime(rev, '%Y%m%d%H%M%S') END AS created_at,
    min(file_name) AS file_name
  FROM (SELECT *, CASE WHEN location IS NOT NULL THEN split_part(location, '/', 5) ELSE revision END AS rev
        FROM origin_keys)
  GROUP BY registry, origin, kind, rev
)"""

READ_KEY_REVISIONS_SQL = f"WITH {KEY_CTES} SELECT * FROM revs"

REPLICATE_KEYS_SQL = f"""
WITH {KEY_CTES},
mirrors AS (SELECT registry, upstream FROM registries WHERE role = 'mirror' AND upstream IS NOT NULL)
SELECT DISTINCT m.registry, u.origin, u.revision, u.created_at
FROM revs u JOIN mirrors m ON m.upstream = u.registry
WHERE u.kind = 'public'
  AND EXISTS (SELECT 1 FROM origins o WHERE o.registry = m.registry AND o.origin = u.origin)
  AND NOT EXISTS (SELECT 1 FROM revs h WHERE h.registry = m.registry AND h.origin = u.origin
                  AND h.revision = u.revision AND h.kind = 'public')
"""

KEY_ROTATION_AUDIT_SQL = f"""
WITH {KEY_CTES},
as_of_time AS (SELECT max(created_at) AS t FROM revs),
pub AS (SELECT registry, origin, count(*) AS n, max(created_at) AS newest FROM revs WHERE kind = 'public' GROUP BY ALL),
o AS (SELECT DISTINCT registry, origin FROM origins)
SELECT * FROM (
  SELECT o.registry, o.origin,
    CASE WHEN pub.n IS NULL THEN 'no_public_key'
         WHEN pub.newest IS NULL THEN 'no_valid_time'
         WHEN pub.newest < (SELECT t FROM as_of_time) - INTERVAL 730 DAY THEN 'stale' END AS problem,
    pub.newest
  FROM o LEFT JOIN pub USING (registry, origin))
WHERE problem IS NOT NULL
"""
