"""Reference SQL (DuckDB dialect) for uploads, roles, permissions and visibility."""

from depotlens.operators.catalog_sql import CATALOG_CTES

UPLOAD_CTES = """
u AS (SELECT DISTINCT ON (upload_id) * FROM upload_requests),
v AS (
  SELECT u.upload_id, u.registry, u.origin, unnest([
    CASE WHEN NOT EXISTS (SELECT 1 FROM origins o WHERE o.registry = u.registry AND o.origin = u.origin)
         THEN 'unknown_origin' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM origin_keys k WHERE k.registry = u.registry AND k.origin = u.origin
                          AND k.kind = 'public') THEN 'no_public_key' END,
    CASE WHEN NOT coalesce(list_contains(r.enabled_targets, u.target), FALSE) THEN 'target_not_enabled' END,
    CASE WHEN u.package_type = 'Native' AND NOT coalesce(list_contains(r.native_origins, u.origin), FALSE)
         THEN 'native_not_allowed' END,
    CASE WHEN u.size_bytes > CAST(r.max_upload_mib AS BIGINT) * 1048576 THEN 'too_large' END
  ]) AS violation
  FROM u LEFT JOIN registries r USING (registry)
)"""

UPLOAD_AUDIT_SQL = f"WITH {UPLOAD_CTES} SELECT * FROM v WHERE violation IS NOT NULL"

INGEST_UPLOADS_SQL = f"""
WITH {CATALOG_CTES}, {UPLOAD_CTES},
st AS (
  SELECT u.upload_id, u.registry, u.origin || '/' || u.name || '/' || u.version || '/' || u.release AS ident,
    u.target, u.requested_at,
    EXISTS (SELECT 1 FROM v WHERE v.upload_id = u.upload_id AND v.violation IS NOT NULL) AS bad
  FROM u
),
held AS (
  SELECT st.*, EXISTS (SELECT 1 FROM catalog c WHERE c.registry = st.registry AND c.ident = st.ident
                       AND c.target = st.target) AS held
  FROM st
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY registry, ident, target, (bad OR held)
                               ORDER BY requested_at, upload_id) AS rn
  FROM held
)
SELECT upload_id, registry, ident, target,
  CASE WHEN held THEN 'exists' WHEN NOT bad AND rn = 1 THEN 'accepted' WHEN NOT bad THEN 'exists'
       ELSE 'rejected' END AS status
FROM ranked
"""

ROLE_CTES = """
ranked_roles AS (
  SELECT *, CASE lower(trim(role)) WHEN 'readonly_member' THEN 1 WHEN 'member' THEN 2 WHEN 'maintainer' THEN 3
              WHEN 'administrator' THEN 4 WHEN 'owner' THEN 5 END AS rk
  FROM origin_members
),
eff AS (
  SELECT registry, origin, account,
    ['readonly_member', 'member', 'maintainer', 'administrator', 'owner'][max(rk)] AS role,
    count(*) AS listed, count(*) FILTER (WHERE rk IS NULL) AS invalid
  FROM ranked_roles GROUP BY registry, origin, account HAVING max(rk) IS NOT NULL
)"""

EFFECTIVE_ROLES_SQL = f"WITH {ROLE_CTES} SELECT * FROM eff"

PERMISSION_AUDIT_SQL = f"""
WITH {ROLE_CTES}
SELECT DISTINCT e.registry, e.origin, e.account, e.role, g.action
FROM eff e JOIN role_grants g ON g.role = e.role AND g.allowed
"""

VISIBILITY_AUDIT_SQL = f"""
WITH {CATALOG_CTES}, {ROLE_CTES},
d AS (SELECT registry, origin, max(default_visibility) AS dv FROM origins GROUP BY ALL),
vis AS (
  SELECT c.registry, c.ident, c.target, c.origin,
    CASE WHEN c.visibility IN ('public', 'private') THEN c.visibility
         WHEN d.dv IN ('public', 'private') THEN d.dv ELSE 'public' END AS visibility
  FROM catalog c LEFT JOIN d USING (registry, origin)
)
SELECT registry, ident, target, visibility, NULL AS account FROM vis WHERE visibility = 'public'
UNION ALL
SELECT v.registry, v.ident, v.target, v.visibility, e.account
FROM vis v JOIN eff e USING (registry, origin) WHERE v.visibility = 'private'
"""
