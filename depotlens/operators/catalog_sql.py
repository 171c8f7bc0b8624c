"""Reference SQL (DuckDB dialect) for the catalog queries, over the raw tables.

These state the results independently of the Spark code, with windows and
plain joins, and serve as test oracles.  ``CATALOG_CTES`` defines the views
``typed`` (usable detail rows), ``catalog`` (current snapshot), ``memb``
(channel memberships) and ``mirrors`` (mirror to upstream), which the other
statements build on.
"""

CATALOG_CTES = """
typed AS (
  SELECT detail_id, registry, fetched_at, origin, name, version, release,
    origin || '/' || name || '/' || version || '/' || release AS ident,
    CASE WHEN regexp_full_match(release, '[0-9]{14}') THEN CAST(release AS BIGINT) END AS release_num,
    CASE WHEN target IN ('x86_64-linux-2', 'x86_64-linux_kernel2') THEN 'x86_64-linux-kernel2' ELSE target END AS target,
    package_type, visibility,
    list_sort(list_distinct(coalesce(channels, []::VARCHAR[]))) AS channels,
    CASE WHEN tdeps IS NULL THEN [] ELSE tdeps END AS tdeps,
    CASE WHEN build_tdeps IS NULL THEN [] ELSE build_tdeps END AS build_tdeps,
    size_bytes
  FROM pkg_details
  WHERE corrupt_record IS NULL
    AND coalesce(origin, '') <> '' AND coalesce(name, '') <> '' AND coalesce(version, '') <> ''
    AND coalesce(release, '') <> '' AND coalesce(target, '') <> ''
),
catalog AS (
  SELECT registry, ident, target, origin, name, version, release, release_num, package_type, visibility,
         channels, tdeps, build_tdeps, size_bytes, fetched_at, detail_id
  FROM (SELECT *, row_number() OVER (PARTITION BY registry, ident, target
                                     ORDER BY fetched_at DESC, detail_id DESC) AS rn FROM typed)
  WHERE rn = 1
),
memb AS (SELECT registry, ident, target, origin, unnest(channels) AS channel FROM catalog),
mirrors AS (SELECT registry, upstream FROM registries WHERE role = 'mirror' AND upstream IS NOT NULL)
"""

LOAD_PACKAGE_DETAILS_SQL = f"""
WITH {CATALOG_CTES}
SELECT DISTINCT ON (detail_id) detail_id, registry, fetched_at, origin, name, version, release, ident,
  release_num, target, package_type, visibility, channels, tdeps, build_tdeps, size_bytes
FROM typed
"""

DETAIL_REJECTS_SQL = """
SELECT DISTINCT ON (detail_id) detail_id, registry, fetched_at, reason FROM (
  SELECT detail_id, registry, fetched_at,
    CASE
      WHEN corrupt_record IS NOT NULL THEN 'unparseable'
      WHEN coalesce(origin, '') = '' AND coalesce(name, '') = '' AND coalesce(version, '') = ''
           AND coalesce(release, '') = '' THEN 'no_ident'
      WHEN coalesce(origin, '') = '' OR coalesce(name, '') = '' OR coalesce(version, '') = ''
           OR coalesce(release, '') = '' THEN 'partial_ident'
      WHEN coalesce(target, '') = '' THEN 'no_target'
    END AS reason
  FROM pkg_details)
WHERE reason IS NOT NULL
"""

CURRENT_PACKAGE_CATALOG_SQL = f"WITH {CATALOG_CTES} SELECT * FROM catalog"

CHANNEL_MEMBERSHIPS_SQL = f"WITH {CATALOG_CTES} SELECT DISTINCT registry, ident, target, channel FROM memb"

CHANNEL_CHANGE_HISTORY_SQL = f"""
WITH {CATALOG_CTES},
d AS (SELECT DISTINCT ON (detail_id) * FROM typed),
h AS (SELECT *, lag(channels) OVER (PARTITION BY registry, ident, target ORDER BY fetched_at, detail_id) AS prev FROM d)
SELECT registry, ident, target, detail_id, fetched_at,
  list_sort(list_filter(channels, lambda c: prev IS NULL OR NOT list_contains(prev, c))) AS added,
  list_sort(list_filter(coalesce(prev, []::VARCHAR[]), lambda c: NOT list_contains(channels, c))) AS removed
FROM h WHERE prev IS NULL OR prev <> channels
"""
