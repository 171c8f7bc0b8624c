"""Reference SQL (DuckDB dialect) for the latest-release queries."""

from depotlens.operators.catalog_sql import CATALOG_CTES


def latest_cte(channel: str | None = "stable", where: str = "TRUE", name: str = "latest") -> str:
    """A CTE ``name`` picking the latest release per package by a ranking window."""
    chan = "TRUE" if channel is None else f"list_contains(channels, '{channel}')"
    return f"""
{name} AS (
  SELECT registry, origin, name, target, ident, version, release, release_num, package_type, tdeps, build_tdeps
  FROM (SELECT *, row_number() OVER (PARTITION BY registry, origin, name, target
          ORDER BY release_num DESC NULLS LAST, version DESC, ident DESC) AS rn
        FROM catalog WHERE {chan} AND {where})
  WHERE rn = 1
)"""


EXCLUSION_CASE = """CASE
  WHEN contains(name, '-stage0') OR contains(name, '-stage1') THEN 'stage'
  WHEN starts_with(name, 'build-tools-') THEN 'build_tools'
  WHEN package_type = 'Native' THEN 'native'
END"""

LATEST_RELEASES_SQL = f"""
WITH {CATALOG_CTES}, {latest_cte()}
SELECT registry, origin, name, target, ident, version, release, release_num, package_type FROM latest
"""

LATEST_BY_VERSION_SQL = f"""
WITH {CATALOG_CTES}, {latest_cte()},
by_version AS (
  SELECT registry, origin, name, target, ident, version, release_num FROM (
    SELECT *, row_number() OVER (PARTITION BY registry, origin, name, target ORDER BY
      list_transform(regexp_extract_all(version, '[0-9]+'), lambda x: lpad(x, 64, '0')) DESC,
      release_num DESC NULLS LAST, ident DESC) AS rn
    FROM catalog WHERE list_contains(channels, 'stable'))
  WHERE rn = 1
)
SELECT v.registry, v.origin, v.name, v.target, v.ident, v.version, v.release_num, v.ident <> l.ident AS differs
FROM by_version v JOIN latest l USING (registry, origin, name, target)
"""

EXCLUDED_INTERNAL_PACKAGES_SQL = f"""
WITH {CATALOG_CTES}, {latest_cte()}
SELECT * FROM (SELECT registry, origin, name, target, ident, {EXCLUSION_CASE} AS reason FROM latest)
WHERE reason IS NOT NULL
"""
