"""Reference SQL (DuckDB dialect) for recipe scanning and the base-plan filter."""

PLAN_CTES = r"""
named AS (
  SELECT plan_id, repo, path, plan_file,
    regexp_matches(content, '(?m)^[ \t]*\$?pkg_name[ \t]*=') AS found,
    lower(replace(replace(regexp_replace(regexp_replace(
      regexp_extract(content, '(?m)^[ \t]*\$?pkg_name[ \t]*=(.*)$', 1), '\r$', ''),
      '^[ \t]+|[ \t]+$', '', 'g'), '"', ''), '''', '')) AS value
  FROM plan_files WHERE plan_file IN ('plan.sh', 'plan.ps1')
),
scanned AS (
  SELECT plan_id, repo, path, plan_file, value AS name,
    unnest(CASE WHEN plan_file = 'plan.sh' THEN ['x86_64-linux', 'x86_64-linux-kernel2'] ELSE ['x86_64-windows'] END) AS target
  FROM named WHERE found AND regexp_full_match(value, '[A-Za-z0-9._+-]+')
),
base_lines AS (
  SELECT regexp_replace(l, '^\s+|\s+$', '', 'g') AS text
  FROM (SELECT unnest(string_split(content, chr(10))) AS l FROM plan_files WHERE plan_file = 'base-plans.txt')
),
allow AS (
  SELECT DISTINCT regexp_extract(regexp_extract(text, '^(\S+)', 1), '([^/]*)$', 1) AS name
  FROM base_lines WHERE text <> '' AND NOT starts_with(text, '#')
  UNION SELECT unnest(['hab-sup', 'hab-launcher', 'windows-service'])
)"""

SCAN_PLAN_NAMES_SQL = f"WITH {PLAN_CTES} SELECT * FROM scanned"

BASE_PLANS_SQL = f"""
WITH {PLAN_CTES}
SELECT plan_id, name, target, repo, path FROM scanned WHERE name IN (SELECT name FROM allow)
"""
