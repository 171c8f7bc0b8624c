"""Reference SQL (DuckDB dialect) for the listing loaders.

Completeness is stated by brute force here: every position from 0 to
``total_count - 1`` must lie in some page's range.
"""

LISTING_CTES = """
p AS (SELECT DISTINCT ON (page_id) * FROM listing_pages),
f AS (
  SELECT fetch_id, any_value(registry) AS registry, any_value(origin) AS origin, max(channel) AS channel,
         count(*) AS pages, sum(len(data)) AS rows_seen, max(total_count) AS total_count
  FROM p GROUP BY fetch_id
),
uncovered AS (
  SELECT DISTINCT f.fetch_id
  FROM f, (SELECT unnest(range(0, f.total_count)) AS pos) q
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.fetch_id = f.fetch_id AND q.pos BETWEEN p.range_start AND p.range_end)
),
s AS (
  SELECT f.*, coalesce(rows_seen = total_count AND fetch_id NOT IN (SELECT fetch_id FROM uncovered), false) AS complete FROM f
),
loaded AS (
  SELECT fetch_id, range_start + i - 1 AS position, registry, origin, channel,
         e.origin AS ident_origin, e.name, e.version, e.release,
         e.origin || '/' || e.name || '/' || e.version || '/' || e.release AS ident
  FROM (SELECT p.*, unnest(data) AS e, generate_subscripts(data, 1) AS i FROM p
        WHERE fetch_id IN (SELECT fetch_id FROM s WHERE complete))
)"""

LOAD_CHANNEL_LISTINGS_SQL = f"WITH {LISTING_CTES} SELECT * FROM loaded"

INCOMPLETE_LISTINGS_SQL = f"""
WITH {LISTING_CTES}
SELECT fetch_id, registry, origin, channel, pages, rows_seen, total_count FROM s WHERE NOT complete
"""

LOAD_ORIGIN_LISTINGS_SQL = """
SELECT DISTINCT registry, e.origin, e.name
FROM (SELECT registry, unnest(data) AS e FROM listing_pages WHERE channel IS NULL)
"""
