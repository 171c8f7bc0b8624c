"""Reference SQL (DuckDB dialect) for the listing-against-detail drift."""

from depotlens.operators.catalog_sql import CATALOG_CTES
from depotlens.sources.listings_sql import LISTING_CTES

LISTING_DETAIL_DRIFT_SQL = f"""
WITH {CATALOG_CTES}, {LISTING_CTES},
l AS (SELECT DISTINCT registry, channel, ident FROM loaded WHERE channel IS NOT NULL),
scopes AS (SELECT DISTINCT registry, origin, channel FROM s WHERE complete AND channel IS NOT NULL),
d AS (SELECT DISTINCT m.registry, m.channel, m.ident FROM memb m
      JOIN scopes USING (registry, origin, channel))
SELECT registry, channel, ident, 'listing_only' AS side FROM l
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.registry = l.registry AND d.channel = l.channel AND d.ident = l.ident)
UNION ALL
SELECT registry, channel, ident, 'detail_only' FROM d
WHERE NOT EXISTS (SELECT 1 FROM l WHERE d.registry = l.registry AND d.channel = l.channel AND d.ident = l.ident)
"""
