"""Index of the reference SQL statements, by query name.

Each statement is DuckDB SQL over views named like the raw tables.  They are
test oracles: the tests run each named query in Spark and compare rows.
"""

from __future__ import annotations

from depotlens.operators import audits_sql, bundle_sql, catalog_sql, dependencies_sql, drift_sql, latest_sql, reconcile_sql
from depotlens.operators import promotion_sql
from depotlens.plans import plans_sql, rollback_sql
from depotlens.sources import keys_sql, listings_sql, recipes_sql, seeds_sql


def reference_sql() -> dict[str, str]:
    return {
        "load_package_details": catalog_sql.LOAD_PACKAGE_DETAILS_SQL,
        "detail_rejects": catalog_sql.DETAIL_REJECTS_SQL,
        "current_package_catalog": catalog_sql.CURRENT_PACKAGE_CATALOG_SQL,
        "channel_memberships": catalog_sql.CHANNEL_MEMBERSHIPS_SQL,
        "channel_change_history": catalog_sql.CHANNEL_CHANGE_HISTORY_SQL,
        "latest_releases": latest_sql.LATEST_RELEASES_SQL,
        "latest_by_version": latest_sql.LATEST_BY_VERSION_SQL,
        "excluded_internal_packages": latest_sql.EXCLUDED_INTERNAL_PACKAGES_SQL,
        "foreign_packages": reconcile_sql.FOREIGN_PACKAGES_SQL,
        "mirror_missing_roots": reconcile_sql.MIRROR_MISSING_ROOTS_SQL,
        "mirror_footprint": plans_sql.MIRROR_FOOTPRINT_SQL,
        "mirror_lag": reconcile_sql.MIRROR_LAG_SQL,
        "cross_registry_conflicts": reconcile_sql.CROSS_REGISTRY_CONFLICTS_SQL,
        "dependency_edges": dependencies_sql.DEPENDENCY_EDGES_SQL,
        "dependency_inventory": dependencies_sql.DEPENDENCY_INVENTORY_SQL,
        "dependents_per_release": dependencies_sql.DEPENDENTS_PER_RELEASE_SQL,
        "missing_dependency_report": dependencies_sql.MISSING_DEPENDENCY_REPORT_SQL,
        "load_channel_listings": listings_sql.LOAD_CHANNEL_LISTINGS_SQL,
        "incomplete_listings": listings_sql.INCOMPLETE_LISTINGS_SQL,
        "load_origin_listings": listings_sql.LOAD_ORIGIN_LISTINGS_SQL,
        "listing_detail_drift": drift_sql.LISTING_DETAIL_DRIFT_SQL,
        "parse_seed_lists": seeds_sql.PARSE_SEED_LISTS_SQL,
        "resolve_seeds": seeds_sql.RESOLVE_SEEDS_SQL,
        "unresolved_seeds": seeds_sql.UNRESOLVED_SEEDS_SQL,
        "seed_coverage": seeds_sql.SEED_COVERAGE_SQL,
        "derive_seed_lists": seeds_sql.DERIVE_SEED_LISTS_SQL,
        "scan_plan_names": recipes_sql.SCAN_PLAN_NAMES_SQL,
        "base_plans": recipes_sql.BASE_PLANS_SQL,
        "bundle_manifest": bundle_sql.BUNDLE_MANIFEST_SQL,
        "missing_artifacts": bundle_sql.MISSING_ARTIFACTS_SQL,
        "bundle_size_estimate": bundle_sql.BUNDLE_SIZE_ESTIMATE_SQL,
        "storage_audit": bundle_sql.STORAGE_AUDIT_SQL,
        "read_key_revisions": keys_sql.READ_KEY_REVISIONS_SQL,
        "replicate_keys": keys_sql.REPLICATE_KEYS_SQL,
        "key_rotation_audit": keys_sql.KEY_ROTATION_AUDIT_SQL,
        "upload_audit": audits_sql.UPLOAD_AUDIT_SQL,
        "ingest_uploads": audits_sql.INGEST_UPLOADS_SQL,
        "effective_roles": audits_sql.EFFECTIVE_ROLES_SQL,
        "permission_audit": audits_sql.PERMISSION_AUDIT_SQL,
        "visibility_audit": audits_sql.VISIBILITY_AUDIT_SQL,
        "airgap_package_lists": plans_sql.AIRGAP_PACKAGE_LISTS_SQL,
        "mirror_sync_plan": plans_sql.MIRROR_SYNC_PLAN_SQL,
        "apply_actions": plans_sql.APPLY_ACTIONS_SQL,
        "incremental_sync": plans_sql.APPLY_ACTIONS_SQL,
        "channel_rollback_plan": rollback_sql.CHANNEL_ROLLBACK_PLAN_SQL,
        "refresh_plan": plans_sql.REFRESH_PLAN_SQL,
        "catalog_summary": plans_sql.CATALOG_SUMMARY_SQL,
        "release_cadence": plans_sql.RELEASE_CADENCE_SQL,
        "release_promotion_delay": promotion_sql.RELEASE_PROMOTION_DELAY_SQL,
    }
