"""End-to-end jobs returning action tables, bundle export and import, and the catalog summary."""
