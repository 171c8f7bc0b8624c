"""Column expressions shared by the jobs."""

from depotlens.functions.idents import (
    DEFAULT_SYNC_TARGETS,
    KNOWN_TARGETS,
    artifact_file_name,
    blank,
    exclusion_reason,
    ident_text,
    release_num,
    release_time,
    normalize_target,
    version_key,
)
