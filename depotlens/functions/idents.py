"""Idents, targets, release numbers, version ordering and exclusion rules.

A release is named by its ident ``origin/name/version/release``; the release
part is a 14-digit UTC timestamp held as text.  The target (platform) is not
part of the ident.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IDENT_PARTS = ["origin", "name", "version", "release"]

# Platform spellings.  Two older spellings of the Linux kernel-2 target are
# read as the canonical one.
KERNEL2 = "x86_64-linux-kernel2"
TARGET_ALIASES = {"x86_64-linux-2": KERNEL2, "x86_64-linux_kernel2": KERNEL2}
KNOWN_TARGETS = ["x86_64-linux", "x86_64-windows", "aarch64-linux", KERNEL2]

# Targets a channel sync covers unless told otherwise.
DEFAULT_SYNC_TARGETS = ["x86_64-linux", "x86_64-windows", "aarch64-linux"]
# Targets the dependency report covers unless told otherwise.
DEFAULT_REPORT_TARGETS = ["x86_64-linux", KERNEL2, "x86_64-windows"]

# Exclusion rules of a sync: bootstrap stages, build tools, native packages.
STAGE_MARKERS = ["-stage0", "-stage1"]
BUILD_TOOLS_PREFIX = "build-tools-"
NATIVE_TYPE = "Native"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: str | Column) -> Column:
    """True when a text column is null or empty."""
    c = col(c)
    return c.isNull() | (c == "")


def ident_text(origin="origin", name="name", version="version", release="release") -> Column:
    """``origin/name/version/release``; null when any part is null."""
    return F.concat(col(origin), F.lit("/"), col(name), F.lit("/"), col(version), F.lit("/"), col(release))


def usable_idents(c: str | Column) -> Column:
    """The entries of a dependency list that have all their parts; null for a missing list."""
    return F.filter(col(c), lambda d: ~F.greatest(*[blank(d[part]) for part in IDENT_PARTS]))


def packed_idents(c: str | Column) -> Column:
    """A list of ident structs as one JSON text: several times smaller to sort and shuffle.

    Texts are equal exactly when the lists are; :func:`unpacked_idents` restores the list.
    """
    return F.to_json(F.transform(col(c), lambda d: F.when(d.isNotNull(), F.array(*[d[part] for part in IDENT_PARTS]))))


def unpacked_idents(c: str | Column) -> Column:
    """The list that :func:`packed_idents` turned into text."""
    parts = F.from_json(col(c), "array<array<string>>")
    return F.transform(parts, lambda d: F.when(d.isNotNull(), F.struct(*[d[i].alias(part) for i, part in enumerate(IDENT_PARTS)])))


def normalize_target(c: str | Column = "target") -> Column:
    """Canonical target spelling; any other text is kept exactly."""
    c = col(c)
    out = c
    for alias, canon in TARGET_ALIASES.items():
        out = F.when(c == alias, F.lit(canon)).otherwise(out)
    return out


def release_num(c: str | Column = "release") -> Column:
    """The release as a number when it is exactly 14 digits, else null."""
    c = col(c)
    return F.when(c.rlike("^[0-9]{14}$"), c.cast("long"))


def release_time(c: str | Column = "release") -> Column:
    """The release text read as a UTC time ``yyyyMMddHHmmss``; null if no valid time."""
    c = col(c)
    return F.when(
        c.rlike("^[0-9]{14}$"),
        F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ")),
    )


def artifact_file_name(origin="origin", name="name", version="version", release="release", target="target") -> Column:
    """``origin-name-version-release-target.hart``."""
    return F.concat(
        col(origin), F.lit("-"), col(name), F.lit("-"), col(version), F.lit("-"), col(release),
        F.lit("-"), col(target), F.lit(".hart"),
    )


def version_key(c: str | Column = "version") -> Column:
    """Orderable key of a version: its maximal digit runs as numbers, in order.

    Each run becomes ``struct(length without leading zeros, digits)`` so that
    runs of any length compare as numbers.  Arrays compare element by element
    and a prefix is lower, so ``1.10.0`` > ``1.9.0`` and a version without
    digits is lowest.
    """
    runs = F.regexp_extract_all(F.coalesce(col(c), F.lit("")), F.lit("[0-9]+"), 0)

    def as_number(run: Column) -> Column:
        digits = F.regexp_replace(run, "^0+(?=.)", "")
        return F.struct(F.length(digits).alias("width"), digits.alias("digits"))

    return F.transform(runs, as_number)


def exclusion_reason(name: str | Column = "name", package_type: str | Column = "package_type") -> Column:
    """Why a sync never promotes a package, or null.  Case-sensitive."""
    name, package_type = col(name), col(package_type)
    is_stage = F.lit(False)
    for marker in STAGE_MARKERS:
        is_stage = is_stage | name.contains(marker)
    return (
        F.when(is_stage, F.lit("stage"))
        .when(name.startswith(BUILD_TOOLS_PREFIX), F.lit("build_tools"))
        .when(package_type == NATIVE_TYPE, F.lit("native"))
    )
