"""Seed lists: one full or partial ident per line; list, target and channel in the file name.

File names are ``<list>_<target>_<channel>``.  The target is matched against
the known spellings rather than split on ``_``, because one spelling of the
kernel-2 target itself contains an underscore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.idents import normalize_target

# Target spellings a seed-list file name may use, longest first so that the
# kernel-2 spellings win over their ``x86_64-linux`` prefix.
FILE_TARGETS = [
    "x86_64-linux-kernel2", "x86_64-linux_kernel2", "x86_64-linux-2",
    "x86_64-windows", "aarch64-linux", "x86_64-linux",
]
FILE_NAME_PATTERN = "^(.*)_(" + "|".join(t.replace(".", "\\.") for t in FILE_TARGETS) + ")_([^_]*)$"


def file_name_parts(file_name: str | F.Column = "file_name") -> list[F.Column]:
    """``list_name``, canonical ``target`` and ``channel`` of a seed-list file name."""
    fn = F.col(file_name) if isinstance(file_name, str) else file_name
    matched = fn.rlike(FILE_NAME_PATTERN)
    return [
        F.when(matched, F.regexp_extract(fn, FILE_NAME_PATTERN, 1)).alias("list_name"),
        F.when(matched, normalize_target(F.regexp_extract(fn, FILE_NAME_PATTERN, 2))).alias("target"),
        F.when(matched, F.regexp_extract(fn, FILE_NAME_PATTERN, 3)).alias("channel"),
    ]


def clean_line(line: str | F.Column = "line") -> F.Column:
    """The line without a trailing carriage return and surrounding white space."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line with its cleaned text, its parts and its kind.

    kind is ``skipped`` (blank or comment), ``malformed`` (not two to four
    non-empty ``/`` parts) or ``ident``.
    """
    text = clean_line("line")
    parts = F.split(text, "/")
    n = F.size(parts)
    nonempty = F.forall(parts, lambda p: p != "")
    kind = (
        F.when((text == "") | text.startswith("#"), F.lit("skipped"))
        .when((n >= 2) & (n <= 4) & nonempty, F.lit("ident"))
        .otherwise(F.lit("malformed"))
    )
    return lines.select(
        "line_id", "file_name", "line_no", "line", *file_name_parts("file_name"),
        text.alias("text"), kind.alias("kind"),
        F.get(parts, 0).alias("origin"), F.get(parts, 1).alias("name"),
        F.get(parts, 2).alias("version"), F.get(parts, 3).alias("release"),
    )


def parse_seed_lists(lines: DataFrame) -> DataFrame:
    """One row per ident line, repeated lines included; case is kept."""
    return classified_lines(lines).where(F.col("kind") == "ident").select(
        "line_id", "list_name", "target", "channel", "origin", "name", "version", "release"
    )


def malformed_seed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank, comment nor an ident, with file name and line number."""
    return classified_lines(lines).where(F.col("kind") == "malformed").select(
        "line_id", "file_name", "line_no", "line"
    )
