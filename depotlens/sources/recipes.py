"""Build recipes: package names and targets, and the base-plan allow list."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Recipe file kinds and the targets each builds for.
PLAN_TARGETS = {
    "plan.sh": ["x86_64-linux", "x86_64-linux-kernel2"],
    "plan.ps1": ["x86_64-windows"],
}
BASE_LIST_FILE = "base-plans.txt"
# Packages kept in a base refresh whatever the allow list says: the client's
# supervisor, launcher and Windows service.
ALWAYS_KEEP = ("hab-sup", "hab-launcher", "windows-service")

# First assignment line of the package name, in either recipe language.  The
# ``d`` flag makes LF the only line end, as the recipes are split on LF.
NAME_LINE = r"(?md)^[ \t]*\$?pkg_name[ \t]*=(.*)$"
VALID_NAME = r"^[A-Za-z0-9._+-]+$"


def plan_names(plans: DataFrame) -> DataFrame:
    """Every recipe with its extracted name (or null) and a reject reason (or null)."""
    found = F.col("content").rlike(NAME_LINE)
    raw = F.regexp_extract("content", NAME_LINE, 1)
    value = F.lower(F.translate(F.regexp_replace(F.regexp_replace(raw, "\r$", ""), r"^[ \t]+|[ \t]+$", ""), "\"'", ""))
    known = F.col("plan_file").isin(list(PLAN_TARGETS))
    reason = (
        F.when(~known, F.lit("unknown_plan_file"))
        .when(~found, F.lit("no_name"))
        .when(~value.rlike(VALID_NAME), F.lit("bad_name"))
    )
    is_recipe = known | (F.col("plan_file").startswith("plan.") & (F.col("plan_file") != BASE_LIST_FILE))
    return plans.where(is_recipe).select(
        "plan_id", "repo", "path", "plan_file",
        F.when(reason.isNull(), value).alias("name"),
        reason.alias("reason"),
    )


def plan_target_map() -> F.Column:
    return F.create_map(*[x for k, v in PLAN_TARGETS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])


def scan_plan_names(plans: DataFrame) -> DataFrame:
    """One row per usable recipe and target it builds for."""
    named = plan_names(plans).where(F.col("reason").isNull())
    return named.select(
        "plan_id", "repo", "path", "plan_file", "name",
        F.explode(F.element_at(plan_target_map(), F.col("plan_file"))).alias("target"),
    )


def plan_rejects(plans: DataFrame) -> DataFrame:
    """Recipes without a usable name or with an unknown ``plan.*`` file kind."""
    return plan_names(plans).where(F.col("reason").isNotNull()).select(
        "plan_id", "repo", "path", "plan_file", "reason"
    )


@dataclass(frozen=True)
class SourceTree:
    """Recipes to take from one tree: their file names (empty: every ``plan.`` file), and a folder to leave out."""

    plan_files: tuple[str, ...] = ()
    excluded: str | None = None

    def takes(self) -> F.Column:
        wanted = F.col("plan_file").isin(*self.plan_files) if self.plan_files else F.col("plan_file").startswith("plan.")
        return wanted & ~F.col("path").startswith(self.excluded) if self.excluded else wanted


SOURCE_TREES = {
    "plans-main": SourceTree(),
    "plans-contrib": SourceTree(("plan.ps1",)),
    "plans-ops": SourceTree(("plan.sh", "plan.ps1"), "ports/"),
}


def source_tree_packages(
    plans: DataFrame, trees: Mapping[str, SourceTree] = SOURCE_TREES
) -> tuple[DataFrame, DataFrame]:
    """Distinct packages of several source trees, by kind of recipe, and the rejected recipes.

    ``trees`` maps a repo to what it contributes; other repos are not read.
    The count ``trees`` tells how many repos have the package.
    """
    taken = F.lit(False)
    for repo, tree in trees.items():
        taken = taken | ((F.col("repo") == repo) & tree.takes())
    chosen = plans.where(taken)
    packages = plan_names(chosen).where(F.col("reason").isNull()).groupBy("name", "plan_file").agg(
        F.count_distinct("repo").alias("trees")
    )
    return packages, plan_rejects(chosen)


def base_allow_list(plans: DataFrame) -> DataFrame:
    """Names on the base-plan lists: last ``/`` segment of each line's first word."""
    lines = plans.where(F.col("plan_file") == BASE_LIST_FILE).select(
        F.explode(F.split("content", "\n")).alias("line")
    )
    text = F.regexp_replace("line", r"^\s+|\s+$", "")
    word = F.regexp_extract(text, r"^(\S+)", 1)
    return (
        lines.where((text != "") & ~text.startswith("#"))
        .select(F.substring_index(word, "/", -1).alias("name"))
        .distinct()
    )


def base_plans(plans: DataFrame, always_keep: Sequence[str] = ALWAYS_KEEP) -> DataFrame:
    """Recipes whose name is on the allow list or always kept; names compare exactly."""
    spark = plans.sparkSession
    keep = spark.createDataFrame([(n,) for n in always_keep], "name string")
    allowed = base_allow_list(plans).unionByName(keep).distinct()
    return scan_plan_names(plans).join(allowed, "name", "left_semi").select(
        "plan_id", "name", "target", "repo", "path"
    )
