"""Readers of registry data kept as folders of files, into the raw-table shapes.

Each reader returns the same columns as the corresponding raw table, so every
job runs unchanged on data saved as files:

- seed-list files (one ident per line; list, target and channel in the name);
- source trees of build recipes;
- artifact folders (``*.hart``), read with the ``binaryFile`` source;
- origin key files (``<origin>-<revision>.pub`` / ``.sig.key``), listed
  without reading private key contents;
- saved responses, one JSON body per file, with what the bodies lack (registry,
  origin, channel, time) taken from ``key=value`` folders.  A filter on these columns
  skips files unread, and naming the folders saves listing the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotlens.schema import IDENT_LIST, TABLES

# Recipe and list files a source tree scan picks up.
RECIPE_GLOB = "{plan.sh,plan.ps1,plan.txt,base-plans*.txt}"
# Key file names: origin, 14-character revision, kind by suffix.
KEY_FILE = r"^(.+)-([0-9]+)\.(pub|sig\.key)$"


def _file_name(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"([^/]+)$", 1)


def read_seed_files(spark: SparkSession, path: str) -> DataFrame:
    """Seed-list files under ``path`` as ``seed_lines`` rows (line numbers from 1)."""
    files = spark.read.text(path, wholetext=True).select(
        _file_name(F.col("_metadata.file_path")).alias("file_name"), F.col("value")
    )
    lines = files.select(
        "file_name", F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("i", "line")
    )
    return lines.select(
        F.xxhash64("file_name", "i").alias("line_id"), "file_name", (F.col("i") + 1).cast("int").alias("line_no"), "line"
    ).select(*TABLES["seed_lines"].fieldNames())


def read_recipe_tree(spark: SparkSession, path: str, repo: str) -> DataFrame:
    """Recipe files under a source tree as ``plan_files`` rows of ``repo``."""
    files = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", RECIPE_GLOB)
        .text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("full"), F.col("value").alias("content"))
    )
    base = path.rstrip("/")
    rel = F.regexp_replace("full", r"^.*?" + base.replace(".", r"\.") + "/", "")
    name = _file_name(F.col("full"))
    return files.select(
        F.xxhash64(F.lit(repo), rel).alias("plan_id"),
        F.lit(repo).alias("repo"),
        rel.alias("path"),
        F.when(name.startswith("base-plans"), F.lit("base-plans.txt")).otherwise(name).alias("plan_file"),
        "content",
    )


def read_artifact_folder(spark: SparkSession, path: str) -> DataFrame:
    """``*.hart`` files under ``path`` as ``artifacts`` rows."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.hart")
        .load(path)
    )
    return files.select(
        F.xxhash64("path").alias("artifact_id"), "path", _file_name(F.col("path")).alias("file_name"),
        "length", F.col("modificationTime").alias("modified_at"), "content",
    )


def read_key_files(spark: SparkSession, path: str, registry: str) -> DataFrame:
    """Key files under ``path`` as ``origin_keys`` rows; file contents are never read."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.{pub,key}")
        .load(path)
        .select(_file_name(F.col("path")).alias("file_name"))
    )
    kind = F.when(F.regexp_extract("file_name", KEY_FILE, 3) == "pub", F.lit("public")).otherwise(F.lit("secret"))
    origin = F.regexp_extract("file_name", KEY_FILE, 1)
    revision = F.regexp_extract("file_name", KEY_FILE, 2)
    return files.where(F.col("file_name").rlike(KEY_FILE)).select(
        F.xxhash64(F.lit(registry), "file_name").alias("key_id"), F.lit(registry).alias("registry"),
        origin.alias("origin"), kind.alias("kind"), revision.alias("revision"), "file_name",
        F.when(kind == "public", F.concat(F.lit("/origins/"), origin, F.lit("/keys/"), revision)).alias("location"),
    )


def path_part(key: str) -> F.Column:
    """Value of a ``key=value`` folder in the column ``full``, else null."""
    value = F.regexp_extract("full", f"/{key}=([^/]+)/", 1)
    return F.when(value != "", value)


def _narrowed(path: str, folders: dict[str, str | None]) -> str:
    """A pattern for the nested ``key=value`` folders, down to the last one whose value is given."""
    levels = [f"{key}={'*' if value is None else value}" for key, value in folders.items()]
    while levels and levels[-1].endswith("=*"):
        levels.pop()
    return "/".join([path.rstrip("/"), *levels])


def read_responses(spark: SparkSession, path: str, schema: T.StructType, **folders: str | None) -> DataFrame:
    """Saved responses under ``path``: the file's ``full`` path, its ``saved_at`` time and the parsed ``body``.

    A file holds one body, which may span lines.  A body that is not JSON has
    null fields and keeps its text in ``corrupt_record``.  ``folders`` are the folder
    levels below ``path`` in order; only folders with the given values are listed.  If
    there are none, Spark reports a missing path.
    """
    files = (
        spark.read.option("recursiveFileLookup", True)
        .text(_narrowed(path, folders), wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("full"),
            F.col("_metadata.file_modification_time").alias("saved_at"),
            F.col("value"),
        )
    )
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "corrupt"}
    parsed = files.withColumn("body", F.from_json("value", T.StructType([*schema, T.StructField("corrupt", T.StringType())]), options))
    unread = F.col("body").isNull() | F.col("body.corrupt").isNotNull()
    return parsed.select("full", "saved_at", "body", F.when(unread, F.col("value")).alias("corrupt_record"))


PAGE_SCHEMA = T.StructType([
    T.StructField("range_start", T.LongType()), T.StructField("range_end", T.LongType()),
    T.StructField("total_count", T.LongType()), T.StructField("data", IDENT_LIST),
])


def read_listing_json(
    spark: SparkSession, path: str, registry: str | None = None, origin: str | None = None, channel: str | None = None
) -> DataFrame:
    """Saved listing pages as ``listing_pages`` rows.

    Files are named ``page-<offset>.json`` and live in
    ``registry=<r>/origin=<o>/channel=<c>/`` folders (no ``channel`` folder for
    an origin listing).  Pages of one folder are one listing; repeated listings
    of a channel go to ``fetch=<id>`` folders below it.  A page starts at its
    ``range_start`` if the body has one, else at the offset in its name.  With
    ``registry``, ``origin`` or ``channel`` only their folders are listed.
    """
    pages = read_responses(spark, path, PAGE_SCHEMA, registry=registry, origin=origin, channel=channel)
    folder = F.regexp_extract("full", r"^(.*)/[^/]*$", 1)
    offset = F.regexp_extract("full", r"/page-([0-9]+)[^/]*$", 1)
    return pages.select(
        F.xxhash64("full").alias("page_id"),
        F.coalesce(path_part("fetch").try_cast("long"), F.xxhash64(folder)).alias("fetch_id"),
        path_part("registry").alias("registry"), path_part("origin").alias("origin"), path_part("channel").alias("channel"),
        F.coalesce("body.range_start", offset.try_cast("long"), F.lit(0)).alias("range_start"),
        F.col("body.range_end").alias("range_end"), F.col("body.total_count").alias("total_count"),
        F.col("saved_at").alias("fetched_at"),
        F.coalesce("body.data", F.array().cast(IDENT_LIST)).alias("data"),
    )
