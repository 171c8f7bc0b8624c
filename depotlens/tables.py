"""Reading the raw tables of a catalog folder and the session's work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.schema import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no such setting, a fresh folder is made and set as
    the checkpoint folder, so that iterative jobs can still cut lineage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf = tempfile.mkdtemp(prefix="depotlens-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work folder, for one run's outputs."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def saved(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` as a new Parquet table below the work folder, read back.

    Like a checkpoint it ends the lineage, but it is compressed and read by column.
    """
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def local_path(path: str) -> str:
    """A path usable with the Python file API (``file:`` scheme removed)."""
    return path[len("file:"):] if path.startswith("file:") else path


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only when it is proven to hold at most ``max_rows`` rows.

    The row count is taken with a limit, so the check itself reads at most
    ``max_rows + 1`` rows.  Beyond the bound the plain DataFrame is returned
    and Spark picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def repeats_apart(rows: DataFrame, keys: Sequence[str], max_repeated: int = 5_000_000) -> tuple[DataFrame, DataFrame] | None:
    """``rows`` in two parts: those whose keys occur once, and all others.  None if too many keys repeat.

    Where few rows repeat, only those need a shuffle to be reduced.  Keys are counted by hash
    and the repeated hashes broadcast, so a few single rows may be among the others.
    """
    key_hash = F.xxhash64(*keys)
    counts = rows.groupBy(key_hash.alias("key_hash")).count()
    repeated = saved(counts.where("count > 1").select("key_hash"), "repeated-keys")
    if repeated.count() > max_repeated:
        return None
    same = key_hash == F.col("key_hash")
    return rows.join(F.broadcast(repeated), same, "left_anti"), rows.join(F.broadcast(repeated), same, "left_semi")


def ensure_new(path: str) -> None:
    if os.path.exists(local_path(path)):
        raise FileExistsError(path)


def write_named_lists(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Text files with names of their own, from rows of (file, value).

    Each lies in a ``file=<name>`` folder, is sorted by the bytes of its lines and ends
    with a newline.  A file without lines is not written.
    """
    lines.repartition("file").sortWithinPartitions("file", "value").write.mode(mode).partitionBy("file").text(path)
    # Spark names the parts after its tasks.
    spark = lines.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    parts = hadoop.Path(path, "file=*/part-*")
    files = parts.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for part in files.globStatus(parts):
        folder = part.getPath().getParent()
        name = hadoop.Path(folder, folder.getName().removeprefix("file="))
        if not files.rename(part.getPath(), name):
            raise FileExistsError(name.toString())
