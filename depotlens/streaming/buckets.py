"""Tables kept in buckets, of which each batch of a stream rewrites only some.

A table is a folder with ``batch_id=<n>/bucket=<b>`` folders.  A bucket's newest batch
holds all of its rows; ``BucketIndex`` says which one that is.  Nothing is changed in
place, so a batch that runs again after a failure writes the same folders again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.idents import packed_idents, unpacked_idents

INDEX_SCHEMA = "table string, bucket int, newest long, buckets int"


def bucket_of(ident: Column | str, buckets: int) -> Column:
    """The bucket of an ident's package, which holds all releases of the package."""
    return F.pmod(F.xxhash64(F.substring_index(ident, "/", 2)), F.lit(buckets)).cast("int")


def gathered(rows: DataFrame) -> DataFrame:
    """``rows`` gathered by their column ``bucket``; dependency lists are packed while they are shuffled."""
    lists = [c for c in rows.columns if c in ("tdeps", "build_tdeps")]
    packed = rows.withColumns({c: packed_idents(c) for c in lists})
    return packed.hint("rebalance", "bucket").withColumns({c: unpacked_idents(c) for c in lists})


class BucketIndex:
    """The newest batch of every bucket of the tables below ``path``, as of the end of a batch."""

    def __init__(self, spark: SparkSession, path: str, batch_id: int | None = None, buckets: int | None = None):
        """Reads the index that batch ``batch_id`` left (default: the newest); there is none before batch 0.

        ``buckets`` must be what the tables were begun with, which is the default.
        """
        rows = []
        if batch_id is None or batch_id >= 0:
            saved = spark.read.schema(f"{INDEX_SCHEMA}, batch_id long").parquet(f"{path}/index")
            if batch_id is None:
                batch_id = saved.agg(F.max("batch_id")).first()[0]
            rows = saved.where(F.col("batch_id") == batch_id).collect()
        if rows and buckets not in (None, rows[0].buckets):
            raise ValueError(f"{path} holds {rows[0].buckets} buckets, not {buckets}")
        self.spark, self.path, self.buckets = spark, path, rows[0].buckets if rows else buckets
        self.newest = {(row.table, row.bucket): row.newest for row in rows}

    def read(self, table: str, schema: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its buckets, with the column ``bucket``."""
        wanted, held = None if buckets is None else set(buckets), defaultdict(list)
        for (name, bucket), batch in self.newest.items():
            if name == table and (wanted is None or bucket in wanted):
                held[batch].append(bucket)
        schema = f"{schema}, batch_id long, bucket int"
        if not held:
            return self.spark.createDataFrame([], schema).drop("batch_id")
        folders = [f"{self.path}/{table}/batch_id={batch}" for batch in held]
        rows = self.spark.read.schema(schema).option("basePath", f"{self.path}/{table}").parquet(*folders)
        current = F.lit(False)
        for batch, numbers in held.items():
            current = current | ((F.col("batch_id") == batch) & F.col("bucket").isin(numbers))
        return rows.where(current).drop("batch_id")

    def write(self, table: str, rows: DataFrame, buckets: Iterable[int], batch_id: int) -> None:
        """Replaces ``buckets`` of a table by ``rows``, which have a column ``bucket``."""
        gathered(rows).write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{table}/batch_id={batch_id}")
        self.newest |= {(table, bucket): batch_id for bucket in buckets}

    def save(self, batch_id: int) -> None:
        rows = [(*key, newest, self.buckets) for key, newest in sorted(self.newest.items())]
        frame = self.spark.createDataFrame(rows, INDEX_SCHEMA).coalesce(1)
        frame.write.mode("overwrite").parquet(f"{self.path}/index/batch_id={batch_id}")
