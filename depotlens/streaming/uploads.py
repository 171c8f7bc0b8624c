"""Auditing upload requests as they arrive.

The request stream is de-duplicated on ``upload_id`` in the state store
(a repeated request gives one set of rows, whichever copy arrives first)
for as long as repeats are expected, joined with the static registries, origins and keys, and appended to a
Parquet table.  The file sink and the checkpoint together give
exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotlens.operators.audits import violation_rows, with_violations
from depotlens.schema import TABLES


def streaming_upload_audit(
    spark: SparkSession,
    uploads_path: str,
    registries: DataFrame,
    origins: DataFrame,
    keys: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    repeat_window: str = "30 days",
) -> StreamingQuery:
    """Start the audit stream over request files in ``uploads_path``.

    An upload id is remembered for ``repeat_window`` after its first request arrived, then
    its state expires; a repeat that comes later is audited as a new request.  The window
    follows arrival, not ``requested_at``, so no request is ever dropped for being late.
    """
    reader = spark.readStream.schema(TABLES["upload_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(uploads_path)
    arrived = stream.withColumn("arrived_at", F.current_timestamp()).withWatermark("arrived_at", repeat_window)
    first = arrived.dropDuplicatesWithinWatermark(["upload_id"]).drop("arrived_at")
    violations = violation_rows(with_violations(first, registries, origins, keys))
    writer = violations.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out)
