"""Keep the period totals current while segment-1 rows arrive as a stream.

The stream keeps one aggregation state per ``(period, stusab)``: the total
population of the row with the lowest record number and, within it, the latest
load time. A later correction has a later load time for the same record, so it
replaces the value it supersedes; a row of a lower-numbered record replaces the
summary record itself. The state is one row per area and period, whatever the
volume of rows. After every micro-batch the complete state is written over the
previous copy, so a replayed batch rewrites the same result; with the
checkpoint, a restart neither loses nor repeats input. The totals are sums of
that small state table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.config import PERIODS
from decadal.operators.panel import period_sums
from decadal.operators.records import with_record_number


def summary_state(rows: DataFrame) -> DataFrame:
    """Per area and period, ``value``: p0010001 of the lowest record's latest row."""
    keyed = with_record_number(rows).where(F.col("lrn").isNotNull())
    # greatest (-record number, load time) = lowest record, then its newest row
    order = F.struct((-F.col("lrn")).alias("lowest_record"), F.col("loaded_at"))
    return keyed.groupBy("period", "stusab").agg(F.max_by("p0010001", order).alias("value"))


def start_running_totals(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = 100,
):
    """Start the stream over the segment-1 files or table folders in ``source_dir``; returns the query."""
    schema = spark.read.parquet(f"{source_dir.rstrip('/')}/{file_glob}").schema
    rows = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{source_dir.rstrip('/')}/{file_glob}")
        .select("period", "stusab", "logrecno", "loaded_at", "p0010001")
    )

    def write_state(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(state_dir)

    return (
        summary_state(rows)
        .writeStream.outputMode("complete")
        .foreachBatch(write_state)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def running_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row: the current total of each period."""
    return period_sums(spark.read.parquet(state_dir), PERIODS)
