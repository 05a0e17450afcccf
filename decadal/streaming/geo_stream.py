"""Continuous ingest of geographic header lines, in all three dialects.

Lines arrive as files of ``archive, member, line_no, line`` rows. Each
micro-batch is parsed with the period's layout and split into candidate
records and quarantined lines. Both are written to folders keyed by the batch
id, so a batch replayed after a failure overwrites its own output and nothing
is counted twice; the checkpoint records which files were consumed, so a
restart neither loses nor repeats input. The typed table is the resolution of
all candidates (longest line, then latest line number, per record), which does
not depend on the order in which lines arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.sources.geography import GEO_COLUMNS, GEO_FIELDS, geo_layouts
from decadal.sources.raw_lines import LINE_COLUMNS, best_lines, parse_lines, quarantine_reason

LINES_SCHEMA = "archive string, member string, line_no bigint, line string"


def start_geo_ingest(
    spark: SparkSession,
    source_dir: str,
    layouts: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = 100,
):
    """Start the ingest stream over the line files or table folders in ``source_dir``.

    Runs with an available-now trigger: everything present is processed in
    bounded batches and the query stops. Returns the ``StreamingQuery``.
    """
    lays = geo_layouts(layouts)
    fields = list(GEO_FIELDS)
    lines = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{source_dir.rstrip('/')}/{file_glob}")
    )
    parsed = parse_lines(lines, lays, fields, GEO_FIELDS)
    parsed = parsed.withColumn("reason", quarantine_reason(parsed, False))
    keep = ["line_no", F.length("line").alias("line_length"), *GEO_COLUMNS, "lrn"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        candidates = batch.where(F.col("reason").isNull()).select(*keep)
        candidates.write.mode("overwrite").parquet(f"{out_dir}/candidates/batch={batch_id}")
        bad = batch.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "period", "reason")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")

    return (
        parsed.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def geo_stream_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed geography table from all candidates written so far."""
    candidates = spark.read.parquet(f"{out_dir}/candidates").drop("batch")
    return best_lines(candidates, F.col("line_length")).select(*GEO_COLUMNS)


def geo_stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines the stream set aside so far, with the reason."""
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch")
