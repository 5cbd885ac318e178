"""Writing what a job produces: each table into a folder of its own, read back from there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigfuse.plans.fusion import SignalFusion
from sigfuse.session import scratch_path


def write_tables(spark: SparkSession, job: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write the tables of one run under the shared checkpoint folder and read them back."""
    folder = scratch_path(spark, job)
    out = {}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
        out[name] = spark.read.schema(table.schema).parquet(f"{folder}/{name}")
    return out


def write_fusion(job: SignalFusion, name: str = "fusion", **more: DataFrame) -> dict[str, DataFrame]:
    """Store a run: its results, gated bad text and null values; release its kept frames."""
    try:
        return write_tables(job.spark, name, results=job.results, quarantine=job.quarantine,
                            null_values=job.null_values, **more)
    finally:
        job.unpersist()
