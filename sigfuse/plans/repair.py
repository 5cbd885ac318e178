"""Results that the job had to leave out because a reading was merely badly formatted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.plans.fusion import RESULT_COLUMNS, typed_quads, with_rule
from sigfuse.plans.outputs import write_fusion, write_tables
from sigfuse.plans.results_table import append_table, table_rows
from sigfuse.plans.stages import fusion
from sigfuse.session import scratch_path
from sigfuse.sources.topics import ORDER


def repaired(text: str, status: bool) -> Column:
    """The text without blanks and control characters at its ends, and as a plain number.

    A status such as ``1.0`` loses the point and zeros, and the comma in a value such as
    ``12,5`` becomes a point. Nothing is guessed: other text stays as it is.
    """
    trimmed = F.regexp_replace(text, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
    if status:
        return F.regexp_replace(trimmed, r"\A([+-]?[0-9]+)\.0+\z", "$1")
    return F.regexp_replace(trimmed, r"\A([+-]?[0-9]+),([0-9]+)\z", "$1.$2")


def recovered_results(quarantine: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nonzero results of the quads that parse once repaired, and the quads that stay bad."""
    texts = [repaired(c, c.startswith("status")).alias(c) for c in ("statusA", "statusB", "valueC", "valueD")]
    typed = typed_quads(quarantine.select("key", *ORDER, *texts, F.struct(*quarantine.columns).alias("original")),
                        ["key", *ORDER, "original"])
    results = with_rule(typed).where(F.col("result") != 0.0).select(*RESULT_COLUMNS)
    return results, typed.where(~F.col("parsed")).select("original.*")


def recover_quarantined_results(spark: SparkSession, folder: str) -> DataFrame:
    """Repair quarantined quads and store the results that the keyed job had to leave out.

    Finite results go to a results table; quads that are still bad stay in quarantine
    with their original text.
    """
    results, still_bad = recovered_results(write_fusion(fusion(spark, folder))["quarantine"])
    out = write_tables(spark, "recovered", results=results, quarantine=still_bad)["results"]
    rows, not_finite = table_rows(out)
    append_table(spark, rows, scratch_path(spark, "recovered-table"), 0)
    write_tables(spark, "recovered-not-finite", quarantine=not_finite)
    return out
