"""Jobs that expose each stage of the fusion job over a folder of tables.

Every function takes a session and the folder holding the tables and returns
a lazy DataFrame. Stage outputs share their plan with the full job, so a stage
is exactly what the whole job would compute at that point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.functions.parsing import parse_status, parse_value
from sigfuse.functions.rules import CLOSE, START, command_flag, result_text
from sigfuse.plans.fusion import (AB, BROADCAST, CD, GLOBAL, KEYED, QUAD_COLUMNS,
                                  RESULT_COLUMNS, SignalFusion, bad_fields, typed_quads,
                                  with_rule)
from sigfuse.plans.outputs import write_fusion, write_tables
from sigfuse.plans.results_table import append_table, table_rows
from sigfuse.session import scratch_path
from sigfuse.sources.tables import signal_records
from sigfuse.sources.topics import (CONTROL, ORDER, decode_signal_log as _decode_signal_log,
                                    dedupe_records, land_topic_records, utf8_text)


def fusion(spark: SparkSession, folder: str, mode: str = KEYED, **kw) -> SignalFusion:
    """The fusion job over the folder's recorded topics.

    Unless told otherwise it keeps all paired rows only when every record is in one
    sequence, which is cut; stations seldom are.
    """
    one = mode == GLOBAL
    return SignalFusion(spark, signal_records(spark, folder), mode=mode, **({"persist": one, "pairs_only": one} | kw))


def decode_signal_log(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records → signal log: one decoded row per distinct record with a value."""
    records = signal_records(spark, folder)
    log = _decode_signal_log(records).select("key", *ORDER, "payload")
    return write_tables(spark, "signal-log", log=log,
                        null_values=SignalFusion(spark, records).null_values)["log"]


def read_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Land the five topics as raw broker records, one row per position."""
    landed = land_topic_records(signal_records(spark, folder))
    return write_tables(spark, "landing", records=landed)["records"]


def dedupe_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct broker records with the number of stored copies of each."""
    distinct = dedupe_records(signal_records(spark, folder))
    return write_tables(spark, "distinct-records", records=distinct)["records"]


def reading_pairs(f: SignalFusion, group: str, left: str, right: str) -> DataFrame:
    """The pairs of one group of readings, each at the record that completed it."""
    r = f.reading_pairing.rows
    return (r.where(F.col("p1_emit") & (F.col("grp") == group))
            .select("key", "ts", "topic", "partition", "offset",
                    F.col("p1_left.text").alias(left), F.col("p1_right.text").alias(right)))


def pair_status_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, latest unconsumed statusA paired with latest unconsumed statusB."""
    return reading_pairs(fusion(spark, folder), AB, "statusA", "statusB")


def pair_value_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, latest unconsumed valueC paired with latest unconsumed valueD."""
    return reading_pairs(fusion(spark, folder), CD, "valueC", "valueD")


def merge_reading_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, status pairs paired with value pairs into quads, before gating."""
    return fusion(spark, folder).quads.select(*QUAD_COLUMNS)


def control_commands(records: DataFrame) -> DataFrame:
    """Exact start/close records of the control topic, with ``is_open``."""
    commands = (F.col("topic") == CONTROL) & utf8_text("value").isin(START, CLOSE)
    return (_decode_signal_log(records.where(commands))
            .select("key", "ts", "partition", "offset",
                    command_flag("payload").alias("is_open")))


def control_command_log(spark: SparkSession, folder: str) -> DataFrame:
    """The start and close commands of the control topic; everything else ignored."""
    return control_commands(signal_records(spark, folder))


def gate_keyed_quads(spark: SparkSession, folder: str) -> DataFrame:
    """Quads completing while their own key's gate is open."""
    return fusion(spark, folder).gated.select(*QUAD_COLUMNS)


def gate_broadcast_quads(spark: SparkSession, folder: str) -> DataFrame:
    """Quads completing while the one shared gate (all commands) is open."""
    return fusion(spark, folder, mode=BROADCAST).gated.select(*QUAD_COLUMNS)


def parse_quad_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Gated quads with typed fields and whether all four parsed."""
    return fusion(spark, folder).parsed.select(*QUAD_COLUMNS, "parsed")


def status_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    """Rule branch and result of every gated, fully parsed quad (zeros kept)."""
    return fusion(spark, folder).ruled.select(*QUAD_COLUMNS, "branch", "result")


def gated_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed job's quarantine: gated quads with unparseable text."""
    return write_fusion(fusion(spark, folder))["quarantine"]


def fuse_signals_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job per station: pair, gate per key, parse, rule, nonzero results."""
    return write_fusion(fusion(spark, folder))["results"]


def fuse_signals_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Pairing per station, one shared gate switched by every command."""
    return write_fusion(fusion(spark, folder, mode=BROADCAST))["results"]


def fuse_signals_global(spark: SparkSession, folder: str) -> DataFrame:
    """The single-sequence job: keys ignored, every command gates the one sequence."""
    return write_fusion(fusion(spark, folder, mode=GLOBAL))["results"]


def strict_results(f: SignalFusion) -> DataFrame:
    """The job's results, failing at run time on a null value or gated bad text.

    The failure is part of the plan: a filter raises for the first offending
    row, so nothing is returned or written. Each raise condition holds the
    whole test for its own row (the gate and the parse check together), so
    however the optimizer reorders or pushes down filters, it can only fire
    for a row that really is a failure.
    """
    at = F.concat_ws(":", "topic", "partition", "offset")
    null_values = f.records.where(F.coalesce(
        F.when(F.col("value").isNull(),
               F.raise_error(F.concat(F.lit("null value at "), at))).cast("boolean"),
        F.lit(False)))
    q = f.quads_with_gate
    unparsed = (parse_status("statusA").isNull() | parse_status("statusB").isNull()
                | parse_value("valueC").isNull() | parse_value("valueD").isNull())
    bad_text = q.where(F.coalesce(
        F.when(F.col("gate") & unparsed,
               F.raise_error(F.concat(F.lit("unparseable gated quad at "), at)))
        .cast("boolean"),
        F.lit(False)))
    cols = RESULT_COLUMNS if f.mode != GLOBAL else RESULT_COLUMNS[1:]
    results = f.results.select(*cols)
    guards = [g.select(*[F.lit(None).cast(results.schema[c].dataType).alias(c) for c in cols])
              for g in (null_values, bad_text)]
    return results.unionByName(guards[0]).unionByName(guards[1])


def fuse_signals_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed job with the strict failure policy: unusable gated input stops it."""
    return strict_results(fusion(spark, folder))


def held_state_at_end(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, what the keyed job holds after all records: a restart snapshot."""
    job = fusion(spark, folder, persist=True, pairs_only=True)
    try:
        return write_tables(spark, "held-state", state=job.held_state)["state"]
    finally:
        job.unpersist()


def routed_results(job: SignalFusion) -> tuple[DataFrame, DataFrame]:
    """Nonzero results of all quads with their route, and the quads with bad text."""
    typed = typed_quads(job.quads_with_gate, ["key", *ORDER, "gate"])
    route = F.when(F.col("gate"), F.lit("insert")).otherwise(F.lit("print"))
    results = with_rule(typed).where(F.col("result") != 0.0)
    return results.select(*RESULT_COLUMNS, route.alias("route")), bad_fields(typed, ["key", *ORDER])


def route_results_by_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Every quad's result: inserted while its station's gate is open, printed while closed.

    Finite inserts go to a results table and prints to text files, one line each.
    """
    job = fusion(spark, folder)
    try:
        results, bad = routed_results(job)
        out = write_tables(spark, "routed", results=results, quarantine=bad)["results"]
    finally:
        job.unpersist()
    inserts, not_finite = table_rows(out.where(F.col("route") == "insert").drop("route"))
    append_table(spark, inserts, scratch_path(spark, "routed-inserts"), 0)
    write_tables(spark, "non-finite-inserts", quarantine=not_finite)
    lines = out.where(F.col("route") == "print").select(result_text("result").alias("value"))
    lines.write.text(scratch_path(spark, "routed-prints"))
    return out
