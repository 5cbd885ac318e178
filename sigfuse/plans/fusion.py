"""The signal fusion job on recorded topics.

Per key (station), in record order: pair the latest unconsumed statusA with
the latest unconsumed statusB reading, and valueC with valueD; pair those pairs
again into quads by the same rule; keep a quad when the control gate is open
at the record that completes it; parse the four texts; apply the status rule;
keep nonzero results. Gated quads with unparseable text are quarantined.

Three gating modes:

* ``keyed``: each key's gate follows its own start/close commands (a null key
  is one group, gated by unkeyed commands);
* ``broadcast``: pairing stays per key but every command, whatever its key,
  switches the one gate all keys share;
* ``global``: keys are ignored; all records form one sequence governed by
  every command.

Plan shape. The decoded records are shuffled once, by key and time bucket
(``operators.buckets``), and put in order. One pass over them (``operators.quads``) leaves
out copies and gives the quads with their keyed gate, and what is held at the end; records
of sequences with several buckets are passed twice. The broadcast gate is a join of the
quads (a small fraction of the records) with the intervals in which it is open
(``operators.intervals``), without a second ordering of quads.

Jobs that need to know what became of each reading, or which records a quad is made of,
run both pairing levels and the keyed gate as windows over the same partitioning
(``operators.pairing``). Per-bucket summaries (one row per key and bucket) carry held items
and the gate across bucket cuts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.functions.parsing import parse_status, parse_value
from sigfuse.functions.rules import command_flag, status_branch, status_result
from sigfuse.operators.asof import bucket_carry, bucket_last, running_last
from sigfuse.operators.buckets import (ROWS_PER_BUCKET, WHOLE, BucketPlan, has_cuts, in_cut_sequence,
                                      plan_buckets, shuffle_partitions, with_bucket)
from sigfuse.operators.intervals import open_intervals, within_intervals
from sigfuse.operators.pairing import Pairing, pair_latest, window
from sigfuse.operators import quads as q
from sigfuse.sources.topics import (CONTROL, ORDER, POSITION, STATUS_A, STATUS_B, VALUE_C,
                                    VALUE_D, decode_records, utf8_text)

KEYED = "keyed"
BROADCAST = "broadcast"
GLOBAL = "global"
MODES = (KEYED, BROADCAST, GLOBAL)

AB = "AB"
CD = "CD"
QUAD = "Q"

QUAD_COLUMNS = ["key", "ts", "topic", "partition", "offset",
                "statusA", "statusB", "valueC", "valueD"]
RESULT_COLUMNS = ["key", "ts", "topic", "partition", "offset",
                  "statusA", "statusB", "valueC", "valueD", "result"]

_BAD_FIELDS = ("statusA", "statusB", "valueC", "valueD")


def typed_quads(quads: DataFrame, keep: list[str]) -> DataFrame:
    """Quads with raw text kept as ``<field>_text``, typed fields and ``parsed``.

    ``quads`` has the four text columns ``statusA``, ``statusB``, ``valueC``,
    ``valueD``; bad text becomes null in the typed column.
    """
    typed = quads.select(
        *keep,
        *[F.col(c).alias(f"{c}_text") for c in _BAD_FIELDS],
        parse_status("statusA").alias("statusA"), parse_status("statusB").alias("statusB"),
        parse_value("valueC").alias("valueC"), parse_value("valueD").alias("valueD"))
    ok = (F.col("statusA").isNotNull() & F.col("statusB").isNotNull()
          & F.col("valueC").isNotNull() & F.col("valueD").isNotNull())
    return typed.withColumn("parsed", ok)


def with_rule(parsed: DataFrame) -> DataFrame:
    """Fully parsed quads with the rule's ``branch`` and ``result`` (zeros kept)."""
    return (parsed.where(F.col("parsed"))
            .withColumn("branch", status_branch("statusA", "statusB", "valueD"))
            .withColumn("result", status_result("statusA", "statusB", "valueC", "valueD")))


def bad_fields(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Quads that did not fully parse: raw text and the names of the failing fields."""
    bad = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in _BAD_FIELDS]),
                   lambda x: x.isNotNull())
    return (parsed.where(~F.col("parsed"))
            .select(*keep, *[F.col(f"{c}_text").alias(c) for c in _BAD_FIELDS],
                    bad.alias("bad_fields")))



@dataclass
class InitialState:
    """Held items and gates to resume from, one row per key.

    ``state`` has the columns of a held-state snapshot: ``key``, ``held_a``,
    ``held_b``, ``held_c``, ``held_d`` (raw text), ``held_ab``
    (struct statusA, statusB), ``held_cd`` (struct valueC, valueD) and
    ``gate_open``. Held items are placed before every record of their key.
    """

    state: DataFrame


# Position given to resumed held items: before any real record.
_RESUME_TS = "0001-01-01 00:00:00"


class SignalFusion:
    """Lazily built stages of the fusion job over a broker record table.

    ``records`` has the broker record schema. ``plan`` sets the time buckets;
    by default it is measured from the data. With ``trace``, pairs and quads name
    the records of their readings, and their keys, in ``inputs``. Every stage is a DataFrame; nothing
    runs until one is used.

    The quads, their gate and what is held at the end are kept once computed. With ``persist``
    so are the rows that are paired by windows; without it only those of cut sequences,
    which carry held readings over the cuts.
    With ``pairs_only``, kept rows are without the readings that were replaced before they met
    another; most jobs have no use for those.
    """

    #: Only sequences of several buckets take part (true) or only those of one (false).
    only_cut: bool | None = None

    def __init__(self, spark: SparkSession, records: DataFrame, mode: str = KEYED,
                 plan: BucketPlan | None = None, initial: InitialState | None = None,
                 persist: bool = True, target_rows: int = ROWS_PER_BUCKET, trace: bool = False,
                 pairs_only: bool = False):
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}")
        if trace and initial is not None:
            raise ValueError("held readings of an earlier run have no position to trace")
        self.spark = spark
        self.records = records
        self.mode = mode
        self._plan = plan
        self.initial = initial
        self.keys = [] if mode == GLOBAL else ["_k", "_kn"]
        self.persist = persist
        self.target_rows = target_rows
        self.trace = trace
        self.pairs_only = pairs_only

    def unpersist(self) -> None:
        """Release the kept intermediate frames."""
        for name in ("quads_with_gate", "found"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()
        for part in self.__dict__.get("parts", []):
            part.unpersist()
        for name in ("quad_pairing", "reading_pairing"):
            p = self.__dict__.get(name)
            if p is not None:
                p.windowed.unpersist()

    # -- input -------------------------------------------------------------
    @cached_property
    def log(self) -> DataFrame:
        """Decoded records with a non-null value (copies still present)."""
        log = decode_records(self.records)
        if self.initial is not None:
            log = log.unionByName(self._resume_rows(), allowMissingColumns=True)
        return log

    @cached_property
    def plan(self) -> BucketPlan:
        if self._plan is None:
            self._plan = plan_buckets(decode_records(self.records), target_rows=self.target_rows)
        return self._plan

    @cached_property
    def parts(self) -> list[SignalFusion]:
        """The job over uncut sequences and over cut ones, where they need different care."""
        if self.persist or self.mode == GLOBAL or self.initial is not None or self.plan.fixed_us or self.plan.one_bucket:
            return []
        both = []
        for cut in (False, True):
            part = SignalFusion(self.spark, self.records, self.mode, self.plan, persist=cut, trace=self.trace,
                                pairs_only=True)
            part.only_cut = cut
            both.append(part)
        return both

    @cached_property
    def cut(self) -> Column:
        """Which rows may have others of their sequence in another bucket."""
        if self.only_cut is not None:
            return F.lit(self.only_cut)
        if self.initial is not None and self.plan.rows:
            return F.lit(True)  # resumed rows may lie before the first bucket of theirs
        return in_cut_sequence(self.plan, keyed=self.mode != GLOBAL)

    @cached_property
    def rows(self) -> DataFrame:
        """The log partitioned by group columns and bucket, copies dropped.

        Adds the pairing group and side of each signal record, its item and
        the command flag of control records. Copies of a record share its
        position, so they are adjacent in the pairing order and are dropped
        there, with no shuffle of their own.
        """
        log = (self.log
               .withColumn("_k", F.coalesce(F.col("key"), F.lit("")))
               .withColumn("_kn", F.col("key").isNull()))
        log = with_bucket(self.spark, log, self.plan, keyed=self.mode != GLOBAL)
        if self.only_cut is not None:
            log = log.where((F.col("bucket") > WHOLE) == F.lit(self.only_cut))
        parts = [*self.keys, "bucket"]
        # a bucket that all rows share is a constant, which Spark leaves out of what windows ask for
        dealt_by = self.keys if self.mode != GLOBAL and self.plan.one_bucket else parts
        log = log.repartition(shuffle_partitions(self.spark, self.plan.rows), *dealt_by)
        topic = F.col("topic")
        grp = (F.when(topic.isin(STATUS_A, STATUS_B), F.lit(AB))
               .when(topic.isin(VALUE_C, VALUE_D), F.lit(CD)))
        if "_resume_kind" in log.columns:
            # resumed single readings join their pairing; resumed pairs and
            # gates take no part in the reading pairing
            grp = (F.when(F.col("_resume_kind") == F.lit("single"), F.col("_resume_grp"))
                   .when(F.col("_resume_kind").isNotNull(), F.lit(None).cast("string"))
                   .otherwise(grp))
        side = F.when(topic.isin(STATUS_A, VALUE_C), F.lit(0)).when(topic.isin(STATUS_B, VALUE_D),
                                                                  F.lit(1))
        item = [F.col("payload").alias("text"), F.col("ts")]
        if self.trace:
            item.append(F.array(F.struct(*POSITION, "key")).alias("inputs"))
        log = (log
               .withColumn("grp", grp)
               .withColumn("side", side)
               .withColumn("cmd", F.when(topic == CONTROL, command_flag("payload")))
               .withColumn("item", F.struct(*item)))
        w = window([*parts, "grp"], ORDER)
        same_position = ((F.lag("offset").over(w) == F.col("offset"))
                         & (F.lag("partition").over(w) == F.col("partition"))
                         & (F.lag("topic").over(w) == F.col("topic"))
                         & (F.lag("ts").over(w) == F.col("ts")))
        return (log.withColumn("_dup", F.coalesce(same_position, F.lit(False)))
                .where(~F.col("_dup")).drop("_dup"))

    # -- one pass ------------------------------------------------------------
    def _events(self, log: DataFrame) -> DataFrame:
        """What the rows of the log are to the rule: readings, commands or held pairs."""
        topic, text, text2 = F.col("topic"), F.col("payload"), F.lit(None).cast("string")
        command = F.when(command_flag("payload"), q.START).when(~command_flag("payload"), q.CLOSE)
        kind = (F.when(topic == STATUS_A, q.A).when(topic == STATUS_B, q.B).when(topic == VALUE_C, q.C)
                .when(topic == VALUE_D, q.D).when(topic == CONTROL, command))
        if "_resume_kind" in log.columns:
            pair = F.col("_resume_pair_grp")
            kind = F.when(pair == AB, q.PAIR_AB).when(pair == CD, q.PAIR_CD).otherwise(kind)
            text = F.when(pair.isNotNull(), F.col("_resume_left.text")).otherwise(text)
            text2 = F.col("_resume_right.text")
        return log.select("key", "bucket", F.unix_micros("ts").alias("us"), *POSITION, kind.alias("kind"),
                          F.when(topic != CONTROL, text).alias("text"), text2.alias("text2"),
                          F.lit(None).cast("long").alias("since"))

    @cached_property
    def own_found(self) -> DataFrame:
        """Quads and what each bucket leaves, as ``operators.quads`` tells them."""
        keyed = self.mode != GLOBAL
        log = with_bucket(self.spark, self.log, self.plan, keyed)
        if self.only_cut is not None:
            log = log.where((F.col("bucket") > WHOLE) == F.lit(self.only_cut))
        cut = None
        if self.only_cut is not False and has_cuts(self.plan, keyed):
            several = in_cut_sequence(self.plan, keyed)
            if self.initial is not None:  # resumed rows may lie before the first bucket of theirs
                several |= F.col("_resume_kind").isNotNull()
            cut = self._events(log.where(several))
        return q.find_quads(self._events(log), keyed, shuffle_partitions(self.spark, self.plan.rows), cut)

    @cached_property
    def found(self) -> DataFrame:
        return self.own_found.persist(StorageLevel.MEMORY_AND_DISK)

    @staticmethod
    def _found_quads(found: DataFrame) -> DataFrame:
        return found.where(F.col("kind") == q.QUAD).select(
            "key", F.timestamp_micros("us").alias("ts"), *POSITION, F.col("text").alias("statusA"),
            F.col("text2").alias("statusB"), F.col("text3").alias("valueC"), F.col("text4").alias("valueD"),
            F.timestamp_micros("since").alias("oldest_input_ts"), "gate")

    # -- pairing by windows --------------------------------------------------
    @cached_property
    def reading_pairing(self) -> Pairing:
        """statusA with statusB and valueC with valueD, each in its own window order."""
        kept = None
        if self.persist and self.pairs_only:
            kept = F.col("cmd").isNotNull()
            if self.initial is not None:
                kept |= F.col("_resume_kind").isNotNull()
        return pair_latest(self.rows, self.keys, "bucket", "grp", "side", "item", ORDER,
                           prefix="p1_", persist=self.persist, cut=self.cut, kept=kept)

    @cached_property
    def pairs_and_commands(self) -> DataFrame:
        """Completed reading pairs and control commands, in one (key, bucket) order.

        Selected from the paired rows by a filter, so the partitioning is kept;
        the gate is computed here, in the same window pass as the quad pairing.
        """
        r = self.reading_pairing.rows
        if "_resume_kind" in r.columns:
            resumed = F.col("_resume_kind") == F.lit("pair")
            is_pair = F.col("p1_emit") | F.coalesce(resumed, F.lit(False))
            left = F.when(resumed, F.col("_resume_left")).otherwise(F.col("p1_left"))
            right = F.when(resumed, F.col("_resume_right")).otherwise(F.col("p1_right"))
            grp = F.coalesce(F.col("_resume_pair_grp"), F.col("grp"))
        else:
            is_pair = F.col("p1_emit")
            left, right, grp = F.col("p1_left"), F.col("p1_right"), F.col("grp")
        inputs = [F.concat(left.getField("inputs"), right.getField("inputs")).alias("inputs")
                  ] if self.trace else []
        both = r.where(is_pair | F.col("cmd").isNotNull()).select(
            *self.keys, "bucket", "key", *ORDER, "cmd",
            F.when(is_pair, F.lit(QUAD)).alias("qgrp"),
            F.when(is_pair, F.when(grp == F.lit(CD), 1).otherwise(0)).alias("qside"),
            F.when(is_pair, F.struct(
                left.getField("text").alias("x"), right.getField("text").alias("y"),
                F.least(left.getField("ts"), right.getField("ts")).alias("min_ts"),
                *inputs))
            .alias("qitem"))
        return (both.withColumn("gate_in", running_last("cmd", self.keys, "bucket", ORDER))
                .withColumn("_bucket_cmd", bucket_last("cmd", self.keys, "bucket", ORDER)))

    @cached_property
    def quad_pairing(self) -> Pairing:
        return pair_latest(self.pairs_and_commands, self.keys, "bucket", "qgrp", "qside", "qitem",
                           ORDER, [QUAD], prefix="p2_", persist=self.persist, cut=self.cut)

    @cached_property
    def quads(self) -> DataFrame:
        """All quads before gating, with their oldest input time."""
        return self.traced_quads if self.trace else self._found_quads(self.found).drop("gate")

    @cached_property
    def traced_quads(self) -> DataFrame:
        """All quads with the records of their readings and the in-bucket gate."""
        return self.quad_pairing.rows.where(F.col("p2_emit")).select(
            *self.keys, "bucket", "key", *ORDER,
            F.col("p2_left.x").alias("statusA"), F.col("p2_left.y").alias("statusB"),
            F.col("p2_right.x").alias("valueC"), F.col("p2_right.y").alias("valueD"),
            F.least("p2_left.min_ts", "p2_right.min_ts").alias("oldest_input_ts"),
            "gate_in", F.concat("p2_left.inputs", "p2_right.inputs").alias("inputs"))

    # -- gate --------------------------------------------------------------
    @cached_property
    def gate_carry(self) -> DataFrame:
        """Per key and bucket, the latest command of earlier buckets."""
        return bucket_carry(self.quad_pairing.windowed.where(self.cut), "cmd", self.keys, "bucket", ORDER,
                            out="gate_carry", bucket_last_col="_bucket_cmd")

    @cached_property
    def quads_with_gate(self) -> DataFrame:
        """Quads with ``gate``: whether the gate is open when each one completes."""
        if self.trace:
            quads = reduce(DataFrame.unionByName, [part.own_quads for part in self.parts or [self]])
        else:
            quads = self._found_quads(self.found)
            if self.mode != BROADCAST:
                return quads
        if self.mode == BROADCAST:
            quads = self.shared_gate(quads.drop("gate"), self.commands)
        return quads.persist(StorageLevel.MEMORY_AND_DISK)

    @property
    def own_quads(self) -> DataFrame:
        """Quads with the ``gate`` that the commands of their own key set."""
        if not self.trace:
            return self._found_quads(self.own_found)
        quads = self.traced_quads.join(self.gate_carry, on=[*self.keys, "bucket"], how="left")
        return quads.withColumn("gate", F.coalesce("gate_in", "gate_carry", F.lit(False))).drop(
            *self.keys, "bucket", "gate_in", "gate_carry")

    @cached_property
    def commands(self) -> DataFrame:
        """The control commands of all keys: position and ``cmd`` (true opens the gate)."""
        log = self.log.where(F.col("topic") == CONTROL).withColumn("cmd", command_flag("payload"))
        return log.where(F.col("cmd").isNotNull()).select(*ORDER, "cmd").distinct()

    def shared_gate(self, quads: DataFrame, commands: DataFrame) -> DataFrame:
        """Add ``gate`` to quads of this job: whether the gate that all keys share is open."""
        first, last = self._time_range
        return within_intervals(quads, open_intervals(commands, "cmd", ORDER, first or 0, last or 0), ORDER, "gate")

    @cached_property
    def _time_range(self) -> tuple[int | None, int | None]:
        """The first and last microsecond with a record that has a value."""
        return tuple(self.records.where(F.col("value").isNotNull()).agg(
            F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first())

    @cached_property
    def gated(self) -> DataFrame:
        """Quads that complete while the gate is open (raw text)."""
        return self.quads_with_gate.where(F.col("gate"))

    # -- parse and rule ----------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        """Gated quads with typed fields (null where text is bad) and ``parsed``."""
        return typed_quads(self.gated, ["key", *ORDER, "oldest_input_ts"])

    @cached_property
    def ruled(self) -> DataFrame:
        """Fully parsed gated quads with ``branch`` and ``result`` (zeros kept)."""
        return with_rule(self.parsed)

    @cached_property
    def results(self) -> DataFrame:
        """The job's output: nonzero results of fully parsed gated quads."""
        cols = RESULT_COLUMNS if self.mode != GLOBAL else RESULT_COLUMNS[1:]
        return self.ruled.where(F.col("result") != 0.0).select(*cols)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Gated quads holding text that does not parse, with the fields at fault."""
        return bad_fields(self.parsed, ["key", *ORDER])

    @cached_property
    def null_values(self) -> DataFrame:
        """Distinct records without a value, which take no part in the job."""
        return (self.records.where(F.col("value").isNull()).dropDuplicates(list(POSITION))
                .select(utf8_text("key").alias("key"), F.col("timestamp").alias("ts"), *POSITION))

    # -- end state ---------------------------------------------------------
    @cached_property
    def held_state(self) -> DataFrame:
        """Per key with records: held readings, held pair and gate after the last record."""
        kind = F.col("kind")

        def text(of: int) -> Column:
            return F.max(F.when(kind == of, F.col("text")))

        def pair(of: int, x: str, y: str) -> Column:
            return F.max(F.when(kind == of, F.struct(F.col("text").alias(x), F.col("text2").alias(y))))

        key = F.col("key") if self.keys else F.lit(None).cast("string")
        left = (self.found.where(kind != q.QUAD).groupBy(key.alias("key"), "bucket")
                .agg(text(q.A).alias("held_a"), text(q.B).alias("held_b"), text(q.C).alias("held_c"),
                     text(q.D).alias("held_d"), pair(q.PAIR_AB, "statusA", "statusB").alias("held_ab"),
                     pair(q.PAIR_CD, "valueC", "valueD").alias("held_cd"),
                     F.max(F.when(kind.isin(q.START, q.CLOSE), kind == q.START)).alias("_last_cmd")))
        out = left.groupBy("key").agg(F.max_by(F.struct(*left.columns[2:]), "bucket").alias("_left")).select("key", "_left.*")
        last = F.col("_last_cmd")
        if self.mode == BROADCAST:  # every command governs every key
            last = self.commands.agg(F.max_by("cmd", F.struct(*ORDER))).scalar()
        return out.select(
            "key", "held_a", "held_b", "held_c", "held_d", "held_ab", "held_cd",
            F.coalesce(last, F.lit(False)).alias("gate_open"))

    # -- resume ------------------------------------------------------------
    def _resume_rows(self) -> DataFrame:
        """Synthetic rows that put held items and gates before every record.

        One scan of the snapshot: each state row expands into at most one held
        reading per pairing, one held pair and one gate command. A pairing
        whose two sides are both held starts empty.
        """
        s = self.initial.state
        ts = F.lit(_RESUME_TS).cast("timestamp")
        text_pair = "struct<text:string,ts:timestamp>"

        def entry(when, topic, position, payload, kind, grp=None, left=None, right=None,
                  pair_grp=None):
            none_pair = F.lit(None).cast(text_pair)
            return F.when(when, F.struct(
                F.lit(topic).alias("topic"), F.lit(position).cast("int").alias("partition"),
                F.lit(position).cast("long").alias("offset"),
                payload.cast("string").alias("payload"), F.lit(kind).alias("_resume_kind"),
                (F.lit(grp) if grp else F.lit(None)).cast("string").alias("_resume_grp"),
                (left if left is not None else none_pair).alias("_resume_left"),
                (right if right is not None else none_pair).alias("_resume_right"),
                (F.lit(pair_grp) if pair_grp else F.lit(None)).cast("string")
                .alias("_resume_pair_grp")))

        def one(col, other):
            return F.col(col).isNotNull() & F.col(other).isNull()

        def held(text):
            return F.struct(text.alias("text"), ts.alias("ts"))

        no_text = F.lit(None)
        entries = F.array(
            entry(one("held_a", "held_b"), STATUS_A, -1, F.col("held_a"), "single", AB),
            entry(one("held_b", "held_a"), STATUS_B, -1, F.col("held_b"), "single", AB),
            entry(one("held_c", "held_d"), VALUE_C, -1, F.col("held_c"), "single", CD),
            entry(one("held_d", "held_c"), VALUE_D, -1, F.col("held_d"), "single", CD),
            entry(one("held_ab", "held_cd"), STATUS_B, -2, no_text, "pair",
                  left=held(F.col("held_ab.statusA")), right=held(F.col("held_ab.statusB")),
                  pair_grp=AB),
            entry(one("held_cd", "held_ab"), VALUE_D, -2, no_text, "pair",
                  left=held(F.col("held_cd.valueC")), right=held(F.col("held_cd.valueD")),
                  pair_grp=CD),
            entry(F.col("gate_open").isNotNull(), CONTROL, -3,
                  F.when(F.col("gate_open"), F.lit("start")).otherwise(F.lit("close")), "gate"))
        rows = s.select("key", F.explode(entries).alias("_e")).where(F.col("_e").isNotNull())
        return rows.select("key", ts.alias("ts"), "_e.*")
