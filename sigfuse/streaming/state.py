"""What live jobs hold between micro-batches, saved as changes.

A micro-batch saves the state of the stations that it had records of, and nothing of
the others. Now and then all changes since the last time are merged into one table
with the state of every station. The positions of records already taken are kept alike.

Folders are used in turn: changes go where those of the last round lay, which a merged
table has taken up, and a merged table where the one before the last lay. So the saved
state grows with the stations, not with time, and a micro-batch that is run again
still finds all that it started from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.plans.fusion import BROADCAST, GLOBAL, InitialState
from sigfuse.sources.topics import utf8_text

#: Micro-batches after which their changes are merged.
MERGE_EVERY = 16

STATE = """key string, held_a string, held_b string, held_c string, held_d string,
           held_ab struct<statusA: string, statusB: string>, held_cd struct<valueC: string, valueD: string>,
           gate_open boolean, batch_id long"""


class Changes:
    """Rows that each micro-batch adds to or changes, in a folder of their own."""

    schema: str

    def __init__(self, spark: SparkSession, folder: str, merge_every: int = MERGE_EVERY):
        self.spark, self.folder, self.merge_every = spark, folder, merge_every

    def _changes(self, batch_id: int) -> str:
        return f"{self.folder}/changes-{batch_id % self.merge_every}"

    def _merged(self, merges: int) -> str:
        return f"{self.folder}/merged-{merges % 2}"

    def after(self, batches: int) -> DataFrame:
        """What there is after so many micro-batches."""
        merges = batches // self.merge_every
        paths = [self._merged(merges)] if merges else []
        return self._together(paths + [self._changes(b) for b in range(merges * self.merge_every, batches)])

    def _together(self, paths: list[str]) -> DataFrame:
        return self.merged(self.spark.read.schema(self.schema).parquet(*paths))

    def merged(self, rows: DataFrame) -> DataFrame:
        """The changes of several micro-batches as one table."""
        raise NotImplementedError

    def save(self, changes: DataFrame, batch_id: int) -> None:
        """Save the changes of a micro-batch; merge all changes when it is time."""
        changes.write.mode("overwrite").parquet(self._changes(batch_id))
        batches = batch_id + 1
        if batches % self.merge_every == 0:
            merges = batches // self.merge_every
            paths = [self._merged(merges - 1)] if merges > 1 else []
            paths += [self._changes(b) for b in range(batches - self.merge_every, batches)]
            self._together(paths).write.mode("overwrite").parquet(self._merged(merges))


class HeldStates(Changes):
    """The held state of each station, with the last micro-batch that changed it."""

    schema = STATE

    def merged(self, rows: DataFrame) -> DataFrame:
        return (rows.groupBy(F.col("key").alias("_key"))
                .agg(F.max_by(F.struct(*rows.columns), "batch_id").alias("row")).select("row.*"))

    def latest(self) -> DataFrame:
        """The state of each station after the last micro-batch."""
        return self.after(self.spark.read.parquet(f"{self.folder}/batches").first()[0])

    def for_batch(self, records: DataFrame, batch_id: int, mode: str) -> InitialState:
        """What the stations with ``records`` start a micro-batch from."""
        state = self.after(batch_id)
        if mode != GLOBAL:  # there all records are one sequence
            present = records.select(utf8_text("key").alias("_present")).distinct()
            gate = state.agg(F.max_by("gate_open", "batch_id")) if mode == BROADCAST else None
            state = state.join(present, F.col("key").eqNullSafe(F.col("_present")), "left_semi")
            if mode == BROADCAST:  # the shared gate is that of any station with the last records
                shared = self.spark.createDataFrame([(gate.first()[0],)], "gate_open boolean")
                state = state.drop("gate_open").unionByName(shared, allowMissingColumns=True)
        return InitialState(state.drop("batch_id"))

    def save(self, state: DataFrame, batch_id: int) -> None:
        """Save the state of the stations of a micro-batch."""
        super().save(state.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)
        self.spark.range(batch_id + 1, batch_id + 2).write.mode("overwrite").parquet(f"{self.folder}/batches")


class SeenPositions(Changes):
    """The record positions taken so far: one bit each, 64 neighbouring offsets to a row.

    Positions are never forgotten. As offsets follow one another, a row stands for up to
    64 records; scattered offsets take a row each.
    """

    schema = "topic string, partition int, block long, seen long"
    _block = ["topic", "partition", "block"]
    _bit = "shiftleft(1L, cast(offset & 63 AS int))"

    def merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self._block).agg(F.bit_or("seen").alias("seen"))

    def unseen(self, records: DataFrame, batch_id: int) -> DataFrame:
        """The records whose position arrives for the first time, each once."""
        new = (records.withColumn("block", F.shiftright("offset", 6)).repartition(*self._block)
               .dropDuplicates([*self._block, "offset"]))
        if batch_id:
            new = new.join(self.after(batch_id), self._block, "left").where(
                F.expr(f"seen IS NULL OR seen & {self._bit} = 0")).drop("seen")
        return new.drop("block").select(*records.columns)

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Remember the positions of the records of a micro-batch."""
        self.save(self.merged(records.select("topic", "partition", F.shiftright("offset", 6).alias("block"),
                                             F.expr(self._bit).alias("seen"))), batch_id)
