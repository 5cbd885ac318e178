"""Start the live job from its settings: ``python -m sigfuse.streaming.start live.properties``.

A settings file has a line ``name = value`` for each setting:

* ``broker.address``: the brokers (``host:port``, several joined by commas), or
  ``files:`` and a folder (or a pattern such as ``/data/records*``) of record files;
* ``table.address``: the database (a ``jdbc:`` address), or ``files:`` and a folder;
* ``table.name``, ``table.user`` and ``table.password``: for a database only;
* ``table.connections`` and ``table.batch``: connections at most and rows per insert (10 each);
* ``work.folder``: shared storage for checkpoints and for what cannot be stored.

The job publishes each result on the control topic and inserts the finite ones into the
table. Started again with the same settings, it goes on where it stopped.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sigfuse.plans.delivery import append_jdbc, publish_files, publish_kafka
from sigfuse.plans.fusion import GLOBAL
from sigfuse.plans.results_table import append_table, read_table
from sigfuse.session import build_session, scratch_path
from sigfuse.sources.tables import table_path
from sigfuse.streaming.jobs import read_kafka, read_record_files, start_fusion

FILES = "files:"
_BROKERS = re.compile(r"[^\s:,/]+:\d{1,5}(,[^\s:,/]+:\d{1,5})*")
_DATABASE = ("table.name", "table.user", "table.password")


class SettingsError(ValueError):
    """A setting is missing or unusable."""


@dataclass(frozen=True)
class Settings:
    """All that the live job needs to know."""

    broker: str
    table: str
    work: str
    connections: int
    batch: int
    database: Mapping[str, str]

    @classmethod
    def of(cls, given: Mapping[str, str]) -> Settings:
        """Check the settings; an error names the first that is missing or unusable."""
        known = ("broker.address", "table.address", "work.folder", "table.connections", "table.batch", *_DATABASE)
        for name in given:
            if name not in known:
                raise SettingsError(f"{name} is no setting; there are {', '.join(known)}")

        def text(name: str, usable: str = r".*\S.*") -> str:
            value = given.get(name, "").strip()
            if not value:
                raise SettingsError(f"{name} is missing")
            if not re.fullmatch(usable, value):
                raise SettingsError(f"{name} is unusable: {value!r}")
            return value

        def number(name: str) -> int:
            return int(text(name, r"0*[1-9]\d{0,5}")) if name in given else 10

        broker = text("broker.address", rf"{FILES}.+|{_BROKERS.pattern}")
        table = text("table.address", rf"{FILES}.+|jdbc:.+")
        database = {} if table.startswith(FILES) else {name: text(name) for name in _DATABASE}
        return cls(broker, table, text("work.folder"), number("table.connections"), number("table.batch"), database)


def read_settings(path: str) -> dict[str, str]:
    """The settings in a file; empty lines and those that begin with ``#`` say nothing."""
    with open(path, encoding="utf-8") as lines:
        pairs = [line.partition("=") for line in map(str.strip, lines) if line and not line.startswith("#")]
    return {name.strip(): value.strip() for name, _, value in pairs}


def start(spark: SparkSession, settings: Settings, available_now: bool = False) -> StreamingQuery:
    """Start the live job: one sequence of all records, gated by every command."""
    work = settings.work.rstrip("/")
    if settings.broker.startswith(FILES):
        records = read_record_files(spark, settings.broker.removeprefix(FILES), None)
        publish = lambda messages, n: publish_files(messages, f"{work}/published", n)
    else:
        records = read_kafka(spark, settings.broker)
        publish = lambda messages, n: publish_kafka(messages, settings.broker)
    if settings.table.startswith(FILES):
        store = lambda rows, n: append_table(spark, rows, settings.table.removeprefix(FILES), n)
    else:
        name, user, password = (settings.database[x] for x in _DATABASE)
        store = lambda rows, n: append_jdbc(rows, settings.table, name, {"user": user, "password": password},
                                            settings.batch, settings.connections)
    return start_fusion(records, f"{work}/results", f"{work}/checkpoint", GLOBAL, available_now=available_now,
                        publish=publish, store=store)


def live_job_from_settings(spark: SparkSession, folder: str) -> DataFrame:
    """The live job on recorded topics, started from settings alone; its results table at the end."""
    table, work = scratch_path(spark, "live-table"), scratch_path(spark, "live-work")
    query = start(spark, Settings.of({"broker.address": f"{FILES}{table_path(folder, 'signal_records')}*",
                                      "table.address": FILES + table, "work.folder": work}), available_now=True)
    query.awaitTermination()
    return read_table(spark, table)


if __name__ == "__main__":
    if len(sys.argv) != 2:
        sys.exit(__doc__)
    try:
        checked = Settings.of(read_settings(sys.argv[1]))
    except (OSError, SettingsError) as error:
        sys.exit(f"The live job was not started: {error}")
    start(build_session(checkpoint_dir=checked.work), checked).awaitTermination()
