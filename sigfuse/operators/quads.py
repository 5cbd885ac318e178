"""Quads of readings and their gate, in one pass over rows in record order.

``pairing`` tells what became of every reading. Most jobs only need the quads and what is
held at the end; for those, this module applies the same rule to Arrow batches of a
shuffled and sorted log, and returns a fraction of its rows.

Rows are events: readings, gate commands, and what an earlier part of the sequence left
held. A sequence that is cut into buckets is passed twice. What a bucket leaves depends on
what it starts from only by its *shape*: which side of each pairing is held. The first pass
tells for each shape what the bucket would leave; from that follows what each bucket starts
from, one after the other, and the second pass begins with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.session import ship_package

# Kinds of events. The left side of each pairing is even and its right side follows it.
A, B, C, D, START, CLOSE, PAIR_AB, PAIR_CD = range(8)
#: Kinds of the rows that only a pass gives: a quad, and one row for each bucket with events.
QUAD, PRESENT = 8, 9
NOTHING = -1

EVENT = """key string, bucket long, us long, topic string, partition int, offset long, kind int,
           text string, text2 string, since long"""
FOUND = f"{EVENT}, text3 string, text4 string, gate boolean"
_LEFT = """key string, bucket long, gate int,
           ends array<array<struct<kind: int, text: string, text2: string, since: long>>>"""
_END = pa.struct([("kind", pa.int32()), ("text", pa.string()), ("text2", pa.string()), ("since", pa.int64())])
_EVENT = pa.schema([("key", pa.string()), ("bucket", pa.int64()), ("us", pa.int64()), ("topic", pa.string()),
                    ("partition", pa.int32()), ("offset", pa.int64()), ("kind", pa.int32()), ("text", pa.string()),
                    ("text2", pa.string()), ("since", pa.int64())])
_ORDER = ["us", "topic", "partition", "offset"]
#: The first microsecond of year 1, before every record.
_FIRST_US = -62_135_596_800_000_000
_NEVER = np.iinfo(np.int64).max
#: What a bucket may start from: a reading of either pairing and a pair, each of them or nothing.
_SHAPES = list(product((NOTHING, A, B), (NOTHING, C, D), (NOTHING, PAIR_AB, PAIR_CD)))


# -- the rule ------------------------------------------------------------------
def _pair(group: np.ndarray, side: np.ndarray, since: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pair the latest unconsumed items of two sides, in order and within each group.

    Returns the places of the items that complete a pair, of its left and its right item,
    its oldest time, and the places of the items held at the end of a group.
    """
    at = np.arange(len(side))
    border = group[1:] != group[:-1]
    starts = np.append(True, border | (side[1:] == side[:-1]))[:len(side)]
    odd = (at - np.maximum.accumulate(np.where(starts, at, 0))) % 2 == 1
    done = np.flatnonzero(odd)
    left = np.where(side[done] == 0, done, done - 1)
    held = np.flatnonzero(np.append(border, True)[:len(side)] & ~odd)
    return done, left, 2 * done - 1 - left, np.minimum(since[done], since[done - 1]), held


def fuse(group: np.ndarray, kind: np.ndarray, since: np.ndarray) -> tuple[tuple, tuple]:
    """The quads of the events of whole groups, and what each group leaves held.

    Quads are the places of their completing events and of their four texts, and their
    oldest time. What is held is the place of its last event, its kind, the places of its
    two texts and its oldest time. The second text of event ``i`` of ``n`` is at ``n + i``.
    """
    n, held, pairs = len(kind), [], []
    for first, pair in ((A, PAIR_AB), (C, PAIR_CD)):
        rows = np.flatnonzero((kind == first) | (kind == first + 1))
        done, left, right, oldest, rest = _pair(group[rows], kind[rows] - first, since[rows])
        pairs.append((rows[done], np.full(len(done), pair), rows[left], rows[right], oldest))
        rest = rows[rest]
        held.append((rest, kind[rest], rest, n + rest, since[rest]))
    given = np.flatnonzero((kind == PAIR_AB) | (kind == PAIR_CD))
    pairs.append((given, kind[given], given, n + given, since[given]))
    at, pair, x, y, oldest = (np.concatenate(column) for column in zip(*pairs))
    order = np.argsort(at, kind="stable")
    at, pair, x, y, oldest = at[order], pair[order], x[order], y[order], oldest[order]
    done, ab, cd, quad_since, rest = _pair(group[at], pair - PAIR_AB, oldest)
    held.append((at[rest], pair[rest], x[rest], y[rest], oldest[rest]))
    return ((at[done], x[ab], y[ab], x[cd], y[cd], quad_since),
            tuple(np.concatenate(column) for column in zip(*held)))


# -- batches of whole groups -----------------------------------------------------
def _changes(table: pa.Table, columns: list[str]) -> np.ndarray:
    """For each row but the first, whether it differs from the row before it."""
    out = np.zeros(max(len(table) - 1, 0), bool)
    for name in columns:
        column = table[name].combine_chunks()
        a, b = column[1:], column[:-1]
        out |= pc.fill_null(pc.not_equal(a, b), False).to_numpy(zero_copy_only=False)
        if column.null_count:
            out |= pc.xor(a.is_null(), b.is_null()).to_numpy(zero_copy_only=False)
    return out


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows again, so that no group is cut; copies of a record follow it and are left out."""
    def distinct(parts: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(parts).combine_chunks()
        return table.filter(pa.array(np.append(True, _changes(table, [*keys, *_ORDER]))))

    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        before = [waiting[-1].slice(len(waiting[-1]) - 1)] if waiting else []
        borders = np.flatnonzero(_changes(pa.concat_tables([*before, table]), keys)) + 1 - len(before)
        if len(borders):
            last = int(borders[-1])
            ready = [*waiting, table.slice(0, last)]
            yield distinct(ready)
            waiting = []
            table = table.slice(last)
        waiting.append(table)
    if waiting:
        yield distinct(waiting)


def _arrays(table: pa.Table, keys: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group number, kind and oldest time of each row, and the place of the last command so far (or -1)."""
    group = np.append(0, np.cumsum(_changes(table, keys)))
    kind = pc.fill_null(table["kind"], NOTHING).to_numpy()
    since = pc.coalesce(table["since"], table["us"]).to_numpy()
    command = np.maximum.accumulate(np.where((kind == START) | (kind == CLOSE), np.arange(len(kind)), -1))
    return group, kind, since, np.where(group[command] == group, command, -1)


def _found(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Quads with their gate, and what each group leaves, as events that a next one may start from."""
    for table in _whole_groups(batches, keys):
        group, kind, since, command = _arrays(table, keys)
        quads, held = fuse(group, kind, since)
        last = np.flatnonzero(np.append(group[1:] != group[:-1], True))
        switched = command[last][command[last] >= 0]
        gate = (command[quads[0]] >= 0) & (kind[command[quads[0]]] == START)

        def column(of_quads, of_held, of_switched, of_last) -> np.ndarray:
            return np.concatenate([np.broadcast_to(v, len(rows)) for v, rows in (
                (of_quads, quads[0]), (of_held, held[0]), (of_switched, switched), (of_last, last))])

        texts = pa.concat_arrays([table[c].combine_chunks() for c in ("text", "text2")])

        def text(*places) -> pa.Array:
            place = column(*places, -1, -1)
            return texts.take(pa.array(place, mask=place < 0))

        at = pa.array(column(quads[0], held[0], switched, last))
        rows = table.select(["key", "bucket", *_ORDER]).take(at).combine_chunks()
        out = {name: rows[name] for name in rows.column_names} | {
            "kind": pa.array(column(QUAD, held[1], kind[switched], PRESENT).astype("int32")),
            "text": text(quads[1], held[2]), "text2": text(quads[2], held[3]),
            "since": pa.array(column(quads[5], held[4], since[switched], since[last])),
            "text3": text(quads[3], -1), "text4": text(quads[4], -1),
            "gate": pa.array(column(gate, False, False, False))}
        yield from pa.table(out).to_batches()


# -- sequences of several buckets ------------------------------------------------
def _lefts(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """What each bucket would leave, for every shape of what it may start from; texts it starts from are null."""
    for table in _whole_groups(batches, keys):
        group, kind, since, command = _arrays(table, keys)
        texts = [table["text"].combine_chunks(), table["text2"].combine_chunks()]
        borders = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
        out = []
        for start, end in zip(borders, borders[1:]):
            size = end - start + 3  # with the three that it may start from

            def text(place: int) -> str | None:
                second, row = divmod(int(place), size)
                return texts[second][start + row - 3].as_py() if row > 2 else None

            of_bucket = np.append([_NEVER] * 3, since[start:end])
            ends = []
            for shape in _SHAPES:
                held = fuse(np.zeros(size, int), np.append(shape, kind[start:end]), of_bucket)[1]
                ends.append([{"kind": int(k), "text": text(x), "text2": text(y), "since": int(s)}
                             for _, k, x, y, s in zip(*held)])
            gate = command[end - 1]
            out.append((table["key"][start].as_py(), table["bucket"][start].as_py(),
                        int(kind[gate]) if gate >= 0 else None, ends))
        key, bucket, gate, ends = zip(*out)
        yield pa.record_batch({"key": pa.array(key, pa.string()), "bucket": pa.array(bucket, pa.int64()),
                               "gate": pa.array(gate, pa.int32()), "ends": pa.array(ends, pa.list_(pa.list_(_END)))})


def _after(start: dict[int, dict], ends: list[dict]) -> dict[int, dict]:
    """What a bucket leaves, by pairing: its ``ends`` with the texts that it started from."""
    out = {}
    for end in ends:
        pair = end["kind"] >= PAIR_AB
        place = 2 if pair else end["kind"] // 2
        if end["text"] is None and (end["text2"] is None or not pair) and place in start:
            out[place] = start[place]  # still the same
            continue
        met = start.get(end["kind"] - PAIR_AB) if pair else None
        if met and None in (end["text"], end["text2"]):  # a reading from before is one side of the pair
            side = "text" if end["text"] is None else "text2"
            end = end | {side: met["text"], "since": min(end["since"], met["since"])}
        out[place] = end
    return out


def _starts(buckets: pa.Table) -> pa.Table:
    """The events that each bucket of a sequence but the first starts from."""
    held, gate, out = {}, None, []
    for row in buckets.sort_by("bucket").to_pylist():
        commands = [] if gate is None else [{"kind": gate, "text": None, "text2": None, "since": _FIRST_US}]
        out += [{"key": row["key"], "bucket": row["bucket"], "us": _FIRST_US, "topic": "", "partition": -1,
                 "offset": event["kind"]} | event for event in [*held.values(), *commands]]
        shape = tuple(held[place]["kind"] if place in held else NOTHING for place in range(3))
        held = _after(held, row["ends"][_SHAPES.index(shape)])
        gate = gate if row["gate"] is None else row["gate"]
    return pa.Table.from_pylist(out, _EVENT)


def find_quads(events: DataFrame, keyed: bool, tasks: int, cut: DataFrame | None = None) -> DataFrame:
    """All quads of ``events`` with their gate, and what every bucket leaves, as told by ``kind``.

    A sequence is a key, or all rows unless ``keyed``. ``cut`` has the events of the
    sequences with several buckets, if there are any.
    """
    ship_package(events.sparkSession)
    keys = ["key", "bucket"] if keyed else ["bucket"]

    def passed(rows: DataFrame, function, schema: str) -> DataFrame:
        return (rows.repartition(tasks, *keys).sortWithinPartitions(*keys, *_ORDER)
                .mapInArrow(partial(function, keys=keys), schema))

    if cut is not None:
        lefts = passed(cut, _lefts, _LEFT)
        if not keyed:
            lefts = lefts.withColumn("key", F.lit(None).cast("string"))
        events = events.unionByName(lefts.groupBy("key").applyInArrow(_starts, EVENT))
    return passed(events, _found, FOUND)
