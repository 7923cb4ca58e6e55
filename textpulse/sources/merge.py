"""Stored tables with one row per key, changed by merging.

A store is a folder that holds one or more named tables.  Every table is cut
into numbered parts by a rule of its key (an hour, or a hash).  A merge reads
only the parts that its new rows fall into, writes these parts anew in a fresh
folder, and then adds one small commit record that names the current folder of
every part of every table.  Readers follow the latest record, so they see all of
a merge or nothing of it; a run that stops before its record leaves unused files
and no other trace.

Give each merge a ``step`` (such as a micro-batch id) if it may be repeated: a
step equal to the last one recorded is skipped.  A store has one writer at a
time.  Files that no record names any more are left for the owner to delete.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textpulse.sources.tables import check_schema, materialize, read_if_exists

PART = "part"
HASH_PARTS = 64


class ConcurrentMergeError(RuntimeError):
    """Two runs wrote a store at the same time."""


@dataclass
class Merge:
    """New rows for one table: how to find their part, and how rows of equal keys become one.

    ``combine`` holds one aggregate for each column that isn't a key, named and
    typed as that column.
    """

    rows: DataFrame
    keys: list[str]
    combine: list[Column]
    part: Column


@dataclass
class Commit:
    """The latest commit record: its number, its step and each table's parts with their folders."""

    number: int = 0
    step: str | None = None
    tables: dict[str, dict[str, str]] = field(default_factory=dict)


def hash_part(*keys: str) -> Column:
    """Part number from the hash of a key."""
    return F.pmod(F.xxhash64(*keys), F.lit(HASH_PARTS)).cast("int")


def hour_part(wall_clock: str) -> Column:
    """Part number from the date and hour of a time without a zone."""
    return F.coalesce(F.unix_date(F.to_date(wall_clock)) * 24 + F.hour(wall_clock), F.lit(-1)).cast("int")


def last_commit(spark: SparkSession, store: str) -> Commit:
    """The record that readers follow; an empty one for a new store."""
    records = read_if_exists(spark, f"{store}/commits", "value string")
    files = [] if records is None else records.inputFiles()  # lists the files and opens none
    numbers = [int(re.search(r"/number=(\d+)/", file)[1]) for file in files]
    if not numbers:
        return Commit()
    latest = [file for file, number in zip(files, numbers) if number == max(numbers)]
    if len(latest) > 1:
        raise ConcurrentMergeError(f"{store} has several records of number {max(numbers)}")
    return Commit(max(numbers), **json.loads(spark.read.text(latest[0]).first().value))


def add_record(spark: SparkSession, store: str, commit: Commit) -> None:
    """Write a commit record: one file, which appears at once."""
    text = json.dumps({"step": commit.step, "tables": commit.tables})
    spark.createDataFrame([(text, commit.number)], "value string, number int").coalesce(1).write.mode(
        "append").partitionBy("number").text(f"{store}/commits")


def read_merged(spark: SparkSession, store: str, table: str, schema: StructType | str,
                parts: set[int] | None = None, commit: Commit | None = None) -> DataFrame:
    """A table's current rows, one per key, from all or some of its parts; ``schema`` serves a table without rows."""
    folders = (commit or last_commit(spark, store)).tables.get(table, {})
    wanted = [f"{store}/{folder}/{PART}={part}" for part, folder in folders.items() if parts is None or int(part) in parts]
    return spark.read.parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def parts_of(rows: DataFrame, part: Column) -> set[int]:
    """The numbers of the parts that rows fall into."""
    return {row[0] for row in rows.select(part.alias(PART)).distinct().collect()}


def commit_parts(spark: SparkSession, store: str, changes: dict[str, tuple[DataFrame, Column, set[int]]],
                 last: Commit, step: str | None = None) -> None:
    """Replace whole parts of tables in one step: table -> (all rows of these parts, part rule, part numbers).

    A part without rows disappears from its table.
    """
    run = f"{last.number + 1:08d}-{uuid.uuid4().hex[:12]}"
    tables = {name: dict(parts) for name, parts in last.tables.items()}
    for name, (rows, part, touched) in changes.items():
        if not touched:
            continue
        folder = f"{name}/{run}"
        # A large part is split over several tasks, small ones share a task.
        rows.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(f"{store}/{folder}")
        kept = {part: old for part, old in tables.get(name, {}).items() if int(part) not in touched}
        filled = {re.search(rf"/{PART}=(-?\d+)/", file)[1]
                  for file in spark.read.schema(rows.schema).parquet(f"{store}/{folder}").inputFiles()}
        tables[name] = kept | dict.fromkeys(filled, folder)
    add_record(spark, store, Commit(last.number + 1, step, tables))


def merge(spark: SparkSession, store: str, merges: dict[str, Merge], step: str | None = None) -> bool:
    """Merge new rows into the store's tables by key, in one commit; False if ``step`` was the last one done."""
    last = last_commit(spark, store)
    if step is not None and step == last.step:
        return False
    changes = {}
    for name, change in merges.items():
        new = materialize(change.rows.groupBy(*change.keys).agg(*change.combine))
        touched = parts_of(new, change.part)
        old = read_merged(spark, store, name, new.schema, touched, last)
        check_schema(new.schema, old.schema, f"table {name} of {store}")
        changes[name] = old.unionByName(new).groupBy(*change.keys).agg(*change.combine), change.part, touched
    commit_parts(spark, store, changes, last, step)
    return True
