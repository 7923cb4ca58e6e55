"""Input tables, output tables and the shared work folder.

Inputs are Parquet tables named ``<root>/<name>.parquet``.  Outputs are
Parquet tables at a path, optionally registered in the session catalog.
Scratch output (written tables that cut lineage, streaming checkpoints) goes
under the cluster's shared ``spark.checkpoint.dir``; nothing is written to a
machine-local folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

import pyarrow as pa
from pyarrow.dataset import dataset
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textpulse.sources.schemas import MESSAGE_SCHEMA


class SchemaMismatchError(ValueError):
    """An existing table's columns differ from the expected schema."""


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def load_messages(spark: SparkSession, root: str, name: str = "feed_messages") -> DataFrame:
    """Read a message table with the fixed message schema (never inferred)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  Only a local-mode session without one gets a fresh
    scratch folder of its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return "/".join([shared_dir(spark), "textpulse", *parts, uuid.uuid4().hex])


def schema_signature(schema: StructType) -> list[tuple[str, str]]:
    """Column names, order and types, ignoring nullability."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is none; any other failure is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def existing_schema(spark: SparkSession, table: str | None = None, path: str | None = None) -> StructType | None:
    """Schema of a catalog table or a Parquet path, or None when it does not exist."""
    if table is not None and spark.catalog.tableExists(table):
        return spark.table(table).schema
    found = read_if_exists(spark, path) if path is not None else None
    return found.schema if found is not None else None


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared folder and read it back (one computation, no lineage)."""
    path = work_path(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_table(path: str) -> pa.Table:
    """A small Parquet table of the shared folder, read by Python code inside a task."""
    # Spark writes one slash after the scheme of a shared folder, where Arrow wants three.
    return dataset(re.sub(r"\Afile:/+", "file:///", path), format="parquet").to_table()


def check_schema(expected: StructType, found: StructType | None, what: str) -> None:
    """Raise :class:`SchemaMismatchError` when ``found`` exists and differs from ``expected``."""
    if found is not None and schema_signature(found) != schema_signature(expected):
        raise SchemaMismatchError(
            f"{what} has columns {schema_signature(found)}, expected {schema_signature(expected)}"
        )


def append_table(df: DataFrame, path: str, table: str | None = None) -> None:
    """Append rows to a Parquet table at ``path`` (created when missing), optionally catalogued."""
    df.write.mode("append").format("parquet").save(path)
    if table is not None and not df.sparkSession.catalog.tableExists(table):
        df.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")


def checked_append(df: DataFrame, table: str, path: str) -> DataFrame:
    """Append ``df`` to a catalogued table after checking its schema; return the rows added.

    Creates the database and the table (stored at ``path``) when missing.
    When the table exists, its column names, order and types must equal
    ``df``'s (nullability is ignored), otherwise nothing is written.
    """
    spark = df.sparkSession
    base = path.rstrip("/").rsplit("/", 1)[0]
    if "." in table:
        db = table.split(".")[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{base}/{db}.db'")
    check_schema(df.schema, existing_schema(spark, table, None if spark.catalog.tableExists(table) else path),
                 f"table {table}")
    # Materialised once so the rows appended and the rows returned are the
    # same result.
    staged = f"{base}/loads/{uuid.uuid4().hex}"
    df.write.parquet(staged)
    added = spark.read.parquet(staged)
    if spark.catalog.tableExists(table):
        added.write.insertInto(table)
    else:
        added.write.format("parquet").option("path", path).mode("append").saveAsTable(table)
    return added


def write_text_shards(df: DataFrame, path: str, column: str = "value", shards: int | None = None) -> None:
    """Write one line per row of ``column`` as text files (unsorted shards); a folder's files of earlier runs stay."""
    out = df.select(F.col(column).cast("string"))
    if shards is not None:
        out = out.repartition(shards)
    out.write.mode("append").text(path)
