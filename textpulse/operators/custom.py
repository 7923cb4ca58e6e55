"""User code on rows: flat maps with event time and window, and per-row client calls.

Both run user Python inside executors through ``mapInPandas`` (Arrow
batches), so Spark still partitions and schedules the work; the user code
sees one batch or one row at a time, never a whole table.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

import textpulse

# Executors may not have this package installed; user code defined in it is
# shipped by value with the task instead of being imported there.
cloudpickle.register_pickle_by_value(textpulse)


def flat_map_rows(df: DataFrame, fn: Callable[[dict[str, Any]], Iterable[dict[str, Any]]],
                  schema: StructType | str, ts_col: str | None = None, window: str | None = None) -> DataFrame:
    """Turn each row into zero or more rows with user code.

    ``fn`` receives a row as a dict (with ``window_start`` and ``window_end``
    added when ``ts_col`` and ``window`` are given) and yields dicts matching
    ``schema``.  Rows are streamed to Python in Arrow batches.
    """
    if ts_col is not None and window is not None:
        df = df.withColumn("_w", F.window(ts_col, window)).select(
            "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
        ).drop("_w")
    out_schema = schema if isinstance(schema, StructType) else _parse_schema(df, schema)
    names = out_schema.fieldNames()

    def run(batches: Iterator):
        import pandas as pd

        for pdf in batches:
            rows = [out for rec in pdf.to_dict("records") for out in fn(rec)]
            yield pd.DataFrame(rows, columns=names)

    return df.mapInPandas(run, out_schema)


def _parse_schema(df: DataFrame, ddl: str) -> StructType:
    return df.sparkSession.createDataFrame([], ddl).schema


def map_with_client(df: DataFrame, make_client: Callable[[], Any], call: Callable[[Any, Any], Any],
                    input_col: str, keep: list[str], result_type: str, max_in_flight: int = 20,
                    on_error: str = "capture", attempts: int = 1, wait: float = 1.0) -> DataFrame:
    """Call a client per row: set up once per partition, at most ``max_in_flight`` calls at once.

    ``make_client()`` runs once per partition (for example to open a
    connection or load a model); ``call(client, value)`` runs per row on a
    bounded thread pool.  With ``on_error="capture"`` a failing row gets
    NULL ``result`` and the error text in ``error``; with ``"raise"`` the
    task fails.  A failing call is made up to ``attempts`` times, after waits of
    ``wait`` seconds, then twice as long, and so on.  Output: ``keep`` columns,
    ``result`` and ``error``.
    """
    if on_error not in ("capture", "raise"):
        raise ValueError("on_error must be 'capture' or 'raise'")
    base = df.select(*keep, input_col)
    result_schema = _parse_schema(df, f"result {result_type}")
    schema = StructType([*[base.schema[c] for c in keep], result_schema["result"],
                         StructField("error", StringType())])

    def run(batches: Iterator):
        import pandas as pd

        client = make_client()

        def safe(value):
            for attempt in range(attempts):
                try:
                    return call(client, value), None
                except Exception as exc:
                    if attempt + 1 < attempts:
                        time.sleep(wait * 2 ** attempt)
                    elif on_error == "raise":
                        raise
                    else:
                        return None, f"{type(exc).__name__}: {exc}"

        with ThreadPoolExecutor(max_workers=max_in_flight) as pool:
            for pdf in batches:
                outcomes = list(pool.map(safe, pdf[input_col].tolist()))
                out = pdf[keep].copy()
                out["result"] = [o[0] for o in outcomes]
                out["error"] = [o[1] for o in outcomes]
                yield pd.DataFrame(out)
        close = getattr(client, "close", None)
        if callable(close):
            close()

    return base.mapInPandas(run, schema)
