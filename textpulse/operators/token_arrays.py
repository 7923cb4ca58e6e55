"""Look up and measure the tokens of whole texts, each text's tokens in one array.

Taking texts apart into a row per token is cheap, but putting them together
again sorts all tokens.  These functions keep each text in its row.  They work on
Arrow arrays, a batch of texts at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import textpulse
from textpulse.sources.tables import stored_table, work_path

# Executors may not have this package installed, so its functions travel with the task.
cloudpickle.register_pickle_by_value(textpulse)


def like(lists: pa.ListArray, values: pa.Array) -> pa.ListArray:
    """New values in lists as long as the given ones (none of them NULL)."""
    return pa.ListArray.from_arrays(pc.subtract(lists.offsets, lists.offsets[0]), values)


def running_sums(numbers: Column) -> Column:
    """For each array of integers (no NULLs), the sums of its entries up to and including each one."""
    def add(lists: pa.Array) -> pa.Array:
        sums = np.concatenate([[0], np.cumsum(lists.flatten().to_numpy(), dtype=np.int64)])
        starts = (lists.offsets.to_numpy() - lists.offsets[0].as_py())[:-1]
        before = np.repeat(sums[starts], lists.value_lengths().to_numpy())
        return like(lists, pa.array((sums[1:] - before).astype(np.int32)))

    return F.arrow_udf(add, "array<int>")(numbers)


def look_up(words: Column, lexicon: DataFrame) -> Column:
    """For each array of words (no NULLs), an array of structs with what a lexicon says of each word.

    ``lexicon`` has each ``term`` once, and any other columns, which are NULL for
    words that it lacks.  It is stored in the shared folder, and every task loads it.
    """
    table = work_path(lexicon.sparkSession, "lexicons")
    lexicon.write.parquet(table)
    facts = [field for field in lexicon.schema if field.name != "term"]
    names = [field.name for field in facts]

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = stored_table(table)
        terms, *columns = [known[name].combine_chunks() for name in ("term", *names)]
        for lists in batches:
            places = pc.index_in(lists.flatten(), terms)
            yield like(lists, pa.StructArray.from_arrays([column.take(places) for column in columns], names))

    kind = ",".join(f"{field.name}:{field.dataType.simpleString()}" for field in facts)
    return F.arrow_udf(find, f"array<struct<{kind}>>")(words)
