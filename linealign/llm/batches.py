"""Running a Python function over a table's rows, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linealign.session import new_work_dir

_ROWS = 256  # texts that a function gets at once, which bounds what it holds in memory


def map_columns(df: DataFrame, columns: list[str], function: Callable[..., dict[str, list]], schema: str | StructType) -> DataFrame:
    """Call ``function`` with the named columns of some rows as lists; it returns the new columns.

    The result may have more or fewer rows. Only the named columns reach
    Python, so the scan reads nothing else.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                out = function(*(column.to_pylist() for column in batch.slice(start, _ROWS).columns))
                yield pa.RecordBatch.from_pydict({field.name: out[field.name] for field in arrow}, schema=arrow)

    return df.select(*columns).mapInArrow(run, schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it from there.

    Later jobs then start from the table: nothing is computed twice, and the loss of an
    executor costs at most the work since.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_per_value(df: DataFrame, value: str, key: str, per_value: int) -> DataFrame:
    """About ``per_value`` rows of each value of a column with few values, the same ones in every run.

    Rows are chosen by a hash of ``key``; the size of the result does not grow with ``df``.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("_n"))
    draw: Column = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    return df.join(counts, value).where(draw * F.col("_n") < per_value).drop("_n")


def map_groups(df: DataFrame, key: str, function: Callable[[pa.Table, np.ndarray], dict[str, list]], schema: str) -> DataFrame:
    """Call ``function`` on whole groups of rows that share ``key``, many groups at a time.

    It gets a table sorted by ``key`` and the row where each group starts, then the number of
    rows. Small groups thus cost no call each. A group is held in memory, so callers see to
    it that groups are bounded.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None and not batch.num_rows:
                continue
            if batch is not None and held and held[-1][key][-1] == batch[key][-1]:
                held.append(batch)  # the same group goes on
                continue
            if not held and batch is None:
                return
            table = pa.Table.from_batches([*held, batch] if batch is not None else held)
            keys = table[key].combine_chunks().to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            whole = table.num_rows if batch is None else int(starts[-1])
            if whole:
                out = function(table.slice(0, whole), np.r_[starts[starts < whole], whole])
                yield pa.RecordBatch.from_pydict({field.name: out[field.name] for field in arrow}, schema=arrow)
            held = table.slice(whole).to_batches()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
