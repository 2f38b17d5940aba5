"""Helpers the training-data operators share: stored steps, Arrow batches and their grouping."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from camwatch.session import scratch_dir

# Rows per Arrow batch: texts may be long, so a batch of the default 10,000 could outgrow a worker.
BATCH_ROWS = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, which cuts its lineage."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, function: Callable[[pa.RecordBatch], dict | None], schema: str) -> DataFrame:
    """Run ``function`` over Arrow batches; it returns the output columns, or None for no rows."""
    return map_stream(df, lambda batches: (out for out in map(function, batches) if out), schema)


def map_stream(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """As ``map_arrow``, for functions that see all batches of a partition in turn."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    fields = arrow_schema(spark, schema)

    def run(batches):
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays(
                [_array(columns[f.name], f.type) for f in fields], schema=fields)

    return df.mapInArrow(run, schema)


def arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))


def _array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, (pa.Array, pa.ChunkedArray)):
        values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, type=kind)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``keys`` as one table each; the partition must be sorted by them."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table[k].combine_chunks().to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(table.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), table.num_rows]
        if held and any(held[-1][k][-1].as_py() != table[k][0].as_py() for k in keys):
            yield pa.concat_tables(held)
            held = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            held.append(table.slice(start, end - start))
            if end < table.num_rows:
                yield pa.concat_tables(held) if len(held) > 1 else held[0]
                held = []
    if held:
        yield pa.concat_tables(held)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows end to end, and the rows' bounds in them; null counts as empty."""
    array = pc.fill_null(column, "").cast(pa.binary()).cast(pa.large_binary())
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[bounds[0]:bounds[-1]], bounds - bounds[0]


def row_slices(bounds: np.ndarray, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Runs of rows (first, end) of at most ``most_bytes``, or one longer row."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        end = int(np.searchsorted(bounds, bounds[first] + most_bytes, side="right")) - 1
        end = min(rows, max(end, first + 1))
        yield first, end
        first = end
