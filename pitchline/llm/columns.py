"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def document_bytes(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the whole text as UTF-8 bytes; a null text is empty. Other columns are left out."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
    )


def _array(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)


def map_batches(
    df: DataFrame, make: Callable[[pa.RecordBatch], dict[str, list]], schema: str, rows: int = 1000
) -> DataFrame:
    """Apply ``make`` to ``df``, at most ``rows`` rows at a time; it returns one list or array per output column."""
    target = df.sparkSession.createDataFrame([], schema).schema
    names = target.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(target)
        for batch in (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows)):
            made = make(batch)
            yield pa.RecordBatch.from_arrays(
                [_array(made[n], arrow.field(n).type) for n in names], schema=arrow
            )

    return df.mapInArrow(run, target)
