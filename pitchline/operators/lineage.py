"""Bronze-layer operators: lineage columns, row hashes and the quarantine split."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions.labels import timestamp_sql
from pitchline.sources.readers import CORRUPT_COLUMN

NULL_TOKEN = "~"


def row_hash_sql(cols: Sequence[str], null_safe: bool = True) -> str:
    """MD5 (32 lowercase hex characters) over the given columns in order.

    With ``null_safe`` every value is written as ``<length>:<text>`` and a null as
    ``~``, so two rows share a hash exactly when all values are equal, nulls
    included, and moving a null changes the hash. ``null_safe=False`` gives the
    plain pipe-joined form, in which nulls are skipped.
    """
    texts = [f"CAST(`{c}` AS STRING)" for c in cols]
    if not null_safe:
        return f"md5(concat_ws('|', {', '.join(texts)}))"
    parts = [f"coalesce(concat(CAST(length({t}) AS STRING), ':', {t}), '{NULL_TOKEN}')" for t in texts]
    return f"md5(concat_ws('|', {', '.join(parts)}))"


def row_hash(cols: Sequence[str], null_safe: bool = True) -> Column:
    return F.expr(row_hash_sql(cols, null_safe))


def add_lineage(df: DataFrame, batch_id: str, now: datetime, source_file: Column | str | None = None) -> DataFrame:
    """Add ``_ingestion_timestamp`` (one run time), ``_source_file`` and ``_batch_id``."""
    if source_file is None:
        source = F.input_file_name()
    elif isinstance(source_file, str):
        source = F.lit(source_file)
    else:
        source = source_file
    return df.withColumns(
        {
            "_ingestion_timestamp": F.expr(timestamp_sql(now)),
            "_source_file": source,
            "_batch_id": F.lit(batch_id),
        }
    )


def quarantine_reason(key: str = "match_id") -> Column:
    """'unreadable' for rows that failed to parse, 'null_match_id' for keyless rows, else null."""
    return F.expr(
        f"CASE WHEN {CORRUPT_COLUMN} IS NOT NULL THEN 'unreadable' WHEN `{key}` IS NULL THEN 'null_{key}' END"
    )


def split_quarantine(parsed: DataFrame, key: str = "match_id") -> tuple[DataFrame, DataFrame]:
    """Clean rows (without ``_corrupt_record``) and held-back rows (with a reason).

    ``parsed`` should be materialised (a written table) when it comes from a CSV
    parse: malformed-row detection depends on the columns a query reads.
    """
    reason = quarantine_reason(key)
    clean = parsed.filter(reason.isNull()).drop(CORRUPT_COLUMN)
    held = parsed.filter(reason.isNotNull()).withColumn("reason", reason)
    return clean, held
