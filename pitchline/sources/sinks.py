"""Sinks: Parquet folders and catalog tables, with replace, schema-merging and upsert modes.

A catalog table is an external Parquet table under the storage root
(``spark.pitchline.storage.root``, by default a folder in the warehouse). Every write
goes to a folder of its own, which then becomes the next numbered version, and the newest
version is the table. So a write that fails halfway changes nothing, readers keep the rows
they began with, and two writers never touch each other's files. Tables are found by these
folders, not by the session's catalog, which may have forgotten them; the catalog entry is
renewed whenever it is needed. Earlier versions stay until their owner removes them.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.sources import versions
from pitchline.sources.scratch import intermediates, remove, stored, written

_registering = threading.Lock()


class KeyViolation(ValueError):
    """A source handed to an upsert has a null or repeated key."""


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Idempotent overwrite of a Parquet folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Write rows to a new version inside ``folder`` and read them back; earlier versions stay as they are."""
    path = _new_data(df, folder)
    versions.add(df.sparkSession, folder, path.rpartition("/")[2])
    return df.sparkSession.read.parquet(path)


def _new_data(df: DataFrame, folder: str) -> str:
    path = f"{folder}/all-{uuid.uuid4().hex}"
    written(df, path)
    return path


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the newest version in ``folder``."""
    number, path = versions.newest(spark, folder)
    if not number:
        raise LookupError(f"nothing has been written to {folder}")
    return spark.read.parquet(path)


ROOT_CONF = "spark.pitchline.storage.root"


def storage_root(spark: SparkSession) -> str:
    """Folder for Parquet outputs: ``spark.pitchline.storage.root`` or a folder in the warehouse."""
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/pitchline_files"


def table_location(spark: SparkSession, name: str) -> str:
    """Folder that holds the rows of catalog table ``name`` (``database.table``)."""
    database, _, table = name.rpartition(".")
    return f"{storage_root(spark).rstrip('/')}/tables/{database or 'default'}/{table}"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def _has_parts(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds a log, which is all that was ever added to it."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/part-*/_SUCCESS")
    return bool(pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern))


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the table has rows published by any session; if so, its catalog entry is renewed."""
    if spark.catalog.tableExists(name):
        return True
    folder = table_location(spark, name)
    if not versions.newest(spark, folder)[0] and not _has_parts(spark, folder):
        return False
    _register(spark, name)
    return True


def _register(spark: SparkSession, name: str) -> None:
    """Point the catalog entry at the table's newest version, or for a log at all of its parts."""
    if "." in name:
        ensure_namespace(spark, name.split(".")[0])
    with _registering:  # threads of one session share its catalog
        folder = table_location(spark, name)
        path = versions.newest(spark, folder)[1]
        where = f"LOCATION '{path}'" if path else f"OPTIONS (path '{folder}', recursiveFileLookup 'true')"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet {where}")


def replace_table(df: DataFrame, name: str) -> None:
    """Replace a catalog table's rows and schema, creating its namespace if missing."""
    spark = df.sparkSession
    write_version(df, table_location(spark, name))
    _register(spark, name)


def _build_on_newest(spark: SparkSession, name: str, make: Callable[[DataFrame | None], DataFrame]) -> None:
    """Publish what ``make`` returns for the newest version's rows, or for None if there is none.

    If another writer publishes a version meanwhile, the rows are made anew from that one.
    """
    folder = table_location(spark, name)
    while True:
        number, path = versions.newest(spark, folder)
        data = _new_data(make(spark.read.parquet(path) if path else None), folder)
        if versions.claim(spark, folder, number + 1, data.rpartition("/")[2]):
            return _register(spark, name)
        remove(spark, data)


def overwrite_merging_schema(df: DataFrame, name: str) -> None:
    """Replace rows; the published schema becomes the old columns plus the new ones."""
    spark = df.sparkSession

    def merged(before: DataFrame | None) -> DataFrame:
        if before is None:
            return df
        return spark.createDataFrame([], before.schema).unionByName(df, allowMissingColumns=True)

    _build_on_newest(spark, name, merged)


def check_source_keys(source: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Count null-key rows and rows repeating a key, in one aggregation."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    row = (
        source.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.max(any_null.cast("int")).alias("has_null"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("has_null") == 1, F.col("n"))), F.lit(0)).alias("null_rows"),
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).alias("repeats"),
        )
        .collect()[0]
    )
    return int(row["null_rows"]), int(row["repeats"])


def merge_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every source row plus every target row whose key has no source row (no deletes)."""
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(source[k])
        cond = c if cond is None else cond & c
    kept = target.join(source, cond, "left_anti")
    return kept.unionByName(source.select(*target.columns), allowMissingColumns=False)


def upsert(source: DataFrame, name: str, keys: Sequence[str]) -> None:
    """Upsert ``source`` into table ``name`` by ``keys``.

    Matched keys take all of the source row's values, new keys are inserted and no
    row is deleted. A source with a null key part or a repeated key is rejected and
    the target is left unchanged. Re-applying the same source gives the same table.
    If another writer publishes a version meanwhile, the merge is repeated on it, so both
    writers' rows stay.
    """
    spark = source.sparkSession
    with intermediates(spark):
        _upsert(spark, stored(source, "upsert"), name, keys)


def _upsert(spark: SparkSession, source: DataFrame, name: str, keys: Sequence[str]) -> None:
    null_rows, repeats = check_source_keys(source, keys)
    if null_rows or repeats:
        raise KeyViolation(
            f"upsert into {name} rejected: {null_rows} rows with a null key, {repeats} repeated keys"
        )

    def merged(before: DataFrame | None) -> DataFrame:
        return source if before is None else merge_by_key(before, source.select(*before.columns), keys)

    _build_on_newest(spark, name, merged)


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def set_properties(spark: SparkSession, name: str, properties: Mapping[str, str]) -> None:
    if properties:
        pairs = ", ".join(f"'{_quote(k)}' = '{_quote(str(v))}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({pairs})")


def set_comments(
    spark: SparkSession, name: str, table_comment: str | None, column_comments: Mapping[str, str]
) -> None:
    """Table and column comments; columns absent from the table are skipped."""
    if table_comment:
        spark.sql(f"COMMENT ON TABLE {name} IS '{_quote(table_comment)}'")
    present = set(spark.table(name).columns)
    for column, text in column_comments.items():
        if column in present:
            spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{column}` COMMENT '{_quote(text)}'")


def publish_table(
    df: DataFrame,
    name: str,
    mode: str = "full",
    keys: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
    table_comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
) -> int:
    """Write through replace, schema-merging replace or upsert; annotate; return the row count.

    ``mode``: ``replace`` (rows and schema), ``full`` (rows replaced, schema merged)
    or ``incremental`` (upsert by ``keys``).
    """
    spark = df.sparkSession
    if "." in name:
        ensure_namespace(spark, name.split(".")[0])
    if mode == "replace":
        replace_table(df, name)
    elif mode == "full":
        overwrite_merging_schema(df, name)
    elif mode == "incremental":
        if not keys:
            raise ValueError("incremental mode needs keys")
        upsert(df, name, keys)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    set_properties(spark, name, properties or {})
    set_comments(spark, name, table_comment, column_comments or {})
    return spark.table(name).count()


def append_table(df: DataFrame, name: str) -> None:
    """Add rows to a log table, creating it (and its namespace) on first use."""
    spark = df.sparkSession
    df.write.parquet(f"{table_location(spark, name)}/part-{uuid.uuid4().hex}")
    _register(spark, name)
