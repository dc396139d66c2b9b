"""Readers: raw files and tables, bound by column name to a declared layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from pitchline.functions.labels import digits_to_int_sql
from pitchline.sources.layouts import MINUTE_COLUMNS

CORRUPT_COLUMN = "_corrupt_record"


def dataset_path(data_dir: str, name: str) -> str:
    """Location of a dataset stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with its own schema."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view."""
    return spark.table(name)


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored dataset of a data folder."""
    return read_parquet(spark, dataset_path(data_dir, name))


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a CSV file's header row."""
    return spark.read.option("header", True).option("escape", "\\").csv(path).columns


def read_csv_permissive(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV with every column as text, keeping malformed rows.

    A row with too few or too many fields keeps its raw text in ``_corrupt_record``.
    Columns are named from the header, so a reordered header still binds by name.
    """
    names = csv_header(spark, path)
    schema = StructType(
        [StructField(n, StringType(), True) for n in names]
        + [StructField(CORRUPT_COLUMN, StringType(), True)]
    )
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", "\\")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("enforceSchema", False)
        .csv(path)
    )


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a source file as it is: CSV (all text, malformed rows kept) or Parquet."""
    if path.lower().rstrip("/").endswith(".csv"):
        return read_csv_permissive(spark, path)
    return read_parquet(spark, path)


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _typed_sql(raw_types: dict[str, str], field: StructField) -> tuple[str, str | None]:
    """SQL of the typed value of one layout column and, when the cast can fail, a failure test."""
    target = field.dataType.simpleString()
    if field.name not in raw_types:
        return f"CAST(NULL AS {target})", None
    src = _ident(field.name)
    if field.name in MINUTE_COLUMNS and isinstance(field.dataType, IntegerType):
        return digits_to_int_sql(src), None
    if raw_types[field.name] == target:
        return src, None
    typed = f"try_cast({src} AS {target})"
    return typed, f"({src} IS NOT NULL AND {typed} IS NULL)"


def bind_layout(
    raw: DataFrame, layout: StructType, keep_corrupt: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Select the layout's columns by name with the layout's types.

    Missing columns become typed nulls; extra columns are dropped. Minute columns
    take the value of trimmed digit text and null otherwise. With ``keep_corrupt``,
    ``_corrupt_record`` holds the raw row as JSON text when a value cannot be read
    under the layout (or the reader's own raw text for malformed CSV lines).
    ``carry`` columns pass through unchanged. The whole projection is handed to
    Spark as one list of SQL expressions.
    """
    raw_types = dict(raw.dtypes)
    exprs = []
    failures = []
    for field in layout.fields:
        value, failed = _typed_sql(raw_types, field)
        exprs.append(f"{value} AS {_ident(field.name)}")
        if failed is not None:
            failures.append(failed)
    if keep_corrupt:
        raw_cols = [c for c in raw_types if c != CORRUPT_COLUMN and c not in carry and c != "_metadata"]
        unreadable = " OR ".join(failures) if failures else "FALSE"
        as_json = "to_json(named_struct(" + ", ".join(
            f"'{c}', CAST({_ident(c)} AS STRING)" for c in raw_cols
        ) + "))"
        reader = _ident(CORRUPT_COLUMN) if CORRUPT_COLUMN in raw_types else "CAST(NULL AS STRING)"
        exprs.append(f"coalesce({reader}, CASE WHEN {unreadable} THEN {as_json} END) AS {CORRUPT_COLUMN}")
    return raw.selectExpr(*exprs, *[_ident(c) for c in carry])


def read_source(spark: SparkSession, path: str, layout: StructType, keep_corrupt: bool = False) -> DataFrame:
    """Read a source file under a layout, binding columns by header name."""
    return bind_layout(read_raw(spark, path), layout, keep_corrupt=keep_corrupt)
