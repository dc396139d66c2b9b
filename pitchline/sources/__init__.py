"""Readers and sinks."""

from pitchline.sources.layouts import LAYOUTS, NATURAL_KEYS
from pitchline.sources.readers import (
    bind_layout,
    dataset_path,
    read_csv_permissive,
    read_dataset,
    read_parquet,
    read_raw,
    read_source,
    read_table,
)
from pitchline.sources.sinks import (
    KeyViolation,
    append_table,
    merge_by_key,
    overwrite_merging_schema,
    publish_table,
    replace_table,
    upsert,
    write_parquet,
)

__all__ = [
    "LAYOUTS",
    "NATURAL_KEYS",
    "KeyViolation",
    "append_table",
    "bind_layout",
    "dataset_path",
    "merge_by_key",
    "overwrite_merging_schema",
    "publish_table",
    "read_csv_permissive",
    "read_dataset",
    "read_parquet",
    "read_raw",
    "read_source",
    "read_table",
    "replace_table",
    "upsert",
    "write_parquet",
]
