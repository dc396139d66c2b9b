"""The order of a table's versions: numbered entries, each of which one writer alone can make.

An entry is a small file in the table's folder that names the data of a version. It is
written under another name and then renamed to its number, which fails if the number is
taken. So of two writers that build on the same version one learns that it came second.
Distributed file systems rename in one step; in a local folder this holds for the
threads of one session.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

#: Folder of the entries; readers of the table skip names that begin with an underscore.
ENTRIES = "_versions"

_claiming = threading.Lock()


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def newest(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Number of the last version in ``folder`` and the folder of its data; 0 and None without one."""
    entries, files = _file_system(spark, f"{folder}/{ENTRIES}")
    if not files.exists(entries):
        return 0, None
    numbers = [int(f.getPath().getName()) for f in files.listStatus(entries) if f.getPath().getName().isdigit()]
    if not numbers:
        return 0, None
    stream = files.open(spark._jvm.org.apache.hadoop.fs.Path(entries, f"{max(numbers):012}"))
    try:
        return max(numbers), f"{folder}/{spark._jvm.org.apache.commons.io.IOUtils.toString(stream, 'UTF-8')}"
    finally:
        stream.close()


def claim(spark: SparkSession, folder: str, number: int, data: str) -> bool:
    """Make the data in sub-folder ``data`` version ``number``; false if another writer has that number."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    entries, files = _file_system(spark, f"{folder}/{ENTRIES}")
    files.mkdirs(entries)
    written = hadoop.Path(entries, f".{uuid.uuid4().hex}")
    stream = files.create(written, False)
    stream.write(bytearray(data.encode()))
    stream.close()
    options = spark._sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    context = hadoop.FileContext.getFileContext(entries.toUri(), spark._jsc.hadoopConfiguration())
    with _claiming:
        target = hadoop.Path(entries, f"{number:012}")
        if not files.exists(target):
            try:
                context.rename(written, target, options)
                return True
            except Exception:
                if not files.exists(target):
                    raise
    files.delete(written, False)
    return False


def add(spark: SparkSession, folder: str, data: str) -> None:
    """Make the data in sub-folder ``data`` the newest version, whatever came before."""
    number = newest(spark, folder)[0] + 1
    while not claim(spark, folder, number, data):
        number += 1
