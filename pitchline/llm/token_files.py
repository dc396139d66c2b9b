"""Files of token ids: one zstandard frame for each document, with a seek table at the end.

A file is a series of frames in ascending doc_id order, so any zstandard tool can
unpack it. Two skippable frames close it: the documents' ids, then the seek table of
the zstandard seekable format (compressed size, unpacked size and checksum of every
frame). A reader loads these two and then unpacks only the documents it wants.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from struct import pack, unpack

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm.columns import document_bytes
from pitchline.llm.tokens import encoder
from pitchline.sources.scratch import new_folder, stored

#: Marks of the skippable frames and of the seek table's last bytes, as the formats fix them.
IDS_FRAME, SEEK_FRAME, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
#: Packed bytes after which a writer starts the next file.
FILE_BYTES = 128 << 20


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _filesystem(path: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path)


class _Writer:
    """Writes one file under a name of its own, so that a repeated task never touches finished files."""

    def __init__(self, folder: str):
        from uuid import uuid4

        self.path = f"{folder}/{uuid4().hex}.zst"
        files, inner = _filesystem(self.path)
        files.create_dir(inner.rpartition("/")[0], recursive=True)
        self.out = files.open_output_stream(inner, compression=None)
        self.packer = zstandard.ZstdCompressor(level=1, write_checksum=False)
        self.docs, self.entries, self.size, self.tokens = [], [], 0, 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        packed = self.packer.compress(ids)
        self.out.write(packed)
        self.docs.append(-1 << 63 if doc_id is None else doc_id)
        self.entries.append((len(packed), len(ids), _checksum(ids)))
        self.size += len(packed)
        self.tokens += len(ids) // 4

    def close(self) -> dict:
        docs = np.array(self.docs, "<i8").tobytes()
        table = np.array(self.entries, ENTRY).tobytes()
        end = pack("<IBI", len(self.entries), 0x80, SEEK_END)
        self.out.write(pack("<II", IDS_FRAME, len(docs)) + docs)
        self.out.write(pack("<II", SEEK_FRAME, len(table) + len(end)) + table + end)
        self.out.close()
        return {"path": self.path, "first_doc": self.docs[0], "documents": len(self.docs), "tokens": self.tokens}


def write_token_files(documents: DataFrame, tokenizer: str, folder: str | None = None) -> DataFrame:
    """Encode every document and write the ids in ascending doc_id order; returns the list of files.

    Each row has a file's ``path``, ``first_doc``, ``documents``, ``tokens`` and
    ``start``, the ids in all files before it. A null text counts as empty and holds the
    end id alone, rows that repeat a doc_id are all kept, side by side, and no documents
    give no files. ``folder`` must be one that all executors share.
    """
    spark = documents.sparkSession
    target = folder or new_folder(spark, "token-ids")
    schema = "path string, first_doc long, documents long, tokens long"
    fields = pa.schema([("path", pa.string()), *((n, pa.int64()) for n in ("first_doc", "documents", "tokens"))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer = encoder(tokenizer).encode, None
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                writer = writer or _Writer(target)
                writer.add(doc_id, encode(text.as_py()))
                if writer.size >= FILE_BYTES:
                    yield pa.RecordBatch.from_pylist([writer.close()], schema=fields)
                    writer = None
        if writer:
            yield pa.RecordBatch.from_pylist([writer.close()], schema=fields)

    ordered = document_bytes(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.mapInArrow(write, schema), "token-files")
    return files.selectExpr(
        "*",
        "coalesce(sum(tokens) OVER (ORDER BY first_doc, path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
        " AS start",
    )


def read_file(path: str, doc_ids: Sequence[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, ids before it in the file, its ids) of the wanted documents, or of all.

    Only the frames of wanted documents are read and unpacked; a frame whose checksum
    differs raises an error.
    """
    files, inner = _filesystem(path)
    with files.open_input_file(inner) as file:
        size = file.size()
        file.seek(size - 9)
        count, _, mark = unpack("<IBI", file.read(9))
        if mark != SEEK_END:
            raise ValueError(f"{path} has no seek table")
        tail = 8 + count * ENTRY.itemsize + 9
        file.seek(size - tail - count * 8)
        data = file.read(count * 8 + tail - 9)
        docs = np.frombuffer(data, "<i8", count)
        table = np.frombuffer(data, ENTRY, count, offset=count * 8 + 8)
        at = np.concatenate(([0], np.cumsum(table["packed"], dtype=np.int64)))
        before = np.concatenate(([0], np.cumsum(table["plain"], dtype=np.int64))) // 4
        unpacker = zstandard.ZstdDecompressor()
        chosen = range(count) if doc_ids is None else np.flatnonzero(np.isin(docs, list(doc_ids)))
        for i in chosen:
            file.seek(int(at[i]))
            ids = unpacker.decompress(file.read(int(table["packed"][i])))
            if _checksum(ids) != table["checksum"][i]:
                raise ValueError(f"{path}: frame {i} is damaged")
            yield None if docs[i] == -1 << 63 else int(docs[i]), int(before[i]), ids


def read_token_files(files: DataFrame, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """(doc_id, start, ids) of the documents in ``files``, read back from the files themselves.

    ``start`` counts the ids of all documents before this one, ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    fields = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows, size = [], 0
                for doc_id, before, ids in read_file(file["path"], doc_ids):
                    rows.append({"doc_id": doc_id, "start": file["start"] + before, "ids": ids})
                    size += len(ids)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=fields)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=fields)

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Length and checksum of each document's ids in a table that ``read_token_files`` returned."""
    return tokens.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
