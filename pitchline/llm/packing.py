"""Packing documents into training windows by the sum-of-squares rule."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pitchline.llm.columns import document_bytes
from pitchline.llm.tokens import encoder

WINDOW = 2048
#: Partly filled windows that a task keeps; beyond, their pieces are cut to fill one another.
OPEN_WINDOWS = 4096
COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


class Packer:
    """Online packer of pieces (doc_id, start, ids, doc_tokens), ids holding 4 bytes each.

    ``levels[n]`` lists the open windows that hold n ids. A piece goes to the level
    that leaves the sum of squared counts over all levels smallest.
    """

    def __init__(self, window: int = WINDOW, first_id: int = 0):
        self.window, self.next_id = window, first_id
        self.counts = np.zeros(window + 1, np.int64)
        self.levels: list[list[list[tuple]]] = [[] for _ in range(window + 1)]
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, crc32(ids), total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def _level(self, size: int) -> int:
        """The fill level to put ``size`` ids on; 0 opens a window."""
        here, there = self.counts[1 : self.window - size + 1], self.counts[size + 1 :]
        change = 2 * (there - here) + 2
        change[-1:] -= 1  # a full window leaves the levels
        change[here == 0] = np.iinfo(np.int64).max
        best = len(change) - int(np.argmin(change[::-1])) if len(change) else 0
        return best if best and change[best - 1] <= 2 * self.counts[size] + 1 else 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, at = len(ids) // 4, 0
        while total - at >= self.window:
            self._close([(doc_id, at, ids[4 * at : 4 * (at + self.window)], total)])
            at += self.window
        if at < total:
            size = total - at
            level = self._level(size)
            pieces = self.levels[level].pop() if level else []
            pieces.append((doc_id, at, ids[4 * at :], total))
            self.counts[level] -= bool(level)
            if level + size == self.window:
                self._close(pieces)
            else:
                self.levels[level + size].append(pieces)
                self.counts[level + size] += 1
                if self.counts.sum() > OPEN_WINDOWS:
                    self.settle()

    def _take(self, pieces: list[tuple], size: int) -> list[tuple]:
        """Move the last ``size`` ids out of ``pieces``, cutting one piece if needed."""
        taken = []
        while size:
            doc_id, start, ids, total = pieces.pop()
            keep = max(0, len(ids) - 4 * size)
            taken.append((doc_id, start + keep // 4, ids[keep:], total))
            if keep:
                pieces.append((doc_id, start, ids[:keep], total))
            size -= (len(ids) - keep) // 4
        return taken

    def settle(self) -> tuple[int, list[tuple]]:
        """Fill the fullest open windows from the emptiest; returns what one window still holds."""
        waiting = [(n, pieces) for n, level in enumerate(self.levels) for pieces in level]
        self.levels = [[] for _ in range(self.window + 1)]
        self.counts[:] = 0
        low, spare, left = 0, [], 0
        while waiting or left:
            if not waiting:
                break
            held, pieces = waiting.pop()
            while held < self.window and (left or low < len(waiting)):
                if not left:
                    left, spare = waiting[low]
                    low += 1
                move = min(left, self.window - held)
                pieces.extend(self._take(spare, move))
                left, held = left - move, held + move
            if held < self.window:
                left, spare = held, pieces
                break
            self._close(pieces)
            if low >= len(waiting):
                break
        if left:
            self.levels[left].append(spare)
            self.counts[left] = 1
        return left, spare

    def finish(self) -> None:
        """Close all windows. The last ids form windows whose sizes are powers of two, which need no padding."""
        left, spare = self.settle()
        while left:
            size = 1 << left.bit_length() - 1
            self._close(self._take(spare, size))
            left -= size
        self.levels = [[] for _ in range(self.window + 1)]
        self.counts[:] = 0

    def taken(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack_documents(documents: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``window`` ids.

    One row per piece: its document, where it starts there, its length and checksum,
    the document's length, the sequence and the place in it. A null text counts as
    empty and has the end id alone; repeated rows are packed like any others; an empty
    table has no rows. Longer documents fill windows of their own first, the rest goes
    where the squared counts of partly filled windows grow least. Each input partition
    is packed by itself, without a shuffle: at its end the windows left open fill one
    another, and the last ids go to sequences whose length is a power of two.
    """
    fields = pa.schema([(n, pa.int64()) for n in COLUMNS])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        packer = Packer(window, TaskContext.get().partitionId() << 33)

        def made() -> pa.RecordBatch:
            rows = packer.taken()
            columns = zip(*rows) if rows else [[] for _ in COLUMNS]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=fields)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                packer.add(doc_id, encode(text.as_py()))
            yield made()
        packer.finish()
        yield made()

    return document_bytes(documents).mapInArrow(pack, ", ".join(f"{n} long" for n in COLUMNS))
