"""Packing of token ids into rows of fixed length.

Documents are encoded and put into rows of 2,048 ids by best-fit decreasing: the
longest first, each into the fullest row that still has room.  A segment tree over the
room that is left finds that row.  A document that is longer than a row is split into full
rows and a rest, so that no id is lost.  Rows that aren't full end in padding.

Packing goes by blocks of about four million ids within the task that reads the
documents, so nothing is shuffled and memory doesn't grow with the table.

Every packed row has its ids, the ends of its segments counted from the row's start, a
position for each id that starts anew with each segment, and for each segment its document
and the place in that document's ids.  A null or empty text has only its begin
and end id.  Rows that repeat a document are packed each; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revsense.llm.pieces import load, read_model, texts_within
from revsense.llm.words import large_binary
from revsense.llm.work import with_small_batches
from revsense.sources.tables import read_table

ROW_IDS = 2048
BLOCK_IDS = 4 << 20
PADDING = 0


class RoomTree:
    """Which amounts of room some open row has; finds the least one from a given size on."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.some = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.leaves
        while node and not self.some[node]:
            self.some[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove a row with the least room of at least ``size``; its room and number."""
        node = size + self.leaves
        if not self.some[node]:
            # Up until there is something to the right, then down to its left end.
            while node > 1 and (node & 1 or not self.some[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.some[2 * node])
        room = node - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.some[node] = 0
            node >>= 1
            while node and not (self.some[2 * node] or self.some[2 * node + 1]):
                self.some[node] = 0
                node >>= 1
        return room, row


def best_fit(sizes: np.ndarray, most: int) -> list[list[int]]:
    """Indexes of the sizes (``most`` at most) that share a row, for each row."""
    tree, rows = RoomTree(most), []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = tree.take(size)
        if found is None:
            rows.append([i])
            room, row = most, len(rows) - 1
        else:
            room, row = found
            rows[row].append(i)
        if room > size:
            tree.add(room - size, row)
    return rows


def pack_block(ids: list[np.ndarray], doc_ids: list, most: int) -> dict[str, list]:
    """Packed rows of some encoded documents."""
    lengths = np.array([len(x) for x in ids])
    parts = -(-lengths // most)
    of = np.repeat(np.arange(len(ids)), parts)
    offset = (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)) * most
    sizes = np.minimum(lengths[of] - offset, most)
    count = np.arange(most, dtype="<u2")
    out: dict[str, list] = {"ids": [], "positions": [], "ends": [], "doc_ids": [], "offsets": []}
    for row in best_fit(sizes, most):
        own, start, size = of[row].tolist(), offset[row].tolist(), sizes[row]
        matrix, positions, at = np.full(most, PADDING, "<u2"), np.zeros(most, "<u2"), 0
        for d, s, n in zip(own, start, size.tolist()):
            matrix[at:at + n], positions[at:at + n] = ids[d][s:s + n], count[:n]
            at += n
        out["ids"].append(matrix.tobytes())
        out["positions"].append(positions.tobytes())
        out["ends"].append(np.cumsum(size).tolist())
        out["doc_ids"].append([doc_ids[d] for d in own])
        out["offsets"].append(start)
    return out


def packed_rows(docs: DataFrame, model: bytes | None = None, row_ids: int = ROW_IDS) -> DataFrame:
    """Rows of ``row_ids`` ids from ``doc_id`` and ``text``.

    ``ids`` and ``positions`` are unsigned 16-bit little-endian numbers, ``ends`` the cumulative
    segment lengths, ``doc_ids`` and ``offsets`` where each segment comes from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or read_model())
    kind = pa.schema([("ids", pa.binary()), ("positions", pa.binary()), ("ends", pa.list_(pa.int32())),
                      ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(shared.value)
        if pieces.size > 1 << 16:
            raise ValueError("ids of this model don't fit 16 bits")
        ids, names, total = [], [], 0
        for batch in batches:
            doc_ids, at = batch.column("doc_id").to_pylist(), 0
            for part in texts_within(large_binary(batch.column("text"))):
                for x in pieces.encode(part):
                    ids.append(np.concatenate([[pieces.begin], np.frombuffer(x, "<u4"), [pieces.end]]).astype("<u2"))
                    names.append(doc_ids[at])
                    total, at = total + len(ids[-1]), at + 1
                    if total >= BLOCK_IDS:
                        yield from _batches(pack_block(ids, names, row_ids), kind)
                        ids, names, total = [], [], 0
        if ids:
            yield from _batches(pack_block(ids, names, row_ids), kind)

    return with_small_batches(docs).select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        run, "ids binary, positions binary, ends array<int>, doc_ids array<bigint>, offsets array<bigint>")


def _batches(rows: dict[str, list], kind: pa.Schema) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(rows["ids"]), 512):
        yield pa.RecordBatch.from_pydict({name: x[k:k + 512] for name, x in rows.items()}, kind)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packed_rows(read_table(spark, tables_dir, "documents"))
