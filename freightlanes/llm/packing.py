"""Pack documents into token sequences of a fixed length.

Each partition keeps a bounded number of open windows.  A document, or what is left of it after full
windows, goes to the open window that it fills best.  If it fits none, the
fullest window is topped up with its start and closed.  The windows still open
at the end are merged across partitions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlanes.llm.storage import stored
from freightlanes.llm.tokens import encoder
from freightlanes.llm.toxicity import slices

WINDOW = 4096
OPEN_WINDOWS = 64
END_ID = 2
#: Partitions whose open windows are merged by one task.
PARTITIONS_PER_MERGE = 64
#: Text is encoded by so many bytes at a time.
SLICE_BYTES = 4_000_000
_FIRST_MERGED = 1 << 62

Piece = tuple  # document id, start in the document, its tokens, token ids


class Packer:
    """Places pieces into windows; ``closed`` collects the finished ones."""

    def __init__(self, window: int, open_windows: int):
        self.window, self.open_windows = window, open_windows
        self.free: list[int] = []
        self.pieces: list[list[Piece]] = []
        self.closed: list[list[Piece]] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while total - start >= self.window:
            self.closed.append([(doc_id, start, total, ids[start : start + self.window])])
            start += self.window
        while start < total:
            need = total - start
            fits = [f for f in self.free if f >= need]
            if fits:
                at, take = self.free.index(min(fits)), need
            elif len(self.free) < self.open_windows:
                self.free.append(self.window)
                self.pieces.append([])
                at, take = len(self.free) - 1, need
            else:
                take = min(self.free)
                at = self.free.index(take)
            self.pieces[at].append((doc_id, start, total, ids[start : start + take]))
            self.free[at] -= take
            start += take
            if not self.free[at]:
                self.closed.append(self.pieces.pop(at))
                self.free.pop(at)


def merge_windows(windows: list[list[Piece]], window: int) -> Iterator[list[Piece]]:
    """Full windows from partly filled ones; the last rest is cut into powers of two, which need no padding."""
    pieces = [p for w in sorted(windows, key=lambda w: -sum(len(p[3]) for p in w)) for p in w]
    left = sum(len(p[3]) for p in pieces)
    now: list[Piece] = []
    room = size = 0
    for doc_id, start, total, ids in pieces:
        while len(ids):
            if not room:
                room = size = window if left >= window else 1 << (left.bit_length() - 1)
            take = min(room, len(ids))
            now.append((doc_id, start, total, ids[:take]))
            start, ids, room = start + take, ids[take:], room - take
            if not room:
                yield now
                now, left = [], left - size


def _table(windows: list[list[Piece]], first: int, keep_ids: bool, is_open: bool) -> dict[str, list]:
    columns: dict[str, list] = {name: [] for name in ("id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids", "is_open")}
    for number, pieces in enumerate(windows):
        offset = 0
        for doc_id, start, total, ids in pieces:
            raw = ids.astype("<u4").tobytes()
            row = (doc_id, start, len(ids), zlib.crc32(raw), total, first + number, offset, raw if keep_ids or is_open else None, is_open)
            for column, value in zip(columns.values(), row, strict=True):
                column.append(value)
            offset += len(ids)
    return columns


def packed(
    docs: DataFrame, tokenizer_file: str, window: int = WINDOW, open_windows: int = OPEN_WINDOWS, end_id: int = END_ID,
    keep_ids: bool = True, id_col: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it comes from, and where it stands in which sequence.

    Columns: the id, ``start`` and ``length`` in the document's tokens, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers, to check stored sequences), ``doc_tokens``, ``sequence_id``, ``offset`` there,
    and ``ids`` in that same binary form, null unless ``keep_ids``.  Every document ends with ``end_id``,
    so a null or empty text is that one token.  Sequences are full or, for the last tokens, a power of two long.
    ``window`` must be a power of two.  Repeated rows are packed as often as they occur.

    The tokenizer file is read here and sent to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary, is_open boolean"
    )

    def pack(batches):
        packer, encode = Packer(window, open_windows), encoder(shared.value).encode
        first = TaskContext.get().partitionId() << 32
        kinds = None
        for batch in batches:
            kinds = pa.schema([("id", batch.schema.field("id").type), *_FIELDS])
            doc_ids = batch.column("id").to_pylist()
            for at, part in slices(batch.column("text"), SLICE_BYTES):
                ids, lengths = encode(part)
                ends = np.cumsum(lengths)
                for i, (start, end) in enumerate(zip(ends - lengths, ends, strict=True)):
                    packer.add(doc_ids[at + i], np.append(ids[start:end], np.uint32(end_id)))
                yield pa.RecordBatch.from_pydict(_table(packer.closed, first, keep_ids, False), schema=kinds)
                first, packer.closed = first + len(packer.closed), []
        if kinds:
            yield pa.RecordBatch.from_pydict(_table(packer.pieces, first, keep_ids, True), schema=kinds)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    pieces = stored(rows.mapInArrow(pack, schema), "packed")

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["sequence_id", "offset"])
        windows = [
            [(r.id, r.start, r.doc_tokens, np.frombuffer(r.ids, "<u4")) for r in part.itertuples()]
            for _, part in rows.groupby("sequence_id", sort=True)
        ]
        first = _FIRST_MERGED + (int(rows["sequence_id"].iloc[0]) >> 32) // PARTITIONS_PER_MERGE * (1 << 32)
        return pd.DataFrame(_table(list(merge_windows(windows, window)), first, keep_ids, False))

    group = F.shiftright("sequence_id", 32) / F.lit(PARTITIONS_PER_MERGE)
    merged = pieces.where("is_open").groupBy(F.floor(group).alias("part")).applyInPandas(merge, schema)
    return pieces.where("not is_open").unionByName(merged).drop("is_open").withColumnRenamed("id", id_col)


_FIELDS = [
    *((name, pa.int64()) for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")),
    ("ids", pa.binary()),
    ("is_open", pa.bool_()),
]
