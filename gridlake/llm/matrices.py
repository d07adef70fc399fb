"""Pack token ids into rows of fixed length, ready to be read as matrices.

Each task packs its own documents in bounded batches, so packing needs no shuffle. Within a batch the
longest documents go first, and each takes the fullest row that still holds it (best-fit decreasing).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gridlake.llm.bpe import RANK_FILE, encode_text

#: A task packs its documents in batches of about this many ids.
BATCH_IDS = 8_000_000
SCHEMA = (
    "row_id long, ids binary, n_ids int, segment_ends array<int>, position_resets array<int>, "
    "doc_ids array<long>, starts array<long>"
)


class Rows:
    """Rows of ``capacity`` ids, found by the room they have left.

    A segment tree over the possible amounts of room counts the rows that have each, so the tightest row
    for a piece is found in steps that grow with the logarithm of the capacity, not with the number of rows.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def add(self, room: int, row: int) -> None:
        self._by_room.setdefault(room, []).append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room that still holds ``length``, with that room."""
        node = self._leaves + length
        while not self._count[node]:
            while node & 1:  # a right child: what follows lies beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._by_room[room].pop(), room


def fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """The items of each row, best-fit decreasing. Lengths are from 1 to ``capacity``."""
    rows, open_rows = [], Rows(capacity)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_rows.take(lengths[item])
        if found is None:
            found = len(rows), capacity
            rows.append([])
        row, room = found
        rows[row].append(item)
        if room > lengths[item]:
            open_rows.add(room - lengths[item], row)
    return rows


def packed_matrices(
    docs: DataFrame, capacity: int = 2048, end_id: int = 50256, pad_id: int = 50256, path: str = RANK_FILE
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and return rows of exactly ``capacity`` ids.

    Each document ends with ``end_id``. One that is longer than a row is cut into pieces without losing an
    id, and a null text counts as empty. Columns: row_id; ids, little-endian unsigned 32-bit integers padded
    with ``pad_id``, so that stacking rows gives an id matrix; n_ids without padding; segment_ends, the summed
    lengths of the segments from 0 on, as attention kernels for packed rows take them; position_resets, where
    a position count starts again at 0 (each segment's start, and the padding's); and for each segment its
    document and how many of its ids came before. Other columns are ignored; an empty table gives no rows.
    """

    def write(pieces: list[tuple[int, int, np.ndarray]], first: int) -> pa.RecordBatch:
        out = []
        for items in fit([len(p[2]) for p in pieces], capacity):
            row = np.full(capacity, pad_id, dtype="<u4")
            ends = [0]
            for i in items:
                ids = pieces[i][2]
                row[ends[-1] : ends[-1] + len(ids)] = ids
                ends.append(ends[-1] + len(ids))
            resets = ends if ends[-1] < capacity else ends[:-1]
            out.append(
                (first + len(out), row.tobytes(), ends[-1], ends, resets, [pieces[i][0] for i in items], [pieces[i][1] for i in items])
            )
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(zip(*out, strict=True), _TYPES, strict=True)], names=_NAMES
        )

    def run(batches):
        pieces, held, row_id = [], 0, TaskContext.get().partitionId() << 36
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encode_text(path, text.as_py()), np.uint32(end_id)).astype("<u4")
                pieces += [(doc_id, s, ids[s : s + capacity]) for s in range(0, len(ids), capacity)]
                held += len(ids)
                if held >= BATCH_IDS:
                    yield (out := write(pieces, row_id))
                    pieces, held, row_id = [], 0, row_id + out.num_rows
        if pieces:
            yield write(pieces, row_id)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


_NAMES = [column.split()[0] for column in SCHEMA.split(", ")]
_TYPES = [pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
