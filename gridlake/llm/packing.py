"""Pack documents of tokens into as few fixed-length sequences as best fit finds.

Packing is bulk-synchronous. Documents are dealt into lanes, and every lane works at once: it sorts its
documents and the gaps left in its sequences by size, sweeps from the longest documents down, gives each
the smallest gap that holds it, and settles documents that want the same gap by rank. At the end of a
round the lanes hand over their least filled sequences, which fewer lanes pack again, until one lane is left.
"""

from __future__ import annotations

import bisect
import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.bpe import VOCABULARY_FILE, encode_text
from gridlake.llm.storage import stored

#: Rows that one lane packs, and the share of them that goes on to the next round at most.
LANE_ROWS = 8192
HANDED_ON = 8


def token_pieces(docs: DataFrame, length: int = 2048, end_id: int = 0, path: str = VOCABULARY_FILE) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut only those longer than ``length``.

    Returns a row per piece: doc_id, piece (from 0), start (ids before it), length and the CRC-32 of its
    ids as little-endian unsigned 32-bit integers. A null text counts as empty and gives one piece that
    holds ``end_id`` alone. The pieces of a cut document are full but for the first, which takes what is left over.
    """

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encode_text(path, text.as_py()), np.uint32(end_id)).astype("<u4")
                first = (len(ids) - 1) % length + 1
                for k, end in enumerate(range(first, len(ids) + 1, length)):
                    start = max(0, end - length)
                    part = ids[start:end]
                    rows.append((doc_id, k, start, len(part), zlib.crc32(part.tobytes())))
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"piece": "int32"}),
                preserve_index=False,
            )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sweep(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best fit from the longest item down: the sequence of each item and its offset there.

    Items of one length form a run. A run looks up the next larger gap size, fills the gaps of that size in
    order of rank, and puts back what is left of them under their new size; items that no gap holds open
    new sequences. So the work follows the number of different sizes and not items times sequences.
    """
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    gaps: dict[int, list[np.ndarray]] = {}
    sizes: list[int] = []
    opened = 0

    def keep(size: int, which: np.ndarray) -> None:
        if size and len(which):
            if size not in gaps:
                bisect.insort(sizes, size)
            gaps.setdefault(size, []).append(which)

    runs = np.flatnonzero(np.diff(lengths[order], prepend=-1))
    for begin, end in zip(runs, np.append(runs[1:], len(order)), strict=True):
        length = int(lengths[order[begin]])
        while begin < end:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes.pop(at)
                which = np.concatenate(gaps.pop(size))
            else:
                size = capacity
                which = opened + np.arange(-(-(end - begin) // (capacity // length)))
                opened += len(which)
            each = size // length
            n = min(end - begin, each * len(which))
            items, rank = order[begin : begin + n], np.arange(n)
            sequence[items] = which[rank // each]
            offset[items] = capacity - size + rank % each * length
            full, rest = divmod(n, each)
            keep(size - each * length, which[:full])
            if rest:
                keep(size - rest * length, which[full : full + 1])
            keep(size, which[full + (rest > 0) :])
            begin += n
    return sequence, offset


def _lane(key: list[str], capacity: int, last: bool):
    """Pack one lane; unless it is the last, mark the rows of its least filled sequences for the next round."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", *key], ascending=[False, *[True] * len(key)], ignore_index=True)
        sequence, offset = sweep(rows["length"].to_numpy(), capacity)
        open_rows = np.zeros(len(rows), bool)
        if not last:
            filled = np.bincount(sequence, weights=rows["length"])
            by_fill = np.argsort(filled, kind="stable")
            by_fill = by_fill[filled[by_fill] < capacity]
            handed = np.cumsum(np.bincount(sequence)[by_fill]) <= max(1, len(rows) // HANDED_ON)
            open_rows = np.isin(sequence, by_fill[handed])
        return rows.assign(sequence=sequence, offset=offset, placed=~open_rows)[
            [*key, "length", "lane", "sequence", "offset", "placed"]
        ]

    return pack


def pack(items: DataFrame, key: list[str], capacity: int = 2048, lane_rows: int = LANE_ROWS) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` from 1 to ``capacity``.

    ``key`` names the columns that identify a row; earlier columns called sequence_id or offset are replaced. Offsets are gapless from 0 in every sequence. Lanes are
    dealt by hash, so a length that most rows have spreads over all of them. Rows are never cut or dropped;
    a length outside the range fails the job.
    """
    checked = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(
        F.raise_error(F.lit(f"length must be from 1 to {capacity}"))
    )
    items = items.drop("sequence_id", "offset")
    rest = items.select(*key, checked.cast("long").alias("length"))
    columns = ", ".join(f"`{k}` {rest.schema[k].dataType.simpleString()}" for k in key)
    total, done, turn = rest.count(), [], 0
    while True:
        lanes = max(1, math.ceil(total / lane_rows))
        swept = stored(
            rest.withColumn("lane", F.pmod(F.xxhash64(*key, F.lit(turn)), F.lit(lanes)))
            .groupBy("lane")
            .applyInPandas(
                _lane(key, capacity, lanes == 1),
                f"{columns}, length long, lane long, sequence long, offset long, placed boolean",
            )
        )
        number = F.lit(turn << 56) + F.col("lane") * F.lit(1 << 20) + F.col("sequence")
        done.append(swept.where("placed").select(*key, number.alias("sequence_id"), "offset"))
        if lanes == 1:
            break
        rest, turn = swept.where("not placed").select(*key, "length"), turn + 1
        total = rest.count()
        if not total:
            break
    places = done[0]
    for more in done[1:]:
        places = places.unionByName(more)
    return items.join(places, key)


def pack_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 0, path: str = VOCABULARY_FILE) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack all pieces; see :func:`token_pieces` and :func:`pack`.

    An empty table gives no rows. Other columns of ``docs`` are ignored, whatever their names.
    """
    return pack(stored(token_pieces(docs, capacity, end_id, path)), ["doc_id", "piece"], capacity)
