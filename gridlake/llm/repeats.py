"""Remove passages that already stand in an earlier document.

A passage is a string of at least ``length`` bytes. Only stretches that two documents may share are indexed:
every window of that length is filed under its anchor, the substring with the lowest hash in it, so equal windows
always have equal anchors. Stretches under a shared anchor meet in one task, which sorts their suffixes; equal
windows then stand side by side, and all but those of the smallest doc_id are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlake.llm.hashing import Substrings, in_batches, joined

LENGTH = 50
#: Bytes of an anchor.
ANCHOR = 16
#: Bytes of text that one group of documents holds on average, and that are scanned at once.
GROUP_BYTES = 2_000_000
BATCH = 2_000_000

_FLAG = np.uint32(1 << 31)
_PARTS = "kind int, target long, origin long, a binary, b binary, c binary, d binary"
_PART_SCHEMA = pa.schema(
    [("kind", pa.int32()), ("target", pa.int64()), ("origin", pa.int64()), *((x, pa.binary()) for x in "abcd")]
)


def anchored_runs(texts: list[bytes], length: int):
    """Runs of neighbouring windows with one anchor: text, anchor hash, first window's place in the buffer, windows.

    Also returns the buffer of all texts, hashes of its substrings and where each text starts.
    """
    buffer, starts, ends = joined(texts)
    hashes = Substrings(buffer)
    none = np.zeros(0, np.int64)
    if len(buffer) < length:
        return none, none.astype(np.uint64), none, none, buffer, hashes, starts
    grams = hashes.grams(ANCHOR)
    # The upper half orders anchors, and the lower half is their place, so that the leftmost of equals wins.
    lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, span = 1, length - ANCHOR + 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if span > width:
        lowest = np.minimum(lowest[: -(span - width)], lowest[span - width :])
    place = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edges = np.zeros(len(buffer) + 1, np.int64)
    long_enough = ends - starts >= length
    edges[starts[long_enough]] += 1
    edges[ends[long_enough] - length + 1] -= 1
    windows = np.flatnonzero(np.cumsum(edges)[: len(place)])
    if not len(windows):
        return none, none.astype(np.uint64), none, none, buffer, hashes, starts
    new = np.ones(len(windows), bool)
    new[1:] = (np.diff(place[windows]) != 0) | (np.diff(windows) != 1)
    new[1:] |= np.isin(windows[1:], starts[long_enough])
    at = np.flatnonzero(new)
    first = windows[at]
    return np.searchsorted(starts, first, "right") - 1, grams[place[first]], first, np.diff(np.append(at, len(windows))), buffer, hashes, starts


def _bytes(table) -> tuple[np.ndarray, list[bytes]]:
    return table["doc_id"].to_numpy(), [(t.as_py() or "").encode() for t in table["text"]]


def _parts(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * 7
    return pa.Table.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, _PART_SCHEMA, strict=True)], schema=_PART_SCHEMA)


def _by_target(kind: int, target: np.ndarray, origin: int, *values: np.ndarray) -> list[tuple]:
    """One row for each target, with its share of the values as bytes."""
    order = np.argsort(target, kind="stable")
    targets, at = np.unique(target[order], return_index=True)
    cuts = [np.split(v[order], at[1:]) for v in values]
    return [(kind, int(t), origin, *(c[i].tobytes() for c in cuts), *[b""] * (4 - len(cuts))) for i, t in enumerate(targets)]


def _upper(anchor: np.ndarray) -> np.ndarray:
    """Half of an anchor's hash, which tells the anchors filed in one place apart.

    Should two of them agree, a stretch is compared in vain and the result stays the same.
    """
    return (anchor >> np.uint64(32)).astype(np.uint32)


def _anchors(groups: int, length: int):
    """File the anchors of each batch: once for each group of documents, marked if two documents have it."""

    def scan(batches):
        for batch in batches:
            rows = zip(batch["doc_id"].to_pylist(), batch["doc_group"].to_pylist(), batch["text"], strict=True)
            sized = ((d, g, (t.as_py() or "").encode()) for d, g, t in rows)
            for part in in_batches(sized, lambda row: len(row[2]) + 64, BATCH):
                text, anchor, *_ = anchored_runs([row[2] for row in part], length)
                if not len(text):
                    continue
                ids, group = np.array([row[0] for row in part]), np.array([row[1] for row in part])
                order = np.lexsort((group[text], anchor))
                text, anchor = text[order], anchor[order]
                at = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
                several = np.minimum.reduceat(ids[text], at) != np.maximum.reduceat(ids[text], at)
                several = np.repeat(several, np.diff(np.append(at, len(anchor))))
                own = group[text]
                once = np.append(True, (anchor[1:] != anchor[:-1]) | (own[1:] != own[:-1]))
                anchor, own, several = anchor[once], own[once], several[once]
                filed = _by_target(0, (anchor % np.uint64(groups)).astype(np.int64), 0, _upper(anchor), own.astype(np.uint32) | (several * _FLAG))
                yield from _parts(filed).to_batches()

    return scan


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Of the anchors filed in one place, tell each group of documents which ones another document has too."""
    anchor = np.frombuffer(b"".join(table["a"].to_pylist()), np.uint32)
    group = np.frombuffer(b"".join(table["b"].to_pylist()), np.uint32)
    order = np.argsort(anchor, kind="stable")
    anchor, group = anchor[order], group[order]
    at = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    count = np.diff(np.append(at, len(anchor)))
    shared = np.repeat((count > 1) | (np.maximum.reduceat(group, at) >= _FLAG), count)
    return _parts(_by_target(1, (group[shared] & ~_FLAG).astype(np.int64), 0, anchor[shared]))


def _stretches(groups: int, length: int):
    """Send the stretches under shared anchors to where they are compared.

    A stretch that a smaller document of the same group has too is covered as a whole and is not sent.
    """

    def cut(docs: pa.Table, anchors: pa.Table) -> pa.Table:
        if not docs.num_rows or not anchors.num_rows:
            return _parts([])
        group, rows = docs["doc_group"][0].as_py(), []
        wanted = np.unique(np.frombuffer(b"".join(anchors["a"].to_pylist()), np.uint32))
        ids, texts = _bytes(docs)
        text, anchor, first, count, buffer, hashes, starts = anchored_runs(texts, length)
        hit = np.isin(_upper(anchor), wanted)
        text, anchor, first, count = text[hit], anchor[hit], first[hit], count[hit]
        if not len(text):
            return _parts([])
        size = count + length - 1
        content = hashes.hashes(first, first + size)
        doc, start = ids[text], first - starts[text]
        order = np.lexsort((doc, content))
        at = np.flatnonzero(np.append(True, content[order][1:] != content[order][:-1]))
        owner = np.empty(len(doc), doc.dtype)
        owner[order] = np.repeat(doc[order][at], np.diff(np.append(at, len(doc))))
        covered = doc > owner
        rows += _by_target(3, np.full(covered.sum(), group), group, doc[covered], start[covered], (start + size)[covered])
        left = np.flatnonzero(~covered)
        target = (anchor[left] % np.uint64(groups)).astype(np.int64)
        order = left[np.argsort(target, kind="stable")]
        places, at = np.unique(np.sort(target), return_index=True)
        for place, mine in zip(places, np.split(order, at[1:]), strict=True):
            string = b"".join(buffer[f : f + s].tobytes() for f, s in zip(first[mine], size[mine], strict=True))
            rows.append((2, int(place), group, string, size[mine].astype(np.int32).tobytes(), doc[mine].tobytes(), start[mine].astype(np.int32).tobytes()))
        return _parts(rows)

    return cut


def _repeated(length: int):
    """Sort the windows of one task's stretches, and report those that a smaller document has too.

    What is known to be covered already passes through.
    """

    def compare(everything: pa.Table) -> pa.Table:
        known = everything.filter(pc.equal(everything["kind"], 3))
        table = everything.filter(pc.equal(everything["kind"], 2))
        return pa.concat_tables([known, windows(table)]) if table.num_rows else known

    def windows(table: pa.Table) -> pa.Table:
        buffer = np.frombuffer(b"".join(table["a"].to_pylist()) + bytes(8), np.uint8)
        size, doc, start = (np.frombuffer(b"".join(table[c].to_pylist()), t).astype(np.int64) for c, t in zip("bcd", ("i4", "i8", "i4"), strict=True))
        group = np.repeat(table["origin"].to_numpy(), [len(b) // 4 for b in table["b"].to_pylist()])
        count = size - length + 1
        stretch = np.repeat(np.arange(len(size)), count)
        nth = np.arange(len(stretch)) - np.repeat(np.cumsum(count) - count, count)
        window = np.repeat(np.cumsum(size) - size, count) + nth
        eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(buffer, 8)).view(">u8")[:, 0].astype(np.uint64)
        keys = [eight[window + offset] for offset in [*range(0, length - 8, 8), length - 8]]
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(order), bool)
        new[0] = True
        for key in keys:
            new[1:] |= key[order][1:] != key[order][:-1]
        at = np.flatnonzero(new)
        own = doc[stretch]
        first = np.empty(len(order), np.int64)
        first[order] = np.repeat(np.minimum.reduceat(own[order], at), np.diff(np.append(at, len(order))))
        hits = np.flatnonzero(own > first)
        if not len(hits):
            return _parts([])
        breaks = np.append(True, (np.diff(hits) != 1) | (np.diff(stretch[hits]) != 0))
        begin = hits[breaks]
        end = hits[np.append(np.flatnonzero(breaks)[1:], len(hits)) - 1]
        s = stretch[begin]
        return _parts(_by_target(3, group[s], 0, doc[s], start[s] + nth[begin], start[s] + nth[end] + length))

    return compare


def _without(schema: pa.Schema, whole_characters: bool):
    """Join the covered stretches of each document into spans, and drop them from its bytes."""

    def cut(docs: pa.Table, covers: pa.Table) -> pa.Table:
        ids, texts = _bytes(docs)
        doc, start, end = (np.frombuffer(b"".join(covers[c].to_pylist()), np.int64) for c in "abc")
        order = np.lexsort((start, doc))
        doc, start, end = doc[order], start[order], end[order]
        kept, spans = [], []
        for doc_id, text in zip(ids, texts, strict=True):
            mine, at = [], 0
            for s, e in zip(*(v[slice(*np.searchsorted(doc, [doc_id, doc_id + 1]))].tolist() for v in (start, end)), strict=True):
                if mine and s <= mine[-1]["end"]:
                    mine[-1]["end"] = max(mine[-1]["end"], e)
                else:
                    mine.append({"start": s, "end": e})
            pieces = []
            for span in mine:
                pieces.append(text[at : span["start"]])
                at = span["end"]
            pieces.append(text[at:])
            if whole_characters and mine:
                pieces = [piece.decode(errors="ignore").encode() for piece in pieces]
            kept.append(b"".join(pieces))
            spans.append(mine)
        found = {"n_bytes": [len(t) for t in texts], "kept": kept, "removed": spans}
        columns = [pa.array(found[f.name], f.type) if f.name in found else docs[f.name] for f in schema]
        return pa.Table.from_arrays(columns, names=schema.names)

    return cut


def remove_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """Drop each byte of ``docs`` (doc_id, text) under a string of ``length`` bytes that a smaller doc_id has too.

    Returns a row per document: doc_id, n_bytes, kept (the remaining bytes), removed (start and end of each maximal
    removed run) and others, a struct of the row's other columns, if it has any. A removed run may cut a character
    in two; with ``whole_characters``, kept leaves out what remains of it. Texts are UTF-8, and a null text is empty.
    Matches never cross documents, strings are judged on the input, and repeats within one document stay. ``doc_id``
    must name one text; a row repeated as a whole gets the same result each time. ``length`` is 24 or more.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    docs = docs.select("doc_id", "text", *([F.struct(*others).alias("others")] if others else []))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // GROUP_BYTES + 1
    grouped = docs.withColumn("doc_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    anchors = grouped.mapInArrow(_anchors(groups, length), _PARTS).groupBy("target").applyInArrow(_shared_anchors, _PARTS)
    stretches = grouped.groupBy("doc_group").cogroup(anchors.groupBy("target")).applyInArrow(_stretches(groups, length), _PARTS)
    covers = stretches.groupBy("target").applyInArrow(_repeated(length), _PARTS)
    # The texts are shuffled once: both steps that read them by group use the same exchange.
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    fields = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()), ("removed", span)]
    schema = pa.schema([*fields, *([("others", pa.null())] if others else [])])
    found = StructType.fromDDL("doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
    result = StructType([*found, *(f for f in docs.schema if f.name == "others")])
    return grouped.groupBy("doc_group").cogroup(covers.groupBy("target")).applyInArrow(_without(schema, whole_characters), result)
