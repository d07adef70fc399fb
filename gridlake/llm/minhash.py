"""Near-duplicate texts by the weighted Jaccard similarity of their word shingles.

A text is a multiset of five-word shingles. BagMinHash signs it: each shingle runs Poisson processes over the
steps of its weight, and each place of the signature keeps the earliest arrival. Two texts share a place with a
probability equal to their weighted Jaccard similarity. Signatures are cut into bands, texts that share a band
are candidates, and the multisets themselves decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.hashing import in_batches, mix, word_hashes
from gridlake.llm.linking import components, in_blocks
from gridlake.llm.storage import stored

SHINGLE = 5
#: A pair at a similarity of 0.8 shares none of 32 bands of 6 with a probability of 0.00006, and one at 0.3 shares any
#: with a probability of 0.02.
BANDS, BAND_PLACES = 32, 6
PLACES = BANDS * BAND_PLACES
#: Shingles that are compared at once, over all texts of a task.
COLUMNS = 4096
#: Bytes of text that are signed at once.
BATCH = 2_000_000

_U = np.uint64
_STEP = _U(0xA0761D6478BD642F)


def shingle_counts(texts: list[bytes], words: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: the text's place in the list, hash and count, sorted by text.

    A text of fewer than ``words`` words has one shingle of all its words, and one without words has none.
    """
    hashes, sizes = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(hashes)) - first[owner]
    length = np.minimum(sizes, words)
    starts = np.flatnonzero(place <= (sizes - length)[owner])
    total = np.zeros(len(starts), _U)
    for k in range(words):
        inside = k < length[owner[starts]]
        total = total * _STEP + np.where(inside, hashes[np.minimum(starts + k, len(hashes) - 1)] if len(hashes) else _U(0), _U(0))
    total, owner = mix(total), owner[starts]
    order = np.lexsort((total, owner))
    total, owner = total[order], owner[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], total[at], np.diff(np.append(at, len(total)))


def bag_signatures(owner: np.ndarray, shingles: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash signatures (texts by ``PLACES``) of multisets given as for :func:`shingle_counts`.

    Weights are steps of one. The steps above 1, 2, 4, 8 and so on form levels, each with one Poisson process
    whose rate is its number of steps; an arrival falls on a random step of its level and counts only if the
    weight reaches that step. So heavy shingles cost the logarithm of their weight. A text follows its processes
    up to a time by which all places have most likely seen an arrival, and twice as long while one has not.
    """
    signatures = np.zeros((texts, PLACES), np.uint32)
    weight = np.bincount(owner, weights=counts, minlength=texts)
    until = np.divide(np.log(PLACES) + 3, weight, out=np.zeros(texts), where=weight > 0)
    levels = [(owner, mix(shingles), np.zeros(len(owner), np.int64), np.ones(len(owner), np.int64), counts)]
    low = 1
    while (above := counts > low).any():
        levels.append(
            (owner[above], mix(shingles[above] + _U(low)), np.full(above.sum(), low), np.full(above.sum(), low), counts[above])
        )
        low *= 2
    text, seed, below, steps, most = map(np.concatenate, zip(*levels, strict=True))
    todo = np.flatnonzero(weight > 0)
    while len(todo):
        mine = np.isin(text, todo) if len(todo) < texts else slice(None)
        who, state, base, width, top = text[mine], seed[mine], below[mine], steps[mine], most[mine]
        time, found = np.zeros(len(who)), []
        while len(who):
            state = mix(state + _STEP)
            time = time - np.log(((state >> _U(11)).astype(float) + 1) * 2.0**-53) / (PLACES * width)
            alive = time <= until[who]
            who, state, base, width, top, time = (v[alive] for v in (who, state, base, width, top, time))
            draw = mix(state)
            step = base + 1 + ((draw >> _U(32)) % width.astype(_U)).astype(np.int64)
            hit = step <= top
            found.append((who[hit] * PLACES + (draw[hit] % _U(PLACES)).astype(np.int64), time[hit], draw[hit]))
        slot, when, draw = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort((when, slot))
        slot, first = np.unique(slot[order], return_index=True)
        signatures.reshape(-1)[slot] = (draw[order][first] >> _U(16)).astype(np.uint32)
        filled = np.bincount(slot // PLACES, minlength=texts)
        todo = todo[filled[todo] < PLACES]
        until[todo] *= 2
    return signatures


def _sign(frames):
    for frame in frames:
        rows = zip(frame["doc_id"], (t.encode() if t else b"" for t in frame["text"]), strict=True)
        for batch in in_batches(rows, lambda row: len(row[1]) + 64, BATCH):
            owner, shingles, counts = shingle_counts([text for _, text in batch])
            signatures = bag_signatures(owner, shingles, counts, len(batch))
            bands = signatures.reshape(len(batch), BANDS, BAND_PLACES).astype(_U)
            keys = np.zeros((len(batch), BANDS), _U)
            for k in range(BAND_PLACES):
                keys = mix(keys * _STEP + bands[:, :, k] + _U(k + 1))
            same = np.zeros(len(batch), _U)
            np.add.at(same, owner, mix(shingles + counts.astype(_U) * _STEP))
            worded = np.bincount(owner, minlength=len(batch)) > 0
            yield pd.DataFrame(
                {
                    "doc_id": [doc_id for doc_id, _ in batch],
                    "same": pd.Series(same.astype(np.int64), dtype="Int64").where(worded),
                    "bands": list(keys.astype(np.int64)),
                }
            )


def overlap(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two multisets written by :func:`_multisets`."""
    a, b = np.frombuffer(a, _U), np.frombuffer(b, _U)
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return shared / (len(a) + len(b) - shared)


def _multisets(frames):
    """Each text's shingles as sorted 64-bit numbers, one for each time a shingle occurs."""
    for frame in frames:
        rows = zip(frame["doc_id"], (t.encode() if t else b"" for t in frame["text"]), strict=True)
        for batch in in_batches(rows, lambda row: len(row[1]) + 64, BATCH):
            owner, shingles, counts = shingle_counts([text for _, text in batch])
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            units = mix(np.repeat(shingles, counts) + nth.astype(_U) * _STEP)
            ends = np.cumsum(np.bincount(owner, weights=counts, minlength=len(batch)).astype(int))[:-1]
            yield pd.DataFrame({"doc_id": [d for d, _ in batch], "units": [np.sort(u).tobytes() for u in np.split(units, ends)]})


def _compare(threshold: float):
    """Links of one task between texts of different groups: (a, b), enough to join all groups that link."""

    def shared(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
        """How many units each pair of texts has in common, summed over slices of the units."""
        both = x + y
        units, column = np.unique(np.concatenate(both), return_inverse=True)
        row = np.repeat(np.arange(len(both)), [len(u) for u in both])
        common = np.bincount(column, minlength=len(units)) > 1
        place = np.cumsum(common) - 1
        row, column = row[common[column]], place[column[common[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        out = np.zeros((len(x), len(y)), np.float32)
        for low in range(0, int(common.sum()), COLUMNS):
            part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
            matrix = np.zeros((len(both), COLUMNS), np.float32)
            matrix[row[part], column[part] - low] = 1
            out += matrix[: len(x)] @ matrix[len(x) :].T
        return out

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        low, high = frame[["low", "high"]].iloc[0]
        largest = frame["component_id"].mode()[0]
        found = []
        sides = [frame[frame["block"] == side] for side in (low, high)]
        # Texts of the largest group need no comparison with each other.
        for one, other in ((0, 1), (1, 0)) if low != high else ((0, 0),):
            left, right = sides[one][sides[one]["component_id"] != largest], sides[other]
            if left.empty or right.empty:
                continue
            x, y = ([np.frombuffer(u, _U) for u in side["units"]] for side in (left, right))
            same = shared(x, y)
            every = np.array([len(u) for u in x])[:, None] + np.array([len(u) for u in y])
            near = (same >= threshold * (every - same)) & (left["component_id"].to_numpy()[:, None] != right["component_id"].to_numpy())
            i, j = np.nonzero(near)
            # One link for each text and group that it reaches is enough to join them.
            links = pd.DataFrame({"a": left["doc_id"].to_numpy()[i], "b": right["doc_id"].to_numpy()[j], "g": right["component_id"].to_numpy()[j]})
            found.append(links.drop_duplicates(["a", "g"])[["a", "b"]])
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return compare


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) that are linked by a similarity of ``threshold`` or more.

    Returns a row per document: doc_id; component_id, the smallest doc_id of its group; kept, whether that is its
    own. Words are runs of anything but ASCII white space, as they stand. Null texts and texts without words link
    with nothing. Texts with equal multisets are one from the start. Then each text of a band is compared with the
    band's smallest document, and texts of a band that are still in different groups are compared with each other:
    every pair that shares a band is either compared or already in one group, and no pairs are listed within one.
    """
    signed = stored(docs.select("doc_id", "text").mapInPandas(_sign, "doc_id long, same long, bands array<long>"))
    first = signed.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("first_id"))
    rows = stored(
        signed.join(first, "same", "left").select("doc_id", F.coalesce("first_id", "doc_id").alias("first_id"), F.col("same").isNotNull().alias("worded"))
    )
    texts = signed.join(rows.where("worded and doc_id = first_id").select("doc_id"), "doc_id", "left_semi")
    bands = stored(
        texts.select("doc_id", F.posexplode("bands").alias("band", "key")).join(
            texts.select("doc_id", F.posexplode("bands").alias("band", "key")).groupBy("band", "key").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n"),
            ["band", "key"],
        )
    )
    # Spark knows the size of a stored table, and shuffles the texts only if the ids are too many to broadcast.
    banded = stored(bands.select("doc_id").distinct())
    units = stored(docs.select("doc_id", "text").join(banded, "doc_id", "left_semi").mapInPandas(_multisets, "doc_id long, units binary"))
    pairs = bands.where("doc_id <> least").select("least", "doc_id").distinct()

    @F.pandas_udf("double")
    def similarity(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([overlap(a, b) for a, b in zip(x, y, strict=True)], dtype=float)

    links = stored(
        pairs.join(units, "doc_id")
        .join(units.select(F.col("doc_id").alias("least"), F.col("units").alias("least_units")), "least")
        .where(similarity("units", "least_units") >= threshold)
        .select(F.col("least").alias("a"), F.col("doc_id").alias("b"))
    )
    grouped = components(links).withColumnRenamed("id", "doc_id")
    labelled = stored(
        bands.join(grouped, "doc_id", "left").select("band", "key", "doc_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
    mixed = labelled.groupBy("band", "key").agg(F.min("component_id").alias("x"), F.max("component_id").alias("y")).where("x <> y")
    still_open = labelled.join(mixed.select("band", "key"), ["band", "key"], "left_semi")
    more = (
        in_blocks(still_open, ["band", "key"], "doc_id")
        .join(units, "doc_id")
        .groupBy("band", "key", "low", "high")
        .applyInPandas(_compare(threshold), "a long, b long")
    )
    links = links.unionByName(more)
    groups = components(links).withColumnRenamed("id", "first_id")
    return (
        rows.join(groups, "first_id", "left")
        .select("doc_id", F.coalesce("component_id", "first_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )

