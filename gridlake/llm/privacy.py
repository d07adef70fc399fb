"""Find personal data in texts, and the terms that give it away.

Addresses and numbers have a form of their own: :func:`protected_spans` finds them. A removed address can still be
guessed from terms that the corpus keeps using beside it. How strongly a term reveals an entity is their pointwise
mutual information over all texts, as a share of the entity's own information: at 1, the term never stands anywhere
else. Terms above one limit are replaced by something more general, and those above a higher one are removed.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.hashing import Substrings, in_batches, joined, mix
from gridlake.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: Words on each side of an entity that stand beside it.
REACH = 15
#: A term counts only if it stands beside the entity in so many documents, with different words around it.
CONTEXTS = 3
#: Terms that reveal so large a share of an entity's information are generalised, or removed.
GENERALISE, REMOVE = 0.95, 0.99
#: Bits of the filter that tells tasks which terms to look for. When it fills up, more rows travel and none is lost.
FILTER_BITS = 1 << 22
#: Bytes of text that are hashed at once.
BATCH = 2_000_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Each starts at the first digit of a run, and so reads long runs of digits only once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPANS = "array<struct<kind:string,start:long,end:long>>"
_NEAR = pa.list_(pa.struct([("entity", pa.int64()), ("context", pa.int64()), ("terms", pa.list_(pa.int64()))]))
NEAR = "array<struct<entity:long,context:long,terms:array<long>>>"

_CHARACTERS = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_CHARACTERS >= 65) & (_CHARACTERS <= 90), _CHARACTERS + 32, _CHARACTERS).astype(np.uint8)
_SPACE = np.isin(_CHARACTERS, [0x20, *range(0x09, 0x0E)])
#: Letters, digits and everything beyond ASCII; other signs at the edges of a word are no part of the term.
_TERM = (_CHARACTERS >= 128) | np.isin(_CHARACTERS, [ord(c) for c in _LOCAL if c.isalnum()])


def _emails(text: str):
    begin = 0
    while (at := text.find("@", begin)) >= 0:
        before = text[begin:at]
        start = begin + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        begin = domain.end() if domain else at + 1
        if domain:
            yield start, begin


def _luhn(digits: str) -> bool:
    doubled = "0246813579"
    return sum(int(d) for d in digits[::-2]) % 10 == -sum(int(doubled[int(d)]) for d in digits[-2::-2]) % 10


def protected_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of e-mail and IP addresses, card and phone numbers, each kind from left to right.

    Parts of an IP address are at most 255; cards have 16 to 19 digits with a right check digit, and phone numbers 8
    to 15 digits. Time grows in proportion to the text.
    """
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of all texts in order: the text's place in the list, hash, and start and end in bytes of that text."""
    buffer, starts, _ = joined(texts, b"\n")
    space = np.concatenate(([True], _SPACE[buffer], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    inner = np.append(np.flatnonzero(_TERM[buffer]), len(buffer))
    begin, end = inner[np.searchsorted(inner, edges[0::2])], inner[np.searchsorted(inner, edges[1::2]) - 1] + 1
    real = begin < end
    begin, end = begin[real], end[real]
    owner = np.searchsorted(starts, begin, "right") - 1
    hashes = Substrings(_LOWER[buffer]).hashes(begin, end).astype(np.int64) if len(buffer) else np.zeros(0, np.int64)
    return owner, hashes, begin - starts[owner], end - starts[owner]


def _character_places(text: bytes, places: np.ndarray) -> np.ndarray:
    """Places in characters for places in bytes."""
    follows = (np.frombuffer(text, np.uint8) & 0xC0) == 0x80
    return places - np.append(0, np.cumsum(follows))[places]


def _surroundings(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """For each entity of a text, the terms beside its mentions that are no part of a mention themselves."""
    raw = text.encode()
    _, hashes, start, end = _terms([raw])
    start, end = _character_places(raw, start), _character_places(raw, end)
    free, beside = np.ones(len(start), bool), {}
    for kind, a, b in spans:
        low, high = np.searchsorted(end, a, "right"), np.searchsorted(start, b)
        free[low:high] = False
        value = text[a:b].lower() if kind in ("email", "ip") else "".join(c for c in text[a:b] if c.isdigit())
        beside.setdefault((kind, value), []).append(range(max(0, low - REACH), min(len(start), high + REACH)))
    out = []
    for (kind, value), ranges in beside.items():
        near = np.unique(np.concatenate([np.array(r, np.int64) for r in ranges]))
        terms = hashes[near[free[near]]]
        entity = _terms([f"{kind}{value}".encode().replace(b" ", b"")])[1][0]
        weights = np.arange(1, len(terms) + 1, dtype=np.uint64)
        context = np.bitwise_xor.reduce(mix(terms.astype(np.uint64) + weights), initial=np.uint64(0))
        out.append({"entity": int(entity), "context": int(context.astype(np.int64)), "terms": terms})
    return out


def _find(batches):
    for batch in batches:
        spans = [protected_spans(text.as_py() or "") for text in batch["text"]]
        near = [_surroundings(text.as_py(), found) if found else [] for text, found in zip(batch["text"], spans, strict=True)]
        listed = [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in found] for found in spans]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["same"], pa.array(listed, _SPANS), pa.array(near, _NEAR)], ["doc_id", "same", "base", "near"])


def _term_filter(terms: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for each of ``terms``."""
    bit = F.pmod("term", F.lit(FILTER_BITS))
    words = terms.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits"))
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    for row in words.collect():
        bitmap[row["at"]] = row["bits"]
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool)


def _batches_of_terms(batches, wanted: np.ndarray):
    """Slices of the texts with their terms, and which of these pass the filter."""
    for batch in batches:
        rows = zip(batch["doc_id"].to_pylist(), batch["same"].to_pylist(), ((t.as_py() or "").encode() for t in batch["text"]), strict=True)
        for part in in_batches(rows, lambda row: len(row[2]) + 64, BATCH):
            owner, hashes, start, end = _terms([text for *_, text in part])
            yield part, owner, hashes, start, end, np.flatnonzero(wanted[hashes % FILTER_BITS])


def _count(wanted: np.ndarray):
    """How often each wanted term occurs in a slice of the texts, and under a null term, how many terms it has."""

    def count(batches):
        for _, _, hashes, _, _, hits in _batches_of_terms(batches, wanted):
            terms, n = np.unique(hashes[hits], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([*terms.tolist(), None], pa.int64()), pa.array([*n.tolist(), len(hashes)], pa.int64())], ["term", "n"])

    return count


def _locate(wanted: np.ndarray):
    def locate(batches):
        for part, owner, hashes, start, end, hits in _batches_of_terms(batches, wanted):
            for text in np.unique(owner[hits]):
                doc_id, same, raw = part[text]
                mine = hits[owner[hits] == text]
                columns = [[doc_id] * len(mine), [same] * len(mine), hashes[mine], _character_places(raw, start[mine]), _character_places(raw, end[mine])]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "same", "term", "start", "end"])

    return locate


def revealing_terms(near: DataFrame, texts: DataFrame) -> DataFrame:
    """Terms that reveal an entity, with the largest share of its information that they give away: (term, share).

    ``near`` holds (entity, context, terms) for each document and entity, and ``texts`` (doc_id, same, text).
    """
    sizes = near.groupBy("entity").agg(F.sum(F.size("terms")).alias("beside"))
    beside = near.select("entity", "context", F.explode("terms").alias("term")).groupBy("entity", "term", "context").agg(F.count("*").alias("n"))
    together = beside.groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count("*").alias("contexts"))
    candidates = stored(together.where(F.col("contexts") >= CONTEXTS).drop("contexts"))
    counts = stored(texts.mapInArrow(_count(_term_filter(candidates)), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")))
    every = counts.where("term is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    own = F.log(F.lit(float(every)) / F.col("beside"))
    shared = F.log(F.col("together") * F.lit(float(every)) / (F.col("n") * F.col("beside")))
    share = F.when(own > 0, shared / own)
    return candidates.join(counts, "term").join(sizes, "entity").groupBy("term").agg(F.max(share).alias("share")).where(F.col("share") >= GENERALISE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data, and of terms that reveal it, in each text of ``docs`` (doc_id, text).

    Returns a row per document: doc_id; base, the spans of :func:`protected_spans` by kind, then start; spans, these
    followed by the terms to generalise and those to remove. Places count characters, ends are exclusive, and a null
    text counts as empty. Terms are words without the signs at their edges, in any case; those inside a base span
    are no terms. Copies of a passage are one context, so that they prove nothing. Rows that are there twice get the
    same result twice.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("same"), "text")
    found = stored(texts.mapInArrow(_find, f"doc_id long, same long, base {SPANS}, near {NEAR}"))
    telling = stored(revealing_terms(found.select(F.inline("near")), texts))
    places = texts.mapInArrow(_locate(_term_filter(telling)), "doc_id long, same long, term long, start long, end long").distinct()
    kind = F.when(F.col("share") >= REMOVE, "remove").otherwise("generalise")
    more = places.join(telling, "term").groupBy("doc_id", "same").agg(F.array_sort(F.collect_list(F.struct(kind.alias("kind"), "start", "end"))).alias("more"))
    outside = F.filter("more", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return found.join(more, ["doc_id", "same"], "left").select("doc_id", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", outside)).alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """``text`` without the personal data under ``spans``.

    Addresses and numbers become their kind in brackets. Terms to generalise become ``[number]`` or ``[word]``, and
    those to remove disappear. Where spans overlap, the first counts, and the longest of those that start together.
    """

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, all_spans: pd.Series) -> pd.Series:
        out = []
        for whole, found in zip(texts, all_spans, strict=True):
            parts, at = [], 0
            for span in sorted(found if found is not None else [], key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= at:
                    term = whole[span["start"] : span["end"]]
                    general = "[number]" if any(c.isdigit() for c in term) else "[word]"
                    parts += [whole[at : span["start"]], {"generalise": general, "remove": ""}.get(span["kind"], f"[{span['kind']}]")]
                    at = span["end"]
            out.append(None if whole is None else "".join([*parts, whole[at:]]))
        return pd.Series(out, dtype=object)

    return cleaned(text, spans)
