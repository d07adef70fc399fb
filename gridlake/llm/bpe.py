"""Byte-level BPE: encode whole texts to token ids and decode ids back to the exact bytes.

Ids are stored as little-endian unsigned 32-bit integers in one binary column, which keeps a text's
ids compact on their way between Python and Spark. Vocabulary files are opened by the process that
needs them; a path may contain environment variables, which that process expands.
"""

from __future__ import annotations

import base64
import functools
import json
import os

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

RANK_FILE = "$TOKENIZER_DIR/byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "$TOKENIZER_DIR/byte_bpe_50k.json"
#: How the vocabularies split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are encoded in stretches of about this many characters.
STRETCH = 100_000
#: White space after another character always starts a new match, and so do letters after digits.
#: White space that goes on for so long is one match by itself; the library's own splitting would run out of stack on
#: much longer runs. Of white space before a word, the last character belongs to what follows.
_LONG_SPACE = regex.compile(r"\p{White_Space}{20000,}+(?=\P{White_Space})|\p{White_Space}{20000,}+$")
_ONE_PIECE = r"(?s:.+)"
_SAFE_BOUNDARY = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{N})(?=\p{L})|(?<=\p{L})(?=\p{N})")


def _ranks_of_vocabulary(path: str) -> dict[bytes, int]:
    """Ranks from a byte-level BPE vocabulary in JSON, whose ids follow the order of its merges.

    Such files write bytes as characters: printable ones as themselves, the others from U+0100 on.
    """
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(ids):
        raise ValueError(f"{path}: ids do not follow the order of the merges")
    return {bytes(byte_of[c] for c in token): model["vocab"][token] for token in [*byte_of, *merged]}


@functools.lru_cache(maxsize=4)
def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file (one base64 token and its rank a line) or of a JSON vocabulary."""
    path = os.path.expandvars(path)
    if path.endswith(".json"):
        ranks = _ranks_of_vocabulary(path)
    else:
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def stretches(text: str, size: int = STRETCH):
    """Cut a long text at boundaries where the split pattern always starts a new match."""
    start = 0
    while len(text) - start > size:
        found = _SAFE_BOUNDARY.search(text, start + size)
        if not found:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def encode_text(path: str, text: str | None) -> np.ndarray:
    """Ids of one whole text of any length by the vocabulary at ``path``; a null text counts as empty.

    Strings of special tokens are ordinary text.
    """
    text, at, parts = text or "", 0, []

    def add(encoding: tiktoken.Encoding, part: str) -> None:
        parts.append(np.array(encoding.encode_ordinary(part), dtype="<u4"))

    for space in _LONG_SPACE.finditer(text) if len(text) >= 20_000 else ():
        end = space.end() - (space.end() < len(text))
        for part in stretches(text[at : space.start()]):
            add(load_encoding(path), part)
        add(load_encoding(path, _ONE_PIECE), text[space.start() : end])
        at = end
    for part in stretches(text[at:]):
        add(load_encoding(path), part)
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def encode(text: Column, path: str = RANK_FILE) -> Column:
    """The ids of each text as binary. Null and empty texts give empty binary."""

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([encode_text(path, t).tobytes() for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, path: str = RANK_FILE) -> Column:
    """The exact bytes that binary ids stand for, which need not be valid UTF-8. Null gives null."""

    @F.pandas_udf("binary")
    def raw(values: pd.Series) -> pd.Series:
        encoding = load_encoding(path)
        return pd.Series(
            [None if v is None else encoding.decode_bytes(np.frombuffer(v, "<u4").tolist()) for v in values], dtype=object
        )

    return raw(ids)
