"""Extract the main text of web pages with a linear-chain conditional random field over their leaf blocks.

Every block is either main text or not. Features of a block score its label, and transitions tie it to its
neighbour's. The model is trained here on labelled pages and is a few hundred bytes, so it travels with the task.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from gridlake.llm.labelled_pages import labelled_pages
from gridlake.llm.page_blocks import FEATURES, features, leaf_blocks

#: Pages to train on.
TRAINING_PAGES = 300


def train(pages: list[tuple[list[list[int]], list[int]]], steps: int = 150, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights (feature by label) and transitions (label by label) of greatest likelihood.

    ``pages`` holds each page's features by block, and labels. All pages are padded to one length and step
    through the forward and backward sums together.
    """
    longest = max(len(labels) for _, labels in pages)
    x = np.zeros((len(pages), longest, len(FEATURES)))
    y = np.zeros((len(pages), longest), int)
    real = np.zeros((len(pages), longest), bool)
    for i, (blocks, labels) in enumerate(pages):
        for t, places in enumerate(blocks):
            x[i, t, places] = 1
        y[i, : len(labels)], real[i, : len(labels)] = labels, True
    both = real[:, 1:]
    seen = np.einsum("itf,itk->fk", x, np.eye(2)[y] * real[..., None])
    seen_pairs = np.einsum("itj,itk->jk", np.eye(2)[y[:, :-1]] * both[..., None], np.eye(2)[y[:, 1:]])
    parameters = np.zeros((len(FEATURES) + 2, 2))
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, moves = parameters[:-2], parameters[-2:]
        scores = (x @ weights) * real[..., None]
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, longest):
            on = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + scores[:, t]
            forward[:, t] = np.where(real[:, t, None], on, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            on = np.logaddexp.reduce(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], on, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        single = np.exp(forward + backward - total) * real[..., None]
        pairs = forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - total[..., None]
        expected_pairs = (np.exp(np.where(both[..., None, None], pairs, -np.inf))).sum((0, 1))
        slope = np.concatenate([seen - np.einsum("itf,itk->fk", x, single), seen_pairs - expected_pairs])
        slope = slope / len(pages) - decay * parameters
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        parameters = parameters + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return parameters[:-2], parameters[-2:]


@functools.lru_cache(maxsize=1)
def model(pages: int = TRAINING_PAGES) -> tuple[np.ndarray, np.ndarray]:
    """The model trained on a fixed number of labelled pages."""
    examples = []
    for page, labels in labelled_pages(pages):
        blocks = leaf_blocks(page)
        if len(blocks) != len(labels):
            raise ValueError("a labelled page has more or fewer blocks than labels")
        examples.append(([features(b) for b in blocks], labels))
    return train(examples)


def decode(scores: list[float], moves: list[list[float]]) -> list[bool]:
    """The best labels (Viterbi), given how much each block's features favour main text over the rest."""
    best, back = (0.0, 0.0), []
    for t, score in enumerate(scores):
        if t:
            kept = [max((best[j] + moves[j][k], j) for j in (0, 1)) for k in (0, 1)]
            back.append((kept[0][1], kept[1][1]))
            best = kept[0][0], kept[1][0] + score
        else:
            best = 0.0, score
    label = int(best[1] > best[0])
    labels = [label]
    for before in reversed(back):
        label = before[label]
        labels.append(label)
    return [bool(x) for x in reversed(labels)]


def main_text(page: str | None, favour: list[float], moves: list[list[float]]) -> str:
    blocks = leaf_blocks(page or "")
    if not blocks:
        return ""
    labels = decode([sum(favour[i] for i in features(b)) for b in blocks], moves)
    return "\n\n".join(b.text for b, main in zip(blocks, labels, strict=True) if main)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text; other columns stay.

    Blocks come in page order, parted by an empty line. A page that is null, empty or without main text gives
    an empty text. A column that was already called ``text`` is replaced.
    """
    weights, moves = model()
    favour, moves = (weights[:, 1] - weights[:, 0]).tolist(), moves.tolist()
    kept = pages.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "html")

    def extract(frames):
        for frame in frames:
            yield frame.drop(columns="html").assign(text=pd.Series([main_text(p, favour, moves) for p in frame["html"]], frame.index, object))

    return kept.mapInPandas(extract, f"{schema}, text string")
