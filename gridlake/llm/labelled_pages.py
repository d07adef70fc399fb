"""Labelled pages to train on: made-up layouts whose blocks are known to be main text or not.

The layouts vary what real sites vary: the element that holds the article, the names of its parts, and which
menus, notices, adverts, side columns, forms, comments and footers stand around or inside it.
"""

from __future__ import annotations

import random

#: Wrappers of the article, from ones that say so to a plain page body.
_ARTICLES = [
    "<article>", "<article>", "<article>", "<main>", '<main id="main"><article>', '<div id="content">', '<div class="post-content">',
    '<div class="entry"><div class="text">', '<section class="story-body">', '<div role="main">', "<div>", "",
]
#: Parts around the article: opening tags, element of each block, fewest and most blocks, most words, whether linked.
_BEFORE = [
    ("<nav><ul>", "li", 2, 8, 3, True), ('<div class="menu"><ul>', "li", 2, 8, 3, True), ('<ul id="nav">', "li", 2, 6, 2, True),
    ("<header>", "h1", 1, 1, 5, False), ('<header class="site-header">', "p", 1, 2, 12, False), ('<div id="header">', "div", 1, 2, 8, True),
    ('<div class="ad">', "", 1, 1, 40, False), ('<div class="ad-banner">', "p", 1, 2, 25, True), ('<div class="cookie-notice">', "p", 1, 2, 30, False),
    ('<div role="alert">', "", 1, 1, 20, False), ('<div class="notice">', "p", 1, 1, 25, False), ("<form>", "label", 1, 3, 4, False),
    ('<div class="breadcrumbs">', "span", 1, 1, 6, True), ("<dialog>", "p", 1, 2, 25, False),
]
_AFTER = [
    ("<footer>", "", 1, 1, 25, False), ("<footer>", "p", 1, 3, 25, False), ('<div id="footer">', "p", 1, 3, 20, True),
    ("<aside>", "p", 1, 4, 30, False), ('<div class="sidebar">', "p", 1, 4, 30, True), ('<aside class="related"><ul>', "li", 2, 6, 10, True),
    ('<section class="comments">', "p", 1, 6, 50, False), ('<div id="comments"><article>', "p", 1, 3, 50, False), ('<ol class="commentlist">', "li", 1, 5, 40, False),
    ('<form class="newsletter">', "p", 1, 2, 15, False), ('<div class="ad">', "", 1, 1, 30, False), ('<div class="share">', "a", 1, 1, 4, True),
]
_INSIDE = [
    ('<div class="ad">', "", 1, 1, 30, False), ("<aside>", "p", 1, 2, 25, False), ('<div class="share-buttons">', "a", 1, 1, 4, True),
    ('<form class="subscribe">', "label", 1, 2, 8, False), ("<nav>", "li", 2, 4, 5, True), ("<footer>", "p", 1, 1, 15, False),
    ('<section id="comments">', "p", 1, 4, 40, False), ('<div class="related-posts">', "li", 2, 4, 8, True),
]


def _closing(opening: str) -> str:
    return "".join(f"</{part.split()[0].rstrip('>')}>" for part in reversed(opening.split("<")[1:]))


def labelled_pages(n: int, seed: int = 11):
    """Yield ``n`` pages as HTML, each with the labels of its blocks in page order: 1 for main text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeiorstnldm") for _ in range(rng.randint(2, 9)))

    def text(most: int, least: int = 1) -> str:
        words = [word() for _ in range(rng.randint(least, most))]
        return " ".join(words).capitalize() + rng.choice(["", ".", ".", ".", "!"])

    def part(opening: str, tag: str, fewest: int, most: int, words: int, linked: bool) -> tuple[str, list[int]]:
        count = rng.randint(fewest, most)
        inner = [f'<a href="/">{text(words)}</a>' if linked else text(words) for _ in range(count)]
        if opening.startswith(("<footer", '<div id="footer')) and rng.random() < 0.5:
            inner[0] = f"&copy; {inner[0]}"
        return opening + "".join(f"<{tag}>{x}</{tag}>" if tag else x for x in inner) + _closing(opening), [0] * count

    for _ in range(n):
        around = rng.choice(_ARTICLES)
        paragraphs = rng.randint(1, 12)
        body = [(f"<h1>{text(14)}</h1>", [1])] if rng.random() < 0.8 else []
        for _ in range(paragraphs):
            # An element that names the article may hold any text; elsewhere only running text tells it apart.
            least = 1 if "article" in around else 8
            tag = rng.choice(["p"] * 8 + ["li", "h2", "pre", "blockquote", "div"])
            shown = text(14 if tag == "h2" else 90, 1 if tag == "h2" else least)
            body.append((f'<{tag}><a href="/">{shown}</a></{tag}>' if rng.random() < 0.05 else f"<{tag}>{shown}</{tag}>", [1]))
        if rng.random() < 0.4:
            items = [text(9) for _ in range(rng.randint(2, 6))]
            listed = "".join(f"<li>{item}</li>" for item in items)
            body.insert(rng.choice([len(body), rng.randint(1, len(body))]), (rng.choice(["<ul>{}</ul>", "<ol>{}</ol>"]).format(listed), [1] * len(items)))
        if around:
            for extra in rng.sample(_INSIDE, rng.choice([0, 0, 1, 2])):
                body.insert(rng.randint(1, len(body)), part(*extra))
        parts = [
            *(part(*x) for x in rng.sample(_BEFORE, rng.randint(1, 4))),
            (around, []), *body, (_closing(around), []),
            *(part(*x) for x in rng.sample(_AFTER, rng.randint(1, 4))),
        ]
        page = "".join(shown for shown, _ in parts)
        yield f"<html><head><title>{text(9)}</title></head><body>{page}</body></html>", [x for _, labels in parts for x in labels]
