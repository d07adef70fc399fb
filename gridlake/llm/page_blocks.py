"""Cut a web page into its leaf blocks, and describe each for a sequence model."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<[!?][^>]*+>|(?P<text>[^<]++|<)""",
    re.S,
)
#: Elements whose content is no text of the page. That of the first ones reaches to the end of a page without end tag.
_RAW = frozenset("script style textarea title iframe noscript".split())
_HIDDEN = _RAW | frozenset("template svg select".split())
_END = {tag: re.compile(rf"</{tag}\b[^>]*+>", re.I) for tag in _HIDDEN}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that stand within a line of text; every other element starts and ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr br input".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when one of the same group starts, though no end tag was written.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = frozenset("ul ol dl table".split())


class Block(NamedTuple):
    """The text of one leaf block, the share of it inside links, its element, and what its ancestors say about it."""

    text: str
    linked: float
    tag: str
    inside: frozenset[str]


#: Words in class, id and role values, by what they say about a part of a page.
KINDS = {
    "content": r"content|article|post|entry|story|main|body|text",
    "menu": r"nav\w*|menu|breadcrumbs?|toolbar|pagination|pager|tabs?|toc",
    "advert": r"ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|banner|doubleclick",
    "side": r"side|sidebar|aside|widgets?|related|recommended|more|trending|popular|complementary",
    "reader": r"comments?|commentlist|repl(?:y|ies)|respond|discussion|disqus|reviews?",
    "frame": r"footer|header|masthead|copyright|colophon|legal|contentinfo|bottom|top",
    "notice": r"cookies?|consent|gdpr|notices?|alert|newsletter|subscribe|signup|modal|popup|overlay|dialog|paywall",
    "share": r"share|sharing|social|follow|meta|tags?|byline|author",
}
_KINDS = {kind: re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_-])") for kind, words in KINDS.items()}
_ANCESTORS = "article main nav header footer aside form section table ul figure dialog button".split()
_OWN = "p div li td pre blockquote figcaption label section article body".split()
_PHRASES = re.compile(r"©|copyright|all rights reserved|cookies?\b|subscribe|sign up|log ?in|advertisement|leave a comment", re.I)
FEATURES = [
    "always", *(f"in {t}" for t in _ANCESTORS), *(f"named {k}" for k in KINDS), *(f"is {t}" for t in _OWN), "is h1", "is heading",
    "under 5 words", "5 to 15 words", "over 15 words", "few links", "many links", "ends a sentence", "typical phrase",
    "header in article", "footer in article", "plain page",
]
_PLACE = {name: i for i, name in enumerate(FEATURES)}


def _said_by(tag: str, names: str, in_article: bool) -> set[str]:
    """The features that an element gives to all blocks inside it."""
    found = {f"in {tag}"} if tag in _ANCESTORS else set()
    if in_article and tag in ("header", "footer"):
        found.add(f"{tag} in article")
    if names:
        found |= {"has names", *(f"named {kind}" for kind, words in _KINDS.items() if words.search(names))}
    return found



def _tokens(page: str):
    """Tags and texts of a page in order, without hidden elements. Time grows in proportion to the page."""
    # Behind the last end of a tag, only text can follow.
    end, at = page.rfind(">") + 1, 0
    last: dict[str, int] = {}  # for elements whose end tags are used up, a place behind the last one
    while at < end and (token := _TOKEN.match(page, at, end)):
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag not in _HIDDEN:
            yield token["text"], tag, token["close"], token["attributes"]
            continue
        yield " ", "", "", ""
        if token["close"] or (token["attributes"].endswith("/") and tag not in ("script", "style", "textarea", "title")):
            continue
        if last.get(tag, end) >= at and (close := _END[tag].search(page, at, end)):
            at = close.end()
        elif tag in _RAW:
            return
        else:
            last[tag] = at - 1
    tail = re.match(r"(?:[^<]++|<(?![a-zA-Z/!?]))*+", page[max(at, end) :])[0]
    if tail:
        yield tail, "", "", ""


def leaf_blocks(page: str) -> list[Block]:
    """Blocks in page order, with references decoded and white space collapsed; empty ones are left out."""
    blocks: list[Block] = []
    # Each open element with all that it and its ancestors say, and how many of each are open.
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    links = linked = 0

    def flush() -> None:
        nonlocal linked
        raw = "".join(parts)
        text = " ".join(html.unescape(raw).split())
        if text:
            blocks.append(Block(text, linked / len(raw), *stack[-1]))
        parts.clear()
        linked = 0

    def leave(names: set[str], scopes: frozenset[str] = frozenset()) -> None:
        if not any(opened[name] for name in names):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in names:
                opened.subtract(tag for tag, _ in stack[depth:])
                del stack[depth:]
                return
            if stack[depth][0] in scopes:
                return

    for text, tag, close, attributes in _tokens(page):
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        elif tag in INLINE:
            if tag == "a":
                links = 0 if close else 1
            elif tag == "br":
                parts.append(" ")
        elif tag:
            flush()
            links = 0
            if close:
                leave({tag})
            elif tag not in _VOID:
                leave({"p"})
                if tag in _SIBLINGS:
                    leave(_SIBLINGS[tag], _SCOPES)
                names = " ".join(filter(None, (x for m in _NAMES.findall(attributes) for x in m))).lower()
                above = stack[-1][1]
                more = _said_by(tag, names, "in article" in above) - above
                stack.append((tag, above | more if more else above))
                opened[tag] += 1
    flush()
    return blocks


def features(block: Block) -> list[int]:
    """The places in ``FEATURES`` that hold for a block, from its ancestors' tags and names and from its text."""
    found = {"always", *block.inside}
    own = block.tag or "body"
    if own in _OWN:
        found.add(f"is {own}")
    elif re.fullmatch("h[1-6]", own):
        found.update({"is heading", "is h1"} if own == "h1" else {"is heading"})
    words = block.text.count(" ") + 1
    found.add("under 5 words" if words < 5 else "5 to 15 words" if words <= 15 else "over 15 words")
    if block.linked:
        found.add("many links" if block.linked > 0.5 else "few links")
    if block.text[-1] in ".!?…:\"'":
        found.add("ends a sentence")
    if words <= 40 and _PHRASES.search(block.text):
        found.add("typical phrase")
    if not block.inside:
        found.add("plain page")
    return sorted(_PLACE[name] for name in found if name in _PLACE)
