"""All addresses, numbers and texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from gridlake.llm.privacy import find_personal_data, protected_spans, sanitise

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text: str) -> list[tuple[str, int, int]]:
    """The same spans by the plain patterns, which take very long on long runs."""

    def right(kind: str, match: str) -> bool:
        digits = [int(c) for c in match if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in match.split("."))
        if kind == "card":
            doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if right(kind, m[0])]


def test_spans_equal_the_plain_patterns():
    draw, cards = random.Random(3), 0
    pieces = ["a@b.c", "@", ".", "..", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "4111111111111111", "5", "17", " ", "-", "+", "+49 (30) 1234", "é", "x", "%", "\n", "0"]
    for _ in range(5000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 12)))
        assert protected_spans(text) == by_pattern(text), text
        cards += any(kind == "card" for kind, *_ in by_pattern(text))
    assert cards > 100


def test_long_runs_take_little_time():
    for run in ("a", "1", "@", "a@", "1.", "+1", "+1(", "1 ", "."):
        protected_spans(run * (1_000_000 // len(run)))


def test_terms_that_reveal_an_entity(spark):
    draw = random.Random(4)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]

    def some(n: int) -> str:
        return " ".join(draw.choices(words, k=n))

    told = [f"{some(30)} é the Falconer of {some(3)} ann@mail.example {some(30)}" for _ in range(6)]
    copies = [f"{some(20)} rareword bob@mail.example {some(20)}"] * 9
    others = [f"the {some(60)} é of the" for _ in range(60)]
    texts = [*told, *copies, *others, f"falconer, {some(5)}", "", None, "ann@mail.example"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("base", F.lit(1)).repartition(4)
    docs = docs.union(docs.where("doc_id = 0"))
    found = docs.drop("base").distinct().join(find_personal_data(docs).distinct(), "doc_id")
    rows = {r["doc_id"]: r for r in found.withColumn("clean", sanitise(F.col("text"), F.col("spans"))).collect()}
    assert find_personal_data(docs).count() == len(texts) + 1
    for doc_id, text in enumerate(texts):
        terms = [text[s["start"] : s["end"]].lower() for s in rows[doc_id]["spans"] if s["kind"] in ("remove", "generalise")]
        assert terms == (["falconer"] if "falconer" in (text or "").lower() else []), text
        assert [tuple(s) for s in rows[doc_id]["base"]] == protected_spans(text or "")
    assert "alconer" not in rows[0]["clean"] and "[email]" in rows[0]["clean"] and rows[len(texts) - 2]["clean"] is None


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
