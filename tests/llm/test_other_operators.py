"""Dialogues, vectors, pages and archive records, over made-up rows with odd cases."""

from __future__ import annotations

import gzip
import json
import time

import numpy as np
import pytest

from gridlake.llm import chat, extraction, vectors, warc
from gridlake.llm.labelled_pages import labelled_pages
from gridlake.llm.page_blocks import features, leaf_blocks


def test_each_speaker_is_the_assistant_once(spark):
    # A made-up dialogue of three speakers, a repeated row, a null text and a null role.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "ana", "Hi"), (1, 2, "bo", "Hello"), (1, 2, "bo", "Hello"), (1, 3, "cy", None),
        (1, None, "ana", "Bye"), (1, 4, None, "noise"), (2, 0, "system", "alone"),
    ]
    got = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.speaker) for r in got} == {(1, "ana"), (1, "bo"), (1, "cy")}
    learnt = {s: [r.text[a:b] for r in got if r.speaker == s for a, b in r.trained] for s in ("ana", "bo", "cy")}
    assert sorted(learnt["ana"]) == ["Bye<|im_end|>\n", "Hi<|im_end|>\n"] and learnt["bo"] == ["Hello<|im_end|>\n"] and learnt["cy"] == []
    text = next(r.text for r in got if r.speaker == "bo" and r.part == 0)
    assert text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ana\nHi<|im_end|>\n<|im_start|>assistant\nHello")


def test_long_dialogues_go_on_in_parts(spark):
    rows = [(1, i, "ab"[i % 2], str(i)) for i in range(25)]
    got = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 10).collect()
    assert sorted((r.speaker, r.part, r.n_turns) for r in got) == [(s, p, n) for s in "ab" for p, n in ((0, 10), (1, 10), (2, 5))]


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 16))
    x[200:300] = x[:100] + rng.normal(size=(100, 16)) * 0.1
    x[300:310] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [1.0] * 3), (404, []), (405, [None] + [1.0] * 15)]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    assert len(got) == 406 and all(got[i].n_links == 0 and got[i].kept for i in range(400, 406))
    found = np.array([got[i].n_links for i in range(400)])
    assert (found <= near.sum(1)).all() and found.sum() >= 0.9 * near.sum()
    assert all(got[i].component_id == 0 for i in range(300, 310))


@pytest.mark.parametrize("distinct", [2, 3, 5])
def test_few_distinct_vectors_are_all_linked(spark, distinct):
    near = np.eye(distinct, 16) * 0.1 + np.eye(1, 16, 15)
    rows = [(i, near[i % distinct].tolist()) for i in range(3 * distinct)]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(3 * distinct - 1, 0)}


@pytest.mark.parametrize("part", [3, 2])
def test_a_large_group_of_near_copies_stays_together(spark, monkeypatch, part):
    monkeypatch.setattr(vectors, "KEY_ROWS", 1)  # keys as long as those of a much larger table
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    group = 1500 // part
    x[:group] = x[-1] + 0.295 * x[:group]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum() - len(x)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert 0.9 * links <= vectors.near_vectors(rows).agg({"n_links": "sum"}).first()[0] <= links


def test_every_table_has_keys_when_the_sample_spans_few_axes():
    sample = np.random.default_rng(1).normal(size=(6, 16))
    assert vectors.learn_codes(sample, 4, 5)[0].shape == (16, 5, 4)
    assert vectors.learn_codes(sample[:3], 4, 5)[0].shape == (16, 5, 2)
    assert vectors.learn_codes(sample[:1], 4, 5)[0].shape == (16, 1, 0)


def test_held_out_pages_are_labelled_right():
    weights, moves = extraction.model()
    favour = (weights[:, 1] - weights[:, 0]).tolist()
    right = total = 0
    for page, labels in labelled_pages(150, seed=77):
        got = extraction.decode([sum(favour[i] for i in features(b)) for b in leaf_blocks(page)], moves.tolist())
        right, total = right + sum(g == bool(y) for g, y in zip(got, labels, strict=True)), total + len(labels)
    assert right / total > 0.98


def test_page_text_keeps_the_article_alone(spark):
    # A made-up page with unclosed tags and references.
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>A &amp; B</h1>"
        "<p>First\n  line<br>goes <b>on</b> here for a while.<p>Second &lt;one&gt;.<script>var x='<p>';</script></article>"
        "<section class='comments'><p>Nice post, thanks.</p></section><footer>&copy; someone</footer>"
    )
    rows = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extraction.extract_main_text(rows).collect()}
    assert got == {1: "A & B\n\nFirst line goes on here for a while.\n\nSecond <one>.", 2: "", 3: ""}


def test_derived_records_refer_to_their_response(spark):
    # Made-up responses: one gzipped, one null.
    body = "<html><title>Hé</title><p>One<b>two</b></p><script>no</script></html>".encode()
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: gzip\r\n\r\n" + gzip.compress(body)
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", message), ("<urn:uuid:2>", None, None, None)]
    got = warc.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, record_date string, payload binary")).collect()
    assert len(got) == 4 and len({r.record_id for r in got}) == 4
    text, about = (next(r for r in got if r.source_id == "<urn:uuid:1>" and r.record_type == k) for k in ("conversion", "metadata"))
    assert text.block.decode() == "Hé\nOnetwo\n" and text.refers_to == "<urn:uuid:1>"
    head, _, rest = bytes(text.record).partition(b"\r\n\r\n")
    assert rest == text.block + b"\r\n\r\n" and f"Content-Length: {len(text.block)}".encode() in head and warc.digest(text.block).encode() in head
    facts = json.loads(about.block)
    assert facts["text-record"] == text.record_id and facts["block-digest"] == warc.digest(message) and ["Content-Type", "text/html"] in facts["headers"]


def page_text(page: str) -> str:
    weights, moves = extraction.model()
    return extraction.main_text(page, (weights[:, 1] - weights[:, 0]).tolist(), moves.tolist())


def test_no_article_text_is_lost():
    """Made-up articles around markup that is easily misread."""
    first, last = "The first paragraph of this story has quite a few words.", "And the last one has about as many words as that."
    for between in ("<svg/>", '<iframe src="x"/>', "<!-->", "<!--->", "<!-- a > b -->", "<select><option>no</select>", "<template>", "<svg><title>no</title></svg>"):
        assert page_text(f"<body><article><p>{first}</p>{between}<p>{last}</p></article></body>") == f"{first}\n\n{last}", between
    items = ["Flour", "Two eggs", "A little salt"]
    listed = "".join(f"<li>{item}</li>" for item in items)
    menu = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav>"
    assert page_text(f"<body>{menu}<article><p>{first}</p><p>{last}</p><ul>{listed}</ul></article></body>") == "\n\n".join([first, last, *items])


@pytest.mark.parametrize("piece", ["<div>", "<div><p>word ", "<div ", "<svg>", "<!--", "</div>", '<a "', "<script>", "<li><ul>"])
def test_time_grows_in_proportion_to_odd_pages(piece):
    started = time.process_time()
    page_text("<article><p>A few words at the start.</p>" + piece * 50_000)
    assert time.process_time() - started < 15


def test_chunked_bodies_and_odd_charsets():
    """Made-up responses."""
    packed = gzip.compress("<p>One</p><p>é</p>".encode())
    chunks = b"".join(b"%x;note=1\r\n%s\r\n" % (len(c), c) for c in (packed[:9], packed[9:])) + b"0\r\n\r\n"
    head = "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\nContent-Type: text/html; charset={}\r\n\r\n"
    for charset in ("utf-8", "idna", "undefined", "none-such"):
        _, headers, body = warc.split_response(head.format(charset).encode() + chunks)
        assert warc.page_text(headers, body) == "One\né\n"
    assert warc.split_response(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nplain")[2] == b"plain"
