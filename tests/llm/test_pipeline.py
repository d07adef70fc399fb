"""The stages of the pipeline one after the other, over made-up rows with nulls, copies and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_rows_and_all_columns(spark, tmp_path):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(25)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passage = text(60)
    texts = [text(80) for _ in range(30)] + [f"{text(80)} {passage} {text(80)}" for _ in range(2)]
    texts += [texts[0], texts[1] + " more", None, "", " ".join(w + "###" for w in text(80).split()), "é� " + passage + " é " + text(90)]
    rows = [(i, t, None, "mine", 1, 2, True) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, lang string, kept string, n_chars long, score int, text_is_null boolean")
    spark.createDataFrame([(i, 1, 0) for i in [*range(32), 37]], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    good, distinct, cut, pack = [stage for _, stage in corpus_pipeline.STAGES]

    kept = good(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted([*range(34), 5, 37])
    left = distinct(spark, kept, str(tmp_path))
    assert sorted(r["doc_id"] for r in left.collect()) == sorted([*range(32), 5, 37]) and left.columns == docs.columns
    shorter = cut(spark, left, str(tmp_path))
    found = {r["doc_id"]: r for r in shorter.collect()}
    assert shorter.columns == docs.columns and passage in found[30]["text"]
    assert passage not in found[31]["text"] and passage not in found[37]["text"] and found[37]["text"].startswith("é�")
    assert all(r["kept"] == "mine" and r["text_is_null"] and r["n_chars"] == len(r["text"]) for r in found.values())
    assert {r["doc_id"] for r in pack(spark, shorter, str(tmp_path)).collect()} == found.keys()
    for stage in (good, distinct, cut, pack):
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
