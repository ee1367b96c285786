"""All stages in a row, on documents of which each stage has something to do."""

from __future__ import annotations

import random

import corpus_pipeline

from .corpus import sentence


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    rng = random.Random(8)
    clean = {i: sentence(rng, 60) for i in range(200)}
    # Made-up insults and a made-up address.
    toxic = {i: f"{sentence(rng, 30)} you vile grumblefink, get lost {sentence(rng, 30)}" for i in range(200, 260)}
    item, before, after = sentence(rng, 12), sentence(rng, 30), sentence(rng, 30)
    other = {300: clean[0] + " end", 301: clean[1], 302: f"{before} {item} {after}",
             303: f"{before[::-1]} someone@mail.example.com", 304: None, 305: ""}
    rows = [(i, text, "site") for i, text in (clean | toxic | other).items()]
    tables = {"documents": (rows, "doc_id bigint, text string, source string"),
              "labels": ([(i, int(i in toxic)) for i in [*clean, *toxic] if i % 2], "doc_id bigint, toxic int"),
              "benchmark": ([(1, item)], "item_id bigint, text string")}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{scratch}/{name}.parquet")

    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    kept = clean | {302: f"{before}  {after}", 303: f"{before[::-1]} [EMAIL]"}
    assert {i: r["text"] for i, r in got.items()} == kept
    # One source gives one and a half times its words, so every document comes once or twice.
    assert {r["copies"] for r in got.values()} == {1, 2}
    sizes = {i: len(text.split()) for i, text in kept.items()}
    assert abs(sum(sizes[i] * r["copies"] for i, r in got.items()) - 1.5 * sum(sizes.values())) <= 60
