"""Archives by round trip, learned operators by held-out rows, the mix by its promises."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from salegrain.llm import archives, decontamination, jaccard, languages, mixing, personal_data, toxicity

from .corpus import odd_texts, sentence, table


def test_archives_round_trip(spark, scratch):
    long = "<p>é" * 400
    pages = [(1, "http://a.example/x y", long), (2, None, long), (9, "http://b.example/", long), (3, "u", None), (4, "u", ""),
             (5, "u", "short"), (6, "u", "short"), (-7, "u", "a\r\n\r\nb" * 300), (None, "u", "no id")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    manifest = archives.write_archives(frame, f"{scratch}/warc", shard_bytes=2000, file_bytes=700)
    assert sum(r["records"] for r in manifest.collect()) == len(pages)
    got = {r["page_id"]: r for r in archives.read_archives(spark, f"{scratch}/warc").collect()}
    for page_id, _, html in pages:
        r, body = got[page_id], (html or "").encode()
        revisit = page_id in (1, 2)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 9) if revisit else ("response", None))
        assert r["payload_bytes"] == len(body) and (r["payload"] is None if revisit else bytes(r["payload"]) == body)


def test_toxicity_on_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    clean = [r["predicted"] for r in rows if not r["toxic"]]
    toxic = [r["predicted"] for r in rows if r["toxic"]]
    assert sum(clean) <= 0.01 * len(clean) and sum(toxic) >= 0.9 * len(toxic)


def test_toxicity_knows_inflected_insults():
    # Made-up words: toxic texts have three forms of "gorblich"; all texts have its parts in other words.
    def text(toxic, i):
        return " ".join(f"{w}{i * 7 + j}" for j in range(3) for w in ("ugorblich", "gorblirr", "gorblich")[:2 + toxic]).encode()

    model = toxicity.fit([text(toxic, i) for i in range(40) for toxic in (1, 0)], [1, 0] * 40)
    assert all(model.score(text(1, i)) >= 0.5 > model.score(text(0, i)) for i in range(50, 60))


def test_toxicity_without_telling_words_goes_by_the_common_label():
    model = toxicity.fit([b"a", b"b", b"c"], [1, 0, 0])
    assert model.score(b"d") < 0.5 and model.score(None) < 0.5


def test_languages_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = languages.predicted_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.95 * len(rows)


def test_mix_meets_targets_and_repeats(spark, data_dir):
    frame = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    rows = mixing.mix(frame).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in target)
    assert sorted(rows) == sorted(mixing.mix(frame.repartition(5)).collect())


def test_mix_of_odd_rows(spark):
    rows = odd_texts()
    got = mixing.mix(table(spark, rows + rows[:3])).collect()
    assert len(got) == len(rows) + 3 and mixing.mix(table(spark, [])).count() == 0
    assert all(r["copies"] == 0 for r in got if r["size"] == 0)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_each_source_meets_its_target_in_words(spark, data_dir, folder):
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in mixing.mix(spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")).collect():
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert {s: (taken[s], t) for s, t in target.items() if abs(taken[s] - t) > 0.05 * t} == {}


def test_stages_keep_rows_and_columns_with_any_names(spark):
    rng = random.Random(4)
    extra = "passages string, document string, _hit int, _found int, _spans int, _copy int, _id int, size int, copy int, row int"
    texts = [sentence(rng, n) for n in (40, 60, 60, 80, 900, 30, 30)]
    rows = [(i, t, None if i == 2 else "s", "x", "y", 1, 2, 3, 4, 5, 6, 7, 8)
            for i, t in zip([None, None, 2, 3, 3, 4, 5], texts)]
    given = spark.createDataFrame(rows, f"doc_id bigint, text string, source string, {extra}")
    items = spark.createDataFrame([(1, sentence(rng, 20))], "item_id bigint, text string")
    no_labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    for stage in (lambda d: toxicity.without_toxic(d, no_labels), jaccard.one_of_each,
                  lambda d: decontamination.remove_passages(d, items), personal_data.redact):
        assert sorted(stage(given).collect(), key=str) == sorted(given.collect(), key=str)
    mixed = mixing.mixed_corpus(given)
    assert mixed.columns == [*given.columns, "copies"]
    whole = [tuple(r) for r in given.collect()]
    assert all(whole.count(tuple(r)[:-1]) == 1 for r in mixed.collect()) and mixed.count() == len(set(mixed.collect()))
