"""The stages of the pipeline, one after another, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from ledgerline.llm.common import read_table

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def make_tables(spark, folder):
    random.seed(9)
    words = ["".join(random.choices("abdefimnorstu", k=random.randint(2, 8))) for _ in range(2000)]
    passage = " ".join(random.choices(words, k=60))
    texts = {k: "\n".join(" ".join(random.choices(words, k=25)) for _ in range(6)) for k in range(120)}
    for k in range(0, 40, 2):  # an invented insult marks toxic documents
        texts[k] += " grolkpate " + random.choice(words) + " grolkpate"
    texts[50] = "start\n" + passage + "\nend"
    texts[51] = texts[51] + "\n" + passage
    texts[52] = texts[53]
    near = texts[54].replace("\n", " ").split()
    texts[55], texts[54] = " ".join(near[:100] + ["changed"] + near[101:]), " ".join(near)
    texts[56] += "\npassword = hunter2222"
    rows = [(k, text, "en", "a", len(text)) for k, text in texts.items()] + [(200, None, None, "b", None), (201, "", "en", "b", 0), (60, texts[60], "en", "a", 1)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 40 and k % 2 == 0)) for k in range(0, 100)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return texts, passage


def test_every_stage_takes_effect(spark, scratch_dir):
    texts, passage = make_tables(spark, scratch_dir)
    docs = read_table(spark, scratch_dir, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch_dir)
        assert found.schema.simpleString() == docs.schema.simpleString()
        found.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        rows = docs.collect()
        kept[name] = {r["doc_id"]: r["text"] for r in rows}
        assert all(r["n_chars"] == len(r["text"]) for r in rows if r["text"] and r["doc_id"] != 60 and name != "toxicity")
    clean = (set(texts) - set(range(0, 40, 2))) | {200, 201}
    assert set(kept["toxicity"]) == clean
    assert set(kept["line dedup"]) == clean - {53} and passage in kept["line dedup"][50] and passage not in kept["line dedup"][51]
    assert set(kept["near duplicates"]) == clean - {53, 55}
    assert kept["secret scan"][56].endswith("\n[SECRET]") and kept["secret scan"][70] == texts[70]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(kept["secret scan"])


def test_whole_run(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).count() > 0
