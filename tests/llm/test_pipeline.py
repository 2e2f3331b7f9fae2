"""The corpus pipeline from documents to tokens, stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.test_dedup import components_by_hand


def test_every_stage_takes_effect_on_what_the_one_before_kept(spark, small, monkeypatch):
    written, write = {}, corpus_pipeline.materialize

    def recorded(table, name):
        written[name] = write(table, name)
        return written[name]

    monkeypatch.setattr(corpus_pipeline, "materialize", recorded)
    tokens = corpus_pipeline.run(spark, small).collect()
    documents = spark.read.parquet(os.path.join(small, "documents.parquet"))
    assert list(written) == ["quality-classifier", "exact-dedup", "near-dedup", "source-mixing", "token-encoding"]
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    good, exact, near, mix = ([r["doc_id"] for r in table.collect()] for table in list(written.values())[:4])
    assert all(table.columns == documents.columns for table in list(written.values())[:4])

    # The labels are of whole documents, and most of the good ones stay.
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(os.path.join(small, "labels.parquet")).collect()}
    kept_good = [i in set(good) for i, label in labels.items() if label == 1 and i in texts]
    assert len(good) < len(texts) and sum(kept_good) >= 0.9 * len(kept_good)
    # One document of each text, and one of each group of near copies.
    assert len({texts[i] for i in exact}) == len(exact) == len({texts[i] for i in good})
    groups = components_by_hand({i: texts[i] for i in exact}, 5)
    assert sorted(near) == sorted({component for _, component in groups.values()})
    # The mix repeats documents at most three times, and its tokens are all there.
    assert set(mix) <= set(near) and max(mix.count(i) for i in set(mix)) <= 3
    assert sorted(r["doc_id"] for r in tokens) == sorted(mix) and all(r["intact"] for r in tokens)
