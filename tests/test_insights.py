"""The open-ended jobs: a sender model with held-out accuracy, and term suggestions."""

from __future__ import annotations

import os
import re
from unittest import mock

import model
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from quietwire.operators.masking import term_candidates
from quietwire.plans import insights, moderation


def test_blocked_sender_model_scores_every_sender_and_beats_chance(spark, large_dir):
    # The held-out set needs a few hundred blocked senders to measure accuracy.
    scored = insights.blocked_sender_model(spark, large_dir).cache()
    msgs = model.decoded(model.load(os.path.join(large_dir, "message_log.parquet")))
    senders = {m["sender"] for m in msgs.values() if m["status"] == "ok" and m["sender"] is not None}
    assert {r["sender"] for r in scored.select("sender").collect()} == senders
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    held_out = scored.where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held_out)
    assert auc > 0.7


def test_term_suggestions_counts_and_exclusions(spark, small_dir):
    got = insights.term_suggestions(spark, small_dir).collect()
    active = [t.lower() for t in model.active(model.snapshot(model.load(os.path.join(small_dir, "term_log.parquet"))))]
    msgs = model.load(os.path.join(small_dir, "message_log.parquet"))
    blocks = model.snapshot(model.load(os.path.join(small_dir, "block_log.parquet")))
    terms = model.active(model.snapshot(model.load(os.path.join(small_dir, "term_log.parquet"))))
    flagged_words, clean_words = {}, {}
    for m in model.decoded(msgs).values():
        if m["status"] != "ok" or m["text"] is None:
            continue
        is_flagged = model.block_key(m["receiver"], m["sender"]) in blocks or model.mask(m["text"], terms) != m["text"]
        lowered = m["text"].translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        for w in set(re.split(r"[\W_]+", lowered)):
            target = flagged_words if is_flagged else clean_words
            target[w] = target.get(w, 0) + 1
    assert {r["term"] for r in got} == {w for w in flagged_words if w and not any(t and t in w for t in active)}
    for r in got:
        assert not any(t and t in r["term"] for t in active)
        assert r["flagged"] == flagged_words.get(r["term"], 0)
        assert r["clean"] == clean_words.get(r["term"], 0)
    assert moderation.moderate_batch(spark, small_dir).count() > 0


def test_term_suggestions_same_with_term_table_path(spark, small_dir):
    inline = {r["term"]: (r["flagged"], r["clean"]) for r in
              insights.term_suggestions(spark, small_dir).collect()}
    spark.conf.set("quietwire.terms.maxInline", "0")
    try:
        joined = {r["term"]: (r["flagged"], r["clean"]) for r in
                  insights.term_suggestions(spark, small_dir).collect()}
    finally:
        spark.conf.unset("quietwire.terms.maxInline")
    assert joined == inline


def test_term_suggestions_look_for_terms_in_distinct_words(spark, large_dir):
    searched = []

    def search(words, *args, **kwargs):
        searched.append((words.count(), words.distinct().count()))
        return term_candidates(words, *args, **kwargs)

    with mock.patch.object(insights, "term_candidates", search):
        assert insights.term_suggestions(spark, large_dir).count() > 0
    assert len(searched) == 1 and searched[0][0] == searched[0][1]
