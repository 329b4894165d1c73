"""The corpus pipeline, from raw documents to packed sequences."""

from __future__ import annotations

import collections
import random

import corpus_pipeline
from rows import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _run(spark, folder, texts: dict, repeated=()) -> dict[int, int]:
    """Tokens a document in the packing plan."""
    rows = [(i, t, lang, None, None if t is None else len(t)) for i, (t, lang) in texts.items()]
    rows += [r for r in rows if r[0] in repeated]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    # The question is made up for the test.
    question = "If a bus of Lyon travels 30 km in 2 hours, how far does it go in 7 hours at that speed?"
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    tokens = collections.Counter()
    for r in corpus_pipeline.run(spark, str(folder)).collect():
        tokens[r["doc_id"]] += r["length"]
    return tokens


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(9)
    clean = {i: (sentence(rng, lang), lang) for i, lang in enumerate(["en", "fr", "de"] * 40, 1)}
    passage = "\n".join(sentence(rng, words=12) for _ in range(6))
    question = "If a bus of Nice travels 90 km in 3 hours, how far does it go in 5 hours at that speed?"
    texts = clean | {
        201: (None, "en"), 202: ("", None), 203: ("12 !?", "fr"),
        204: (clean[1][0], None),  # a copy
        205: (f"{sentence(rng)} {question} {sentence(rng)}", "en"),
        206: (f"{sentence(rng)}\n{passage}", "en"),
        207: (f"{sentence(rng)}\n{passage}\n{sentence(rng)}", "en"),
    }
    tokens = _run(spark, tmp_path, texts, repeated=(2, 201))
    assert set(tokens) == {*clean, 206, 207}
    assert tokens[207] < tokens[206]  # the passage stays in the first document only
    assert tokens[2] < 1.5 * max(n for i, n in tokens.items() if i in clean and i != 2)  # a repeated row counts once


def test_empty_table(spark, tmp_path):
    assert not _run(spark, tmp_path, {})
