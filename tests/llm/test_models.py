"""Language identification, language model, personal data, URLs, benchmark leaks and packing."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from rows import SCHEMA, documents, odd_texts, sentence

from quietwire.llm import decontamination, language_id, language_model, packing, personal_data, url_filter


def test_language_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(["en", "fr", "de"] * 60)]
    odd = [(900, None, "en"), (901, "", "fr"), (902, "12 !?", None), (903, sentence(rng), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    model = language_id.train(docs, F.col("doc_id") % 4 != 2)
    assert (model.weights == 0).mean() > 0.2  # the penalty leaves weights at zero
    got = {r["doc_id"]: r for r in language_id.predict(docs, model).collect()}
    held = [(got[i]["lang_pred"], lang) for i, _, lang in rows if i % 4 == 2]
    assert sum(a == b for a, b in held) / len(held) > 0.95
    assert [got[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language_id.keep_identified(docs, model).columns == docs.columns
    nothing = language_id.train(docs.limit(0), F.lit(True))
    assert {r["lang_pred"] for r in language_id.predict(docs, nothing).collect()} == {"und"}


def test_copies_are_drawn_once_and_rare_languages_always(spark):
    rows = [(f"text {i}", "en") for i in range(3000)] + [("copy", "de")] * 2000 + [(f"texte {i}", "fr") for i in range(5)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    drawn = language_id.draw_texts(docs, {"en": 3000, "de": 1, "fr": 5}, 300, 100).where(~F.col("calibrates"))
    got = collections.Counter(r["lang"] for r in drawn.collect())
    assert (got["de"], got["fr"]) == (1, 5) and 200 < got["en"] < 400
    assert language_id.train(docs, F.lit(True), train_docs=20, calibration_docs=20).weights[:, 2].any()


def test_language_model_scores(spark):
    texts = odd_texts() * 2
    got = {r["doc_id"]: r for r in language_model.score_texts(documents(spark, texts), F.col("doc_id") % 3 != 1).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [[w for w in re.split(r"[\x20\x09-\x0D]+", (t or "").translate(lower)) if w] + [0] for t in texts]
    seen = collections.Counter(w for i, ws in enumerate(words) if (i + 1) % 3 != 1 for w in ws)
    total, distinct = sum(seen.values()), len(seen)
    for i, ws in enumerate(words):
        r = got[i + 1]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(seen[w] > 0 for w in ws), total)
        assert math.isclose(r["base_score"], sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in ws), rel_tol=1e-9)
        assert r["score"] < 0
    assert language_model.score_texts(documents(spark, ["a"]).limit(0), F.lit(True)).count() == 0


def test_language_model_learns_which_word_follows(spark):
    rng = random.Random(4)
    words = sorted({"".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(50)})
    follows = dict(zip(words, words[1:] + words[:1], strict=True))

    def chain() -> str:  # the next word is certain nine times in ten
        text = [rng.choice(words)]
        for _ in range(60):
            text.append(follows[text[-1]] if rng.random() < 0.9 else rng.choice(words))
        return " ".join(text)

    texts = [chain() for _ in range(1200)]
    shuffled = [" ".join(rng.sample(t.split(" "), 61)) for t in texts[:50]]
    docs = documents(spark, texts + shuffled)
    rows = language_model.score_texts(docs, F.col("doc_id").between(51, 1200)).collect()
    gain = {r["doc_id"]: (r["score"] - r["base_score"]) / r["n_tokens"] for r in rows}
    assert np.mean([gain[i] for i in range(1, 51)]) > 0.7  # of log10(50) = 1.7 for a word
    assert np.mean([gain[i] for i in range(1201, 1251)]) < 0


def test_language_model_gradient_sums_repeated_features():
    rng = np.random.default_rng(1)
    error, feats = rng.random((500, 16), dtype=np.float32), rng.integers(0, 300, (4, 500))
    want = np.zeros((300, 16))
    for f in feats:
        np.add.at(want, f, error)
    met, total = language_model._gradient(error, feats)
    assert np.array_equal(met, np.unique(feats)) and np.allclose(total, want[met], rtol=1e-4)


def test_personal_data(spark):
    # Addresses and numbers are made up for the test.
    texts = ["a@b.com_x@y.zz 1.2.3.4.5 300.1.1.1 4111 1111 1111 1111", "é😀 x@y.z.w +1 (988) 555-2485", None, "", "9" * 30_000,
             "a" * 100_000, 'login password=abcd1234ef ok', "call (988) 555-2485 now"]
    got = [r for r in personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()]
    assert [r["base_spans"] for r in got] == ["email:0:7,email:7:14,ip:15:22", "email:3:10,phone:11:28", "", "", "", "", "", ""]
    assert all(set(filter(None, r["base_spans"].split(","))) <= set(r["spans"].split(",")) for r in got)


def test_label_reliability_trusts_labelers_that_agree():
    patterns = [((1, 1, 1), 50), ((-1, -1, -1), 50), ((1, 1, -1), 10), ((-1, -1, 1), 10)]
    _, tables, posterior = personal_data.label_reliability(patterns)
    assert posterior[(1, 1, -1)] > 0.9 and posterior[(-1, -1, 1)] < 0.1
    assert tables[0][1][1] > tables[2][1][1]


def test_urls(spark):
    rule = url_filter.Rule
    rules = [rule("allow", "com", "/"), rule("block", "example.com", "/en/"), rule("allow", "www.example.com", "/en/")]
    cases = [("http://WWW.Example.com/en/1?q", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
             ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
             ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
             ("http://a.com", "a.com", "", None, "allow"), ("https://essex.org/x", "essex.org", "/x", None, "allow"),
             ("https://casino-win.org#y", "casino-win.org", "", None, "block"),
             ("https://x.org/cheap", "x.org", "/cheap", None, "allow"),
             ("https://x.org/cheap-cheap", "x.org", "/cheap-cheap", None, "allow"),
             ("https://x.org/cheap/loans", "x.org", "/cheap/loans", None, "block"),
             ("https://x.org/search?q=casino", "x.org", "/search", None, "block"),
             ("https://x.org/search?q=Online%20Casino", "x.org", "/search", None, "block"),
             ("https://x.org/Online%20Casino", "x.org", "/Online%20Casino", None, "block"),
             ("https://x.org/%63heap%2Floans", "x.org", "/%63heap%2Floans", None, "block"),
             ("https://x.org/a#casino", "x.org", "/a", None, "block"),
             ("https://x.org/cheap?click=1&track=2&ad=3", "x.org", "/cheap", None, "allow"),
             (None, "", "", None, "allow"), ("casino.org", "", "", None, "allow"), ("", "", "", None, "allow")]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id long, url string, host string")
    got = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [c[1:] for c in cases]


def test_reworded_questions_are_found(spark):
    # Questions made up for the test.
    item = "If a train of London travels 60 km in 2 hours, how far does it go in 5 hours at that speed?"
    texts = ["Intro. " + item + " The end.", item.replace("60", "80").replace("London", "Paris"), None, "", item[:40],
             sentence(random.Random(1), words=300)]
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_contamination(documents(spark, texts), items).collect()}
    assert set(got) == {(1, 1), (2, 1)}
    assert got[(1, 1)]["reworded"] == 0 and got[(2, 1)]["reworded"] == 2
    clean = decontamination.remove_contaminated(documents(spark, texts), items)
    assert sorted(r["doc_id"] for r in clean.collect()) == [3, 4, 5, 6]
    assert decontamination.find_contamination(documents(spark, texts), items.limit(0)).count() == 0


def test_questions_are_found_with_names_anywhere_and_in_any_case(spark):
    # Questions made up for the test.
    apples = "Tom has 5 apples. Mary gives Tom 3 more apples. How many apples does Tom have now?"
    train = "A train leaves from Rome at 9 and reaches Milan at 12, while a bus leaves from Turin at 8. Which one is faster?"
    texts = [apples.replace("Tom", "Anna").replace("Mary", "Peter").replace("5", "7").replace("3", "4"), apples.lower(),
             train.replace(" Rome", "\nRome").replace(" Milan", "\nMilan"), apples.upper(),
             "Tom has 5 pears. Nobody gives apples to Tom. How many pears does Mary have now?"]
    items = spark.createDataFrame([(1, apples), (2, train)], "item_id long, text string")
    got = decontamination.find_contamination(documents(spark, texts), items).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["item_id"], r["share"], r["reworded"]) for r in got] == [
        (1, 1, 1.0, 4), (2, 1, 1.0, 0), (3, 2, 1.0, 0), (4, 1, 1.0, 0)]


def test_titles_and_numbers_match_only_copies(spark):
    # Items and texts made up for the test.
    items = spark.createDataFrame([(1, "Who Wrote The Great Gatsby?"), (2, "3, 5, 7, 9, 11, 13"), (3, "A B C D E F")],
                                  "item_id long, text string")
    texts = ["We went past New York City Town Hall and had lunch.", "Contact Us About Our Company Terms Of Use", "1, 2, 4, 8, 16, 32, 64",
             "It asked: who wrote the Great Gatsby? Nobody knew.", "WHO WROTE THE GREAT GATSBY", "so 3, 5, 7, 9, 11, 13 follow"]
    got = decontamination.find_contamination(documents(spark, texts), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(4, 1), (5, 1), (6, 2)}


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*odd_texts(), "J̌ aJ. B,.", "İİ ß ΑΣ", "don't. it's, 12.5 a.,"]
    rows = packing.pack_documents(documents(spark, texts), path, max_tokens=512).collect()
    by_doc = collections.defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        pieces = sorted(by_doc[i + 1], key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == list(range(0, len(ids), 512))
        assert [r["ids_crc32"] for r in pieces] == [zlib.crc32(ids[s:s + 512].tobytes()) for s in range(0, len(ids), 512)]
    filled = collections.defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 512 and len(filled) <= sum(filled.values()) / 512 * 1.05 + 1
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_word_encoder_forgets_rare_words(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "CACHED_WORDS", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    tokenizer = Tokenizer.from_file(path)
    for i in range(30):
        text = "common words stay " + " ".join(f"rare{i}x{j}" for j in range(20))
        assert encoder.encode([text]) == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()]
        assert len(encoder.known) <= 100 + 23
    encoder.forget_rare()
    assert set(encoder.known) == {b"common", b"words", b"stay"}
