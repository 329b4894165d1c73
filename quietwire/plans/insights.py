"""Learning from moderation outcomes: who gets blocked, and what should be masked.

- :func:`blocked_sender_model` turns each sender's message behaviour into a
  few features, learns (Spark MLlib logistic regression) which senders
  receivers end up blocking, and scores every sender.  Senders are split
  into training and held-out sets by a hash of the name, so the split is
  reproducible and the held-out AUC can be reported.
- :func:`term_suggestions` ranks words by how much more often they appear in
  messages that moderation blocks or masks than in messages it passes
  untouched (smoothed log-odds), leaving out words that already contain an
  active term.

Each ``name(spark, data_dir)`` function reads the logs in ``data_dir`` and
returns one job's result.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietwire.functions import ascii_lower
from quietwire.operators.changelog import latest_by_key
from quietwire.operators.masking import prepare, term_candidates
from quietwire.plans.moderation import _records, _rules
from quietwire.plans.reports import message_facts
from quietwire.plans.rule_tables import _block_log, split_blocks
from quietwire.session import materialize

FEATURES = ["log_messages", "log_receivers", "receivers_per_message", "link_share", "masked_share",
            "log_mean_length", "log_peak_per_minute", "shout_share"]
HOLDOUT_SHARE = 0.2
SPLIT_SEED = 17

# A link in chat text: an http(s) URL or a bare host name with a dot-domain.
LINK_PATTERN = r"(?i)(https?://|www\.|\.[a-z]{2,}(/|\b))"


def sender_features(facts: DataFrame) -> DataFrame:
    """Per non-null sender of ok messages: behaviour features (no text kept)."""
    ok = facts.where((F.col("status") == "ok") & F.col("sender").isNotNull())
    text = F.coalesce(F.col("text"), F.lit(""))
    letters = F.length(F.regexp_replace(text, r"[^A-Za-z]", ""))
    upper = F.length(F.regexp_replace(text, r"[^A-Z]", ""))
    # Both aggregates below read the judged messages, so they are judged once and stored.
    per_msg = materialize(ok.select(
        "sender", "receiver", F.date_trunc("minute", "ts").alias("minute"),
        text.rlike(LINK_PATTERN).cast("int").alias("has_link"),
        F.col("is_masked").cast("int").alias("masked"),
        F.length(text).alias("length"),
        ((letters >= 8) & (upper >= F.lit(0.6) * letters)).cast("int").alias("shouts")))
    peaks = (per_msg.groupBy("sender", "minute").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("sender").agg(F.max("n").alias("peak")))
    base = per_msg.groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("receiver").alias("receivers"),
        F.avg("has_link").alias("link_share"),
        F.avg("masked").alias("masked_share"),
        F.avg("length").alias("mean_length"),
        F.avg("shouts").alias("shout_share"))
    return (base.join(peaks, on="sender")
            .withColumn("log_messages", F.log1p("messages"))
            .withColumn("log_receivers", F.log1p("receivers"))
            .withColumn("receivers_per_message", F.col("receivers") / F.col("messages"))
            .withColumn("log_mean_length", F.log1p("mean_length"))
            .withColumn("log_peak_per_minute", F.log1p("peak")))


def blocked_senders(block_log: DataFrame) -> DataFrame:
    """Senders blocked by at least one receiver right now, with the receiver count."""
    pairs = split_blocks(latest_by_key(block_log))
    return pairs.groupBy("sender").agg(F.count(F.lit(1)).alias("blocked_by"))


def blocked_sender_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sender: how likely receivers are to block them, from behaviour alone.

    Columns: ``sender, messages, receivers, link_share, masked_share,
    blocked_by, label, split, score``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rules = _rules(spark, data_dir)
    features = sender_features(message_facts(_records(spark, data_dir), rules, mask_blocked=True))
    # One row per sender, written once: training passes and scoring all read it.
    split = F.when(F.pmod(F.xxhash64("sender", F.lit(SPLIT_SEED)), F.lit(100)) < int(HOLDOUT_SHARE * 100),
                   F.lit("test")).otherwise(F.lit("train"))
    joined = (features.join(blocked_senders(_block_log(spark, data_dir)), on="sender", how="left")
              .withColumn("blocked_by", F.coalesce("blocked_by", F.lit(0)).cast("long"))
              .withColumn("label", (F.col("blocked_by") > 0).cast("double"))
              .withColumn("split", split))
    labelled = materialize(joined)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    fitted = pipeline.fit(labelled.where(F.col("split") == "train"))
    # Score with the learned weights as a plain column expression: it stays in
    # generated code and needs no model object on the executors.
    std = fitted.stages[1].std.toArray()
    lr = fitted.stages[2]
    weights = lr.coefficients.toArray()
    margin = F.lit(float(lr.intercept))
    for name, w, s in zip(FEATURES, weights, std):
        if s > 0:
            margin = margin + F.lit(float(w / s)) * F.col(name)
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return labelled.select("sender", "messages", "receivers", "link_share", "masked_share", "blocked_by",
                           "label", "split", score.alias("score"))


def term_suggestions(spark: SparkSession, data_dir: str, smoothing: float = 0.5) -> DataFrame:
    """How over-represented each word is in blocked or masked messages.

    Columns: ``term, flagged, clean, score``; ``flagged`` and ``clean`` count
    messages containing the word; ``score`` is the smoothed log-odds ratio, which
    the smoothing keeps low for rare words.  Every word of a flagged message that no
    active term covers is returned, in no particular order.
    """
    rules = _rules(spark, data_dir)
    facts = message_facts(_records(spark, data_dir), rules).where(
        (F.col("status") == "ok") & F.col("text").isNotNull())
    flagged = F.col("is_blocked") | F.col("is_masked")
    # Every message also counts for the empty word, which gives the totals in the same pass.
    held = F.array_append(F.split(ascii_lower(F.col("text")), r"[^\p{L}\p{N}]+"), F.lit(""))
    words = facts.select(flagged.alias("flagged"), F.explode(F.array_distinct(held)).alias("term"))
    counts = materialize(words.groupBy("term").agg(F.count_if("flagged").alias("flagged"),
                                                   F.count_if(~F.col("flagged")).alias("clean")))
    totals = counts.where(F.col("term") == "").first()
    f_total, c_total = (totals["flagged"], totals["clean"]) if totals else (0, 0)
    # Active terms are looked for in each distinct word, not in each message.
    counts = counts.where((F.col("flagged") > 0) & (F.col("term") != ""))
    if rules.terms is not None:
        known = [p.folded for p in prepare(rules.terms)]
        if known:
            counts = counts.where(~F.exists(F.from_json(F.lit(json.dumps(known)), "array<string>"),
                                            lambda t: F.contains(F.col("term"), t)))
    else:
        # Words hold no asterisk, so neither does a term inside one.
        plain = rules.term_table.where(~F.contains("term", F.lit("*")))
        covered, _ = term_candidates(counts.select(F.col("term").alias("word")), plain, id_col="word", text_col="word")
        counts = counts.join(covered.select(F.col("word").alias("term")).distinct(), on="term", how="left_anti")
    a = F.lit(smoothing)
    score = (F.log((F.col("flagged") + a) / (F.lit(f_total) - F.col("flagged") + a))
             - F.log((F.col("clean") + a) / (F.lit(c_total) - F.col("clean") + a)))
    return counts.withColumn("score", score)
