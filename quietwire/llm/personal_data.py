"""Find personal data with labelers that are trusted as far as they agree.

Strict patterns for e-mail addresses, IP addresses, card and phone numbers give the
*base* spans, which are always reported.  Looser patterns propose more: local phone
numbers, disguised addresses, credentials.  Which of those are real is learned
without labelled data:

1. Three labelers vote on every span, base or proposed: one on its shape, one on cue
   words before it (a gazetteer), one on the characters around it.  Each says yes,
   no, or abstains.
2. Expectation-maximisation over the counted vote patterns estimates how reliable
   each labeler is and how likely each pattern means personal data.
3. These likelihoods are the soft labels of the final span classifier, a naive Bayes
   model over kind, votes, length and share of digits.

All text work is Spark column expressions.  The driver only sees the table of
distinct feature combinations, whose size is fixed by the features.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietwire.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: Possessive quantifiers and look-behinds keep the search linear in long runs of word characters or digits.
BASE_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Text without this character (or digit) cannot hold a span of the kind.
NEEDED = {"email": "@", "ip": ".", "card": None, "phone": "+"}
PROPOSED = {
    "phone": r"(?<![0-9A-Za-z+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "email": r"(?<![A-Za-z0-9._%-])[A-Za-z0-9._%-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++"
             r"(?:\x20?(?:[\[(]dot[\])]|\.)\x20?[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9])(?:[0-9]{4}[\x20-]?){3}[0-9]{4}(?![0-9])",
    "secret": r"(?<![A-Za-z])(?i:password|passwd|pwd|token|secret|api[_-]?key)[\"']?\x20?[=:]\x20?[\"']?[A-Za-z0-9+/_-]{8,}",
}
CUES = (r"(?i)(?:mail|contact|write to|correo|courriel|phone|tel|call|mobile|fax|telefon|card|visa|credit|karte|tarjeta|"
        r"carte|address|adresse|server|host|login|user|account|password|token|secret|key)[^\p{L}]*$")
COUNTER_CUES = r"(?i)(?:version|isbn|issn|chapter|section|page|figure|table|article|order|no\.|nr\.|§)[^\p{L}]*$"
BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
CONTEXT = 24


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, place: Column, d: Column) -> Column:
        digit = F.substring(d, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    bound = F.transform(F.array(digits), lambda d: F.aggregate(
        F.sequence(F.lit(1), F.length(d)), F.lit(0), lambda total, place: add(total, place, d)))
    return F.element_at(bound, 1) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    """Whether a base match counts."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(rf"^(?=[0-9]){BYTE}(?:\.(?=[0-9]){BYTE}){{3}}$")
    digits = _digits(match)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)


def _shape_vote(kind: str, match: Column) -> Column:
    yes = {
        "email": match.rlike(r"[A-Za-z]{2,}$"),
        "ip": ~match.rlike(r"^0|^(?:[0-9]\.){3}[0-9]$"),
        "card": match.rlike(r"^[2-6]") & _valid("card", match),
        "phone": match.rlike(r"[0-9][\x20().-]+[0-9]") & F.length(_digits(match)).between(10, 13),
        "secret": match.rlike(r"[=:].*[0-9]") & match.rlike(r"[=:].*[A-Za-z]"),
    }[kind]
    return F.when(yes, 1).otherwise(-1)


def _cue_vote(left: Column) -> Column:
    return F.when(left.rlike(COUNTER_CUES), -1).when(left.rlike(CUES), 1).otherwise(0)


def _edge_vote(left: Column, right: Column) -> Column:
    """Free-standing spans look real; ones glued to digits, units or currency do not."""
    return (F.when(right.rlike(r"^(?:[\p{L}\p{N}_/]|\x20?(?:%|€|\$|£|kg|km|cm|mm)(?!\p{L}))") | left.rlike(r"[\p{N}_/€$£]$"), -1)
            .when((left.rlike(r"[\s\"'(:=]$") | (left == "")) & (right.rlike(r"^[\s\"').,;!?]") | (right == "")), 1)
            .otherwise(0))


def _spans(kind: str, base: bool, pieces: Column, found: Column) -> Column:
    """Spans from the matches of a pattern and the pieces of text between them."""
    place = F.aggregate(
        F.zip_with(pieces, found, lambda p, m: F.struct(F.length(p).alias("gap"), F.coalesce(F.length(m), F.lit(0)).alias("own"))),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda acc, x: F.struct((acc["at"] + x["gap"] + x["own"]).alias("at"),
                                F.concat(acc["starts"], F.array(acc["at"] + x["gap"])).alias("starts")),
        lambda acc: acc["starts"])
    near = F.zip_with(pieces, F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), lambda a, b: F.struct(
        F.substring(a, -CONTEXT, CONTEXT).alias("left"), F.substring(b, 1, CONTEXT).alias("right")))
    matched = F.filter(F.zip_with(F.zip_with(place, found, lambda s, m: F.struct(s.alias("start"), m.alias("match"))), near,
                                  lambda x, n: F.struct(x["start"].alias("start"), x["match"].alias("match"), n.alias("near"))),
                       lambda x: x["match"].isNotNull() & (_valid(kind, x["match"]) if base else F.lit(True)))

    def describe(x: Column) -> Column:
        match, size = x["match"], F.length(x["match"])
        return F.struct(
            x["start"].alias("start"), F.lit(KINDS.index(kind) if base else len(KINDS)).alias("rank"),
            (x["start"] + size).alias("end"), F.lit(kind).alias("kind"), F.lit(base).alias("base"),
            _shape_vote(kind, match).alias("shape"), _cue_vote(x["near"]["left"]).alias("cue"),
            _edge_vote(x["near"]["left"], x["near"]["right"]).alias("edge"),
            F.least(F.floor(size / 8), F.lit(4)).cast("int").alias("size"),
            F.floor(F.length(_digits(match)) * 4 / size).cast("int").alias("digits"))

    return F.transform(matched, describe)


def find_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``spans``: base and proposed spans of each text with their votes and features."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    has_digit = text.rlike("[0-9]")
    columns, made = [], []
    for base, patterns in ((True, BASE_PATTERNS), (False, PROPOSED)):
        for kind, pattern in patterns.items():
            needed = NEEDED[kind] if base else {"email": "at"}.get(kind)
            may = has_digit if kind != "email" else F.lit(True)
            may = may & text.contains(needed) if needed else may
            name = f"{kind}_{int(base)}"
            columns += [F.when(may, F.split(text, pattern, -1)).otherwise(F.array(F.lit(""))).alias(f"{name}_pieces"),
                        F.when(may, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
                        .otherwise(F.array().cast("array<string>")).alias(f"{name}_found")]
            made.append((kind, base, name))
    parts = docs.select(F.col(id_col).alias("id"), *columns)
    return parts.select("id", F.concat(*[_spans(k, b, F.col(f"{n}_pieces"), F.col(f"{n}_found")) for k, b, n in made])
                        .alias("spans"))


LABELERS = ("shape", "cue", "edge")


def label_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict], dict]:
    """Expectation-maximisation over vote patterns ``(votes, how often)``.

    Returns the share of personal data, per labeler the likelihood of each vote given
    (no, yes), and the probability of personal data for each pattern.
    """
    posterior = {votes: 1 / (1 + math.exp(-2.0 * sum(votes))) for votes, _ in patterns}
    prior, tables = 0.5, []
    for _ in range(rounds):
        yes = sum(n * posterior[v] for v, n in patterns)
        total = sum(n for _, n in patterns)
        prior = (yes + 1) / (total + 2)
        tables = []
        for j in range(len(LABELERS)):
            table = {}
            for vote in (-1, 0, 1):
                hit = sum(n * posterior[v] for v, n in patterns if v[j] == vote)
                miss = sum(n * (1 - posterior[v]) for v, n in patterns if v[j] == vote)
                table[vote] = ((miss + 1) / (total - yes + 3), (hit + 1) / (yes + 3))
            tables.append(table)
        for votes, _ in patterns:
            odds = math.log(prior / (1 - prior)) + sum(math.log(t[v][1] / t[v][0]) for t, v in zip(tables, votes, strict=True))
            posterior[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return prior, tables, posterior


FEATURES = ("kind", "shape", "cue", "edge", "size", "digits")


def train_classifier(spans: DataFrame) -> tuple[float, dict[str, float]]:
    """Bias and log-odds per ``feature=value``, learned from the votes on all spans."""
    seen = (spans.select(F.explode("spans").alias("s")).groupBy(*[F.col(f"s.{f}").alias(f) for f in FEATURES])
            .agg(F.count(F.lit(1)).alias("n")).collect())  # one row per combination of features
    patterns: dict[tuple[int, ...], int] = {}
    for row in seen:
        votes = tuple(row[x] for x in LABELERS)
        patterns[votes] = patterns.get(votes, 0) + row["n"]
    _, _, posterior = label_reliability(sorted(patterns.items()))
    total = [1.0, 1.0]
    weight: dict[str, list[float]] = {}
    for row in seen:
        p = posterior[tuple(row[x] for x in LABELERS)]
        for f in FEATURES:
            cell = weight.setdefault(f"{f}={row[f]}", [1.0, 1.0])
            cell[0] += row["n"] * (1 - p)
            cell[1] += row["n"] * p
        total[0] += row["n"] * (1 - p)
        total[1] += row["n"] * p
    scale = math.log(total[1] / total[0])
    return scale, {k: math.log(yes / no) - scale for k, (no, yes) in weight.items()}


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       threshold: float = 0.5) -> DataFrame:
    """Spans of personal data in every text.

    Returns one row per input row: the id, ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone`` (base spans), ``base_spans`` and ``spans``: lists ``kind:start:end``
    joined by commas, by start and then kind, in code points with the end exclusive.
    ``spans`` adds proposed spans that overlap no base span and that the classifier
    gives at least ``threshold``.

    A null or empty text has no spans.  Repeated rows get equal results; an empty
    table gives an empty result.
    """
    found = materialize(find_spans(docs, id_col, text_col), "personal-data")
    bias, weights = train_classifier(found)
    table = F.create_map(*[F.lit(x) for kv in weights.items() for x in kv]) if weights else None

    def likely(s: Column) -> Column:
        if table is None:
            return F.lit(False)
        odds = F.lit(bias)
        for f in FEATURES:
            odds = odds + F.coalesce(F.element_at(table, F.concat(F.lit(f"{f}="), s[f].cast("string"))), F.lit(0.0))
        return odds >= math.log(threshold / (1 - threshold))

    base = F.filter("spans", lambda s: s["base"])
    parted = found.select("id", base.alias("base"), F.filter("spans", lambda s: ~s["base"] & likely(s)).alias("more"))
    extra = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return parted.select(
        F.col("id").alias(id_col),
        *[_count(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        _listed(F.col("base")).alias("base_spans"), _listed(F.concat("base", extra)).alias("spans"))
