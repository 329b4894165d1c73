"""Judge URLs by host rules and by a weighted vocabulary.

Listed hosts come first: the longest rule that fits a URL decides.  The rest is
judged by its words.  An Aho-Corasick automaton finds all vocabulary terms in one
pass over the URL; a hit counts only between boundaries, so ``sex`` is not found
in ``essex``.  One strict term rejects a URL wherever it stands, soft terms only when
several different ones occur in host and path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that mark a page as unwanted on their own.
STRICT_TERMS = ("casino", "porn", "porno", "xxx", "viagra", "cialis", "pills", "spam", "escort", "escorts",
                "warez", "torrent", "malware", "phishing", "jackpot", "hentai")
#: Terms that mark a page as unwanted only together.
SOFT_TERMS = ("ads", "ad", "track", "tracker", "tracking", "win", "winner", "cheap", "free", "bonus", "bet", "betting",
              "poker", "slots", "loan", "loans", "sex", "adult", "nude", "hot", "dating", "crack", "keygen", "farm",
              "pharmacy", "replica", "prize", "deal", "deals", "click", "banner", "popup")


class Rule(NamedTuple):
    """``action`` (allow or block) for a host with its subdomains and a path prefix."""
    action: str
    host: str
    path: str


def _automaton(strict: Iterable[str], soft: Iterable[str]) -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for term in soft:
        words.add_word(term, (term, False))
    for term in strict:
        words.add_word(term, (term, True))
    words.make_automaton()
    return words


def _rejected(place: str, query: str, words: ahocorasick.Automaton, min_soft: int) -> bool:
    """Whether the terms in ``place`` (host and path) or the strict ones in ``query`` (what follows) reject a URL."""
    url, soft = place + query, set()
    for end, (term, is_strict) in words.iter(url):
        start = end - len(term) + 1
        if (start and url[start - 1].isalnum()) or url[end + 1:end + 2].isalnum():
            continue
        if is_strict:
            return True
        if end < len(place):
            soft.add(term)
    return len(soft) >= min_soft


def _matching_rule(host: str, path: str, rules: dict[str, list[Rule]]) -> Rule | None:
    """The longest rule for this host or a parent domain whose path starts the URL's path."""
    best = None
    while host:
        for rule in rules.get(host, ()):
            if path.startswith(rule.path) and (best is None or len(rule.host + rule.path) > len(best.host + best.path)):
                best = rule
        host = host.partition(".")[2]
    return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = (), id_col: str = "page_id", url_col: str = "url",
               strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS,
               min_soft: int = 2) -> DataFrame:
    """Return the id column, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) per row.

    ``rule`` is the host and path of the rule that decided, null when the
    vocabulary did.  Vocabulary terms are lower-case and are looked for in the
    lower-cased URL: strict ones everywhere, soft ones in host and path only, as
    parameters are often named ``click`` or ``track``.  Percent escapes
    are decoded for the search, not in the result.

    A URL that is null or lacks ``://`` has an empty host and path, fits no rule
    and is allowed.  Repeated rows are judged alike; other columns are not read.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    strict, soft = tuple(strict), tuple(soft)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _automaton(strict, soft)
        for batch in batches:
            found = [_matching_rule(h, p, by_host) for h, p in zip(batch["host"], batch["path"], strict=True)]
            batch["rule"] = [r.host + r.path if r else None for r in found]
            batch["verdict"] = [
                r.action if r else "block" if _rejected(unquote(h + p).lower(), unquote(q).lower(), words, min_soft) else "allow"
                for r, h, p, q in zip(found, batch["host"], batch["path"], batch["query"], strict=True)]
            yield batch.drop(columns="query")

    # What follows the first "://"; null when there is none.
    rest = F.when(F.instr(url_col, "://") > 0, F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = pages.select(F.col(id_col).alias("id"), rest.alias("rest")).select(
        "id",
        F.coalesce(F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), upper, upper.lower()), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"),
        F.coalesce(F.regexp_extract("rest", r"(?s)^[^?#]*(.*)", 1), F.lit("")).alias("query"))
    kind = pages.schema[id_col].dataType.simpleString()
    return (parts.mapInPandas(judge, f"id {kind}, host string, path string, rule string, verdict string")
            .withColumnRenamed("id", id_col))
