"""Document rows made up for the tests, odd ones included."""

from __future__ import annotations

import random

SYLLABLES = {"en": ("th", "ing", "er", "an", "on", "wh"), "fr": ("eau", "oi", "ê", "ç", "ou", "è"),
             "de": ("sch", "ung", "ß", "ü", "ge", "tz")}
SCHEMA = "doc_id long, text string, lang string, score double, hash long"


def sentence(rng: random.Random, lang: str = "en", words: int = 40) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts: list, lang: str = "en"):
    """Rows numbered from 1 with extra columns whose names clash with those the operators make."""
    return spark.createDataFrame([(i + 1, t, lang, 0.5, 7) for i, t in enumerate(texts)], SCHEMA)


def odd_texts(seed: int = 1) -> list:
    """Nulls, empty texts, copies, near copies, a long text, runs of one letter, white space only."""
    rng = random.Random(seed)
    base = [sentence(rng) for _ in range(12)]
    near = base[0].split(" ")
    near[20] = "changed"
    return [*base, base[3], base[3].replace(" ", "\t\n", 3), " ".join(near), None, "", None, " \n ", "=" * 300, "=" * 180 + "x",
            sentence(rng, words=20_000), base[5] + "\n" + base[6], base[7][30:] + base[8][:90], "é" * 70, "A b", "a B"]
