"""Helpers for building small test corpora. All words, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at".split(),
    "de": "sch ung ein ach keit lich pf tz ü ber".split(),
    "fr": "eau eux é è ment que oi ier elle ç".split(),
    "es": "ción ado ñ ll rr os ez ja ue í".split(),
}


def prose(seed: int, words: int, language: str = "en") -> str:
    """Generate sentences of synthetic words. Different seeds share almost no word n-grams."""
    rng, sentences = random.Random(seed), []
    for start in range(0, words, 9):
        syllable_counts = (rng.randint(1, 4) for _ in range(min(9, words - start)))
        tokens = (
            "".join(rng.choices(_SYLLABLES[language], k=count))
            for count in syllable_counts
        )
        sentences.append(" ".join(tokens).capitalize() + ".")
    return " ".join(sentences)


def junk(seed: int, words: int) -> str:
    """Generate low-quality text with symbol noise, all caps or repeated words, chosen by seed."""
    tokens = prose(seed, words).split()
    corrupted_variants = (
        [f"{word}#$%" for word in tokens],
        [f"{word.upper()}!!" for word in tokens],
        [word for word in tokens[:5] for _ in range(words // 5)],
    )
    return " ".join(corrupted_variants[seed % 3])


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, duplicate rows and IDs, control characters and a very long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (None, prose(9004, 90)),
        (None, None),
        (9005, prose(9005, 90)),
        (9005, prose(9005, 90)),
        (9006, prose(9006, 20)),
        (9006, prose(9007, 20)),
        (-9008, "\x00 Ünï\u00a0cödé 🙂\x0bİ\r\n"),
        (2**40, prose(9009, 30_000)),
    ]
