"""Small tables of documents that the tests make up, with odd rows: nulls, empty and long texts, repeats."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ["ba", "no", "ri", "tel", "mas", "qu", "fo", "zen", "lu", "pé"]
SCHEMA = "doc_id long, text string, id long, body string, dropped string, fingerprint string"


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def rows(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """(doc_id, text), with copies, shared passages, repeated ids and a text of 60,000 words."""
    rng = random.Random(seed)
    passage, copied = " ".join(words(rng, 40)), " ".join(words(rng, 30))
    lines = "\n".join(" ".join(words(rng, 4)) for _ in range(5))
    out: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " \t\n\r\x0b\x0c"), (4, "one"), (None, copied), (None, None)]
    for i in range(5, 60):
        text = " ".join(words(rng, rng.randint(1, 80)))
        if i % 4 == 0:
            text = f"{text} {passage} {text.upper()}"
        if i % 5 == 0:
            text = copied.replace(" ", "  " if i % 2 else "\n")
        if i % 7 == 0:
            text = f"{text}\n{lines}\n\n{text}\n{lines}"
        out.append((i, text))
    out += [out[20], out[21], (30, "another text under a known id"), (70, " ".join(words(rng, 60_000)))]
    rng.shuffle(out)
    return out


def table(spark: SparkSession, made: list[tuple[int | None, str | None]]) -> DataFrame:
    """The rows as documents, with further columns whose names the operators use inside."""
    full = [(i, t, 0, "x", "y", None) for i, t in made]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def found(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)
