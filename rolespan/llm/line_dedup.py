"""Removes runs of lines that already occurred earlier in the corpus, by winnowing.

A run is ``run_lines`` consecutive lines, or fewer if they hold at least ``run_words`` words, so
that a long passage counts on a single line too, but a short heading does not. Every such window
selects its smallest line hash as a fingerprint, so two copies of a run select the same lines.
Fingerprints are joined over the
corpus by value. Around one that occurs at several places, the match is extended to both sides
through the windows that selected it: a window whose lines all occur earlier is a repeat, and
overlapping repeats make up the whole run. Later runs are deleted; the first stays whole.

Lines are compared without white space at their ends. Blank lines are no part of a run and
always stay. "Earlier" means a smaller id, or the same document further up, without overlap.
In scripts that put no blanks between words, each character counts as a word.

Edge cases: null and empty texts have no lines to remove and come back empty; a text of fewer
than ``run_lines`` lines and ``run_words`` words is never changed; rows that repeat an id are
rebuilt alike; rows without an id are returned as they are; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolespan.llm.common import attach_groups, saved

RUN_LINES = 3
RUN_WORDS = 50

_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _filled(lines: Column) -> Column:
    """Positions, from 0, of the lines that are not blank."""
    numbered = F.transform(lines, lambda line, i: F.when(line.rlike(r"\S"), i))
    return F.filter(numbered, lambda i: i.isNotNull())


def windows(docs: DataFrame, id_col: str, text_col: str, run_lines: int, run_words: int) -> DataFrame:
    """(id, start, size, run, fingerprint) for each window of filled lines that makes a run.

    ``run`` stands for the ``size`` lines of the window, ``fingerprint`` is the smallest of their hashes.
    """
    lines = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), _lines(F.col(text_col)).alias("lines"))
    filled = lines.select("id", F.filter("lines", lambda line: line.rlike(r"\S")).alias("lines"))
    hashes = filled.select(
        "id",
        F.transform("lines", lambda line: F.xxhash64(F.regexp_replace(line, r"^\s+|\s+$", ""))).alias("hashes"),
        F.transform("lines", lambda line: F.regexp_count(line, F.lit(WORD))).alias("words"),
    )

    def cut(size: int) -> Column:
        starts = F.when(F.size("hashes") >= size, F.sequence(F.lit(0), F.size("hashes") - size)).otherwise(
            F.array().cast("array<int>")
        )
        window = lambda column, s: F.slice(column, s + 1, F.lit(size))
        if size < run_lines:
            words = lambda s: F.aggregate(window("words", s), F.lit(0), lambda a, b: a + b)
            starts = F.filter(starts, lambda s: words(s) >= run_words)
        return F.transform(
            starts, lambda s: F.struct(s.alias("start"), F.lit(size).alias("size"), window("hashes", s).alias("window"))
        )

    cuts = F.concat(*[cut(size) for size in range(1, run_lines + 1)])
    return (
        hashes.select("id", F.explode(cuts).alias("cut"))
        .select("id", "cut.*")
        .select("id", "start", "size", F.xxhash64("window").alias("run"), F.array_min("window").alias("fingerprint"))
    )


def later_runs(docs: DataFrame, id_col: str, text_col: str, run_lines: int, run_words: int) -> DataFrame:
    """(id, start, size) of every window whose lines all occur earlier."""
    every = saved(windows(docs, id_col, text_col, run_lines, run_words))
    shared = saved(
        every.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    )
    near = saved(attach_groups(every, shared, "fingerprint", "uses").drop("fingerprint", "uses"))
    first = saved(
        near.groupBy("run")
        .agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("uses"))
        .where("uses > 1")
    )
    later = (F.col("id") != F.col("first.id")) | (F.col("start") >= F.col("first.start") + F.col("size"))
    return attach_groups(near, first, "run", "uses").where(later).select("id", "start", "size")


def remove_repeated_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    run_lines: int = RUN_LINES,
    run_words: int = RUN_WORDS,
) -> DataFrame:
    """One row per document: (id, text without repeated runs, n_lines, n_removed)."""
    found = (
        later_runs(docs, id_col, text_col, run_lines, run_words)
        .groupBy(F.col("id").alias("found_id"))
        .agg(F.collect_set(F.struct("start", "size")).alias("runs"))
    )
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    at = F.flatten(F.transform("runs", lambda r: F.slice("filled", r["start"] + 1, r["size"])))
    return (
        rows.join(found, F.col("id") == F.col("found_id"), "left")
        .select("id", "runs", _lines(F.col("body")).alias("lines"))
        .select("id", "runs", "lines", _filled(F.col("lines")).alias("filled"))
        .select(
            "id",
            "lines",
            F.when(F.col("runs").isNull(), F.array().cast("array<int>")).otherwise(F.array_distinct(at)).alias("gone"),
        )
        .select(
            "id",
            "gone",
            "lines",
            F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone").alias("stay"),
        )
        .select(
            F.col("id").alias(id_col),
            F.when(F.size("gone") == 0, F.array_join("lines", "\n"))
            .otherwise(F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n"))
            .alias(text_col),
            F.size("lines").cast("long").alias("n_lines"),
            F.size("gone").cast("long").alias("n_removed"),
        )
    )
