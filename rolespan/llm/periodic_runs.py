"""Periodic runs of words: stretches in which the same few words follow each other again and again.

A run with period p is a stretch of words in which words p apart are equal, where no smaller p
does it, and which cannot be made longer at either end. Runs are found from Lyndon words. A
Lyndon word is smaller than all of its own proper suffixes; every run repeats a Lyndon word of
its period's length, under one of two opposite orders of the alphabet. So the steps are:

1. Drop what cannot be part of a wanted run. In a run of ``min_repeats`` periods, every window of
   a certain number of words occurs in the document once more. Stretches without such windows go.
2. ``lyndon_lengths`` gives the longest Lyndon word at each position, under both orders. It is the
   grouping phase of a linear-time suffix sorter: the suffixes need not be sorted to the end.
3. Each Lyndon word is extended to both sides as far as words one period apart are equal. Longest
   common extensions come from names given to all blocks of 1, 2, 4, ... words, so they are exact.

Documents are independent, so this is one pass without a shuffle.

Edge cases: null and empty texts have no words and no runs; rows that repeat an id are reported
alike; a row without an id is reported as well; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolespan.llm.common import texts

MIN_WORDS = 24
MIN_REPEATS = 3

RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"
_ARROW_RUNS = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))


def lyndon_lengths(letters: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position.

    Positions are grouped by the Lyndon word known so far, at first one letter. Groups are taken
    from the greatest word down. Each position of a group hands its word to the nearest position
    on its left in a lower group, whose own word grows by it and which moves up to a new group.
    """
    size = len(letters)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    alphabet = sorted(set(letters))
    code = {letter: g for g, letter in enumerate(alphabet)}
    group = [code[x] for x in letters]
    members: list[list[int]] = [[] for _ in alphabet]
    for i, g in enumerate(group):
        members[g].append(i)
    word = [1] * len(alphabet)
    lower, higher = list(range(-1, len(alphabet) - 1)), list(range(1, len(alphabet) + 1))
    now = len(alphabet) - 1
    while now >= 0:
        taken: dict[int, int] = {}
        for i in members[now]:
            if group[i] == now:
                left, right = before[i], after[i]
                if right < size:
                    before[right] = left
                if left >= 0:
                    after[left] = right
                    taken[left] = taken.get(left, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in taken.items():
            moved.setdefault((times, group[i]), []).append(i)
        for times, old in sorted(moved, reverse=True):
            new, above = len(word), higher[old]
            word.append(word[old] + times * word[now])
            members.append(moved[times, old])
            lower.append(old)
            higher.append(above)
            lower[above] = higher[old] = new
            for i in moved[times, old]:
                group[i] = new
        members[now] = []
        now = lower[now]
    return [word[g] for g in group]


def block_names(codes: np.ndarray, levels: int) -> list[np.ndarray]:
    """Per level k, a number for each position; two are equal where the next 2^k codes are."""
    names = [codes]
    for level in range(levels):
        half = 1 << level
        last = names[-1]
        top = int(last.max(initial=0)) + 1
        behind = np.concatenate([last[half:], top + np.arange(min(half, len(last)))])  # past the end: never equal
        names.append(np.unique(last * (top + half) + behind, return_inverse=True)[1].astype(np.int64))
    return names


def common_length(names: list[np.ndarray], one: np.ndarray, two: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many codes agree from positions ``one`` and ``two`` on, or before them."""
    total = np.zeros(len(one), np.int64)
    for level in range(len(names) - 1, -1, -1):
        step = 1 << level
        a, b = (one - total - step, two - total - step) if backwards else (one + total, two + total)
        inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(names[0]))
        same = inside & (names[level][np.where(inside, a, 0)] == names[level][np.where(inside, b, 0)])
        total += step * same
    return total


def repeating_parts(codes: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """True for each position inside a window of codes that its owner has more than once."""
    level = window.bit_length() - 1
    names = block_names(codes, level)[-1]
    names = names * (int(owner.max(initial=0)) + 1) + owner
    _, place, uses = np.unique(names, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(uses[place] > 1)
    edges = np.zeros(len(codes) + (1 << level) + 1, np.int64)
    edges[starts] += 1
    edges[starts + (1 << level)] -= 1
    return np.cumsum(edges)[: len(codes)] > 0


def find_runs(codes: np.ndarray, owner: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Rows (position, length, period) of all runs, sorted; a run never spans two owners."""
    window = min_words * (min_repeats - 2) // min_repeats
    keep = repeating_parts(codes, owner, window) if window else np.ones(len(codes), bool)
    at = np.flatnonzero(keep)
    if not len(at):
        return np.empty((0, 3), np.int64)
    # a border of its own goes before each stretch, and is smaller than every word in both orders
    first = np.flatnonzero(np.r_[True, (np.diff(at) > 1) | (np.diff(owner[at]) > 0)])
    at = np.insert(at, first, -1)
    words = np.unique(codes[at], return_inverse=True)[1] + 1
    border = at < 0
    parts = np.where(border, int(words.max()) + np.cumsum(border), words)
    longest = int(np.diff(np.r_[np.flatnonzero(border), len(at)]).max())
    names = block_names(parts, longest.bit_length())
    found = []
    for order in (words, int(words.max()) + 1 - words):
        period = np.array(lyndon_lengths(np.where(border, 0, order).tolist()))
        start = np.flatnonzero(~border & (np.arange(len(at)) + period < len(at)))
        start = start[parts[start] == parts[start + period[start]]]
        period = period[start]
        left = common_length(names, start, start + period, backwards=True)
        length = left + period + common_length(names, start, start + period)
        wanted = length >= np.maximum(min_words, min_repeats * period)
        found.append(np.column_stack([at[start - left], length, period])[wanted])
    return np.unique(np.concatenate(found), axis=0)


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]


def runs_of_texts(bodies: list[str], min_words: int, min_repeats: int) -> tuple[list[np.ndarray], list[bytes]]:
    """Per text, its runs and what is left of it once each run is cut to one period."""
    known: dict[bytes, int] = {}
    codes, left = [], []
    for body in bodies:
        words = body.encode().split()
        codes.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
        left.append(b" ".join(words))
    sizes = [len(c) for c in codes]
    ends = np.cumsum([0, *sizes])
    rows = find_runs(np.concatenate(codes), np.repeat(np.arange(len(bodies)), sizes), min_words, min_repeats)
    cuts = np.searchsorted(rows[:, 0], ends)
    runs = [rows[a:b] - [start, 0, 0] for a, b, start in zip(cuts, cuts[1:], ends)]
    for i, mine in enumerate(runs):
        if len(mine):
            left[i] = b" ".join(collapse(left[i].split(b" "), mine))
    return runs, left


def collapse_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """One row per document: (id, runs, text).

    ``runs`` lists (start, length, period), counted in words and sorted, of all runs with at least
    ``min_words`` words and ``min_repeats`` periods. ``text`` has each run cut to its first period,
    and its words joined by one blank. Words are separated by ASCII white space.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, bodies in texts(batches):
            runs, left = runs_of_texts(bodies, min_words, min_repeats)
            rows = np.concatenate(runs)
            spans = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=list(_ARROW_RUNS.value_type))
            offsets = pa.array(np.cumsum([0, *(len(r) for r in runs)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [keys, pa.ListArray.from_arrays(offsets, spans), pa.array([t.decode() for t in left])],
                ["id", "runs", "text"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    done = docs.select(id_col, text_col).mapInArrow(compute, f"id {id_type}, runs {RUNS_TYPE}, text string")
    return done.select(F.col("id").alias(id_col), "runs", "text")


def most_repeated(runs: str) -> F.Column:
    """The run with the greatest length divided by period, the first one of equals; null without runs."""
    better = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.aggregate(runs, none, lambda best, run: F.when(better(best, run), run).otherwise(best))


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the number of runs, its most repeated one, and hashes of all runs and of the collapsed text.

    ``exponent_milli`` is the length in thousandths of the period, rounded down.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs, id_col, text_col).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        most_repeated("runs").alias("top"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(
        id_col,
        "n_runs",
        "top.*",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
