"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

import pytest

from rolespan.llm.periodic_runs import collapse_runs, lyndon_lengths, most_repeated
from tests.llm.made_up import rows, table


def all_runs(words: list[str], min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            smaller = any(
                all(words[i] == words[i + p] for i in range(at, at + length - p)) for p in range(1, period)
            )
            if end > at and length >= max(min_words, min_repeats * period) and not smaller:
                found.append((at, length, period))
            at = end + 1
    return sorted(found)


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_lyndon_lengths_are_those_of_all_prefixes_tried():
    def is_lyndon(word: list[int]) -> bool:
        return all(word < word[i:] for i in range(1, len(word)))

    rng = random.Random(5)
    for _ in range(300):
        letters = [rng.randint(0, rng.choice([1, 3])) for _ in range(rng.randint(1, 12))]
        longest = [
            max(n for n in range(1, len(letters) - i + 1) if is_lyndon(letters[i : i + n])) for i in range(len(letters))
        ]
        assert lyndon_lengths(letters) == longest


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (4, 2), (12, 4)])
def test_all_runs_are_found_and_cut_to_one_period(spark, min_words, min_repeats):
    rng = random.Random(min_words)
    made = rows()
    for i in range(100, 220):  # made-up texts of repeated phrases, some cut short or inside others
        parts: list[str] = []
        while rng.random() < 0.8:
            parts += (rng.choices("abcd", k=rng.randint(1, 7)) * rng.randint(1, 9))[: rng.randint(1, 50)]
        made.append((i, " \n".join(parts)))
    made = [(i, t) for i, t in made if len((t or "").split()) < 1000]
    found = collapse_runs(table(spark, made), min_words=min_words, min_repeats=min_repeats).collect()
    got = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["text"]) for r in found), key=repr)
    wanted = []
    for i, text in made:
        words = (text or "").encode().split()
        words = [w.decode() for w in words]
        runs = all_runs(words, min_words, min_repeats)
        wanted.append((i, runs, without_repeats(words, runs)))
    assert got == sorted(wanted, key=repr)
    assert any(runs for _, runs, _ in wanted)


def test_a_very_long_text_and_the_most_repeated_run(spark):
    rng = random.Random(2)
    phrase = [str(rng.random()) for _ in range(1000)]
    text = " ".join([*("x y " * 20).split(), *phrase, *phrase, *phrase, *phrase, "z", *("u v " * 20).split()])
    done = collapse_runs(spark.createDataFrame([(7, text)], "doc_id int, text string"))
    row = done.select("doc_id", "runs", "text", most_repeated("runs").alias("top")).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 40, 2), (40, 4000, 1000), (4041, 40, 2)]
    assert tuple(row["top"]) == (0, 40, 2)  # the first of two equals
    assert row["text"].split() == ["x", "y", *phrase, "z", "u", "v"]
