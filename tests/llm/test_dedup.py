"""Duplicate removal against brute-force versions: exact, near, repeated lines and passages."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
import xxhash

from rolespan.llm import exact_dedup, line_dedup, repeats, simhash
from rolespan.llm.common import attach_groups
from rolespan.llm.components import connected_components
from tests.llm.made_up import found, rows, table

BLANK = " \t\n\r\x0b\x0c"


def test_exact_groups(spark):
    made, groups = rows(), defaultdict(list)
    plain = [re.sub(f"[{BLANK}]", "", t or "") for _, t in made]
    for (i, t), p in zip(made, plain):
        groups[p].append((-len(t or ""), i is not None, i))
    want = []
    for (i, _), p in zip(made, plain):
        keep = min(groups[p], key=lambda g: (g[0], g[1], g[2] or 0))[2]
        want.append((i, keep, len(groups[p]), i == keep))
    got = exact_dedup.duplicate_groups(table(spark, made))
    assert found(got, "doc_id", "keep_id", "group_size", "kept") == sorted(want, key=repr)


def test_a_crowded_filter_gives_the_same_groups(spark):
    keys = table(spark, rows()).selectExpr("doc_id", "coalesce(text, '') as key")
    bitmaps = exact_dedup.repeated_cells(keys, "key", filter_bits=64)
    marked = exact_dedup.mark_repeated(keys, "key", bitmaps, filter_bits=64).collect()
    times = defaultdict(int)
    for row in marked:
        times[row["key"]] += 1
    assert all(row["repeated"] for row in marked if times[row["key"]] > 1)


def test_exact_copies_go_and_columns_stay(spark):
    docs = table(spark, rows())
    kept = exact_dedup.deduplicate(docs)
    assert kept.columns == docs.columns
    with_id = [re.sub(f"[{BLANK}]", "", r["text"] or "") for r in kept.where("doc_id is not null and doc_id != 30").collect()]
    assert len(with_id) - len(set(with_id)) <= 2  # the rows that repeat an id share its fate


def _fingerprint(text: str | None) -> int:
    parts = re.findall(f"[^{BLANK}]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(parts[i : i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_bits", [4, 12])
def test_near_duplicate_groups(spark, max_bits):
    made = rows()
    prints = [_fingerprint(t) for _, t in made]
    group = list(range(len(made)))
    for _ in made:
        group = [
            min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= max_bits) for p in prints
        ]
    least = {g: min((i for (i, _), h in zip(made, group) if h == g and i is not None), default=None) for g in group}
    want = [(i, f"{p:016x}", least[g]) for (i, _), p, g in zip(made, prints, group)]
    got = simhash.near_duplicate_groups(table(spark, made), max_bits=max_bits)
    assert found(got, "doc_id", "fingerprint", "component_id") == sorted(want, key=repr)


def test_one_near_copy_stays(spark):
    docs = table(spark, rows())
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id = 1").count() == 1 and kept.where("doc_id in (2, 3)").count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert {got.get(i, i) for i in range(41)} == {0}
    assert {got.get(100 + i, 100 + i) for i in range(60)} == {100}


def _filled(text: str | None) -> list[tuple[int, str]]:
    return [(i, x.strip(BLANK)) for i, x in enumerate((text or "").split("\n")) if x.strip(BLANK)]


def _runs(lines: list[tuple[int, str]]) -> list[tuple[int, tuple[str, ...]]]:
    """(start, lines) of every three lines, and of one or two with at least 50 words."""
    cuts = [(at, tuple(x for _, x in lines[at : at + n])) for n in (1, 2, 3) for at in range(len(lines) - n + 1)]
    return [(at, run) for at, run in cuts if len(run) == 3 or len(" ".join(run).split()) >= 50]


def test_repeated_line_runs(spark):
    made = list(dict(rows()).items())  # one text per id
    first: dict = {}
    for i, text in sorted((r for r in made if r[0] is not None), key=lambda r: r[0]):
        for at, run in _runs(_filled(text)):
            first.setdefault(run, (i, at))
    want = []
    for i, text in made:
        lines, gone = _filled(text), set()
        for at, run in _runs(lines) if i is not None else []:
            owner, start = first[run]
            if owner != i or at >= start + len(run):
                gone |= {n for n, _ in lines[at : at + len(run)]}
        every = (text or "").split("\n")
        want.append((i, "\n".join(x for n, x in enumerate(every) if n not in gone), len(every), len(gone)))
    assert any(w[3] for w in want)
    got = line_dedup.remove_repeated_runs(table(spark, made))
    assert found(got, "doc_id", "text", "n_lines", "n_removed") == sorted(want, key=repr)


def test_long_passages_on_one_or_two_lines_are_repeats(spark):
    long, half, unspaced = " ".join(f"w{i}" for i in range(50)), " ".join(f"h{i}" for i in range(25)), "数据" * 25
    made = [(1, long), (2, f"{half}\n{half}s"), (3, f"short\n{unspaced}"), (4, f" {long}"), (5, f"x\n{half}\n\n{half}s"), (6, unspaced), (7, half), (8, "short")]
    got = dict(found(line_dedup.remove_repeated_runs(table(spark, made)), "doc_id", "text"))
    assert got == dict(made) | {4: "", 5: "x\n", 6: ""}


def test_repeated_passages(spark):
    made, first = rows(), {}
    split = [re.findall(f"[^{BLANK}]+", t or "") for _, t in made]
    for (i, _), parts in zip(made, split):
        for at in range(len(parts) - 12 if i is not None else 0):
            key = tuple(parts[at : at + 13])
            first[key] = min(first.get(key, i), i)
    want = []
    for (i, _), parts in zip(made, split):
        gone = set()
        for at in range(len(parts) - 12 if i is not None else 0):
            if first[tuple(parts[at : at + 13])] < i:
                gone.update(range(at, at + 13))
        want.append((i, " ".join(w for n, w in enumerate(parts) if n not in gone), len(parts), len(gone)))
    assert any(w[3] for w in want)
    got = repeats.remove_repeats(table(spark, made))
    assert found(got, "doc_id", "text", "n_words", "n_removed") == sorted(want, key=repr)


def test_rows_of_hot_groups_are_joined_once(spark):
    many = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 0, id) as key")
    groups = many.groupBy("key").count()
    assert attach_groups(many, groups, "key", "count").count() == 5000


def test_the_filter_grows_with_the_texts_up_to_its_bound():
    assert exact_dedup.filter_size(0) == exact_dedup.filter_size(1000) == 1 << 26
    assert exact_dedup.filter_size(20_000_000) == 1 << 28
    assert exact_dedup.filter_size(10**12) == 1 << 30
