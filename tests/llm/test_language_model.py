"""Language-model scores against a plain byte-by-byte version with dictionaries."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rolespan.llm import ppm
from tests.llm.made_up import rows, table


def as_bytes(text: str | None) -> bytes:
    return b" ".join([*(text or "").encode().lower().split(), ppm.END])


def guesses(text: bytes) -> list[tuple[int, bool] | None]:
    """Per byte, (right guesses in a row before it, guessed right), or None without a guess."""
    padded, last, streak, out = ppm.END * 8 + text, {}, 0, []
    for i, byte in enumerate(text):
        before = padded[i : i + 8]
        right = last.get(before) == byte
        out.append((min(streak, ppm.STATES - 1), right) if before in last else None)
        streak = streak + 1 if right else 0
        last[before] = byte
    return out


def byte_probability(followers: dict[bytes, Counter], before: bytes, byte: int) -> float:
    """Probability under the longest known context, or by escapes from one context to the next."""
    chance, excluded = 1.0, set()
    for size in range(ppm.ORDER, -1, -1):
        seen = followers[before[len(before) - size :]]
        known = {b: n for b, n in seen.items() if n >= ppm.MIN_USES or not size}
        if not known:
            continue
        left = sum(seen.values()) - sum(seen[b] for b in excluded)
        if byte in known:
            return chance * (known[byte] - ppm.DISCOUNT) / max(left, ppm.DISCOUNT)
        if left > 0:
            escape = left - sum(n - ppm.DISCOUNT for b, n in known.items() if b not in excluded)
            escape -= sum(ppm.DISCOUNT for b in excluded if b not in known)
            chance *= max(escape, ppm.DISCOUNT) / max(left, ppm.DISCOUNT)
        excluded = set(known)
    return chance / max(1, 256 - len(followers[b""]))


@pytest.mark.parametrize("share", [1, 2000, ppm.SHARE])
def test_scores_equal_a_plain_model_however_much_is_broadcast(spark, share):
    made = [r for r in rows() if r[0] is not None and len(r[1] or "") < 10_000]
    followers, trust = defaultdict(Counter), defaultdict(lambda: [1, 1])
    for i, text in made:
        if i % 5 != 1:
            body = as_bytes(text)
            padded = ppm.END * 8 + body
            for at, byte in enumerate(body):
                for size in range(ppm.ORDER + 1):
                    followers[padded[at + 8 - size : at + 8]][byte] += 1
            for guess in filter(None, guesses(body)):
                trust[guess[0]][guess[1]] += 1
    want = []
    for i, text in made:
        body, score = as_bytes(text), 0.0
        padded = ppm.END * 8 + body
        for at, guess in enumerate(guesses(body)):
            chance = byte_probability(followers, padded[at : at + 8], body[at])
            if guess:
                wrong, right = trust[guess[0]]
                chance = (chance * wrong + right * guess[1]) / (wrong + right)
            score += math.log10(chance)
        want.append((i, score))
    got = ppm.score_documents(table(spark, made), F.col("doc_id") % 5 == 1, share=share).select("doc_id", "score").collect()
    for (i, score), row in zip(sorted(want), sorted(got), strict=True):
        assert row["doc_id"] == i and row["score"] == pytest.approx(score, abs=1e-6)
