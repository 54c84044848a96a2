"""Language-model scores by prediction by partial matching over bytes.

A trie of byte contexts, up to ``ORDER`` bytes long, is counted over the training documents. To
score a byte, the longest known context predicts it; if the byte hardly ever followed there, the
model pays the escape probability (half a count for each known successor, and all counts of the
rare ones) and turns to the next shorter context, with all bytes excluded that the longer one had
offered. Since the counts are fixed, the exclusions are too, and each context carries its
constants ready-made.

Above the trie stands one adaptive context: where the last eight bytes occurred before in the
same text, the byte that followed them is expected again. How far to trust it depends on how
many of its last guesses were right, and is learned from the training documents.

The score is over a text's tokens: words in lower case, each followed by one space, and one
end. For comparison, each text also gets the score of a smoothed word-frequency model.

Nothing is left out for being rare in a large corpus; the trie grows with it and is split:

* Its part down to contexts of ``ROOT - 1`` bytes has at most 256 ** ROOT entries and goes to every task.
* Below, all contexts that end with the same ``ROOT`` bytes form a subtree, which one task builds.
* Byte strings that make up one part in ``SHARE`` of the training text, at most that many, are
  broadcast with their scores. All others found in the texts are scored in their subtrees and
  reach the texts by a shuffle join. Words are looked up in the same way.

Edge cases: null and empty texts consist of the end only; without training documents, bytes
are equally likely; rows that repeat an id are scored alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolespan.llm.common import Lookup, hash_words, saved, texts

# At most 6, so that a context, its byte and a state fit into 64 bits.
ORDER = 5
ROOT = 3
SHARE = 1 << 21
# Bytes that followed a context fewer times than this leave it to the escape.
MIN_USES = 3
END = b"\n"
END_CODE = np.uint64(0)
# Taken from each count for bytes not seen yet.
DISCOUNT = 0.5
# Length of the adaptive context, and the states that tell how many guesses in a row were right.
OWN_BYTES = 8
STATES = 16
# Byte strings that a task holds when it builds subtrees.
SUBTREE_GRAMS = 2_000_000
# Bytes of text that a task counts before it merges the counts.
COUNTED_BYTES = 1 << 23


@dataclass
class Bytes:
    """The bytes of some texts, one after the other, each with what precedes it in its text."""

    value: np.ndarray
    before: np.ndarray  # the eight bytes before, as one number
    text: np.ndarray  # number of the text

    def grams(self, order: int) -> np.ndarray:
        """Each byte with the ``order`` bytes before it, as one number, the byte lowest."""
        return _low((self.before << np.uint64(8)) | self.value, order + 1)

    def guesses(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(guessed, right, state) per byte, from the last place with the same eight bytes before it."""
        count = len(self.value)
        bits = np.uint64(count.bit_length())
        at = np.arange(count)
        # sorting hash and position as one number brings equal contexts together, in order
        keys = np.sort((((self.before * Lookup.MIX) >> bits) << bits) | at.astype(np.uint64))
        order, context = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), keys >> bits
        same = (context[1:] == context[:-1]) & (self.text[order[1:]] == self.text[order[:-1]])
        last = np.full(count, -1)
        last[order[1:][same]] = order[:-1][same]
        guessed = last >= 0
        right = guessed & (self.value[last] == self.value)
        streak = at - np.maximum.accumulate(np.where(right, -1, at))
        return guessed, right, np.minimum(np.append(0, streak[:-1]), STATES - 1) if count else streak


def tokenize(bodies: list[str]) -> tuple[np.ndarray, np.ndarray, Bytes]:
    """(token codes, tokens per text, bytes) of texts, in order."""
    plain = [b" ".join([*t.encode().lower().split(), END]) for t in bodies]
    codes, _, counts = hash_words(plain)
    codes = np.insert(codes, np.cumsum(counts), END_CODE)
    sizes = np.array([len(p) for p in plain])
    raw = np.frombuffer(b"".join(END * OWN_BYTES + p for p in plain), np.uint8)
    text = np.repeat(np.arange(len(plain)), sizes)
    at = np.arange(len(text)) + OWN_BYTES * (text + 1)
    before = np.ndarray(len(raw) - 7, ">u8", raw, strides=(1,))[at - OWN_BYTES].astype(np.uint64)
    return codes, counts + 1, Bytes(raw[at], before, text)


def _low(values: np.ndarray, octets: int) -> np.ndarray:
    return values & np.uint64((1 << 8 * octets) - 1)


@dataclass
class Level:
    """Contexts of one length: lookups and the constants of their symbols and escapes."""

    grams: Lookup
    count: np.ndarray  # log count of a context with a symbol
    first: np.ndarray  # log probability of the symbol if its context is the longest known
    contexts: Lookup
    escape: np.ndarray  # log probability of leaving the context if it is the longest known
    excluded: np.ndarray  # log weight of the next shorter context without this one's symbols
    escape_excluded: np.ndarray  # log probability of leaving that shorter context too


class Trie:
    """The context model; ``levels`` gives (grams, counts) for contexts of 0, 1, ... bytes.

    A byte that followed a context fewer than ``min_uses`` times counts towards its escape only.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], min_uses: int = 1):
        self.levels: list[Level] = []
        shorter = None
        for keys, counts in levels:
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order].astype(np.float64)
            contexts, owner = np.unique(keys >> np.uint64(8), return_inverse=True)
            total = np.bincount(owner, counts, len(contexts))
            if shorter is not None:
                kept = counts >= min_uses
                used, owner = np.unique(owner[kept], return_inverse=True)
                keys, counts, contexts, total = keys[kept], counts[kept], contexts[used], total[used]
            if not len(keys):
                break
            known = np.bincount(owner, counts - DISCOUNT, len(contexts))
            excluded, escape_excluded = np.zeros(len(contexts)), np.zeros(len(contexts))
            if shorter is not None:
                octets = len(self.levels)
                s_keys, s_counts, s_contexts, s_total, s_known = shorter
                offered = s_counts[np.searchsorted(s_keys, _low(keys, octets))]
                parent = np.searchsorted(s_contexts, _low(contexts, octets - 1))
                left = s_total[parent] - np.bincount(owner, offered, len(contexts))
                escape = left - (s_known[parent] - np.bincount(owner, offered - DISCOUNT, len(contexts)))
                excluded = np.log(np.maximum(left, DISCOUNT))
                escape_excluded = np.where(left > 0, np.log(np.maximum(escape, DISCOUNT)) - excluded, 0.0)
            weight = np.log(total)
            self.levels.append(
                Level(
                    Lookup(keys),
                    np.log(counts - DISCOUNT),
                    np.log(counts - DISCOUNT) - weight[owner],
                    Lookup(contexts),
                    np.log(total - known) - weight,
                    excluded,
                    escape_excluded,
                )
            )
            shorter = keys, counts, contexts, total, known
        self.unseen = -math.log(max(1, 256 - (len(levels[0][0]) if levels else 0)))

    def scores(self, found: np.ndarray) -> np.ndarray:
        """Natural log probability of each gram's last byte after the others."""
        total, owners = np.zeros(len(found)), np.arange(len(found))
        longer, above = np.full(len(found), -1), None  # row of the next longer context, if it is known
        for octets in range(len(self.levels), 0, -1):
            level = self.levels[octets - 1]
            rows = level.grams.find(_low(found, octets))
            hit, after = rows >= 0, longer >= 0
            cost = np.where(hit, level.first[rows], 0.0)
            inner = np.flatnonzero(hit & after)
            if len(inner):
                cost[inner] = level.count[rows[inner]] - above.excluded[longer[inner]]
            total[owners] += cost
            found, owners, longer = found[~hit], owners[~hit], longer[~hit]
            if not len(found):
                break
            here = level.contexts.find(_low(found >> np.uint64(8), octets - 1))
            cost = np.where(here >= 0, level.escape[here], 0.0)
            inner = np.flatnonzero(longer >= 0)
            if len(inner):
                cost[inner] = above.escape_excluded[longer[inner]]
            total[owners] += cost
            longer, above = here, level
        total[owners] += self.unseen
        return total


def places(found: Bytes, order: int) -> np.ndarray:
    """Each byte with its context and, above them, its guess: 0 for none, else 1 + 2 * state + right."""
    guessed, right, state = found.guesses()
    guess = np.where(guessed, 1 + 2 * state + right, 0).astype(np.uint64)
    return found.grams(order) | (guess << np.uint64(8 * (order + 1)))


def corpus_counts(docs: DataFrame, order: int) -> DataFrame:
    """(kind, code, n) over documents (body).

    Kind 0 counts words, kind 1 bytes with their context, and kind 2 the guesses of the adaptive
    context by twice their state, plus one if right.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = 0
        parts: tuple[list, list, list] = [], [], []
        merged = [(np.empty(0, np.uint64), np.empty(0, np.int64)) for _ in parts]

        def merge() -> None:
            for kind, part in enumerate(parts):
                new, sizes = np.unique(np.concatenate([*part, np.empty(0, np.uint64)]), return_counts=True)
                keys, owner = np.unique(np.concatenate([merged[kind][0], new]), return_inverse=True)
                sums = np.bincount(owner, np.concatenate([merged[kind][1], sizes]), len(keys))
                merged[kind] = keys, sums.astype(np.int64)
                part.clear()

        def rows() -> Iterator[pa.RecordBatch]:
            merge()
            for kind, (keys, sums) in enumerate(merged):
                for at in range(0, len(keys), 1 << 16):
                    code = keys[at : at + (1 << 16)].view(np.int64)
                    yield pa.RecordBatch.from_pydict(
                        {"kind": np.full(len(code), kind, np.int32), "code": code, "n": sums[at : at + (1 << 16)]}
                    )
                merged[kind] = np.empty(0, np.uint64), np.empty(0, np.int64)

        for _, bodies in texts(batches):
            codes, _, found = tokenize(bodies)
            guessed, right, state = found.guesses()
            parts[0].append(codes)
            parts[1].append(found.grams(order))
            parts[2].append((2 * state + right)[guessed].astype(np.uint64))
            held += len(found.value)
            if held >= COUNTED_BYTES:
                merge()
                held = 0
                if sum(len(keys) for keys, _ in merged) > COUNTED_BYTES // 2:
                    yield from rows()
        yield from rows()

    counted = docs.select(F.lit(0).alias("none"), "body").mapInArrow(count, "kind int, code long, n long")
    return counted.groupBy("kind", "code").agg(F.sum("n").alias("n"))


def _shorter(counts: DataFrame, sizes: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """(grams, counts) of the last 1, 2, ... bytes of the counted byte strings."""
    octets = F.explode(F.array(*map(F.lit, sizes))).alias("octets")
    gram = F.col("code").bitwiseAND(F.expr("shiftleft(1L, octets * 8) - 1")).alias("gram")
    rows = counts.select("code", "n", octets).groupBy("octets", gram).agg(F.sum("n").alias("n")).toArrow()
    size, grams, n = (rows[c].to_numpy() for c in ("octets", "gram", "n"))
    return [(grams[size == k].astype(np.uint64), n[size == k]) for k in sizes]


def frequent_scores(counts: DataFrame, share: int) -> pa.Table:
    """(code, score) of the byte strings that make up one part in ``share`` of the text, as the trie has them."""
    size = counts.agg(F.sum("n")).first()[0] or 0
    context = F.shiftright("code", 8).alias("context")
    contexts = counts.groupBy(context).agg(F.sum("n").alias("total"))
    frequent = counts.where((F.col("n") * share >= size) & (F.col("n") >= MIN_USES))
    score = F.log(F.col("n") - DISCOUNT) - F.log("total")
    return frequent.select("code", "n", context).join(contexts, "context").select("code", score.alias("score")).toArrow()


def rare_scores(counts: DataFrame, wanted: DataFrame, order: int) -> DataFrame:
    """(code, score): natural log probability of the last byte of each wanted byte string after the others."""
    context = counts.sparkSession.sparkContext
    root = min(ROOT, order)
    top = context.broadcast(_shorter(counts, range(1, root + 1)))  # at most 256 ** ROOT strings of ROOT bytes
    parts = max(context.defaultParallelism, counts.count() // SUBTREE_GRAMS)

    def score(rows: pa.Table) -> pa.Table:
        codes, n = rows["code"].to_numpy().astype(np.uint64), rows["n"].to_numpy()
        known, levels = n > 0, list(top.value)
        for octets in range(root + 1, order + 2):
            grams, owner = np.unique(_low(codes[known], octets), return_inverse=True)
            levels.append((grams, np.bincount(owner, n[known], len(grams))))
        asked = codes[~known]
        return pa.table({"code": asked.view(np.int64), "score": Trie(levels, MIN_USES).scores(asked)})

    ending = F.shiftright("code", 8).bitwiseAND(F.lit((1 << 8 * root) - 1))
    rows = counts.select("code", "n").unionByName(wanted.select("code").distinct().withColumn("n", F.lit(0).cast("long")))
    part = F.pmod(F.xxhash64(ending), F.lit(parts))
    return rows.groupBy(part.alias("part")).applyInArrow(score, "code long, score double")


def score_documents(
    docs: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = ORDER,
    share: int = SHARE,
) -> DataFrame:
    """Scores all documents with models of those that are not held out.

    One row per document: (id, held_out, n_tokens, n_known, train_tokens, base_score, score).
    ``n_known`` counts tokens that training documents have; the scores are log10 probabilities.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("body"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    counts = saved(corpus_counts(rows.where("not held_out"), order))
    words = counts.where("kind = 0").select("code", "n")
    train_tokens, train_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = words.where(F.col("n") * share >= F.lit(train_tokens)).toArrow()  # at most ``share`` rows
    common_codes, common_counts = common["code"].to_numpy().view(np.uint64), common["n"].to_numpy()
    guesses = np.tile([1.0, 1.0], STATES)  # so that no state is ever certain
    for code, n in counts.where("kind = 2").select("code", "n").collect():  # two rows per state at most
        guesses[code] += n
    # how far the guess of each place is trusted, by its number in ``places``
    trust = np.append(0.0, np.repeat(guesses[1::2] / (guesses[::2] + guesses[1::2]), 2))
    grams = counts.where("kind = 1").select("code", "n")
    known = frequent_scores(grams, share)
    shared = context.broadcast(
        (
            Lookup(known["code"].to_numpy().astype(np.uint64)),
            known["score"].to_numpy(),
            Lookup(common_codes),
            common_counts,
        )
    )
    bits = 8 * (order + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings, string_scores, frequent, counted = shared.value
        weights = np.append(np.log10(counted + 0.5), 0.0)  # the last is for words that are not there
        for batch in batches:
            at = 0
            for keys, bodies in texts([batch]):
                codes, sizes, found_bytes = tokenize(bodies)
                owners = np.repeat(np.arange(len(keys)), sizes)
                found = frequent.find(codes)
                common = found >= 0
                rare = np.bincount(owners[~common], minlength=len(keys))
                place = places(found_bytes, order)
                string = strings.find(_low(place, order + 1))
                hit = string >= 0
                guess = (place[hit] >> np.uint64(bits)).astype(np.int64)
                right, doubt = (guess > 0) & (guess % 2 == 0), 1 - trust[guess]
                chance = np.ones(len(place))
                chance[hit] = doubt * np.exp(string_scores[string[hit]]) + np.where(right, trust[guess], 0.0)
                open_places = np.bincount(found_bytes.text[~hit], minlength=len(keys))
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch.column(0).slice(at, len(keys)),
                        "held_out": batch.column(2).slice(at, len(keys)),
                        "n_tokens": sizes,
                        "n_common": sizes - rare,
                        "common": np.bincount(owners, weights[found], len(keys)),
                        "score": np.bincount(found_bytes.text, np.log10(chance), len(keys)),
                        "places": pa.ListArray.from_arrays(
                            np.cumsum([0, *open_places]).astype(np.int32), place[~hit].view(np.int64)
                        ),
                        "rare": pa.ListArray.from_arrays(
                            np.cumsum([0, *rare]).astype(np.int32), codes[~common].view(np.int64)
                        ),
                    }
                )
                at += len(keys)

    id_type = docs.schema[id_col].dataType.simpleString()
    scored = saved(
        rows.mapInArrow(
            score,
            f"id {id_type}, held_out boolean, n_tokens long, n_common long, common double, score double, "
            "places array<long>, rare array<long>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    rare = (
        scored.select("row", F.explode("rare").alias("code"))
        .join(words, "code", "left")
        .groupBy(F.col("row").alias("rare_row"))
        .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score"))
    )
    left = scored.select("row", F.explode("places").alias("place")).select(
        "row",
        F.col("place").bitwiseAND(F.lit((1 << bits) - 1)).alias("code"),
        F.shiftright("place", bits).cast("int").alias("guess"),
    )
    trusted = F.get(F.lit(trust), F.col("guess"))
    right = F.when((F.col("guess") > 0) & (F.col("guess") % 2 == 0), trusted).otherwise(0.0)
    strings = (
        left.join(rare_scores(grams, left, order).withColumnRenamed("score", "string_score"), "code")
        .groupBy(F.col("row").alias("string_row"))
        .agg(F.sum(F.log10((1 - trusted) * F.exp("string_score") + right)).alias("string_score"))
    )
    weight = math.log10(train_tokens + 0.5 * (train_words + 1))
    joined = scored.join(rare, F.col("row") == F.col("rare_row"), "left")
    return joined.join(strings, F.col("row") == F.col("string_row"), "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * weight).alias("base_score"),
        (F.col("score") + F.coalesce("string_score", F.lit(0.0))).alias("score"),
    )
