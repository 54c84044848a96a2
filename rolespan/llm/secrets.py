"""Finds secrets in texts: known forms by pattern, unknown ones by how random they look.

Strings of 20 or more key characters, padding included, are tested for randomness in the encoding that their
characters suggest (hex, base32 or base64):

* chi-squared: are all letters of the alphabet equally frequent?
* runs: do values above and below the middle alternate as often as by chance?
* serial correlation: is a value unrelated to the one before?

A string looks random when the three tests together do not reject it. Ordinary writing can pass
by accident, the more easily the shorter it is. So each string also gets the probability that
ordinary writing of its length and alphabet spreads so evenly, and the Benjamini-Hochberg rule
over all strings of the corpus keeps the share of false finds below ``false_share``.

Edge cases: null and empty texts have no spans; strings of digits only are numbers, not keys;
an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolespan.llm.common import saved, texts

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "random"]

# '=' belongs to a string only as padding at its end; elsewhere it parts a name from its value.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:={1,6}(?![A-Za-z0-9+/_=-]))?")
CANDIDATE_SIZE = 20

# Encodings by alphabet, smallest first, each with the chance that two letters of ordinary
# writing in this alphabet are equal (from letter frequencies of European languages).
ENCODINGS = [
    ("0123456789abcdef", 0.26),
    ("0123456789ABCDEF", 0.26),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.068),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.065),
]

# The three tests together reject a random string this rarely.
REJECTED_RANDOM = 0.001
FALSE_SHARE = 0.01
# Probabilities are compared in steps of a tenth of a power of ten, down to this many steps.
STEPS = 600


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def infer_encoding(string: str) -> tuple[str, float] | None:
    """Alphabet and repeat chance of the narrowest encoding that has all letters, if any."""
    if string.isdigit():
        return None
    letters = set(string)
    return next(((a, chance) for a, chance in ENCODINGS if letters <= set(a)), None)


def randomness(string: str) -> tuple[float, float] | None:
    """(p_random, p_ordinary) of a string, or None where no encoding fits.

    ``p_random`` is small if the string is not random; ``p_ordinary`` is the probability that
    ordinary writing of this length and alphabet uses its letters at least as evenly.
    """
    string = string.rstrip("=").replace("-", "+").replace("_", "/")
    encoding = infer_encoding(string)
    if encoding is None or len(string) < 16:
        return None
    alphabet, repeat_chance = encoding
    n, size = len(string), len(alphabet)
    values = [alphabet.index(c) for c in string]
    free = size - 1

    spread = size / n * sum(values.count(v) ** 2 for v in set(values)) - n
    # Wilson-Hilferty approximation of the chi-squared distribution
    cube = (max(spread, 0.0) / free) ** (1 / 3)
    p_uniform = _upper_tail((cube - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free)))

    high = [2 * v >= size for v in values]
    above = sum(high)
    below = n - above
    changes = 1 + sum(a != b for a, b in zip(high, high[1:]))
    mean = 1 + 2 * above * below / n
    variance = (mean - 1) * (mean - 2) / (n - 1)
    p_runs = 2 * _upper_tail(abs(changes - mean) / math.sqrt(variance)) if variance > 0 else 0.0

    middle = sum(values) / n
    off = [v - middle for v in values]
    power = sum(x * x for x in off)
    serial = sum(a * b for a, b in zip(off, off[1:])) / power if power else 1.0
    p_serial = 2 * _upper_tail(abs(serial + 1 / n) * math.sqrt(n))

    # Fisher's combination; the closed form is the chi-squared tail with 6 degrees of freedom
    half = -sum(math.log(max(p, 1e-300)) for p in (p_uniform, p_runs, p_serial))
    p_random = math.exp(-half) * (1 + half + half * half / 2)

    excess = n * max(size * repeat_chance - 1, 0.0)
    p_ordinary = _upper_tail((free + excess - spread) / math.sqrt(2 * free + 4 * excess))
    return p_random, p_ordinary


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assignments, access keys and hex strings, in order."""
    spans = []
    lowered = text.lower()
    if any(k in lowered for k in KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def unknown_strings(text: str, spans: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """Strings that may be random and lie inside none of the spans, which are sorted by start."""
    passed = reach = 0  # spans that start before the string, and how far they go
    for m in CANDIDATE.finditer(text):
        while passed < len(spans) and spans[passed][0] <= m.start():
            reach = max(reach, spans[passed][2])
            passed += 1
        if len(m[0]) >= CANDIDATE_SIZE and m.end() > reach:
            yield m


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Known spans of each text, and its other strings with their step of ``p_ordinary``.

    A string inside a known span is left out. One that does not look random has no step.
    """
    span = "struct<start:int,kind:int,end:int,step:int>"
    schema = (
        f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_assign long, n_access long, n_hex long, "
        f"base_sha256 string, found array<{span}>"
    )
    arrow_span = pa.struct([(c, pa.int32()) for c in ("start", "kind", "end", "step")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, bodies in texts(batches):
            known = [known_spans(t) for t in bodies]
            found = []
            for text, spans in zip(bodies, known):
                rows = [{"start": s, "kind": k, "end": e, "step": STEPS} for s, k, e in spans]
                for m in unknown_strings(text, spans):
                    p = randomness(m[0])
                    if p is not None:
                        step = min(STEPS - 1, int(-10 * math.log10(max(p[1], 1e-300)))) if p[0] >= REJECTED_RANDOM else None
                        rows.append({"start": m.start(), "kind": 3, "end": m.end(), "step": step})
                found.append(rows)
            yield pa.RecordBatch.from_pydict(
                {
                    id_col: keys,
                    **{f"n_{KINDS[k]}": [sum(s[1] == k for s in spans) for spans in known] for k in range(3)},
                    "base_sha256": [hashlib.sha256(written(spans).encode()).hexdigest() for spans in known],
                    "found": pa.array(found, pa.list_(arrow_span)),
                }
            )

    return docs.select(id_col, text_col).mapInArrow(find, schema)


def cutoff(found: DataFrame, false_share: float = FALSE_SHARE) -> int:
    """Least step that the Benjamini-Hochberg rule accepts, over the strings of all texts."""
    counts = dict(
        found.select(F.explode("found").alias("s")).where("s.kind = 3").groupBy("s.step").count().collect()
    )  # at most STEPS + 1 rows
    tested, accepted, least = sum(counts.values()), 0, STEPS
    for step in sorted((s for s in counts if s is not None), reverse=True):
        accepted += counts[step]
        if 10 ** (-step / 10) <= false_share * accepted / tested:
            least = step
    return least


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = FALSE_SHARE
) -> DataFrame:
    """One row per document: (id, n_assign, n_access, n_hex, base_sha256, spans, n_random).

    ``spans`` lists kind:start:end of every secret in code points, the end exclusive, by start
    and then kind. ``base_sha256`` hashes the same list without the random strings.
    """
    found = saved(scan(docs, id_col, text_col))
    least = cutoff(found, false_share)
    kept = F.array_sort(F.filter("found", lambda s: s["step"] >= least))
    name = F.array(*[F.lit(k) for k in KINDS])
    return found.withColumn("found", kept).select(
        id_col,
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        F.array_join(
            F.transform("found", lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ","
        ).alias("spans"),
        F.size(F.filter("found", lambda s: s["kind"] == 3)).cast("long").alias("n_random"),
    )
