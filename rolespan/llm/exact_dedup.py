"""Exact duplicates by two passes over a Bloom filter.

The first pass counts, for every text, the cells of a Bloom filter that its digest falls on;
only cell numbers are shuffled. The second pass looks every text up in the filter of cells hit
more than once. A text with a cell of its own is unique and passes straight through; only the
possibly repeated rest is shuffled and compared by digest.

Two texts are equal when they are identical after removing all ASCII white space. Of equal
texts the longest original stays, then the one with the smallest id.

The filter has a fixed size, so it can always be broadcast. Once the corpus outgrows it, more
unique texts take the shuffled path; the result stays the same.

Edge cases: a null text counts as empty, and all empty texts are equal. Rows that repeat an id
share its fate. A row without an id is never dropped. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolespan.llm.common import attach_groups, saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Cells of the filter, at least: 2^26 bits are 8 MB, enough for some ten million texts.
FILTER_BITS = 1 << 26
# Cells at most, since the filter is broadcast: 128 MB. Beyond some 300 million texts, ever more unique
# ones pass as possible repeats; they are then compared like those.
MOST_FILTER_BITS = 1 << 30
CELLS_PER_TEXT = 8
HASHES = 2


def filter_size(texts: int) -> int:
    """Cells for so many texts, a power of two."""
    return min(MOST_FILTER_BITS, max(FILTER_BITS, 1 << (CELLS_PER_TEXT * texts - 1).bit_length()))


def digest(text: Column) -> Column:
    """SHA-256, in lowercase hex, of a text without its white space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def _cells(key: Column, filter_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(filter_bits)) + 1 for i in range(HASHES)]


def repeated_cells(keys: DataFrame, key: str, filter_bits: int = FILTER_BITS) -> DataFrame:
    """First pass: the filter of cells hit more than once, as bitmaps of 32768 cells."""
    return (
        keys.select(F.explode(F.array(*_cells(F.col(key), filter_bits))).alias("cell"))
        .groupBy("cell")
        .count()
        .where("count > 1")
        .groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    )


def mark_repeated(rows: DataFrame, key: str, bitmaps: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Second pass: adds ``repeated``, false where the key certainly occurs once."""
    repeated = F.lit(True)
    for i, cell in enumerate(_cells(F.col(key), filter_bits)):
        part = F.broadcast(bitmaps.select(F.col("bucket").alias(f"bucket{i}"), F.col("bits").alias(f"bits{i}")))
        rows = rows.join(part, F.bitmap_bucket_number(cell) == F.col(f"bucket{i}"), "left")
        at = F.bitmap_bit_position(cell)
        byte = F.conv(F.hex(F.substring(f"bits{i}", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        repeated = repeated & F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumn("repeated", repeated).drop(
        *[f"{c}{i}" for i in range(HASHES) for c in ("bucket", "bits")]
    )


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, keep_id, group_size, kept, text_sha256)."""
    keys = saved(
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.length(text_col), F.lit(0)).alias("chars"),
            digest(F.col(text_col)).alias("text_sha256"),
        )
    )
    size = filter_size(keys.count())
    marked = saved(mark_repeated(keys, "text_sha256", repeated_cells(keys, "text_sha256", size), size))
    unique = marked.where("not repeated").select(
        "id", "text_sha256", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    maybe = marked.where("repeated").select("id", "chars", "text_sha256")
    groups = saved(
        maybe.groupBy("text_sha256").agg(
            F.min(F.struct(-F.col("chars"), "id"))["id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        )
    )
    return (
        attach_groups(maybe.drop("chars"), groups, "text_sha256", "group_size")
        .unionByName(unique)
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without later copies, all columns kept."""
    dropped = duplicate_groups(docs, id_col, text_col).where("not kept").select(F.col(id_col).alias("dropped"))
    return docs.join(dropped, docs[id_col] == dropped["dropped"], "left_anti")
