"""Person names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rolespan.functions._util import as_col, literal_pattern


def reorder_name(name: Column | str, sep: str = ", ", joiner: str = " ") -> Column:
    """Turn 'Family, Given' into 'Given Family'.

    Splits at every ``sep``, reverses the pieces and joins them with
    ``joiner``. Nothing else changes: no trimming and no case or accent
    folding, so keys still compare by exact bytes. Empty pieces are kept.
    """
    return F.array_join(F.reverse(F.split(as_col(name), literal_pattern(sep), -1)), joiner)


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normal_form(name: Column | str) -> Column:
    """Unicode NFC, blanks trimmed at both ends and runs of blanks made one.

    Case and accents are kept. Spark has no Unicode normalisation built in,
    so NFC is an Arrow-batched pandas UDF; the blank handling stays in the JVM.
    Idempotent: applying it twice gives the same text.
    """
    return F.regexp_replace(F.btrim(_nfc(as_col(name)), F.lit(" ")), " {2,}", " ")


@F.pandas_udf(T.StringType())
def _nfkd(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFKD", v) if isinstance(v, str) else v)


def bare_letters(name: Column | str) -> Column:
    """A name's letters a to z in lower case, without accents, initials, blanks and punctuation.

    An initial is a word of one letter and a full stop. Letters that Unicode does not split into a
    plain letter and a mark, such as 'ø', are lost.
    """
    plain = F.regexp_replace(F.lower(_nfkd(as_col(name))), "[^a-z .]", "")
    return F.regexp_replace(F.regexp_replace(plain, r"(?<![^ ])[a-z]\.(?![^ ])", ""), "[ .]", "")
