"""Text normalisation used to match free-text names and labels.

Country names are compared after Unicode NFC, trimming and collapsing white space and case
folding. Spark has no built-in Unicode normalisation, so that one step is a vectorised pandas
UDF; callers apply it to *distinct* texts only, never to every fact row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_name_text(text: str | None) -> str | None:
    """NFC, outer white space trimmed, inner runs collapsed to one space, case folded."""
    if text is None:
        return None
    collapsed = " ".join(unicodedata.normalize("NFC", text).split())
    return unicodedata.normalize("NFC", collapsed.casefold())


def _make_normalize_udf():
    # Built in a closure so the function travels to Python workers by value: executors need
    # only the standard library, not this package.
    def normalize(texts: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(text):
            collapsed = " ".join(ud.normalize("NFC", text).split())
            return ud.normalize("NFC", collapsed.casefold())

        return texts.map(one, na_action="ignore")

    return F.pandas_udf(normalize, T.StringType())


# Column version of :func:`normalize_name_text`, Arrow-batched.
normalize_name = _make_normalize_udf()


def trim_space(col: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def lower_trim(col: Column | str) -> Column:
    return F.lower(trim_space(col))
