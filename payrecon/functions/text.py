"""Key normalisation and trace keys."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Functions of this module run inside Python workers; shipping them by value
# means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c) -> Column:
    """Upper-case after trimming spaces (only spaces) from both ends."""
    return F.upper(F.trim(_col(c)))


def trace_key(platform: str, pay_date, branch, base) -> Column:
    """platform|pay date|branch|base date; null when any part is null."""
    return F.concat(
        F.lit(f"{platform}|"),
        F.date_format(_col(pay_date), "yyyy-MM-dd"),
        F.lit("|"),
        _col(branch),
        F.lit("|"),
        F.date_format(_col(base), "yyyy-MM-dd"),
    )


def fold_text(s: str | None) -> str | None:
    """Canonical decomposition, combining marks removed, then case folding."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    stripped = "".join(
        ch for ch in decomposed if not unicodedata.category(ch).startswith("M")
    )
    return stripped.casefold()


@pandas_udf(StringType())
def fold_accents_case(values: pd.Series) -> pd.Series:
    """Vectorised wrapper of :func:`fold_text`.

    Applied only to distinct names and labels, never to every fact row.
    """
    return values.map(fold_text, na_action="ignore")
