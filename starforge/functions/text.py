"""Text helpers: multi-value splitting, name standardisation, identifier casing."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Utility lists separate entries with one or two pipe characters.
MULTIVALUE_SEPARATOR = r"[|]{1,2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_multivalue(c: Column | str) -> Column:
    """Split text at every run of one or two '|' characters; NULL stays NULL."""
    return F.split(_col(c), MULTIVALUE_SEPARATOR)


def element_or_null(arr: Column, i: int) -> Column:
    """Zero-based array element, NULL when the index is past the end."""
    return F.get(arr, i)


def piece_count(c: Column | str) -> Column:
    """Number of pieces split_multivalue yields; 0 for NULL."""
    return F.when(_col(c).isNull(), F.lit(0)).otherwise(F.size(split_multivalue(c)))


def standard_name_py(s: str | None) -> str | None:
    """Unicode NFC, white space trimmed and collapsed, upper-cased."""
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).upper()


@F.pandas_udf(StringType())
def _standard_name(s: pd.Series) -> pd.Series:
    return s.map(standard_name_py, na_action="ignore")


def standard_name(c: Column | str) -> Column:
    """Standard form of a place name, so that case, spacing and composed or
    decomposed accents do not split one place.

    Spark has no Unicode normalisation function, so this is an Arrow-batched
    pandas UDF. Callers apply it after aggregating on the raw name, so it
    runs once per distinct raw value per partition rather than once per row.
    """
    return _standard_name(_col(c))


def trimmed(c: Column | str) -> Column:
    """Surrounding white space of any kind removed."""
    return F.regexp_replace(_col(c), r"^\s++|(?<!\s)\s++$", "")


def trimmed_upper(c: Column | str) -> Column:
    """Surrounding white space removed, upper-cased (used for make names)."""
    return F.upper(trimmed(c))


_CAMEL_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def snake_case(name: str) -> str:
    """dataTypeName -> data_type_name; lower-case names stay as they are."""
    return _CAMEL_BOUNDARY.sub("_", name).lower()


def case_when(branches: list[tuple[Column, object]], default: object = None) -> Column:
    """First branch whose condition holds wins; a NULL condition falls
    through to the next branch."""
    out = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    if out is None:
        return F.lit(default)
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))
