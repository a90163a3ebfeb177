"""Schema-driven reshaping: renaming, struct flattening, exploding, unpivoting.

Each operator inspects only the DataFrame's schema on the driver and emits a
single projection or generator, which Catalyst collapses with its neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions import snake_case


def _q(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename top-level camelCase columns to snake_case; nested field names
    and column order are unchanged."""
    return df.withColumnsRenamed({c: snake_case(c) for c in df.columns if snake_case(c) != c})


def _leaves(prefix: list[str], struct: StructType) -> list[tuple[list[str], str]]:
    out = []
    for field in struct.fields:
        path = prefix + [field.name]
        if isinstance(field.dataType, StructType):
            out += _leaves(path, field.dataType)
        else:
            out.append((path, field.name))
    return out


def flatten_structs(df: DataFrame) -> DataFrame:
    """Replace each struct column, in place, by its leaves in schema order,
    named by the leaf name alone. A NULL parent gives NULL leaves. Two
    columns ending up with the same name raise an error."""
    cols: list[Column] = []
    names: list[str] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StructType):
            for path, leaf in _leaves([field.name], field.dataType):
                c = F.col(_q(path[0]))
                for p in path[1:]:
                    c = c.getField(p)
                cols.append(c.alias(leaf))
                names.append(leaf)
        else:
            cols.append(F.col(_q(field.name)))
            names.append(field.name)
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"flattening would repeat column names: {clashes}")
    return df.select(*cols)


def explode_arrays(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per element of each array column, in turn: two arrays give
    their cross product. A NULL or empty array keeps one row with NULL."""
    for c in cols:
        df = df.withColumn(c, F.explode_outer(F.col(_q(c))))
    return df


def unpivot_columns(df: DataFrame, ids: Sequence[str], values: Sequence[str],
                    name_col: str, value_col: str) -> DataFrame:
    """Wide to long: one (name, value) row per value column, NULLs kept."""
    return df.unpivot(list(ids), list(values), name_col, value_col)
