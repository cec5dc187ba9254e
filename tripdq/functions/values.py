"""Column expressions for values: schema conforming, defaults and floors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def resolve_name(columns: list[str], name: str) -> str | None:
    """Find ``name`` among ``columns``: an exact match first, else one ignoring case."""
    if name in columns:
        return name
    lowered = [c for c in columns if c.lower() == name.lower()]
    return lowered[0] if lowered else None


def conformed_columns(df: DataFrame, schema: StructType, keep_extra: bool) -> list[Column]:
    """Columns of ``df`` cast to the types that ``schema`` declares.

    With ``keep_extra`` the batch's own column order is kept and undeclared columns pass through;
    declared columns absent from the batch are left out. Without it the result has exactly the
    declared columns in declared order, absent ones as typed NULLs and extra ones dropped.
    Values that do not fit the declared type become NULL rather than failing the job.
    """
    current = {f.name: f.dataType for f in df.schema.fields}
    declared = {f.name.lower(): f.dataType for f in schema.fields}

    def cast_to(name: str, target) -> Column:
        if current[name] == target:
            return F.col(name)
        return F.col(name).try_cast(target).alias(name)

    if keep_extra:
        return [cast_to(n, declared[n.lower()]) if n.lower() in declared else F.col(n) for n in df.columns]
    cols = []
    for f in schema.fields:
        src = resolve_name(df.columns, f.name)
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif current[src] == f.dataType and src == f.name:
            cols.append(F.col(src))
        else:
            cols.append(F.col(src).try_cast(f.dataType).alias(f.name))
    return cols


def floored(col: str, floor: float = 0.0) -> Column:
    """Values below ``floor`` become ``floor``; NULL stays NULL."""
    c = F.col(col)
    return F.when(c < F.lit(floor), F.lit(floor)).otherwise(c)
