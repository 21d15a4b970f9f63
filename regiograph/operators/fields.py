"""Record-level operators: typed fields and date ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cast_fields(df: DataFrame, spec: str | dict[str, str]) -> DataFrame:
    """Apply a ``name:type`` list ("cases:int,deaths:int") with ``try_cast``;
    a value that does not fit becomes NULL, other columns pass through."""
    if isinstance(spec, str):
        spec = dict(part.split(":", 1) for part in spec.split(",") if part)
    return df.withColumns({name: F.col(name).try_cast(kind) for name, kind in spec.items()})


def date_range(df: DataFrame, column: str, start=None, end=None,
               inclusive: str = "both") -> DataFrame:
    """Rows whose date lies between the bounds; ``inclusive`` is 'both',
    'neither', 'left' or 'right'.  A missing bound is open."""
    c = F.col(column)
    cond = F.lit(True)
    if start is not None:
        s = F.lit(start).cast("date")
        cond = cond & ((c >= s) if inclusive in ("both", "left") else (c > s))
    if end is not None:
        e = F.lit(end).cast("date")
        cond = cond & ((c <= e) if inclusive in ("both", "right") else (c < e))
    return df.where(cond)
