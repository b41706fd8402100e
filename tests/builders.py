"""Small made-up tables for hand-computed tests; unspecified columns are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quarry.sources.schemas import spec


def table(spark, name: str, rows: list[dict]):
    s = spec(name)
    data = []
    for r in rows:
        vals = []
        for col, dtype in s.columns:
            v = r.get(col)
            if isinstance(v, (int, float)) and dtype.typeName() == "decimal":
                v = Decimal(str(v))
            if isinstance(v, str) and dtype.typeName() == "date":
                v = dt.date.fromisoformat(v)
            vals.append(v)
        data.append(tuple(vals))
    return spark.createDataFrame(data, s.schema)
