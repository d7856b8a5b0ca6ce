"""Small payroll tables built in a test, with every missing column NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paygrid.sources.schemas import SCHEMAS, TABLES
from paygrid.sources.tables import Tables


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    data = [tuple(_value(r.get(n)) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def _value(v):
    return Decimal(str(v)) if isinstance(v, float) else v


def tables(spark, **rows: list[dict]) -> Tables:
    t = Tables(spark, "/nonexistent", verify=False)
    for name in TABLES:
        t[name] = frame(spark, name, rows.get(name, []))
    return t


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> Decimal:
    return Decimal(text)
