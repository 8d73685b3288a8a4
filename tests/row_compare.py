"""Order-free comparison of result rows, with floats and decimals compared to 1e-6."""

from __future__ import annotations

import datetime
import decimal
import math


def normalise(value):
    """A comparable form of one result value: floats rounded, decimals as floats."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def _order_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def same_rows(left, right) -> bool:
    """Whether two row lists hold the same rows in any order, floats equal to 1e-6."""
    a = sorted((tuple(normalise(v) for v in r) for r in left), key=_order_key)
    b = sorted((tuple(normalise(v) for v in r) for r in right), key=_order_key)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not (
                isinstance(u, bool) or isinstance(v, bool)
            ):
                if not math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-6):
                    return False
            elif u != v:
                return False
    return True
