"""Order-free comparison of result rows from Spark and DuckDB."""

from decimal import Decimal


def canon(value):
    """A comparable form of one value (decimals and floats as floats)."""
    if value is None:
        return (0, "")
    if isinstance(value, (Decimal, float)):
        return (1, round(float(value), 6))
    if isinstance(value, bool):
        return (2, int(value))
    if isinstance(value, int):
        return (1, float(value))
    return (3, str(value))


def canon_rows(rows):
    return sorted(tuple(canon(v) for v in r) for r in rows)
