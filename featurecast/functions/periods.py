"""Calendar months represented as consecutive integer indices, called steps."""

from datetime import date


def month_index(timestamp: str) -> str:
    """Return the number of months from January of year 0 to the timestamp's month."""
    return f"(12 * year({timestamp}) + month({timestamp}) - 1)"


def quarter_step(step: str) -> str:
    """Return the first step of the calendar quarter containing ``step``."""
    return f"(({step}) - pmod({step}, 3))"


def in_month(timestamp: str, month: str) -> str:
    """Check whether a timestamp is in a ``YYYY-MM`` month, using a range for Parquet pushdown."""
    start = f"TIMESTAMP_NTZ '{date.fromisoformat(f'{month}-01')}'"
    return f"({timestamp} >= {start} AND {timestamp} < {start} + INTERVAL 1 MONTH)"
