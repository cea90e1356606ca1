"""Display formatting for headline KPIs. Uses thousands separators, rounds half to even and propagates nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit

CURRENCY_SYMBOL = "R$"


def format_currency(amount: Column | str, decimals: int) -> Column:
    """Format an amount as currency, e.g. ``R$1,234.50``."""
    return concat(lit(CURRENCY_SYMBOL), format_number(amount, decimals))


def format_count(count: Column | str) -> Column:
    """Format a count, e.g. ``12,345``."""
    return format_number(count, 0)


def format_count_with_percent(count: Column | str, percent: Column | str) -> Column:
    """Format a count with its percentage, e.g. ``1,234 (2.5%)``."""
    return concat(format_count(count), lit(" ("), format_number(percent, 1), lit("%)"))
