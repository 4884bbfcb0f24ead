"""Column functions: guarded arithmetic and calendar encodings."""

from candela.functions.arith import INF, NEG_INF, div, is_infinite, nan_to_null
from candela.functions.calendar import calendar_columns, cyclical_columns

__all__ = [
    "INF",
    "NEG_INF",
    "div",
    "is_infinite",
    "nan_to_null",
    "calendar_columns",
    "cyclical_columns",
]
