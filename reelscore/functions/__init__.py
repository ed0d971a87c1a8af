"""Column expressions shared by the operators (all JVM-side built-ins)."""

from reelscore.functions.columns import (
    clean_number,
    floor_div,
    gender_code,
    is_infinite,
    is_missing,
    liked_flag,
    ratio_or,
    set_flag,
)

__all__ = [
    "clean_number", "floor_div", "gender_code", "is_infinite", "is_missing", "liked_flag",
    "ratio_or", "set_flag",
]
