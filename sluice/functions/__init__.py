"""Column expressions shared by the operators.

Every parser here is a built-in Spark expression (regular expression guard
plus a ``try_`` cast), so it stays inside whole-stage code generation and
never raises on dirty text under ANSI mode.
"""

from sluice.functions.text import (
    account_id,
    arrival_date,
    ascii_trim,
    decimal_text,
    file_stem,
    int32_text,
    ntz,
    strict_date,
    valid_file_name,
)

__all__ = [
    "account_id",
    "arrival_date",
    "ascii_trim",
    "decimal_text",
    "file_stem",
    "int32_text",
    "ntz",
    "strict_date",
    "valid_file_name",
]
