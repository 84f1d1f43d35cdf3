"""Column expressions shared by the operators."""

from lexiforge.functions.text import (
    ALLOWED_CLASS,
    clean_col,
    code_point_col,
    script_of_char,
    script_of_word,
)

__all__ = ["ALLOWED_CLASS", "clean_col", "code_point_col", "script_of_char", "script_of_word"]
