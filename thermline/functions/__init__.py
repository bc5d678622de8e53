"""Column expressions shared by the operators."""

from thermline.functions.javatext import (
    java_split_nonempty_fields,
    java_split_tokens,
    utf16_length,
)
from thermline.functions.numbers import (
    is_java_double,
    is_java_long,
    java_double_string,
    parse_java_double,
    parse_java_long,
)

__all__ = [
    "java_split_nonempty_fields",
    "java_split_tokens",
    "utf16_length",
    "is_java_double",
    "is_java_long",
    "parse_java_double",
    "parse_java_long",
    "java_double_string",
]
