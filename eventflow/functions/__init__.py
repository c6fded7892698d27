"""Column expressions shared by the operators.  All run inside the JVM."""

from eventflow.functions.checks import enforce, first_failure, is_empty
from eventflow.functions.json import with_json_text_fields
from eventflow.functions.text import tokens
from eventflow.functions.time import (
    format_instant,
    parse_instant,
    parse_instant_or_millis,
    stamp_before,
    truncate_millis,
    tumbling_window,
)

__all__ = [
    "enforce", "first_failure", "is_empty", "with_json_text_fields", "tokens", "format_instant",
    "parse_instant", "parse_instant_or_millis", "stamp_before", "truncate_millis", "tumbling_window",
]
