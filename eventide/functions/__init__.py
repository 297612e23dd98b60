"""Column functions: word splitting, delimited parsing, composite keys, decimal
rules and event-time conversion. All are built-in Spark expressions."""

from eventide.functions.text import words
from eventide.functions.parsing import parse_name_value
from eventide.functions.keys import composite_key
from eventide.functions.decimal_rules import discount_eligible, register_rule_function, register_rule_functions
from eventide.functions.timefn import millis_to_timestamp

__all__ = [
    "words",
    "parse_name_value",
    "composite_key",
    "discount_eligible",
    "register_rule_function",
    "register_rule_functions",
    "millis_to_timestamp",
]
