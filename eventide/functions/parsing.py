"""Parsing ``name,value`` records.

The text is split on commas with trailing empty fields dropped. Field 0 is the
name, kept exactly. Field 1 must be an optional sign and ASCII digits only and
fit a 32-bit signed integer. Further fields are ignored. Anything else is
malformed: a missing field 1, spaces, decimals, words, other digits, overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+\z"


def parse_name_value(text: Column | str) -> Column:
    """Struct ``(name STRING, value INT, malformed BOOLEAN)``.

    For malformed records name and value are null and malformed is true.
    """
    t = F.col(text) if isinstance(text, str) else text
    has_comma = F.instr(t, ",") > 0
    field1 = F.when(has_comma, F.split(t, ",", -1).getItem(1))
    number = F.when(field1.rlike(_INT_TEXT), field1.try_cast("int"))
    ok = t.isNotNull() & has_comma & number.isNotNull()
    return F.struct(
        F.when(ok, F.substring_index(t, ",", 1)).alias("name"),
        F.when(ok, number).alias("value"),
        (~F.coalesce(ok, F.lit(False))).alias("malformed"),
    )
