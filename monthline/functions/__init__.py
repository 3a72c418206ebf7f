"""Column expressions used by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from monthline.functions.values import (
    date_status,
    day_after_text,
    iso_date,
    iso_text,
    month_label_full,
    month_label_short,
    numeral_to_double,
    pct_change_exact,
    pct_change_float,
    percent_label,
    round_half_even,
    to_flag,
    to_storage_decimal,
    trim_ascii_space,
)
