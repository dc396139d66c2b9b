"""Column expressions shared by every operator. All are JVM-side built-ins.

Helpers produce Spark SQL expression text (``*_sql``) so a whole select list can
be handed to Spark in one call; the Column forms wrap that text.
"""

from pitchline.functions.labels import (
    band,
    band_sql,
    digits_to_int,
    digits_to_int_sql,
    display_name,
    display_name_sql,
    era_of,
    era_sql,
    flag,
    flag_sql,
    quote,
    stage_category,
    stage_category_sql,
    timestamp_sql,
)
from pitchline.functions.numeric import (
    pct_sql,
    ratio_half_up,
    ratio_sql,
    ratio_units,
    ratio_units_sql,
    tenths_sql,
    units_to_double_sql,
)

__all__ = [
    "band",
    "band_sql",
    "digits_to_int",
    "digits_to_int_sql",
    "display_name",
    "display_name_sql",
    "era_of",
    "era_sql",
    "flag",
    "flag_sql",
    "pct_sql",
    "quote",
    "ratio_half_up",
    "ratio_sql",
    "ratio_units",
    "ratio_units_sql",
    "stage_category",
    "stage_category_sql",
    "tenths_sql",
    "timestamp_sql",
    "units_to_double_sql",
]
