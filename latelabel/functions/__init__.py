"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation; no Python runs per row.
"""

from latelabel.functions.decode import (
    iso_datetime,
    is_one_object,
    json_double,
    json_int,
    json_boolean,
    json_string,
    parsed_alone,
    utf8_text,
)
from latelabel.functions.features import (
    PI_APPROX,
    hour_cos,
    hour_sin,
    is_weekend,
    l1_distance,
    pick_up_hour,
)
from latelabel.functions.time import hour_end, hour_start, seconds_between

__all__ = [
    "PI_APPROX",
    "hour_cos",
    "hour_end",
    "hour_sin",
    "hour_start",
    "is_one_object",
    "parsed_alone",
    "is_weekend",
    "iso_datetime",
    "json_boolean",
    "json_double",
    "json_int",
    "json_string",
    "l1_distance",
    "pick_up_hour",
    "seconds_between",
    "utf8_text",
]
