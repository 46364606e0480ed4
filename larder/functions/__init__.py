"""Column expressions shared by every job."""

from larder.functions.casting import lenient_int, read_ints
from larder.functions.calendar import utc_date, weekday_code
from larder.functions.rule_functions import register_check, register_rule_functions, ship_code

__all__ = ["lenient_int", "read_ints", "utc_date", "weekday_code", "register_check", "register_rule_functions", "ship_code"]
