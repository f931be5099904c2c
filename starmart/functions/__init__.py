"""Column expressions shared by the warehouse builders and the queries."""

from starmart.functions.numbers import pct, python_round, ratio, sql_round
from starmart.functions.properties import parse_properties
from starmart.functions.user_agents import browser, device_type, operating_system

__all__ = ["pct", "python_round", "ratio", "sql_round", "parse_properties",
           "browser", "device_type", "operating_system"]
