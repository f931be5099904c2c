"""Browser, operating system and device class from a user-agent string.

All tests are case-sensitive substring tests applied in a fixed order, so an
iPhone agent that says "like Mac OS X" is classed as macOS and Edge (which
also says Chrome and Safari) as Chrome.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def browser(ua: Column) -> Column:
    """Chrome when the agent names Chrome and Safari, else Safari, else Firefox, else Unknown."""
    return (F.when(ua.contains("Chrome") & ua.contains("Safari"), "Chrome")
            .when(ua.contains("Safari"), "Safari")
            .when(ua.contains("Firefox"), "Firefox")
            .otherwise(UNKNOWN))


def operating_system(ua: Column) -> Column:
    """First match of Windows, Mac (macOS), iPhone (iOS), Android; else Unknown."""
    return (F.when(ua.contains("Windows"), "Windows")
            .when(ua.contains("Mac"), "macOS")
            .when(ua.contains("iPhone"), "iOS")
            .when(ua.contains("Android"), "Android")
            .otherwise(UNKNOWN))


def device_type(ua: Column) -> Column:
    """Mobile when the agent names iPhone, Android or Mobile; else Desktop."""
    return (F.when(ua.contains("iPhone") | ua.contains("Android") | ua.contains("Mobile"), "Mobile")
            .otherwise("Desktop"))
