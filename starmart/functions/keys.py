"""Natural keys, event-type mapping and display names.

Keys are plain ``concat`` expressions, which are NULL when any part is NULL,
so facts can be keyed without looking anything up in the dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types the warehouse knows, with their dimension keys, in the order the
# event-type dimension lists them.
EVENT_TYPE_KEYS = [
    ("page_view", "evt_page_view"),
    ("file_upload_started", "evt_file_upload"),
    ("processing_started", "evt_processing"),
    ("file_downloaded", "evt_download"),
    ("session_end", "evt_session_end"),
    ("error_occurred", "evt_error"),
]
# Unknown and NULL event types are filed as page views.
FALLBACK_EVENT_TYPE_KEY = "evt_page_view"

UPLOAD = "file_upload_started"
PROCESSING = "processing_started"
DOWNLOAD = "file_downloaded"
ERROR = "error_occurred"
PAGE_VIEW = "page_view"
SESSION_END = "session_end"


def tool_key(tool_name: Column) -> Column:
    return F.concat(F.lit("tool_"), tool_name)


def session_key(session_id: Column) -> Column:
    return F.concat(F.lit("session_"), session_id)


def hour_text(hour: Column) -> Column:
    """The hour as at least two digits (``7`` -> ``07``); NULL stays NULL."""
    return F.when(hour.between(0, 9), F.concat(F.lit("0"), hour.cast("string"))).otherwise(hour.cast("string"))


def time_key(date: Column, hour: Column) -> Column:
    """``YYYY-MM-DD_HH``; NULL when either part is NULL."""
    return F.concat(date.cast("string"), F.lit("_"), hour_text(hour))


def kpi_key(date: Column, tool_name: Column) -> Column:
    """``YYYY-MM-DD_<tool_name>``."""
    return F.concat(date.cast("string"), F.lit("_"), tool_name)


def event_type_key(event_type: Column, fallback: str = FALLBACK_EVENT_TYPE_KEY) -> Column:
    """The dimension key of a known event type; ``fallback`` for anything else or NULL."""
    (first_name, first_key), *rest = EVENT_TYPE_KEYS
    expr = F.when(event_type == first_name, first_key)
    for name, key in rest:
        expr = expr.when(event_type == name, key)
    return expr.otherwise(fallback)


def is_type(event_type: Column, name: str) -> Column:
    """True when the event type is exactly ``name``; never NULL."""
    return event_type.eqNullSafe(F.lit(name))


def display_name(tool_name: Column) -> Column:
    """Underscores become spaces; a letter at the start or after a non-letter is
    upper-cased and every other letter lower-cased (``pdf2word`` -> ``Pdf2Word``).

    The text is cut after every non-letter, so each piece is a run of letters
    followed by at most one non-letter, and ``initcap`` fixes each piece.
    """
    spaced = F.translate(tool_name, "_", " ")
    pieces = F.split(spaced, r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def stamp(moment) -> Column:
    """A zone-less timestamp literal for a run stamp (``datetime`` or ISO text).

    The value is passed as text so the result never depends on the time zone
    of the Python process.
    """
    text = moment.isoformat(sep=" ") if hasattr(moment, "isoformat") else str(moment)
    return F.lit(text).cast("timestamp_ntz")
