"""Fixed reference rows of the warehouse: tool metadata and event types.

Callers may pass their own lookup DataFrames with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tool metadata: tool_name, icon_name, sort_order, tool_description.
TOOL_METADATA = [
    ("merge", "merge", 1, "Combine multiple PDF files into one"),
    ("nup", "grid", 2, "Multiple pages per sheet layout"),
    ("compressor", "compress", 3, "Reduce PDF file size"),
    ("split", "split", 4, "Split PDF into separate pages"),
    ("pdf_bw", "palette", 5, "Convert PDF to black and white"),
    ("page_remover", "delete", 6, "Remove specific pages from PDF"),
    ("homepage", "home", 99, "Main website landing page"),
]
# Any other tool: icon 'tool', order 50, description '<tool_name> tool'.
DEFAULT_ICON = "tool"
DEFAULT_SORT_ORDER = 50
DEFAULT_DESCRIPTION_SUFFIX = " tool"

TOOL_METADATA_SCHEMA = "tool_name string, icon_name string, sort_order int, tool_description string"

# Event types: event_type_key, event_type, event_category, event_description,
# is_conversion_event, event_weight, display_name, icon_class, color_code.
EVENT_TYPES = [
    ("evt_page_view", "page_view", "Navigation", "User viewed a page", False, 1.0,
     "Page Views", "eye", "#3B82F6"),
    ("evt_file_upload", "file_upload_started", "Engagement", "User uploaded a file", True, 3.0,
     "File Uploads", "upload", "#10B981"),
    ("evt_processing", "processing_started", "Action", "File processing started", True, 2.0,
     "Processing", "cog", "#F59E0B"),
    ("evt_download", "file_downloaded", "Conversion", "User downloaded processed file", True, 5.0,
     "Downloads", "download", "#EF4444"),
    ("evt_session_end", "session_end", "Session", "User session ended", False, 0.5,
     "Session Ends", "logout", "#6B7280"),
    ("evt_error", "error_occurred", "Error", "An error occurred", False, -1.0,
     "Errors", "exclamation", "#DC2626"),
]

EVENT_TYPES_SCHEMA = ("event_type_key string, event_type string, event_category string, "
                      "event_description string, is_conversion_event boolean, event_weight float, "
                      "display_name string, icon_class string, color_code string")

# Funnel stage labels, stage 1 to 4.
FUNNEL_STAGES = [
    "Stage 1: Page Views",
    "Stage 2: File Uploads",
    "Stage 3: Processing Started",
    "Stage 4: Downloads Completed",
]


def tool_metadata(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TOOL_METADATA, TOOL_METADATA_SCHEMA)


def event_types(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(EVENT_TYPES, EVENT_TYPES_SCHEMA)
