"""Text rules as Spark SQL expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ASCII white space: tab to carriage return, and space.
BLANKS = "\t\n\x0b\x0c\r "


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other letters as they are.

    ``lower`` is much faster and does the same for texts of ASCII only.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))
