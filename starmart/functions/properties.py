"""Parsing of the free-form ``properties`` JSON text carried by each event.

Clients send objects written with single quotes, truncated text, non-objects
(``[1]``, ``null``, ``3``), JSON nulls and numbers written as text.  The text is
parsed once per row into a VARIANT (JVM-side, no Python) after replacing every
single quote with a double quote, and five fields are projected from it:

* ``parse_status``: ``null`` (no text), ``invalid`` (does not parse, empty text
  included), ``non_object`` (any other JSON value) or ``object``.
* ``user_agent``, ``language``, ``referrer``: the string value, ``''`` when
  the key is absent, NULL when the value is JSON null or not a string.
* ``file_size_bytes``, ``processing_time_ms``: numbers or numeric text rounded
  half away from zero to a long; NULL otherwise.

A later duplicate key wins (``spark.sql.variant.allowDuplicateKeys``, set by
``starmart.session.configure``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_KEYS = ("user_agent", "language", "referrer")
NUMERIC_KEYS = {"file_size": "file_size_bytes", "processing_time_ms": "processing_time_ms"}

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _field(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def _text(v: Column, key: str) -> Column:
    raw = _field(v, key)
    return (F.when(raw.isNull(), F.lit(""))
            .when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(v, f"$.{key}", "string")))


def text_field(v: Column, key: str) -> Column:
    """String value of top-level ``key`` of a parsed object; NULL when absent or not a string."""
    raw = _field(v, key)
    return F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(v, f"$.{key}", "string"))


def _number(v: Column, key: str) -> Column:
    raw = _field(v, key)
    kind = F.schema_of_variant(raw)
    as_decimal = (F.when(kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL"),
                         F.try_variant_get(v, f"$.{key}", "decimal(38,18)"))
                  .when(kind == "STRING",
                        F.try_variant_get(v, f"$.{key}", "string").try_cast("decimal(38,18)")))
    return F.round(as_decimal, 0).try_cast("bigint")


def whole_json(text: Column) -> Column:
    """``text`` as a VARIANT when all of it is one JSON value, else NULL.

    Spark's parser stops after the first complete value.  Between brackets it
    has to read on to the closing one, so ``3 abc`` or ``{"a":1}}`` don't parse.
    Only a text with a ``]`` of its own could close the bracket early
    (``1] [2``); between braces that one doesn't parse.
    """
    return only_item(text, in_list(text))


def in_list(text: Column) -> Column:
    """``text`` between square brackets as a VARIANT, NULL when it does not parse."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def only_item(text: Column, listed: Column) -> Column:
    """The value in ``listed`` (``in_list`` of ``text``) if it is all of ``text``, else NULL."""
    in_braces = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = listed.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()
    return F.when(single & (~F.contains(text, F.lit("]")) | in_braces.isNotNull()), F.variant_get(listed, "$[0]", "variant"))


def double_quoted(text: Column) -> Column:
    """``text`` with double quotes for single ones.  Unlike ``translate``, ``replace``
    doesn't look at every character by itself."""
    return F.replace(text, F.lit("'"), F.lit('"'))


def variant_of(text: Column) -> Column:
    """The properties text as a VARIANT (NULL when it does not parse)."""
    return whole_json(double_quoted(text))


_BLANK = " \t\n\r"


def status_of(text: Column, v: Column) -> Column:
    """``null``, ``invalid``, ``non_object`` or ``object``.

    Once the text parses, its first non-blank character tells objects from all
    other values, which is much cheaper than describing the parsed value.
    """
    head = F.substring(F.ltrim(text, F.lit(_BLANK)), 1, 1)
    return (F.when(text.isNull(), F.lit("null"))
            .when(v.isNull(), F.lit("invalid"))
            .when(head == "{", F.lit("object"))
            .otherwise(F.lit("non_object")))


def may_be_non_object(text: Column) -> Column:
    """False for texts that cannot be a JSON non-object: NULL, or starting with ``{``
    (those are objects or invalid).  A cheap pre-filter before parsing."""
    head = F.substring(F.ltrim(text, F.lit(_BLANK)), 1, 1)
    return text.isNotNull() & (head != "{")


def is_non_object(text: Column) -> Column:
    """True when the text parses to a JSON value that is not an object."""
    return may_be_non_object(text) & (status_of(text, variant_of(text)) == "non_object")


def properties_struct(text: Column, v: Column) -> Column:
    """The parsed struct from the text and its already-parsed VARIANT ``v``.

    Fields: ``parse_status``, the five warehouse fields (NULL unless the status
    is ``object``) and ``user_agent_is_text`` (the key is absent or a string),
    which decides whether a session context is usable.
    """
    status = status_of(text, v)
    is_object = status == "object"
    ua_raw = _field(v, "user_agent")
    fields = [status.alias("parse_status")]
    for key in TEXT_KEYS:
        fields.append(F.when(is_object, _text(v, key)).alias(key))
    for key, name in NUMERIC_KEYS.items():
        fields.append(F.when(is_object, _number(v, key)).alias(name))
    fields.append((is_object & (ua_raw.isNull() | (F.schema_of_variant(ua_raw) == "STRING")))
                  .alias("user_agent_is_text"))
    return F.struct(*fields)


def _once(df: DataFrame, value: Column, out: str) -> DataFrame:
    """``df`` plus ``out``, worked out once per row however often it is read.

    A plain column would be written out again, once per use, in every filter on
    what is derived from it, as Spark moves filters below projections.  They stay
    above a generator.
    """
    return df.select("*", F.explode(F.array(value)).alias(out))


def with_whole_json(df: DataFrame, text: Column, out: str) -> DataFrame:
    """``df`` plus ``out``, the ``whole_json`` of ``text``, parsed once per row."""
    listed = _once(df, in_list(text), "_pl")
    return _once(listed, only_item(text, F.col("_pl")), out).drop("_pl")


def _with_variant(df: DataFrame, text: Column) -> DataFrame:
    """``df`` plus ``_pv``, the properties ``text`` as a VARIANT, parsed once per row."""
    quoted = _once(df, double_quoted(text), "_pq")
    listed = _once(quoted, in_list(F.col("_pq")), "_pl")
    return _once(listed, only_item(F.col("_pq"), F.col("_pl")), "_pv").drop("_pq", "_pl")


def with_parsed_properties(df: DataFrame, text: str = "properties", out: str = "_p") -> DataFrame:
    """``df`` plus ``out``, the parsed struct of column ``text``.  Each row's text is
    parsed exactly once."""
    return _with_variant(df, F.col(text)).withColumn(out, properties_struct(F.col(text), F.col("_pv"))).drop("_pv")


def measured_text(text: Column) -> Column:
    """``text`` where it can hold a measure or be a JSON non-object, else NULL.

    Such texts name a measure, hold a backslash, which can spell a key in escapes,
    or don't start with ``{``.
    """
    telling = may_be_non_object(text)
    for part in (*NUMERIC_KEYS, "\\"):
        telling |= F.contains(text, F.lit(part))
    return F.when(telling, text)


def with_parsed_measures(df: DataFrame, text: str = "properties", out: str = "_p") -> DataFrame:
    """``df`` plus ``out``: the two measures, and whether the text is a JSON non-object
    (``parse_status`` is ``non_object``, else ``object``).  No other text is parsed."""
    source, v = F.col(text), F.col("_pv")
    parsed = _with_variant(df, measured_text(source))
    other = v.isNotNull() & may_be_non_object(source)
    fields = [F.when(other, F.lit("non_object")).otherwise(F.lit("object")).alias("parse_status")]
    fields += [F.when(~other, _number(v, key)).alias(name) for key, name in NUMERIC_KEYS.items()]
    return parsed.withColumn(out, F.struct(*fields)).drop("_pv")


def parse_properties(text: Column) -> Column:
    """The parsed struct as a single expression (for one-off use; prefer
    ``with_parsed_properties`` on DataFrames, which parses once per row)."""
    return properties_struct(text, variant_of(text))
