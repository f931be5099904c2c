"""What counts as one JSON value, by hand-written cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.functions.properties import measured_text, with_parsed_measures, with_parsed_properties

STATUS = {
    None: "null", "": "invalid", " ": "invalid", "3": "non_object", "null": "non_object", "[1, 2]": "non_object", "[]": "non_object",
    '"a"': "non_object", "{}": "object", " {'a': [1, {'b': ']'}]} ": "object", "3 abc": "invalid", '"a" b': "invalid",
    "null x": "invalid", '{"a":1}}': "invalid", '{"a":1} {"b":2}': "invalid", "1] [2": "invalid", "1, 2": "invalid",
    '{"a":1}, {"b":2}': "invalid", '1} {"v":2': "invalid", '{"a":': "invalid", '[1] ]': "invalid", "1], [2": "invalid"}


def test_status_of_hand_written_texts(spark):
    rows = spark.createDataFrame([(text,) for text in STATUS], "properties string")
    assert {r[0]: r[1] for r in with_parsed_properties(rows).select("properties", "_p.parse_status").collect()} == STATUS


def test_measures_are_those_of_the_full_parse(spark):
    # Made up for the test: keys in escapes, repeated keys, text numbers and broken texts.
    texts = [*STATUS, "{'file_size': 1.5, 'processing_time_ms': '7'}", '{"file\\u005fsize": 3}', '{"file_size": 1, "file_size": 2}',
             '{"a": {"file_size": 9}}', '{"file_size": null}', '{"file_size": 4', '[{"file_size": 5}]', '"file_size"', '{"language": "en"}']
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, properties string")
    columns = ["id", (F.col("_p.parse_status") == "non_object").alias("other"), "_p.file_size_bytes", "_p.processing_time_ms"]
    want = with_parsed_properties(rows).select(*columns).orderBy("id").collect()
    assert with_parsed_measures(rows).select(*columns).orderBy("id").collect() == want
    assert {r.file_size_bytes for r in want} == {None, 2, 3}


def test_texts_without_measures_are_not_carried_along(spark):
    texts = ['{"language": "en"}', '{"file_size": 1}', "[1]", '{"\\u0061": 1}', None]
    rows = spark.createDataFrame([(text,) for text in texts], "properties string")
    kept = [r[0] for r in rows.select(measured_text(F.col("properties"))).collect()]
    assert kept == [None, *texts[1:]]
