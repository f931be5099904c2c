"""Session conversion scoring from a session's early events and its context.

Features come from the first ``early_events`` events of each session (event
order: timestamp, then id) that are not downloads: counts per event type,
distinct tools, whether the session started on the homepage, the start hour
and weekday, and the device, browser, language and referrer host of the
session.  The label is whether the session ever downloads.

Positions inside sessions are computed with the bucketed running count of
``starmart.operators.sequences``, so a very long session is never sorted in
one task.  The model is Spark ML's logistic regression (distributed
training); sessions are split into training and held-out sets by a hash of
their id, so the split is stable across runs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.operators.dimensions import dim_sessions
from starmart.operators.sequences import hour_bucket, running_in_order
from starmart.operators.sessions import primary_language, referrer_host
from starmart.session import materialize

EARLY_TYPES = [keys.PAGE_VIEW, keys.UPLOAD, keys.PROCESSING, keys.ERROR, keys.SESSION_END]
CONTEXT_FEATURES = 4096
CATEGORICAL = ["device_type", "browser", "lang", "ref_host"]
NUMERIC = ["n_early", "n_page_view", "n_file_upload_started", "n_processing_started",
           "n_error_occurred", "n_session_end", "n_other", "early_tools", "starts_on_homepage",
           "start_hour", "start_weekday"]


def session_features(events: DataFrame, early_events: int = 3,
                     run_ts: datetime = datetime(2025, 7, 1)) -> DataFrame:
    """One row per session: label, early-event features and context.

    The label is whether the session has a download.  Features and context come
    from events before the first one only, so they know nothing of what they
    are to predict.  Events without a timestamp count for the label alone.
    """
    rows = events.where(F.col("session_id").isNotNull())
    is_download = keys.is_type(F.col("event_type"), keys.DOWNLOAD)
    when = F.struct("timestamp", "id")
    label = rows.groupBy("session_id").agg(
        F.max(is_download.cast("int")).alias("label"), F.min("timestamp").alias("start"),
        F.min(F.when(is_download & F.col("timestamp").isNotNull(), when)).alias("first_download"))
    before = (rows.where(F.col("timestamp").isNotNull() & ~is_download)
              .join(label.select("session_id", "first_download"), "session_id")
              .where(F.col("first_download").isNull() | (when < F.col("first_download"))).drop("first_download"))
    positioned = running_in_order(before.select("session_id", "timestamp", "id", "event_type", "tool_name"),
                                  ["session_id"], ["timestamp", "id"], hour_bucket(), sums={"pos": F.lit(1)})
    early = positioned.where(F.col("pos") <= early_events)
    et = F.col("event_type")
    known = F.lit(False)
    aggs = [F.count(F.lit(1)).alias("n_early")]
    for name in EARLY_TYPES:
        aggs.append(F.count_if(keys.is_type(et, name)).alias(f"n_{name}"))
        known = known | keys.is_type(et, name)
    aggs += [F.count_if(~known).alias("n_other"),
             F.countDistinct("tool_name").alias("early_tools"),
             F.max(F.when(F.col("pos") == 1, (F.col("tool_name") == "homepage").cast("int")))
             .alias("starts_on_homepage")]
    feats = early.groupBy("session_id").agg(*aggs)
    ctx = dim_sessions(before, run_ts).select(
        "session_id", "device_type", "browser",
        primary_language(F.col("language")).alias("lang"),
        referrer_host(F.col("referrer")).alias("ref_host"))
    out = (label.drop("first_download").join(feats, "session_id", "left").join(ctx, "session_id", "left")
           .withColumn("start_hour", F.hour("start")).withColumn("start_weekday", F.weekday("start")))
    return out.fillna(0, NUMERIC).fillna("(none)", CATEGORICAL)


def in_training_set(session_id, train_pct: int = 80):
    return F.pmod(F.xxhash64(session_id), F.lit(100)) < train_pct


def session_conversion_scores(events: DataFrame, early_events: int = 3, train_pct: int = 80,
                              max_iter: int = 50) -> DataFrame:
    """Per session: probability of converting, the observed label and the split used."""
    data = materialize(session_features(events, early_events).withColumn(
        "split", F.when(in_training_set(F.col("session_id"), train_pct), "train").otherwise("holdout")), "session-features")
    # Hashing needs no list of the languages and hosts that occur.
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="context", numFeatures=CONTEXT_FEATURES)
    assembler = VectorAssembler(inputCols=[*NUMERIC, "context"], outputCol="features")
    model = Pipeline(stages=[hasher, assembler,
                             LogisticRegression(labelCol="label", featuresCol="features",
                                                maxIter=max_iter, regParam=0.01)]
                     ).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select("session_id",
                         vector_to_array("probability")[1].alias("conversion_probability"),
                         (F.col("label") == 1).alias("converted"), "split",
                         F.col("n_early").cast("bigint").alias("early_events"))
