"""Learned jobs and clustering over the trace of a source folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.functions import pseudonym
from celltrace.functions.text import SUBSCRIBER_TYPES
from celltrace.operators import learning
from celltrace.operators.mobility import stay_segments
from celltrace.operators.places import stay_places
from celltrace.operators.quality import subscriber_types
from celltrace.operators.trace import trace
from celltrace.operators.watermark import dropped_by_watermark
from celltrace.plans.export import write_counted
from celltrace.plans.workspace import new_run_dir
from celltrace.sources.schemas import TRACE
from celltrace.sources.tables import read_feeds

TEST_FROM = dt.datetime(2026, 4, 6)


def user_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """LABEL 1 for machine subscribers, 0 for other known types, per pseudonymous user."""
    types = subscriber_types(read_feeds(spark, source_dir))
    return types.where(F.col("SUBSCRIBER_TYPE").isin(*SUBSCRIBER_TYPES)).select(
        pseudonym("mobsubs_id").alias("USER_ID"), (F.col("SUBSCRIBER_TYPE") == "m2m").cast("int").alias("LABEL")
    )


def m2m_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Machine-probability of every labeled held-out user (USER_ID modulo 5 = 0)."""
    features = learning.user_features(trace(read_feeds(spark, source_dir)))
    return learning.m2m_scores(features, user_labels(spark, source_dir))


def next_location_predictor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-slot location predictions for the trace rows from 2026-04-06 on."""
    # Every candidate model reads the trace, so it is extracted once and written.
    path = new_run_dir(spark, "next_location_predictor")
    write_counted(trace(read_feeds(spark, source_dir)), path)
    return learning.next_location_predictions(spark.read.schema(TRACE).parquet(path), TEST_FROM)


def stay_location_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Significant places of each user from their stays."""
    return stay_places(stay_segments(trace(read_feeds(spark, source_dir))))


def watermark_dropped_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records an hourly-triggered stream with a one-hour watermark delay would drop."""
    return dropped_by_watermark(read_feeds(spark, source_dir))
