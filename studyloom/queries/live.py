"""Queries that populate each live table by replaying the stored inputs through its stream."""

from pyspark.sql import DataFrame, SparkSession

from studyloom.streaming.catalog import replay


def stream_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the disposition table, reassigning sequence numbers for late-arriving forms."""
    return replay(spark, data_dir, "disposition")


def stream_first_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each subject's first valid dose from out-of-order exposure records."""
    return replay(spark, data_dir, "first_dose")


def stream_last_known_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each subject's last-known-alive date from four input streams."""
    return replay(spark, data_dir, "last_known_alive")


def stream_teae_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct subjects per arm, organ class and term as adverse events arrive."""
    return replay(spark, data_dir, "teae_incidence")


def stream_amended_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain severity counts per arm as updates and deletes arrive."""
    return replay(spark, data_dir, "amended_severity")


def stream_daily_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated vital signs per subject, test and day."""
    return replay(spark, data_dir, "daily_vitals")


def stream_serious_events_on_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for serious adverse events that start within a dosing period."""
    return replay(spark, data_dir, "serious_event_alerts")


def stream_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer a stream of questions against the static adverse-event table."""
    return replay(spark, data_dir, "answers")
