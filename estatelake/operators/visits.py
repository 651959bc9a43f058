"""Visits: questions of one session with pauses of at most half an hour.

Questions of one half hour of the clock always belong to one visit, so they are counted first. Only half hours are then put in
order per session, and their counts can be added up in any order from any number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_SECONDS = 1800


def half_hours(questions: DataFrame) -> DataFrame:
    """First and last question and counts per session and half hour of the clock, from questions with their ``route``."""
    half_hour = F.floor(F.unix_seconds("asked_at") / PAUSE_SECONDS).alias("half_hour")
    return questions.groupBy("session_id", half_hour).agg(
        F.min("asked_at").alias("first"), F.max("asked_at").alias("last"), F.count("*").alias("questions"),
        F.count_if(F.col("route") == "data").alias("data_questions"))


def visits(counted: DataFrame) -> DataFrame:
    """One row per visit, from half hours that may come in several parts."""
    whole = counted.groupBy("session_id", "half_hour").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("questions").alias("questions"),
        F.sum("data_questions").alias("data_questions"))
    session = Window.partitionBy("session_id").orderBy("half_hour")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(session))
    begun = whole.withColumn("begins", F.coalesce(pause > PAUSE_SECONDS * 1_000_000, F.lit(True)))
    numbered = begun.withColumn("visit", F.count_if("begins").over(session.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("session_id", "visit").agg(
        F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("questions").alias("questions"),
        F.sum("data_questions").alias("data_questions")).drop("visit")
