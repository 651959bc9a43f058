"""Question jobs: Arabic tags, routing and answers of stored market questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators import questions as q_ops
from estatelake.operators.answers import answer_questions
from estatelake.plans.context import JobContext
from estatelake.plans.layers import gold_frame


def triage_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return q_ops.triage(ctx.table("questions"), ctx.table("arabic_terms"))


def tag_question_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return q_ops.explode_tags(triage_questions(spark, data_dir), "types", "property_type")


def tag_question_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return q_ops.explode_tags(triage_questions(spark, data_dir), "locations", "pattern")


def answer_market_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing count and prices for the property types and places that each question names."""
    ctx = JobContext(spark, data_dir)
    questions, terms = q_ops.distinct_questions(ctx.table("questions")).checkpoint(), ctx.table("arabic_terms")
    return answer_questions(questions, q_ops.triage_rows(questions, terms), gold_frame(ctx), terms, ctx.type_terms(), ctx.aliases())
