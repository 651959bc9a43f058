"""Training-set, split and encoder jobs for the price model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.functions.numeric import mean_round_2
from estatelake.functions.titles import UNKNOWN_COMPOUND
from estatelake.operators import encoders_doc, features, training
from estatelake.operators.quantiles import exact_quantiles
from estatelake.operators.silver import refresh_silver
from estatelake.plans.context import JobContext
from estatelake.plans.layers import bronze_frame, gold_frame


@dataclass
class Prepared:
    ctx: JobContext
    frame: DataFrame      # training frame with split, materialised once
    encoders: features.Encoders

    @property
    def train(self) -> DataFrame:
        return self.frame.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.frame.where(F.col("split") == "test")


def training_frame(ctx: JobContext) -> tuple[DataFrame, dict]:
    return training.build_training_frame(gold_frame(ctx), ctx.compound_names())


def prepare(ctx: JobContext) -> Prepared:
    """Training frame, its split (stored as a table, reused while inputs and code are
    unchanged) and encoders fitted on train rows."""
    from estatelake.plans.fingerprint import reuse_or_build

    split = reuse_or_build(ctx, "training_split", lambda: training.with_split(training_frame(ctx)[0]))
    return Prepared(ctx, split, features.fit_encoders(split.where(F.col("split") == "train")))


# ---------------------------------------------------------------- jobs

def _filter_counts(ctx: JobContext, gold: DataFrame, counts: dict, final_rows: int) -> DataFrame:
    """Rows removed and kept by each filter; one pass over ``gold`` counts those of the first two."""
    typed = ~F.col("property_type").isin(*training.EXCLUDED_TYPES)
    priced = F.lit(False) if counts["q_lo"] is None else F.col("price").between(counts["q_lo"], counts["q_hi"])
    gold_rows, start_rows, trimmed = gold.agg(F.count(F.lit(1)), F.count_if(typed), F.count_if(typed & priced)).first()
    removed = [("type", gold_rows - start_rows, start_rows),
               ("price_quantiles", start_rows - trimmed, trimmed),
               ("unit_price_floor", trimmed - counts["floored_rows"], counts["floored_rows"]),
               ("segment_outliers", counts["floored_rows"] - final_rows, final_rows)]
    return ctx.spark.createDataFrame(removed, "filter string, rows_removed bigint, rows_kept bigint")


def build_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter gold into the training frame; store it and the rows removed by each filter."""
    ctx = JobContext(spark, data_dir)
    gold = gold_frame(ctx).checkpoint(eager=True)
    frame, counts = training.build_training_frame(gold, ctx.compound_names())
    stored = ctx.replace(frame, "training_frame")
    ctx.report(_filter_counts(ctx, gold, counts, stored.count()), "training_filters")
    return stored


def training_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and kept by each training-frame filter, in filter order."""
    ctx = JobContext(spark, data_dir)
    gold = gold_frame(ctx).checkpoint(eager=True)
    frame, counts = training.build_training_frame(gold, ctx.compound_names())
    return _filter_counts(ctx, gold, counts, frame.count())


def trim_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global 1% / 99% price bounds of the training input and how many rows they keep."""
    ctx = JobContext(spark, data_dir)
    start = training.prepared_for_quantiles(gold_frame(ctx)).checkpoint(eager=True)
    q_lo, q_hi = training.price_bounds(start)
    inside = F.col("price").between(F.lit(q_lo), F.lit(q_hi)) if q_lo is not None else F.lit(False)
    return start.agg(
        F.lit(q_lo).cast("double").alias("q01"), F.lit(q_hi).cast("double").alias("q99"),
        F.count(F.lit(1)).alias("rows_before"), F.count_if(inside).alias("rows_kept"))


def segment_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (location, type): deciles of log price, the outlier bounds and rows outside them."""
    ctx = JobContext(spark, data_dir)
    start = training.prepared_for_quantiles(gold_frame(ctx)).checkpoint(eager=True)
    q_lo, q_hi = training.price_bounds(start)
    floored = training.floor_unit_price(training.trim_price(start, q_lo, q_hi)).checkpoint(eager=True)
    bounds = training.segment_bounds(floored)
    keys = training.SEGMENT_KEYS
    outside = floored.join(bounds.select(*keys, "lower", "upper"), on=keys).groupBy(*keys).agg(
        F.count_if(~F.col("log_price").between(F.col("lower"), F.col("upper"))).alias("removed"))
    return bounds.join(outside, on=keys).select(*keys, "n", "q10", "q90", "lower", "upper", "removed")


def title_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ready flag and compound for each distinct silver title (NULL once)."""
    ctx = JobContext(spark, data_dir)
    titles = refresh_silver(bronze_frame(ctx), ctx.aliases()).select("title").distinct()
    return training.with_title_flags(titles, ctx.compound_names())


def compound_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, _ = training_frame(JobContext(spark, data_dir))
    known = F.col("compound") != UNKNOWN_COMPOUND
    agg = frame.agg(F.count_if(known).alias("identified"), F.count(F.lit(1)).alias("total"),
                    F.count_distinct(F.when(known, F.col("compound"))).alias("compounds"))
    pct = mean_round_2(F.col("identified") * 100, F.col("total"))
    return agg.select("identified", "total", pct.alias("percent"), "compounds")


def top_compounds_by_count(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    frame, _ = training_frame(JobContext(spark, data_dir))
    counts = frame.where(F.col("compound") != UNKNOWN_COMPOUND).groupBy("compound").agg(
        F.count(F.lit(1)).alias("listings"))
    order = [F.col("listings").desc(), F.col("compound").asc()]
    return counts.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "compound", "listings")


def top_compounds_by_median(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    frame, _ = training_frame(JobContext(spark, data_dir))
    med = exact_quantiles(frame.where(F.col("compound") != UNKNOWN_COMPOUND), "price", {"median_price": 0.5},
                          ["compound"])
    order = [F.col("median_price").desc(), F.col("compound").asc()]
    top = med.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "compound", "median_price",
        F.format_number(F.bround("median_price", 0), 0).alias("median_text"))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(JobContext(spark, data_dir)).frame


def location_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(JobContext(spark, data_dir)).encoders.location


def location_type_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(JobContext(spark, data_dir)).encoders.location_type


def compound_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(JobContext(spark, data_dir)).encoders.compound


def top_encoded_compounds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    enc = prepare(JobContext(spark, data_dir)).encoders.compound
    order = [F.col("encoded").desc(), F.col("compound").asc()]
    top = enc.where(F.col("compound") != UNKNOWN_COMPOUND).orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "compound", "encoded")
    unknown = enc.where(F.col("compound") == UNKNOWN_COMPOUND).select(
        F.lit(0).cast("int").alias("rank"), "compound", "encoded")
    return top.unionByName(unknown)


def location_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(JobContext(spark, data_dir)).encoders.frequency


def type_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(JobContext(spark, data_dir)).encoders.codes


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepare(JobContext(spark, data_dir))
    return features.feature_matrix(p.frame, p.encoders)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepare(JobContext(spark, data_dir))
    return features.feature_correlations(features.feature_matrix(p.frame, p.encoders))


def encoder_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the encoder document and each encoder table; return the reloaded document."""
    p = prepare(JobContext(spark, data_dir))
    save_encoders(p)
    return encoders_doc.load_document(spark, p.ctx.path("model/encoders.json"))


def save_encoders(p: Prepared) -> None:
    ctx, enc = p.ctx, p.encoders
    encoders_doc.save_document(encoders_doc.encoder_document(enc), ctx.path("model/encoders.json"))
    for name, df in [("location", enc.location), ("location_type", enc.location_type), ("compound", enc.compound),
                     ("frequency", enc.frequency), ("codes", enc.codes)]:
        ctx.replace(df, f"model/encoder_{name}")


def model_choice_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoders_doc.choice_lists(encoder_document(spark, data_dir))


def price_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-unit metrics of a stand-in prediction (the location-type encoding) on test rows."""
    from estatelake.operators.model import regression_metrics

    p = prepare(JobContext(spark, data_dir))
    m = features.feature_matrix(p.frame, p.encoders).where(F.col("split") == "test")
    return regression_metrics(m.select(F.col("loc_type_encoded").alias("prediction"), "label"))
