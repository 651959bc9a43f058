"""Encoders fitted on training rows and the 13 model features.

Fitted state is a set of small tables (one row per location, pair, compound or
type) plus two scalars. Applying it is a chain of lookups that leave the frame
in place while the tables are small and split hot keys otherwise; the same
transform serves training rows and requests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.titles import UNKNOWN_COMPOUND
from estatelake.operators.lookups import join_lookups

LOCATION_SMOOTHING = 10
PAIR_SMOOTHING = 10
COMPOUND_SMOOTHING = 5
FEATURES = [
    "area", "log_area", "bedrooms", "bathrooms", "bed_bath_ratio", "sqm_per_room", "location_encoded",
    "loc_type_encoded", "compound_encoded", "location_count", "property_type_enc", "log_area_x_location",
    "is_ready",
]


def location_type_key(location: Column, property_type: Column) -> Column:
    return F.concat(location, F.lit("_"), property_type)


def global_mean(train: DataFrame) -> float:
    return train.agg(F.avg("log_price")).first()[0]


def target_encoding(train: DataFrame, key: Column, key_name: str, smoothing: int, g: float) -> DataFrame:
    """(key, n, mean_log_price, encoded) with encoded = (n*m + K*g) / (n + K)."""
    agg = train.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias("n"),
                                                 F.avg("log_price").alias("mean_log_price"))
    enc = (F.col("n") * F.col("mean_log_price") + F.lit(smoothing * g)) / (F.col("n") + F.lit(smoothing))
    return agg.withColumn("encoded", enc)


def location_frequency(train: DataFrame) -> DataFrame:
    return train.groupBy("location").agg(F.count(F.lit(1)).alias("train_rows"))


def type_label_codes(train: DataFrame) -> DataFrame:
    """Distinct training types in code-point order with zero-based codes (a vocabulary-sized window)."""
    types = train.select("property_type").distinct()
    return types.select("property_type", (F.row_number().over(Window.orderBy("property_type")) - 1)
                        .cast("int").alias("code"))


@dataclass
class Encoders:
    location: DataFrame       # location, n, mean_log_price, encoded
    location_type: DataFrame  # location_type, n, mean_log_price, encoded
    compound: DataFrame       # compound, n, mean_log_price, encoded
    frequency: DataFrame      # location, train_rows
    codes: DataFrame          # property_type, code
    global_mean: float
    unknown_compound: float   # encoded value of 'unknown', else the global mean


def fit_encoders(train: DataFrame) -> Encoders:
    g = global_mean(train)
    comp = target_encoding(train, F.col("compound"), "compound", COMPOUND_SMOOTHING, g)
    unknown = comp.where(F.col("compound") == UNKNOWN_COMPOUND).select("encoded").first()
    return Encoders(
        location=target_encoding(train, F.col("location"), "location", LOCATION_SMOOTHING, g),
        location_type=target_encoding(train, location_type_key(F.col("location"), F.col("property_type")),
                                      "location_type", PAIR_SMOOTHING, g),
        compound=comp,
        frequency=location_frequency(train),
        codes=type_label_codes(train),
        global_mean=g,
        unknown_compound=unknown[0] if unknown else g,
    )


def blank_encoders(spark: SparkSession) -> Encoders:
    """Encoders that have seen nothing. Which requests have unusable features does not depend on what was seen."""
    empty = lambda schema: spark.createDataFrame([], schema)
    return Encoders(location=empty("location string, encoded double"), location_type=empty("location_type string, encoded double"),
                    compound=empty("compound string, encoded double"), frequency=empty("location string, train_rows bigint"),
                    codes=empty("property_type string, code int"), global_mean=0.0, unknown_compound=0.0)


def apply_encoders(df: DataFrame, enc: Encoders) -> DataFrame:
    """Add the 13 features (doubles) to rows with area, bedrooms, bathrooms, location,
    property_type, compound and is_ready. Unseen keys: location -> g and count 1,
    pair -> g, compound -> value of 'unknown', type -> -1."""
    g = F.lit(enc.global_mean)
    with_key = df.withColumn("_lt", location_type_key(F.col("location"), F.col("property_type")))
    j = join_lookups(with_key, [
        (enc.location.select("location", F.col("encoded").alias("_loc_enc")), ["location"]),
        (enc.location_type.select(F.col("location_type").alias("_lt"), F.col("encoded").alias("_lt_enc")), ["_lt"]),
        (enc.compound.select("compound", F.col("encoded").alias("_comp_enc")), ["compound"]),
        (enc.frequency.select("location", F.col("train_rows").alias("_freq")), ["location"]),
        (enc.codes.select("property_type", F.col("code").alias("_code")), ["property_type"])])
    area = F.col("area").cast("double")
    beds = F.col("bedrooms").cast("double")
    baths = F.col("bathrooms").cast("double")
    log_area = F.log1p(area)
    loc_enc = F.coalesce(F.col("_loc_enc"), g)
    return j.withColumns({
        "f_area": area,
        "log_area": log_area,
        "f_bedrooms": beds,
        "f_bathrooms": baths,
        "bed_bath_ratio": F.try_divide(beds, baths + 1),
        "sqm_per_room": F.try_divide(area, beds + baths + 1),
        "location_encoded": loc_enc,
        "loc_type_encoded": F.coalesce(F.col("_lt_enc"), g),
        "compound_encoded": F.coalesce(F.col("_comp_enc"), F.lit(enc.unknown_compound)),
        "location_count": F.coalesce(F.col("_freq"), F.lit(1)).cast("double"),
        "property_type_enc": F.coalesce(F.col("_code"), F.lit(-1)).cast("double"),
        "log_area_x_location": log_area * loc_enc,
        "f_is_ready": F.col("is_ready").cast("double"),
    }).drop("_lt", "_loc_enc", "_lt_enc", "_comp_enc", "_freq", "_code")


def feature_columns() -> list[Column]:
    """The 13 features in model order, named as the model expects."""
    renamed = {"area": "f_area", "bedrooms": "f_bedrooms", "bathrooms": "f_bathrooms", "is_ready": "f_is_ready"}
    return [F.col(renamed.get(f, f)).alias(f) for f in FEATURES]


def feature_matrix(split_frame: DataFrame, enc: Encoders) -> DataFrame:
    """split, label and the 13 features for every row of the split training frame."""
    feats = apply_encoders(split_frame, enc)
    return feats.select("split", F.col("log_price").alias("label"), *feature_columns())


def feature_correlations(matrix: DataFrame) -> DataFrame:
    """Pearson correlation of each feature with the label on train rows (one pass).

    Computed from sums, so a constant feature or label gives NULL instead of an error.
    """
    train = matrix.where(F.col("split") == "train")
    aggs = []
    for f in FEATURES:
        cov = F.covar_samp(f, "label")
        aggs.append(F.try_divide(cov, F.stddev_samp(f) * F.stddev_samp("label")).alias(f))
    one = train.agg(*aggs)
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("c")) for f in FEATURES])).alias("s"))
    corr = F.col("s.c")
    clean = F.when(corr.isNull() | F.isnan(corr) | (F.abs(corr) == float("inf")), None).otherwise(F.round(corr, 4))
    return stacked.select(F.col("s.feature").alias("feature"), clean.alias("correlation")).orderBy(
        F.col("correlation").desc_nulls_last(), "feature")
