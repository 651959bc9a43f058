import math
import random

import numpy as np
from pyspark.sql import functions as F

from estatelake.operators import features, training

FRAME_SCHEMA = ("title string, price bigint, area int, bedrooms int, bathrooms int, location string, "
                "property_type string, price_per_sqm double, log_price double, is_ready int, compound string")


def _frame(spark, n=600, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        price = rnd.randint(1, 40) * 10 ** 6
        rows.append((f"t{i}", price, rnd.randint(40, 400), rnd.randint(1, 5), rnd.randint(1, 3),
                     rnd.choice(["New Cairo", "Sheikh Zayed", "Hot", "Hot"]),
                     rnd.choice(["Villa", "Apartment"]), 1.0, math.log1p(price), rnd.randint(0, 1),
                     rnd.choice(["unknown", "palm", "cedar"])))
    return rows, spark.createDataFrame(rows, FRAME_SCHEMA)


def test_repair_and_floor(spark):
    df = spark.createDataFrame([(" North Coast-sahel\n", 10, 0), ("New Cairo - 5th Settlement", 50000, 10),
                                ("X", 49999, 10)], "location string, price bigint, area int")
    rows = training.floor_unit_price(training.repair_locations(df)).collect()
    assert [(r["location"], r["price"]) for r in rows] == [("New Cairo", 50000)]
    fixed = [r["location"] for r in training.repair_locations(df).collect()]
    assert fixed == ["North Coast-Sahel", "New Cairo", "X"]


def test_segment_bounds_example(spark):
    df = spark.createDataFrame([("L", "T", float(v)) for v in (1, 2, 4, 10)] + [("S", "T", 3.0)],
                               "location string, property_type string, log_price double")
    b = {r["location"]: r for r in training.segment_bounds(df).collect()}
    assert abs(b["L"]["q10"] - 1.3) < 1e-12 and abs(b["L"]["q90"] - 8.2) < 1e-12
    kept = training.trim_segment_outliers(df, training.segment_bounds(df)).where(F.col("location") == "S").count()
    assert kept == 1


def test_split_is_deterministic_and_near_80_20(spark):
    rows, df = _frame(spark, 4000)
    a = {tuple(r[:-1]): r[-1] for r in training.with_split(df).collect()}
    b = {tuple(r[:-1]): r[-1] for r in training.with_split(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert 0.17 < share < 0.23


def test_encoders_against_pandas(spark):
    rows, df = _frame(spark)
    split = training.with_split(df)
    train_rows = [r for r in split.collect() if r["split"] == "train"]
    enc = features.fit_encoders(split.where(F.col("split") == "train"))
    g = float(np.mean([r["log_price"] for r in train_rows]))
    assert abs(enc.global_mean - g) < 1e-9
    by_loc = {}
    for r in train_rows:
        by_loc.setdefault(r["location"], []).append(r["log_price"])
    for r in enc.location.collect():
        vals = by_loc[r["location"]]
        n, m = len(vals), float(np.mean(vals))
        assert r["n"] == n and abs(r["encoded"] - (n * m + 10 * g) / (n + 10)) < 1e-9
        assert min(m, g) - 1e-12 <= r["encoded"] <= max(m, g) + 1e-12
    codes = {r["property_type"]: r["code"] for r in enc.codes.collect()}
    assert codes == {t: i for i, t in enumerate(sorted(set(r["property_type"] for r in train_rows)))}


def test_unseen_keys_fall_back(spark):
    rows, df = _frame(spark)
    enc = features.fit_encoders(training.with_split(df).where(F.col("split") == "train"))
    req = spark.createDataFrame([(100.0, 2.0, 1.0, "Nowhere", "Castle", "no such compound", 0.0)],
                                "area double, bedrooms double, bathrooms double, location string, "
                                "property_type string, compound string, is_ready double")
    r = features.apply_encoders(req, enc).select(*features.feature_columns()).first()
    assert r["location_encoded"] == enc.global_mean and r["loc_type_encoded"] == enc.global_mean
    assert r["location_count"] == 1.0 and r["property_type_enc"] == -1.0
    assert r["compound_encoded"] == enc.unknown_compound
    assert abs(r["log_area_x_location"] - math.log1p(100) * enc.global_mean) < 1e-9


def test_correlations_handle_constant_feature(spark):
    rows = [("train", float(i % 7), 1.0) for i in range(50)]
    df = spark.createDataFrame(rows, "split string, label double, c double")
    for f in features.FEATURES:
        df = df.withColumn(f, F.col("label") * 2 if f == "area" else F.col("c"))
    got = {r["feature"]: r["correlation"] for r in features.feature_correlations(df).collect()}
    assert got["area"] == 1.0 and got["bedrooms"] is None
