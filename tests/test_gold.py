import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import functions as F

from estatelake.functions.numeric import mean_round_2, round_ratio_2
from estatelake.functions.titles import classify_type, extract_compound, flag_ready, vocabulary
from estatelake.operators import gold

TYPES = [(1, "Building"), (2, "Retail"), (3, "Family House"), (4, "Medical"), (5, "Studio"), (6, "Loft"),
         (7, "Office"), (8, "Penthouse"), (9, "Cabin"), (10, "Twinhouse"), (11, "Townhouse"), (12, "Apartment"),
         (13, "Chalet"), (14, "Duplex"), (15, "Villa")]


def terms_table(spark, terms):
    return spark.createDataFrame(terms, "priority int, term string")


def with_terms(spark, texts, terms):
    return spark.createDataFrame([(t,) for t in texts], "t string").withColumn(
        "terms", vocabulary(terms_table(spark, terms), "priority", "term"))


def test_classify_type_priority(spark):
    titles = ["Studio apartment", "Townhouse Duplex", "Village flat", "Twin house", None, "شقة للبيع"]
    df = with_terms(spark, titles, TYPES)
    got = [r[0] for r in df.select(classify_type(F.col("t"), F.col("terms"))).collect()]
    assert got == ["Studio", "Townhouse", "Villa", "Unknown", "Unknown", "Unknown"]
    whole = [r[0] for r in df.select(classify_type(F.col("t"), F.col("terms"), whole_words=True)).collect()]
    assert whole == ["Studio", "Townhouse", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_long_and_empty_vocabularies(spark):
    names = [(i, f"Place {i:05d}") for i in range(6000)]
    df = with_terms(spark, ["Flat in PLACE 05999", "Flat", None], names)
    assert [r[0] for r in df.select(extract_compound(F.col("t"), F.col("terms"))).collect()] == ["place 05999", "unknown", "unknown"]
    df = with_terms(spark, ["Flat", None], [])
    assert [r[0] for r in df.select(classify_type(F.col("t"), F.col("terms"))).collect()] == ["Unknown", "Unknown"]


def test_longest_whole_name_wins(spark):
    df = with_terms(spark, ["Villa in Hacienda  Bay", "panoramic view", "Ora (new)"], [(1, "hacienda"), (2, "hacienda bay"), (3, "ora")])
    got = df.select(extract_compound(F.col("t"), F.col("terms"), longest_whole_word=True)).collect()
    assert [r[0] for r in got] == ["hacienda bay", "unknown", "ora"]


def test_title_flags(spark):
    names = [(1, "palm"), (2, "palm hills"), (3, "hacienda bay"), (4, "hacienda")]
    titles = ["RTM chalet", "Apartment for sale", None, "Villa in Palm Hills", "Hacienda Bay unit", "plain"]
    df = with_terms(spark, titles, names)
    rows = df.select(flag_ready(F.col("t")), extract_compound(F.col("t"), F.col("terms"))).collect()
    assert [r[0] for r in rows] == [1, 1, 0, 0, 0, 0]
    assert [r[1] for r in rows] == ["unknown", "unknown", "unknown", "palm", "hacienda bay", "unknown"]


def _half_up(num, den):
    return float((Decimal(num) / Decimal(den)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_exact_rounding_matches_decimal_arithmetic(spark):
    rnd = random.Random(7)
    pairs = [(1005, 1000), (1, 8), (5, 8), (0, 3), (123456789012, 7), (10 ** 17, 3)]
    pairs += [(rnd.randint(0, 10 ** 12), rnd.randint(1, 10 ** 6)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select(round_ratio_2(F.col("n"), F.col("d")), mean_round_2(F.col("n"), F.col("d"))).collect()
    for (n, d), r in zip(pairs, got):
        assert r[0] == _half_up(n, d) and r[1] == _half_up(n, d)
    assert df.select(round_ratio_2(F.lit(5), F.lit(0))).first()[0] is None


def test_area_segments(spark):
    df = spark.createDataFrame([(a,) for a in [99, 100, 200, 201, 400, 401, None, 0]], "area int")
    got = [r[0] for r in df.select(gold.area_segment(F.col("area"))).collect()]
    assert got == ["Small (<100 SQM)", "Medium (100-200 SQM)", "Medium (100-200 SQM)", "Large (200-400 SQM)",
                   "Large (200-400 SQM)", "Luxury / Mega (>400 SQM)", "Luxury / Mega (>400 SQM)", "Small (<100 SQM)"]


def test_location_summary_against_pandas(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        loc = "Hot" if i % 3 == 0 else rnd.choice(["A", "B", "C", "UNKNOWN"])
        rows.append((f"t{i % 50}", rnd.randint(1, 5 * 10 ** 7), rnd.choice([0, rnd.randint(1, 900)]), 2, 1, loc))
    rows.append(rows[0])  # an identical repeat counts twice
    silver = spark.createDataFrame(rows, "title string, price bigint, area int, bedrooms int, bathrooms int, "
                                         "location string")
    g = gold.gold_listings(silver, terms_table(spark, TYPES))
    got = {r["location"]: r for r in gold.location_summary(g).collect()}
    pdf = pd.DataFrame(rows, columns=["title", "price", "area", "bedrooms", "bathrooms", "location"])
    for loc, grp in pdf.groupby("location"):
        r = got[loc]
        assert r["total_properties"] == len(grp)
        assert r["avg_price"] == _half_up(int(grp.price.sum()), len(grp))
        assert r["avg_area"] == _half_up(int(grp.area.sum()), len(grp))
        units = [_half_up(p, a) for p, a in zip(grp.price, grp.area) if a != 0]
        cents = sum(int(round(u * 100)) for u in units)
        assert r["avg_price_per_sqm"] == (_half_up(cents, len(units) * 100) if units else None)
        assert (r["max_price"], r["min_price"]) == (grp.price.max(), grp.price.min())


def test_top_expensive_total_order(spark):
    rows = [("b", "L", 10, 5), ("a", "L", 10, 5), (None, "L", 10, 5), ("c", "L", 10, 9), ("d", "L", 3, 1)]
    silver = spark.createDataFrame(rows, "title string, location string, price bigint, area int")
    got = [tuple(r) for r in gold.top_expensive(silver, 3).collect()]
    assert got == [("c", "L", 10, 9), ("a", "L", 10, 5), ("b", "L", 10, 5)]


def test_correction_options(spark):
    from estatelake.functions.locations import is_garbage_location

    names = [(1, "hacienda"), (2, "hacienda bay"), (3, "ora")]
    df = with_terms(spark, ["Village flat", "Apartment for sale", "Hacienda Bay chalet", "Panoramic view", "Ready to move villa"],
                    TYPES).withColumn("names", vocabulary(terms_table(spark, names), "priority", "term"))
    rows = df.select(classify_type(F.col("t"), F.col("terms"), whole_words=True), flag_ready(F.col("t"), whole_words=True),
                     extract_compound(F.col("t"), F.col("names"), longest_whole_word=True)).collect()
    assert [r[0] for r in rows] == ["Unknown", "Apartment", "Chalet", "Unknown", "Villa"]
    assert [r[1] for r in rows] == [0, 0, 0, 0, 1]
    assert [r[2] for r in rows] == ["unknown", "unknown", "hacienda bay", "unknown", "unknown"]
    locs = spark.createDataFrame([("3 days ago",), ("Blue Lagoons, North Coast",), ("an hour ago",)], "l string")
    assert [r[0] for r in locs.select(is_garbage_location(F.col("l"), anchored=True)).collect()] == [True, False, True]
