import datetime as dt
import tempfile

from pyspark.sql import functions as F

from estatelake.operators import append


def test_append_batches_survive_reruns_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="estatelake-append-")
    base = dt.datetime(2026, 1, 1, 10)
    rows = []
    for f in range(6):
        for line in range(2, 5):
            rows.append((f"src/f{f}.csv", line, "positional", base + dt.timedelta(minutes=20 * f), "T", "1", "L",
                         "1", "1", "1"))
    rows.append(("src/f0.csv", 9, "positional", base, "T", "1", "L", "1", "1", "1"))  # same contents, other line
    landed = spark.createDataFrame(rows, "file_name string, line_no int, source string, landed_at timestamp, "
                                         "title string, price string, location string, area string, "
                                         "bedrooms string, bathrooms string")
    bronze, manifest = f"{root}/bronze", f"{root}/manifest"
    first = landed.where(F.col("landed_at") < base + dt.timedelta(minutes=50))
    assert append.append_new_files(first, bronze, manifest) == 3
    # a run that stopped after it wrote its rows, but before it was recorded, shows nothing
    append.append_new_files(landed, bronze, f"{root}/lost_manifest")
    assert append.read_bronze(spark, bronze, manifest).count() == 10
    # only the new files are given, of a day that has earlier ones
    assert append.append_new_files(landed.where(F.col("landed_at") >= base + dt.timedelta(minutes=50)), bronze, manifest) == 3
    assert append.append_new_files(landed, bronze, manifest) == 0
    got = append.read_bronze(spark, bronze, manifest)
    assert got.count() == len(rows)
    assert got.select("file_name", "line_no").distinct().count() == len(rows)
