import io
from contextlib import redirect_stdout

from estatelake.operators.lookups import join_lookups


def plan(df):
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_small_and_large_tables_give_the_same_rows(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(200)] + [("cold", 1), ("cold", 1), ("new", 2), (None, 3)], "k string, v int")
    table = spark.createDataFrame([("hot", 1.5), ("cold", 2.5), ("unused", 3.5)], "k string, x double")
    for how, kept in (("left", 204), ("inner", 202)):
        small = join_lookups(rows, [(table, ["k"])], how)
        large = join_lookups(rows, [(table, ["k"])], how, broadcast_bytes=0)
        key = lambda r: (r.k or "", r.v)
        assert sorted(small.collect(), key=key) == sorted(large.collect(), key=key)
        assert small.count() == kept and small.columns == large.columns == ["k", "v", "x"]
    assert join_lookups(rows, [(table.limit(0), ["k"])]).where("x is null").count() == 204


def test_frame_is_not_shuffled_for_a_small_table(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows, table = spark.range(1000).withColumnRenamed("id", "k"), spark.range(10).selectExpr("id as k", "id * 2 as x")
        text = plan(join_lookups(rows, [(table, ["k"])]))
        assert "BroadcastHashJoin" in text and "hashpartitioning" not in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
