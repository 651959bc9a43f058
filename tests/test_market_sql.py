import pytest

from estatelake.operators import market_sql

# Texts made up for the test.
ACCEPTED = [
    "SELECT replace(title, 'a', 'b') FROM gold_df",
    "```sql\nSELECT g.`price`, 'drop; it''s' AS note FROM gold_df g -- delete;\n```",
    "WITH x AS (SELECT 'it\\'s /* not' AS a) SELECT * FROM x;",
    "/* update */ SELECT price / 2 AS `price/2` FROM gold_df WHERE title = \"a;b\"",
]
REJECTED = {
    None: "empty", " ; ": "empty", "-- nothing": "empty",
    "SELECT '--'; DROP TABLE gold_df": "multiple_statements",
    "SELECT r'\\'; DROP TABLE gold_df --'": "multiple_statements",
    "DELETE FROM gold_df": "not_a_query",
    "WITH x AS (SELECT 1) INSERT INTO gold_df SELECT * FROM x": "forbidden_keyword",
    "SELECT reflect('java.lang.System', 'getenv')": "forbidden_function",
    "SELECT `java_method`/**/('java.lang.System', 'getenv')": "forbidden_function",
    "SELECT * FROM csv.`/etc/passwd`": "file_path",
    "SELECT * FROM `csv`.`/etc/passwd`": "file_path",
    "SELECT * FROM text . `names`": "file_path",
    "SELECT 1 /* /* */ ' */, reflect('a', 'b') --'": "unclosed",
    "SELECT 'open": "unclosed",
}


def test_texts_are_accepted_or_rejected_with_a_reason(spark):
    texts = [(t,) for t in [*ACCEPTED, *REJECTED]]
    checked = market_sql.check_texts(spark.createDataFrame(texts, "sql string")).collect()
    assert {r.sql: r.reason for r in checked} == {**dict.fromkeys(ACCEPTED), **REJECTED}
    assert all(r.accepted == (r.reason is None) for r in checked)


def test_accepted_text_runs_on_the_given_tables(spark):
    tables = {"gold_df": spark.createDataFrame([("b", 2), ("a", 3), ("c", 1)], "title string, price int")}
    text = "```sql\nWITH x AS (SELECT * FROM gold_df)\nSELECT replace(title, 'a', 'z') AS t FROM x ORDER BY price -- end\n;```"
    assert [r.t for r in market_sql.run_market_sql(spark, text, tables).collect()] == ["c", "b", "z"]
    with pytest.raises(ValueError):
        market_sql.run_market_sql(spark, "DROP VIEW gold_df", tables)
