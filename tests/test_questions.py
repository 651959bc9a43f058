from estatelake.operators import questions


def test_triage_tags_and_routes(spark):
    # Lexicon and questions are made up for the test.
    terms = spark.createDataFrame([
        ("type", "فيلا", "Villa"), ("type", "شقة", "Apartment"),
        ("location", "التجمع الخامس", "New Cairo"), ("location", "التجمع", "New Cairo"),
        ("location", "الساحل", "North Coast"), ("location", "الساحل", "Sahel"),
        ("location", "الساحل الشمالي", "North Coast"), ("location", "زايد", "Sheikh Zayed"),
        ("greeting", "Hello", None), ("greeting", "مرحبا", None)], "kind string, term string, target string")
    qs = spark.createDataFrame([
        (1, "فيلا في التجمع الخامس"), (1, "فيلا في التجمع الخامس"), (2, "hello!"), (3, "   "), (4, None),
        (5, "villa"), (6, "شقة الساحل"), (7, "مرحبا فيلا"), (8, "الساحل الشمالي و زايد")],
        "question_id bigint, query string")
    got = {r["question_id"]: r for r in questions.triage(qs, terms).collect()}
    assert len(got) == 8
    assert (got[1]["route"], got[1]["types"], got[1]["locations"]) == ("data", ["Villa"], ["New Cairo"])
    assert got[2]["route"] == "greeting" and got[3]["route"] == "empty" and got[4]["route"] == "empty"
    assert got[5]["route"] == "data" and got[7]["route"] == "data"
    assert got[6]["locations"] == ["North Coast", "Sahel"]
    assert got[8]["locations"] == ["North Coast", "Sheikh Zayed"]
