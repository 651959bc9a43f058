"""Answers market questions from one pre-aggregated table of listing counts and prices.

Places are found by a dictionary of names of any length: a question's stretches of three characters are joined with the
names' beginnings, and names that really occur are kept. Questions that ask the same are answered once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.locations import UNKNOWN_LOCATION
from estatelake.functions.titles import vocabulary

BEGINNING = 3


def market_cells(gold: DataFrame) -> DataFrame:
    """Listings, price sum and price extremes per location and type, per either of them, and over all.

    ``place`` and ``type`` hold lower-case ``name``s; a NULL name stands for all of them.
    """
    return gold.select(F.col("location"), F.lower("property_type").alias("type"), "price").cube("location", "type").agg(
        F.grouping("location").alias("all_places"), F.grouping("type").alias("all_types"), F.count("*").alias("listings"),
        F.sum(F.col("price").cast("decimal(38,0)")).alias("total"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def place_names(locations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every place ``name`` in lower case with each ``location`` that it stands for."""
    own = locations.select(F.lower("location").alias("name"), "location")
    other = aliases.select(F.lower("alias").alias("name"), F.col("canonical").alias("location"))
    named = own.union(other).where("name is not null and location is not null").distinct()
    return named.where((F.trim(F.regexp_replace("name", r"(?U)\s+", " ")) != "") & (F.col("name") != UNKNOWN_LOCATION.lower()))


def named_places(texts: DataFrame, names: DataFrame) -> DataFrame:
    """The place names in every lower-case ``text``, without those that are part of a longer name there: text, name."""
    distinct = names.select("name").distinct().withColumn("beginning", F.substring("name", 1, BEGINNING))
    follow = lambda i, n: F.concat_ws("", *(F.get("letters", i + j) for j in range(n)))
    pieces = F.flatten(F.transform("letters", lambda _, i: F.array(*(follow(i, n) for n in range(1, BEGINNING + 1)))))
    # Only a digest goes along with the pieces, as texts may be long.
    keyed = texts.select("text", F.md5("text").alias("digest"))
    letters = keyed.withColumn("letters", F.split("text", ""))
    likely = letters.select("digest", F.explode(F.array_distinct(pieces)).alias("beginning")).join(distinct, "beginning").groupBy(
        "digest").agg(F.collect_set("name").alias("likely"))
    held = keyed.join(likely, "digest").select("text", F.filter("likely", lambda n: F.col("text").contains(n)).alias("names"))
    longest = F.filter("names", lambda n: ~F.exists("names", lambda o: (F.length(o) > F.length(n)) & o.contains(n)))
    return held.select("text", F.explode(longest).alias("name"))


def pattern_places(locations: DataFrame, terms: DataFrame) -> DataFrame:
    """Every location with each known location ``pattern`` that it contains."""
    patterns = terms.where("kind = 'location' and target is not null").agg(F.collect_set("target")).scalar()
    return locations.withColumn("_p", patterns).select("location", F.explode(F.filter(
        "_p", lambda p: F.lower("location").contains(F.lower(p)))).alias("pattern"))


def asked_types(query: Column, tags: Column, type_terms: Column) -> Column:
    """Lower-case types: those tagged, and every type term that the text contains."""
    written = F.transform(F.filter(type_terms, lambda t: F.lower(query).contains(t["lowered"])), lambda t: t["lowered"])
    return F.array_sort(F.array_union(F.transform(F.array_compact(tags), lambda t: F.lower(t)), written))


def answer_questions(questions: DataFrame, triaged: DataFrame, gold: DataFrame, terms: DataFrame, type_terms: DataFrame,
                     aliases: DataFrame) -> DataFrame:
    """For each triaged question its route, and count and prices of the gold listings of the types and places it names.

    Without a type all types fit, without a place all places. Figures are NULL for questions that are no data queries or
    name neither. ``questions`` has one row per question_id, ``terms`` is the Arabic lexicon.
    """
    cells = market_cells(gold).checkpoint()
    locations = cells.where("all_types = 1 and all_places = 0 and location is not null").select("location").distinct()
    names = place_names(locations, aliases)

    asked = triaged.join(questions.select("question_id", "query"), "question_id").withColumn(
        "_terms", vocabulary(type_terms, "priority", "term")).select(
        "question_id", "route", F.lower("query").alias("text"), F.array_sort(F.array_compact("locations")).alias("patterns"),
        asked_types(F.col("query"), F.col("types"), F.col("_terms")).alias("types")).checkpoint()
    data = asked.where("route = 'data'")
    by_text = named_places(data.select("text").distinct(), names).groupBy("text").agg(F.array_sort(F.collect_set("name")).alias("names"))
    none = F.array().cast("array<string>")
    request = F.struct("types", "patterns", F.coalesce("names", none).alias("names"))
    requests = data.join(by_text, "text", "left").select("question_id", request.alias("request")).checkpoint()

    distinct = requests.select("request").distinct().where(
        "size(request.types) + size(request.patterns) + size(request.names) > 0")
    places = distinct.select("request", F.explode("request.names").alias("name")).join(names, "name").select("request", "location").union(
        distinct.select("request", F.explode("request.patterns").alias("pattern")).join(pattern_places(locations, terms), "pattern")
        .select("request", "location")).distinct()
    anywhere = distinct.where("size(request.patterns) + size(request.names) = 0").select("request", F.lit(None).cast("string").alias("location"))
    wanted = places.withColumn("all_places", F.lit(0)).union(anywhere.withColumn("all_places", F.lit(1)))
    any_type = F.size("request.types") == 0
    types = F.when(any_type, F.array(F.lit(None).cast("string"))).otherwise(F.col("request.types"))
    cell = lambda place, kind: F.struct(F.col("all_places").cast("int").alias("all_places"), place.alias("location"), kind.alias("type"))
    fits = wanted.select("request", "all_places", "location", F.explode(types).alias("type")).select(
        "request", cell(F.col("location"), F.col("type")).alias("cell"), F.col("type").isNull().alias("any_type"))
    known = cells.select(cell(F.col("location"), F.col("type")).alias("cell"), (F.col("all_types") == 1).alias("any_type"),
                         "listings", "total", "min_price", "max_price")
    figures = fits.join(known, ["cell", "any_type"]).groupBy("request").agg(
        F.sum("listings").alias("listings"), F.sum("total").alias("total"), F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"))
    answers = distinct.join(figures, "request", "left").select(
        "request", F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
        (F.col("total").cast("double") / F.col("listings")).alias("avg_price"), "min_price", "max_price")
    return asked.select("question_id", "route").join(requests.join(answers, "request"), "question_id", "left").select(
        "question_id", "route", "listings", "avg_price", "min_price", "max_price")
