"""Weigh documents so that each domain gets its share of the tokens, where membership in a domain is a probability.

A naive Bayes classifier learns from labelled rows how likely a document belongs to each domain. It goes by telling words
and marks only, each with a weight of its own, so that a long text's many common words decide nothing. A domain may join
several traits, as in ``clean/de``: each trait is learnt from its own labels, and their probabilities are multiplied.

Then every document gets a rate, how often it is to be drawn, such that the expected tokens of each domain meet the
targets: least squares under rates of 0 or more, by projected gradient descent. A step needs only one sum per domain over
all documents. Domains with a target of 0 take part like the others, which holds their documents back.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.scratch import Scratch
from estatelake.sources.tables import read_table

SEPARATORS = r"[\x20\x09-\x0D]+"
SIGN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]"  # a word without punctuation, or one punctuation mark
LABELLED_ROWS = 20_000  # the classifier learns from at most so many labelled rows, those with the smallest hash of the id
SURE = 25.0  # a sign counts if its likelihood ratio statistic (chi-squared, one degree of freedom) exceeds this for a value
TELLING = 3.0  # and if its share of the value's documents differs from its share of the others by this factor, as a log
TOLERANCE = 1e-8  # descent ends when the squared error, as a share of all tokens, is below this
GAIN = 0.05  # or when a step lowers it by less than this part
# Clean text only, with the smaller languages drawn more often than they occur.
TARGETS = {"clean/en": 0.55, "clean/de": 0.15, "clean/fr": 0.15, "clean/es": 0.15, "low_quality": 0.0, "toxic": 0.0}


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS), lambda w: w != "")


def with_signs(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by n_tokens and one row per sign: each different word and mark, and one for length and variety.

    A text without words gives one row whose sign is null.
    """
    out = texts.withColumn("words", words_of(F.col("text"))).withColumn("n_tokens", F.size("words").cast("bigint"))
    variety = F.floor(4 * F.size(F.array_distinct("words")) / F.col("n_tokens"))
    shape = F.concat_ws(" ", F.lit("shape"), F.floor(F.log2(F.col("n_tokens") + 1)), variety)
    signs = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(SIGN), F.lit(0)))
    out = out.withColumn("signs", F.when(F.col("n_tokens") > 0, F.array_append(signs, shape)))
    return out.select(*(c for c in texts.columns if c != "text"), "n_tokens", F.explode_outer("signs").alias("sign"))


def learn(counts: DataFrame, trait: str, values: list[str]) -> tuple[dict[str, float], DataFrame]:
    """Log odds of each value of a trait for a text without any telling sign, and what each telling sign adds to them.

    ``counts`` has a row per ``sign`` and, in the trait's column, how many labelled documents of each value hold it. The
    sign of length and variety stands once in each document, null in those without words, so these give all documents.
    """
    signs = counts.select("sign", F.col(trait).alias("in"), sum((F.col(trait)[v] for v in values), F.lit(0)).alias("all"))
    once = signs.where(F.col("sign").isNull() | F.col("sign").startswith("shape "))
    docs = once.agg(*(F.coalesce(F.sum(F.col("in")[v]), F.lit(0)).alias(v) for v in values)).first().asDict()
    rows = sum(docs.values())
    signs = signs.where("sign is not null")
    telling, share = F.lit(False), {}
    for v in values:
        inside, rest = F.col("in")[v], F.col("all") - F.col("in")[v]
        share[v] = (inside + 0.5) / (docs[v] + 1)
        ratio = F.log(share[v]) - F.log((rest + 0.5) / (rows - docs[v] + 1))
        telling |= (F.abs(ratio) > TELLING) & (surprise(inside, docs[v], rest, rows - docs[v]) > SURE)
    signs = signs.where(telling)
    absent = signs.agg(*(F.sum(F.log(1 - share[v])).alias(v) for v in values)).first()
    prior = {v: math.log((docs[v] + 1) / (rows + len(values))) + (absent[v] or 0.0) for v in values}
    return prior, signs.select("sign", F.struct(*(F.log(share[v] / (1 - share[v])).alias(v) for v in values)).alias(trait))


def surprise(own: Column, own_docs: int, rest: Column, rest_docs: int) -> Column:
    """Likelihood ratio statistic of a sign in ``own`` of ``own_docs`` documents and in ``rest`` of the ``rest_docs`` others."""
    share = (own + rest) / F.lit(max(own_docs + rest_docs, 1))

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    return 2 * (part(own, own_docs * share) + part(own_docs - own, own_docs * (1 - share))
                + part(rest, rest_docs * share) + part(rest_docs - rest, rest_docs * (1 - share)))


def fit_rates(docs: DataFrame, targets: dict[str, float]) -> Column:
    """Rates of 0 or more that bring ``sum(rate * n_tokens * p[domain])`` nearest to the targets' shares of all tokens.

    Errors are squared and divided by the domain's size, so that small domains move as fast as large ones. All rates
    begin at 1, and descent ends when it gains little: going on would take clean documents out for the last traces of
    an unwanted domain.
    """
    p, rate = F.col("p"), F.lit(1.0)

    def tokens(rate: Column) -> list[Column]:
        return [F.sum(rate * F.col("n_tokens") * p[d]).alias(d) for d in targets]

    sizes = docs.agg(*tokens(rate)).first()
    total = sum(sizes[d] or 0.0 for d in targets)
    if not total or not sum(targets.values()):
        return F.lit(1.0 if sum(targets.values()) else 0.0)
    wanted = {d: t / sum(targets.values()) * total for d, t in targets.items()}
    size = {d: max(sizes[d], 1e-9 * total) for d in targets}
    held, best, error = sizes, rate, math.inf
    while True:
        now = sum((held[d] - wanted[d]) ** 2 / size[d] for d in targets) / total
        if now < error:
            best = rate
        if now < TOLERANCE or now > (1 - GAIN) * error:
            return best
        error = now
        step = sum((p[d] * ((wanted[d] - held[d]) / size[d]) for d in targets), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate + step)
        held = docs.agg(*tokens(rate)).first()


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float], id_column: str = "doc_id",
        text_column: str = "text", labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Give every document a rate such that the domains' expected shares of all tokens meet ``targets``.

    ``labels`` has the id and one column per trait. A target's name is a value of the first trait, or values of the
    first, second and further traits joined by ``/``; together the names must cover each case once. Returns one row per
    document: id, n_tokens (words), ``p`` (probability of each domain) and ``rate``. A target that the documents cannot
    meet is met as nearly as rates of 0 or more allow.

    Null and empty texts have no tokens; they get the probabilities of a text without telling words, and a rate by them.
    Null and unknown values of a trait, null ids and further labels of a row's id beyond the first in order are ignored.
    """
    traits = [c for c in labels.columns if c != id_column]
    parts = {d: dict(zip(traits, d.split("/"))) for d in targets}
    values = {t: sorted({own[t] for own in parts.values() if t in own}) for t in traits}
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    known = labels.where(F.col(traits[0]).isin(values[traits[0]])).groupBy(F.col(id_column).alias("id")).agg(
        F.min(F.struct(*traits)).alias("traits"))
    chosen = known.join(texts.select("id"), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(labelled_rows)
    # No more than ``labelled_rows`` ids are sent to all tasks.
    labelled = with_signs(texts.join(F.broadcast(chosen), "id").select("text", "traits.*"))
    counts = scratch.keep(labelled.groupBy("sign").agg(
        *(F.struct(*(F.count_if(F.col(t) == v).alias(v) for v in values[t])).alias(t) for t in traits)))
    prior, signs = {}, None
    for t in traits:
        prior[t], own = learn(counts, t, values[t])
        signs = own if signs is None else signs.join(own, "sign", "full")
    signs = scratch.keep(signs)

    # Ids may be null or occur twice, so rows are told apart by a number of their own.
    found = with_signs(texts.withColumn("row", F.monotonically_increasing_id())).join(F.broadcast(signs), "sign", "left")
    scored = found.groupBy("row", "id", "n_tokens").agg(*(F.struct(
        *((F.coalesce(F.sum(F.col(t)[v]), F.lit(0.0)) + prior[t][v]).alias(v) for v in values[t])).alias(t) for t in traits))
    chance = {t: {v: 1 / sum((F.exp(F.col(t)[w] - F.col(t)[v]) for w in values[t]), F.lit(0.0)) for v in values[t]} for t in traits}
    scored = scratch.keep(scored.select("id", "n_tokens", F.struct(
        *(math.prod((chance[t][v] for t, v in own.items()), start=F.lit(1.0)).alias(d) for d, own in parts.items())).alias("p")))
    out = scored.select(F.col("id").alias(id_column), "n_tokens", "p", fit_rates(scored, targets).alias("rate")).checkpoint()
    scratch.clear()
    return out


def label_domains(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Condition and language of labelled documents; rows without both labels have no condition."""
    condition = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when(
        (F.col("toxic") == 0) & (F.col("quality") == 1), "clean")
    return labels.select("doc_id", condition.alias("condition")).join(docs.select("doc_id", "lang"), "doc_id")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rates that leave out low-quality and toxic text and bring each language to its target share."""
    docs = read_table(spark, data_dir, "documents")
    return mix(docs, label_domains(read_table(spark, data_dir, "labels"), docs), TARGETS)
