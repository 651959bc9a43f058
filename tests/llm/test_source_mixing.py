import inspect
import random

import numpy as np
import pytest

from estatelake.llm import source_mixing
from estatelake.llm.source_mixing import fit_rates, mix
from tests.llm.helpers import docs

CLEAN_ONLY = {"clean": 1.0, "low_quality": 0.0, "toxic": 0.0}


def corpus(rng, n):
    own = {"a": [f"a{i}" for i in range(50)], "b": [f"b{i}" for i in range(50)], "c": [f"c{i}" for i in range(50)]}
    rows = []
    for i in range(n):
        domain = rng.choice("aaaaabbc")
        rows.append((i, " ".join(rng.choice(own[domain] + ["the", "of", "and"]) for _ in range(rng.randrange(5, 60))), domain))
    return rows


def test_held_out_accuracy_and_shares(spark):
    rows = corpus(random.Random(4), 600)
    frame = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    out = mix(frame.select("doc_id", "text"), frame.where("doc_id < 300").select("doc_id", "domain"), {"a": 1, "b": 2, "c": 1})
    found = {r.doc_id: r for r in out.collect()}
    right = sum(max(found[i].p.asDict().items(), key=lambda x: x[1])[0] == d for i, _, d in rows[300:])
    assert len(found) == 600 and right > 290
    tokens = sum(r.n_tokens for r in found.values())
    for domain, share in (("a", 0.25), ("b", 0.5), ("c", 0.25)):
        assert sum(r.rate * r.n_tokens * r.p[domain] for r in found.values()) / tokens == pytest.approx(share, abs=0.002)
    assert min(r.rate for r in found.values()) >= 0


def test_few_toxic_documents_are_held_back(spark):
    # Made-up texts: every hundredth is full of stand-ins for insults.
    rng = random.Random(7)
    rows = []
    for i in range(2000):
        words = [f"w{rng.randrange(40)}" for _ in range(30)]
        toxic = i % 100 == 0
        rows.append((i, " ".join(words + ["insult", "slur", "insult"] * 3 * toxic), "toxic" if toxic else "clean"))
    frame = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    out = mix(frame.select("doc_id", "text"), frame.where("doc_id < 1000").select("doc_id", "domain"), CLEAN_ONLY)
    rates = {r.doc_id: r.rate for r in out.collect()}
    assert max(rates[i] for i in range(0, 2000, 100)) < 0.01
    assert all(0.9 < rate < 1.1 for i, rate in rates.items() if i % 100)


def test_rare_insults_tell_among_a_large_vocabulary(spark):
    # Made-up texts: one toxic text in ten holds one stand-in for an insult among hundreds of words seen nowhere else.
    rng = random.Random(8)
    rows = []
    for i in range(1200):
        words = [f"w{rng.randrange(10**7)}" for _ in range(300)] + [f"c{rng.randrange(30)}" for _ in range(100)]
        toxic = i % 10 == 0
        rows.append((i, " ".join(words + [f"Insult{rng.randrange(4)}!"] * toxic), "toxic" if toxic else "clean"))
    frame = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    out = mix(frame.select("doc_id", "text"), frame.where("doc_id < 800").select("doc_id", "domain"), CLEAN_ONLY)
    found = {r.doc_id for r in out.where("p.toxic > 0.5").collect()}
    assert {i for i in found if i >= 800} == set(range(800, 1200, 10))


def test_odd_rows(spark):
    labels = spark.createDataFrame([(0, "a"), (0, "b"), (None, "a"), (1, None), (2, "z")], "doc_id long, domain string")
    out = mix(docs(spark, [None, "", "x y"]), labels, {"a": 1, "b": 0}).orderBy("doc_id").collect()
    assert [r.n_tokens for r in out] == [0, 0, 2] and all(r.rate >= 0 for r in out)
    assert mix(docs(spark, []), labels, {"a": 1, "b": 1}).collect() == []


def test_traits_join_into_domains(spark):
    # Made-up texts in two languages of ten words each; stand-ins for insults occur in both.
    rng = random.Random(9)
    rows = []
    for i in range(1500):
        lang, toxic = rng.choice(["x", "x", "x", "y"]), rng.random() < 0.1
        words = [f"{lang}{rng.randrange(10)}" for _ in range(40)] + ["slur", "insult"] * toxic
        rows.append((i, " ".join(words), "toxic" if toxic else "clean", lang))
    frame = spark.createDataFrame(rows, "doc_id long, text string, condition string, lang string")
    labels = frame.where("doc_id < 700").select("doc_id", "condition", "lang")
    out = mix(frame.select("doc_id", "text"), labels, {"clean/x": 0.5, "clean/y": 0.5, "toxic": 0})
    found = {r.doc_id: r for r in out.collect()}
    total = sum(r.n_tokens for r in found.values())
    for lang in "xy":
        drawn = sum(found[i].rate * found[i].n_tokens for i, _, c, own in rows if own == lang and c == "clean")
        assert drawn / total == pytest.approx(0.5, abs=0.01)
    assert max(found[i].rate for i, _, c, _ in rows if c == "toxic") < 0.05
    assert min(found[i].rate for i, _, c, _ in rows if c == "clean") > 0.5


@pytest.mark.parametrize("targets", [(0.2, 0.5, 0.3), (0.0, 0.1, 0.9), (0.5, 0.5, 0.0)])
def test_rates_equal_direct_least_squares(spark, targets):
    rng = np.random.default_rng(3)
    p, n = rng.dirichlet([0.1] * 3, 40), rng.integers(1, 200, 40)
    frame = spark.createDataFrame([(int(k), tuple(map(float, q))) for k, q in zip(n, p)],
                                  "n_tokens long, p struct<a: double, b: double, c: double>")
    rates = np.array([r[0] for r in frame.select(fit_rates(frame, dict(zip("abc", targets)))).collect()])
    held, size = p * n[:, None], (p * n[:, None]).sum(0)
    error = lambda rate: (((rate @ held - np.array(targets) * n.sum()) ** 2) / size).sum() / n.sum()
    # Directly: one rate at a time is set to its best value, until nothing changes.
    best = np.ones(40)
    for _ in range(3000):
        for i in range(40):
            rest = np.array(targets) * n.sum() - best @ held + best[i] * held[i]
            best[i] = max(0.0, (rest * held[i] / size).sum() / (held[i] ** 2 / size).sum())
    assert rates.min() >= 0 and error(rates) < error(best) + 0.01 * error(np.ones(40)) + 1e-6


def test_only_spark_expressions(spark):
    out = mix(docs(spark, ["x y", "z"]), spark.createDataFrame([(0, "a")], "doc_id long, domain string"), {"a": 1.0})
    assert out.count() == 2
    source = inspect.getsource(source_mixing)
    assert not [word for word in ("udf", "pandas", "mapIn", "applyIn", ".rdd", "pyarrow") if word in source]
