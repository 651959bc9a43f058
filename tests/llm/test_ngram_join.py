import random

from estatelake.llm.ngram_join import link_documents
from tests.llm.helpers import docs, words


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def shingles(text, length):
    own = words(lower(text))
    return {tuple(own[i:i + length]) for i in range(len(own) - length + 1)} or ({tuple(own)} if own else set())


def expected(texts, length, percent):
    sets = [shingles(t, length) for t in texts]
    least = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= percent * len(a | b) and least[j] < least[i]:
                    least[i], changed = least[j], True
    return {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_equals_brute_force(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(12):
        text = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(3, 80))]
        for _ in range(rng.randrange(1, 12)):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = f"W{rng.randrange(300)}"
    texts += ["", None, " \n", "one", "One", "one two", "a a a a a a a a a", "A a a a a a a"]
    rng.shuffle(texts)
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs(spark, texts), block_bytes=3000).collect()}
    want = expected(texts, 5, 80)
    assert out == want
    assert len({c for _, c in want.values()}) < len(texts) - 20


def test_null_and_repeated_ids_and_clashing_columns(spark):
    # The texts are made up for the test.
    rows = [(None, "a b c d e f", 1), (3, "a b c d e f", 1), (3, "x y z", 1), (2, "x y z", 1), (None, None, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    out = sorted(((r.doc_id, r.component_id) for r in link_documents(frame).collect()), key=str)
    assert out == sorted([(None, 3), (3, 3), (3, 2), (2, 2), (None, None)], key=str)


def test_empty_table(spark):
    assert link_documents(docs(spark, [])).collect() == []
