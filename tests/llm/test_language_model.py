import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from estatelake.llm.language_model import CONTEXT_BYTES, END, score_texts
from tests.llm.helpers import docs, words


def trie(texts):
    counts = defaultdict(Counter)
    for text in texts:
        own = bytes([END]) * CONTEXT_BYTES + text.encode() + bytes([END])
        for i in range(CONTEXT_BYTES, len(own)):
            for n in range(CONTEXT_BYTES + 1):
                counts[own[i - n:i]][own[i]] += 1
    return counts


def probability(counts, context, byte):
    p, gone = 1.0, set()
    for n in range(CONTEXT_BYTES, -1, -1):
        here = {b: c for b, c in counts.get(context[CONTEXT_BYTES - n:], {}).items() if b not in gone}
        if here:
            room = sum(here.values()) + len(here)
            if byte in here:
                return p * here[byte] / room
            p *= len(here) / room
            gone |= set(here)
    return p / (256 - len(gone))


def test_equals_brute_force(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcAé \n") for _ in range(rng.randrange(60))) for _ in range(40)] + ["", None, "zzz", "abc" * 99]
    out = {r.doc_id: r for r in score_texts(docs(spark, texts), F.col("doc_id") % 4 != 0, block_bytes=500).collect()}
    train = [t or "" for i, t in enumerate(texts) if i % 4]
    fold = lambda t: words("".join(c.lower() if c.isascii() else c for c in t)) + [None]
    known = Counter(w for t in train for w in fold(t))
    total, model = sum(known.values()), trie(train)
    for i, text in enumerate(texts):
        tokens = fold(text or "")
        assert (out[i].n_tokens, out[i].n_known, out[i].train_tokens) == (len(tokens), sum(t in known for t in tokens), total)
        assert out[i].base_score == pytest.approx(sum(math.log10((known[t] + .1) / (total + .1 * (len(known) + 1))) for t in tokens))
        own = bytes([END]) * CONTEXT_BYTES + (text or "").encode() + bytes([END])
        want = sum(math.log10(probability(model, own[j - CONTEXT_BYTES:j], own[j])) for j in range(CONTEXT_BYTES, len(own)))
        assert out[i].score == pytest.approx(want, abs=1e-3 * len(own))


def test_probabilities_sum_to_one():
    model = trie(["abab", "abc"])
    assert sum(probability(model, b"abab", b) for b in range(256)) == pytest.approx(1)


def test_empty_table_and_nothing_to_learn(spark):
    assert score_texts(docs(spark, []), F.lit(True)).collect() == []
    row = score_texts(docs(spark, ["ab"]), F.lit(False)).first()
    assert row.score == pytest.approx(3 * math.log10(1 / 256), abs=1e-3) and row.n_known == 0
