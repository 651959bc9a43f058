import random
from collections import Counter

import pytest

from estatelake.llm.suffix_repeats import find_repeats
from tests.llm.helpers import docs, words


def expected(texts, passage):
    own = [words(t) for t in texts]
    count = Counter(tuple(w[i:i + passage]) for w in own for i in range(len(w) - passage + 1))
    out = set()
    for doc, w in enumerate(own):
        spans = []
        for i in range(len(w) - passage + 1):
            n = count[tuple(w[i:i + passage])]
            if n > 1 and spans and i <= spans[-1][1]:
                spans[-1] = [spans[-1][0], i + passage, max(n, spans[-1][2])]
            elif n > 1:
                spans.append([i, i + passage, n])
        out |= {(doc, a, b - a, n) for a, b, n in spans}
    return out


@pytest.mark.parametrize("passage,first", [(6, 2), (5, 5), (12, 3)])
def test_equals_brute_force(spark, passage, first):
    rng = random.Random(passage)
    shared = [" ".join(rng.choice("abcd") for _ in range(20)) for _ in range(6)]
    texts = [" ".join([" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(15))), rng.choice(shared + [""]),
                       " ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(15)))]) for _ in range(70)]
    texts += ["", None, "a " * 60, texts[0], texts[0]]
    out = {tuple(r) for r in find_repeats(docs(spark, texts), passage=passage, first=first, block_bytes=300).collect()}
    assert out == expected(texts, passage)


def test_empty_table(spark):
    assert find_repeats(docs(spark, [])).collect() == []
