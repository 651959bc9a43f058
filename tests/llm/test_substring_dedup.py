import random

import pytest

from estatelake.llm.substring_dedup import remove_repeats, window_lengths
from tests.llm.helpers import docs, words


def expected(rows, window):
    seen, out = set(), {}
    for ident, text in sorted(rows):
        own = words(text)
        gone = [False] * len(own)
        for k in range(len(own) - window + 1):
            key = tuple(own[k:k + window])
            if key in seen:
                gone[k:k + window] = [True] * window
            seen.add(key)
        out[ident] = (len(own), sum(gone), [w for w, g in zip(own, gone) if not g])
    return out


def result(frame):
    return {r.doc_id: (r.removal.n_words, r.removal.n_removed, words(r.text)) for r in frame.collect()}


def test_lengths_at_most_double():
    assert window_lengths(20, 10) == [10, 20]
    assert window_lengths(50, 10) == [7, 13, 25, 50]


@pytest.mark.parametrize("window,shortest", [(4, 2), (5, 2), (7, 7)])
def test_equals_brute_force(spark, window, shortest):
    rng = random.Random(window)
    texts = [" ".join(rng.choice("ab") + rng.choice(["", "\n"]) for _ in range(rng.randrange(40))) for _ in range(60)]
    texts += [texts[3], texts[3], "", "  \t\n ", "é" * 50, "a " * 300]
    out = result(remove_repeats(docs(spark, texts), window=window, shortest=shortest, block_bytes=200))
    assert out == expected(list(enumerate(texts)), window)


def test_null_text_null_id_and_repeated_rows(spark):
    # The texts are made up for the test.
    passage = "one two three four five six"
    rows = [(None, passage, "x"), (5, passage, "y"), (5, passage, "y"), (7, None, None), (9, "zero " + passage, "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, _block string")
    out = sorted(((r.doc_id, r.text, r._block, r.removal.n_removed) for r in remove_repeats(
        frame, window=4, shortest=2).collect()), key=str)
    assert out == sorted([(None, "     ", "x", 6), (5, passage, "y", 0), (5, passage, "y", 0), (7, None, None, 0),
                          (9, "zero      ", "z", 6)], key=str)


def test_empty_table(spark):
    assert remove_repeats(docs(spark, [])).collect() == []
