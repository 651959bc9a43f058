import random

import pytest

from estatelake.llm.decontamination import find_leaks
from tests.llm.helpers import docs, words


def edited(rng, text, n):
    own = list(text)
    for at in rng.sample(range(len(own)), n):
        own[at] = rng.choice([[], [f"new{rng.random()}"], [own[at], f"more{rng.random()}"]])
    return [w for x in own for w in (x if isinstance(x, list) else [x])]


def test_finds_items_with_edits_and_leaves_others(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [text(rng.randrange(15, 60)) for _ in range(60)]
    rows, want = [], []
    for i, item in enumerate(items):
        for edits in (0, len(item) // 10, len(item) // 6):
            rows.append(" ".join(text(30) + edited(rng, item, edits) + text(30)).upper())
            want.append(i)
    clean = [" ".join(text(120)) for _ in range(100)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    out = {r.doc_id: {x.item_id: x for x in r.leaks} for r in find_leaks(docs(spark, rows + clean), frame).collect()}
    assert all(out[3 * i][i].edits == 0 and out[3 * i][i].first_word == 30 for i in range(60))
    assert sum(i in out[k] for k, i in enumerate(want)) >= 0.95 * len(want)
    assert all(set(out[k]) <= {i} for k, i in enumerate(want))
    assert not any(out[len(rows) + k] for k in range(100))


@pytest.mark.parametrize("length", [10, 50, 100, 200])
@pytest.mark.parametrize("scattered", [True, False])
def test_recall_at_the_edit_limit(spark, length, scattered):
    rng = random.Random(length)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [text(length) for _ in range(200)]
    copies = []
    for i, item in enumerate(items):
        at = rng.randrange(length - length // 5 + 1)
        copy = edited(rng, item, length // 5) if scattered else item[:at] + text(length // 5) + item[at + length // 5 :]
        copies.append(" ".join(text(20) + copy + text(20 * (i % 2))))      # every other copy ends its text
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in find_leaks(docs(spark, copies), frame).collect()}
    assert sum(found[i] == [i] for i in range(200)) >= 190


def nearest_by_hand(item, text):
    """Fewest edits between the item and any stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_matches_equal_comparing_all_places(spark):
    rng = random.Random(9)
    text = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    items = [text(rng.randrange(5, 30)) for _ in range(25)]
    texts = [text(20) + edited(rng, rng.choice(items), rng.randrange(4)) + text(5) + rng.choice(items) for _ in range(60)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = find_leaks(docs(spark, [" ".join(t) for t in texts]), frame).collect()
    got = {(r.doc_id, x.item_id, x.edits) for r in found for x in r.leaks}
    near = {(d, i, nearest_by_hand(item, t)) for d, t in enumerate(texts) for i, item in enumerate(items)}
    held = {(d, i, n) for d, i, n in near if n <= len(items[i]) // 5}
    assert {x[:2] for x in got} <= {x[:2] for x in held}
    assert {x for x in held if x[2] == 0} <= got and len(got & held) >= 0.95 * len(held)


def test_odd_rows(spark):
    # The texts are made up for the test.
    items = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, None), (3, ""), (None, "x")], "item_id long, text string")
    texts = [None, "", "a b c", "a b", "c a b c", "x y"]
    out = [[(x.item_id, x.first_word) for x in r.leaks] for r in find_leaks(docs(spark, texts), items).collect()]
    assert out == [[], [], [(1, 0)], [], [(1, 1)], [(None, 0)]]
    assert find_leaks(docs(spark, []), items).collect() == []
    assert [r.leaks for r in find_leaks(docs(spark, ["a"]), items.limit(0)).collect()] == [[]]
