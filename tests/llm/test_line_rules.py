import random

from estatelake.llm.line_rules import clean_lines
from tests.llm.helpers import docs, words


def expected(text):
    text = text or ""
    own = words(text)
    lines = [x for x in text.split("\n")]
    seen, dup = set(), 0
    for x in lines:
        if words(x):
            dup += x in seen
            seen.add(x)
    windows = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    return (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), dup, len(inside),
            len(own) < 10 or 100 * len(inside) > 20 * len(own))


def test_measures_equal_brute_force(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "é", "b#", " ", " ", "\n", "\t", "|", "xyz"]) for _ in range(rng.randrange(150)))
             for _ in range(150)] + ["", None, "\n\n", "a\na", "a\n a\na"]
    out = {r.doc_id: r.cleaned for r in clean_lines(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        c = out[i]
        assert (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words, c.base_failed) == expected(text)


def test_rules_per_line(spark):
    # The texts are made up for the test.
    prose = "The river rose in spring and the old mill by the bridge stood in water for a week."
    bar = "Home | News | Sport | Weather"
    texts = [prose, f"{bar}\n{prose}\nAll rights reserved.", "\n".join([bar] * 9 + [prose]),
             prose.upper().replace(" ", "!! "), prose.replace(" ", "*** "), "too short"]
    out = {r.doc_id: r.cleaned for r in clean_lines(docs(spark, texts)).collect()}
    assert [out[i].kept for i in range(6)] == [True, True, False, False, False, False]
    assert out[1].text == prose + "\n" and out[1].n_failed_lines == 2


def test_usual_page_furniture(spark):
    # The lines are made up for the test; each stands before a sentence that stays.
    prose = "The river rose in spring and the old mill by the bridge stood in water for a whole week, as it had before."
    bad = ["Home\nNews\nSport\nContact", "Home · News · Sport", "Home / News / Sport / Weather", "Home > News > Sport",
           "Read more »", "We use cookies to improve your visit.", "© 2021 The Example Post", "Share on Facebook", "Facebook Twitter Email",
           "BUY NOW AND SAVE", "Weiterlesen …", "Diese Seite verwendet Cookies.", "Tous droits réservés", "Leer más"]
    good = ["Chapter One", "He said: read more books", "Spring\nSummer", "The price was 3 / 4 of a crown – no more.",
            "NATO met.", "We like cookies with milk."]
    out = {r.doc_id: r.cleaned for r in clean_lines(docs(spark, [f"{x}\n{prose}" for x in bad + good])).collect()}
    assert [x for i, x in enumerate(bad) if out[i].text != prose] == []
    assert [x for i, x in enumerate(good, len(bad)) if out[i].text != f"{x}\n{prose}"] == []


def test_empty_table(spark):
    assert clean_lines(docs(spark, [])).collect() == []
