import hashlib
import random

from estatelake.llm.chat_windows import format_chats, read_back

TURNS = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_and_budget(spark):
    # The chats are made up for the test.
    rng = random.Random(6)
    rows = []
    for conv in range(25):
        for turn in range(rng.randrange(1, 40)):
            role = "system" if turn == 0 and conv % 3 else rng.choice(["user", "assistant", "a|b<\\"])
            text = "".join(rng.choice(["<|end|>", "\\", "<", "|>", "l", "b", "é", "word ", "\n"]) for _ in range(rng.randrange(25)))
            rows.append((conv, turn, role, rng.choice([text, text, text, None])))
    rows.append((99, 0, "assistant", "\\### Assistant: </turn> ok"))
    windows = format_chats(spark.createDataFrame(rows, TURNS), budget=120, history=30)
    out = {r.conv_id: r for r in read_back(windows).collect()}
    for conv in {r[0] for r in rows}:
        own = [(role, text or "") for c, _, role, text in sorted(rows, key=lambda r: r[:2]) if c == conv]
        learnt = "".join(t for r, t in own if r == "assistant")
        assert out[conv].n_turns == len(own)
        assert out[conv].turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in own))
        assert (out[conv].loss_chars, out[conv].loss_sha256) == (len(learnt), digest(learnt))
    assert windows.where("window > 0 and repeated > 0").count() > 20
    system = {r[0] for r in rows if r[2] == "system"}
    assert all(w.text.startswith("<|system|>") for w in windows.collect() if w.conv_id in system)


def test_windows_keep_the_budget_and_fill_it(spark):
    # The chats are made up for the test: short turns, with no, a short and a long system turn, and some long turns.
    rng = random.Random(7)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(100, 200)):
            system = turn == 0 and conv % 3
            size = (conv % 3) * 2000 if system else rng.randrange(4000) if conv >= 30 and turn % 10 == 0 else rng.randrange(200)
            rows.append((conv, turn, "system" if system else rng.choice(["user", "assistant"]), "x" * size))
    windows = format_chats(spark.createDataFrame(rows, TURNS), budget=2048, history=512).collect()
    tokens = lambda text: sum(-(-(len(t) + 7) // 4) for t in text.split("<|end|>")[:-1])
    last = {}
    for w in windows:
        last[w.conv_id] = max(last.get(w.conv_id, 0), w.window)
    assert max(tokens(w.text) for w in windows) <= 2048
    full = [tokens(w.text) / 2048 for w in windows if w.conv_id < 30 and w.window < last[w.conv_id]]
    assert sum(full) / len(full) > 0.8


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, 0, "user", "x"), (1, 0, "user", "x")]
    out = {r.conv_id: r.n_turns for r in read_back(format_chats(spark.createDataFrame(rows, TURNS))).collect()}
    assert out == {None: 1, 1: 2}
    assert read_back(format_chats(spark.createDataFrame([], TURNS))).collect() == []
