"""Format conversations as training texts of a limited number of tokens.

Running sums of the turns' tokens cut a conversation into spans of whole turns. Each window has the system turn, as
many of the turns before its span as there is room for, as history, and its own span. Only assistant turns of its own
span are targets, so each is learnt once.

A turn reads ``<|role|>text<|end|>``. Inside roles and texts, backslash, ``<`` and ``|`` are written as ``\\b``, ``\\l``
and ``\\p``, so nothing that a user typed can be taken for a marker, and the text can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BUDGET_TOKENS = 2048
HISTORY_TOKENS = 512
BYTES_PER_TOKEN = 4
END = "<|end|>"
ESCAPES = [("\\", "\\b"), ("<", "\\l"), ("|", "\\p")]


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_chats(turns: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) into windows of at most ``budget`` tokens, the system turn included.

    Returns one row per window: conv_id, window (in order, from 0, with gaps), text, repeated (how many turns at its start stand in an
    earlier window too) and targets: start and length, in characters of ``text``, of what is to be learnt.
    A token counts as four bytes. Turns are never cut: one that does not fit beside the system turn makes a longer window
    of its own. History takes at most ``history`` tokens, and half of what the system turn leaves.

    Null roles and texts count as empty. Turns that share a number are ordered by role and text; repeated rows are
    turns of their own; a null number comes first and a null conv_id is a conversation. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", F.row_number().over(order).alias("place"), "role", F.concat(
            F.lit("<|"), escaped(F.col("role")), F.lit("|>"), escaped(F.col("text")), F.lit(END)).alias("turn_text"))
    rows = rows.withColumn("tokens", F.ceil(F.octet_length("turn_text") / BYTES_PER_TOKEN))
    system = (F.col("place") == 1) & (F.col("role") == "system")
    running = W.partitionBy("conv_id").orderBy("place")
    rows = rows.withColumn("end", F.sum(F.when(system, 0).otherwise(F.col("tokens"))).over(running))
    rows = rows.withColumn("start", F.when(system, F.col("end")).otherwise(F.col("end") - F.col("tokens")))
    # What the system turn leaves is divided into a span of own turns and some slack, for history or for a first turn that
    # began in the span before. Where such a turn is longer than the slack, it gets a window of its own.
    free = F.greatest(F.lit(budget) - F.sum(F.when(system, F.col("tokens")).otherwise(0)).over(running), F.lit(2))
    rows = rows.withColumn("free", free).withColumn("slack", F.least(F.lit(history), F.floor(F.col("free") / 2)))
    rows = rows.withColumn("span", F.col("free") - F.col("slack"))
    number = F.floor(F.greatest(F.col("end") - 1, F.lit(0)) / F.col("span"))
    early = number * F.col("span") - F.col("start")
    rows = rows.withColumn("window", 2 * number + F.when(early > F.col("slack"), 0).otherwise(1))
    rows = rows.withColumn("window", F.when(system, F.lit(None)).otherwise(F.col("window")))
    rows = rows.withColumn("window", F.coalesce("window", F.lead("window").over(running), F.lit(0)))

    own = F.sum(F.when(system, 0).otherwise(F.col("tokens")))
    windows = rows.groupBy("conv_id", "window", "free", "slack", "span").agg(F.min("start").alias("from"), own.alias("own"))
    windows = windows.withColumn("room", F.least("slack", F.col("free") - F.col("own")))
    # A turn can be history of windows that begin within the slack after it: it is sent to the spans where these begin.
    reached = F.sequence(F.floor(F.col("start") / F.col("span")), F.floor((F.col("start") + F.col("slack")) / F.col("span")))
    later = rows.where(~system).select("conv_id", "place", "role", "turn_text", "start", F.explode(reached).alias("near")).alias("t").join(
        windows.withColumn("near", F.floor(F.col("from") / F.col("span"))).alias("w"),
        F.col("t.conv_id").eqNullSafe(F.col("w.conv_id")) & (F.col("t.near") == F.col("w.near"))
        & (F.col("from") > F.col("start")) & (F.col("from") - F.col("start") <= F.col("room")))
    later = later.select("w.conv_id", "window", "place", "role", "turn_text")
    first = rows.where(system).select("conv_id", "place", "role", "turn_text").alias("s")
    heads = windows.where("from > 0").alias("w").join(first, F.col("s.conv_id").eqNullSafe(F.col("w.conv_id"))).select(
        "w.conv_id", "w.window", "place", "role", "turn_text", F.lit(True).alias("again"))
    columns = ["conv_id", "window", "place", "role", "turn_text"]
    placed = rows.select(*columns, F.lit(False).alias("again")).unionByName(
        later.select(*columns, F.lit(True).alias("again"))).unionByName(heads)

    inside = W.partitionBy("conv_id", "window").orderBy("place")
    head = F.length("role") + F.length(F.regexp_replace("role", r"[^\\<|]", "")) + 4
    at = F.sum(F.length("turn_text")).over(inside) - F.length("turn_text")
    target = F.struct((at + head).alias("start"), (F.length("turn_text") - head - len(END)).alias("length"))
    placed = placed.withColumn("target", F.when((F.col("role") == "assistant") & ~F.col("again"), target))
    parts = F.array_sort(F.collect_list(F.struct("place", "turn_text", "target")))
    out = placed.groupBy("conv_id", "window").agg(parts.alias("parts"), F.count_if("again").alias("repeated"))
    return out.select("conv_id", "window", F.array_join("parts.turn_text", "").alias("text"), "repeated",
                      F.filter("parts.target", lambda t: t.isNotNull()).alias("targets"))


def read_back(windows: DataFrame) -> DataFrame:
    """Digest each conversation from its windows alone: its turns, its targets and the size of all windows."""
    turns = F.slice(F.split("text", r"<\|end\|>"), F.col("repeated").cast("int") + 1,
                    F.greatest(F.size(F.split("text", r"<\|end\|>")) - 1 - F.col("repeated").cast("int"), F.lit(0)))
    plain = F.transform(turns, lambda t: F.concat(
        unescaped(F.substring_index(F.substr(t, F.lit(3)), "|>", 1)), F.lit("\n"),
        unescaped(F.substr(t, F.instr(t, "|>") + 2)), F.lit("\n")))
    learnt = F.transform("targets", lambda t: unescaped(F.substr(F.col("text"), (t["start"] + 1).cast("int"), t["length"].cast("int"))))
    each = windows.select("conv_id", "window", F.size(turns).alias("n"), F.array_join(plain, "").alias("turns"),
                          F.array_join(learnt, "").alias("learnt"), F.length("text").alias("chars"))
    joined = each.groupBy("conv_id").agg(
        F.sum("n").cast("bigint").alias("n_turns"), F.sum("chars").cast("bigint").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "turns", "learnt"))).alias("all"))
    learnt = F.array_join("all.learnt", "")
    return joined.select("conv_id", "n_turns", F.sha2(F.array_join("all.turns", ""), 256).alias("turns_sha256"),
                         F.length(learnt).cast("bigint").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                         "formatted_chars")
