"""Repairs the structure of conversations at the least cost.

Turns of a conversation should run: at most one system turn, then user and assistant in turn, ending with an assistant.
Blank and repeated turns must go. What is missing can be inserted, and a turn can change its role. Which edits are
cheapest is a lightest derivation: an item says "the turns from here on can be repaired after this role", with the cost
and the letters of the edits as its weight, and each edit deduces an item from a later one. Items leave an agenda
lightest first, so the first weight that an item leaves with is its best, and the search ends with the first turn's item.

Long conversations are cut into stretches. Each gets the best edits for every pair of roles before and after it, and
neighbouring stretches are joined pair by pair, so that the work grows hardly faster than the number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from estatelake.llm.scratch import Scratch
from estatelake.session import ship_code

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: The role that must follow each role; before the first turn ("") a system turn may come too.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
STRETCH = 200
BATCH_ROWS = 10_000
SPACE = r"[\x20\x09-\x0D]"

# A turn as one character: its role's initial ("o" for any other role), in capitals if the text is cut off. A turn that
# must go has a digit instead, and each further copy of a turn is "+".
GONE = {"1": "s", "2": "u", "3": "a", "0": "o"}

Weight = tuple[int, str]


def lightest(turns: str, ends: Iterable[str], goal: str | None = None) -> dict[str, Weight]:
    """The cheapest edits of ``turns`` after each role (or after ``goal`` alone), so that one of ``ends`` comes last.

    Returns cost and letters: K keeps, R changes the role, D deletes, I inserts. Of edits that cost the same, the first
    in alphabetical order count.
    """
    n, best = len(turns), {}
    # Edits only add cost or turns, so with both in front the weight of a derived item is always greater.
    agenda = [(0, 0, "", end) for end in ends]
    agenda.sort()
    while agenda:
        cost, done, audit, role = heappop(agenda)
        if (done, role) in best:
            continue
        best[done, role] = cost, audit
        if done == n and role == goal:
            break
        for before, follows in NEXT.items():
            if follows == role and (done, before) not in best:
                heappush(agenda, (cost + INSERT, done, "I" + audit, before))
        if done == n:
            continue
        turn = turns[n - done - 1]
        heappush(agenda, (cost + DELETE, done + 1, "D" + audit, role))
        if turn in GONE or turn == "+":
            continue
        extra = TRUNCATED if turn.isupper() else 0
        own = turn.lower()
        for before, follows in NEXT.items():
            if own == role and (follows == role or own == "s" and not before):
                heappush(agenda, (cost + extra, done + 1, "K" + audit, before))
            if follows == role:
                heappush(agenda, (cost + extra + REROLE, done + 1, "R" + audit, before))
    return {role: best[n, role] for role in NEXT if (n, role) in best}


def joined(left: dict[tuple[str, str], Weight], right: dict[tuple[str, str], Weight]) -> dict[tuple[str, str], Weight]:
    """The best edits of two neighbouring stretches for each pair of roles before and after them.

    Edits with equal letters pass the same roles, so of two equally cheap ones neither begins with the other. Their order
    is thus the same whatever follows.
    """
    out: dict[tuple[str, str], Weight] = {}
    for (before, middle), (cost, audit) in left.items():
        for (after, end), (more, rest) in right.items():
            if middle == after:
                weight = cost + more, audit + rest
                out[before, end] = min(out.get((before, end), weight), weight)
    return out


def cheapest_edits(turns: str, stretch: int = STRETCH) -> Weight:
    """Cost and letters of the edits that repair a whole conversation."""
    if len(turns) <= stretch:
        return lightest(turns, ENDS, "")[""]
    tables = []
    for at in range(0, len(turns), stretch):
        part = turns[at : at + stretch]
        tables.append({(before, end): w for end in NEXT for before, w in lightest(part, [end]).items()})
    while len(tables) > 1:
        pairs = [joined(*tables[i : i + 2]) for i in range(0, len(tables) - 1, 2)]
        tables = pairs + tables[2 * len(pairs):]
    return min(tables[0]["", end] for end in ENDS if ("", end) in tables[0])


def illegal_pairs(turns: str) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    roles: list[str] = []
    for turn in turns:
        roles.append(roles[-1] if turn == "+" else GONE.get(turn, turn).lower())
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def repaired_turns(parts: list[dict], audit: str) -> Iterator[tuple[str, int | None, str | None]]:
    """Edit, place in the stored turns (None: inserted) and new role (None: as it was) of each turn that stays."""
    places = (place for part in parts for place in own_places(part["pos"], part["turns"]))
    last = ""
    for edit in audit:
        if edit == "I":
            last = NEXT[last]
            yield edit, None, ROLES[last]
            continue
        turn, place = next(places)
        if edit == "R":
            last = NEXT[last]
            yield edit, place, ROLES[last]
        elif edit == "K":
            last = turn.lower()
            yield edit, place, None


def own_places(first: int, turns: str) -> Iterator[tuple[str, int]]:
    place = first - 1
    for turn in turns:
        place += turn != "+"
        yield turn, place


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            yield from batch.slice(at, 1000).to_pylist()


@dataclass
class Repair:
    """``conversations``: conv_id, faults found, cost and edits. ``turns``: conv_id, place, role, text and edit."""

    conversations: DataFrame
    turns: DataFrame


def in_order(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """The distinct turns, numbered in order (``pos``), each with its number of copies, faults and character."""
    distinct = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("n")).withColumn("digest", F.md5("text"))
    # Where each text first stands; joined by its turn too, so that a text repeated often is spread over tasks.
    firsts = distinct.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("least")).select(
        F.struct("conv_id", "role", "digest", F.col("least.turn").alias("turn")).alias("key"), F.lit(True).alias("first"))
    found = distinct.withColumn("key", F.struct("conv_id", "role", "digest", "turn")).join(firsts, "key", "left").drop("key")
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    is_blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut_off = ~F.col("text").rlike(rf"[.!?]{SPACE}*\z")
    stays = ~is_blank & F.col("first").isNotNull()
    one = F.when(~stays, F.translate(initial, "suao", "1230")).when(cut_off, F.upper(initial)).otherwise(initial)
    order = ["conv_id", "turn", "role", "digest"]
    return scratch.keep(
        found.select("conv_id", "turn", "role", "text", "digest",
                     F.concat(one, F.repeat(F.lit("+"), (F.col("n") - 1).cast("int"))).alias("letters"),
                     F.when(is_blank, F.col("n")).otherwise(0).alias("blank"),
                     F.when(is_blank, 0).otherwise(F.col("n") - F.when(stays, 1).otherwise(0)).alias("duplicate"),
                     F.when(stays & cut_off, 1).otherwise(0).alias("truncated"))
        .repartitionByRange(*order).sortWithinPartitions(*order).drop("digest").withColumn("pos", F.monotonically_increasing_id()))


def repair(turns: DataFrame, scratch: Scratch) -> Repair:
    """Repair all conversations of ``turns`` (conv_id, turn, role, text); results read tables in ``scratch``.

    Turns are taken by ``turn``, nulls first; equal ones by role, then by a digest of the text. A null role or text counts
    as one space, and so the turn as blank. A conversation without turns has no row. Rows with a null conv_id are one
    conversation. Costs: role change 2, deletion 3, insertion of an empty turn 2, keeping a text without end mark 1.

    Each turn has one fault at most: ``blank``, else ``duplicate`` (role and text seen before), else ``truncated``.
    ``gaps`` counts numbers missing between the least and greatest turn, ``illegal`` neighbours in wrong order.
    """
    ship_code()
    given = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(
        F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    ordered = in_order(given, scratch)
    counts = ["blank", "duplicate", "truncated"]
    # Rows of one written file follow each other, so a conversation is gathered by file first.
    parts = ordered.groupBy("conv_id", F.shiftright("pos", 33).alias("file")).agg(
        F.min("pos").alias("pos"), F.array_sort(F.collect_list(F.struct("pos", "letters"))).alias("rows"),
        F.min("turn").alias("first"), F.max("turn").alias("last"), F.size(F.collect_set("turn")).alias("numbers"),
        *(F.sum(c).alias(c) for c in counts))
    whole = parts.withColumn("turns", F.concat_ws("", F.transform("rows", lambda r: r["letters"]))).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "turns", "first", "last", "numbers"))).alias("parts"),
        *(F.sum(c).alias(c) for c in counts))

    schema = T.StructType([ordered.schema["conv_id"], *T.StructType.fromDDL(
        "place long, edit string, pos long, role string, gaps long, blank long, duplicate long, truncated long, "
        "illegal long, cost long, audit string")])
    arrow = to_arrow_schema(schema)

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for c in rows_of(batches):
                letters = "".join(p["turns"] for p in c["parts"])
                cost, audit = cheapest_edits(letters)
                yield (c["conv_id"], 0, None, None, None, missing_numbers(c["parts"]), *(c[k] for k in counts),
                       illegal_pairs(letters), cost, audit)
                for place, (edit, pos, role) in enumerate(repaired_turns(c["parts"], audit), 1):
                    yield c["conv_id"], place, edit, pos, role, *[None] * 7

        return in_batches(rows(), arrow)

    edits = scratch.keep(whole.mapInArrow(edited, schema))
    texts = ordered.select("pos", F.col("role").alias("own"), "text")
    return Repair(
        edits.where("place = 0").select("conv_id", "gaps", *counts, "illegal", "cost", "audit"),
        edits.where("place > 0").join(texts, "pos", "left").select(
            "conv_id", "place", F.coalesce("role", "own").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"))


def missing_numbers(parts: list[dict]) -> int:
    numbered = [p for p in parts if p["numbers"]]
    if not numbered:
        return 0
    shared = sum(a["last"] == b["first"] for a, b in zip(numbered, numbered[1:]))
    return numbered[-1]["last"] - numbered[0]["first"] + 1 - sum(p["numbers"] for p in numbered) + shared


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cost and edits per conversation, and the SHA-256 of its repaired ``role:text`` lines.

    ``conversations`` may name ids (conv_id) to report even if they have no turns: zeros, no edits, an empty text's hash.
    See :func:`repair` for the rules. A hash must be fed in order, so the repaired texts of one conversation stream
    through one task; they are never held there together.
    """
    scratch = Scratch(turns.sparkSession)
    fixed = repair(turns, scratch)
    summary = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    lines = fixed.turns.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    rows = fixed.conversations.withColumn("place", F.lit(0).cast("long")).unionByName(lines, allowMissingColumns=True)
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("place", F.lit(-1).cast("long")),
                                allowMissingColumns=True)
    schema = T.StructType([rows.schema["conv_id"], *(rows.schema[c] for c in summary), T.StructField("repaired_sha256", T.StringType())])
    arrow = to_arrow_schema(schema)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            current = None
            for row in rows_of(batches):
                if current is None or row["conv_id"] != current[0]:
                    if current:
                        yield *current, digest.hexdigest()
                    current, digest = (row["conv_id"], *[0] * 6, ""), hashlib.sha256()
                if row["place"] == 0:
                    current = row["conv_id"], *(row[c] for c in summary)
                elif row["place"] > 0:
                    digest.update(("\n" * (row["place"] > 1) + row["line"]).encode())
            if current:
                yield *current, digest.hexdigest()

        return in_batches(reports(), arrow)

    out = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(hashed, schema).checkpoint()
    scratch.clear()
    return out
