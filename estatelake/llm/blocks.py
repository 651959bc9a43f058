"""Corpus-wide facts about hashed keys, delivered to the texts that hold them.

Texts are dealt into blocks of bounded size. Each block sends the distinct keys it holds (word windows, shingles,
byte contexts), sorted and packed, to parts that each own a range of hash values. A part combines what all blocks say
about a key and answers every block in the order it asked. A key costs one entry per block however often it occurs,
so no key, source or group of copies can overload a task, and only a few bytes per key are shuffled.

A block is worked on again in each step, from its texts and the answers so far. Spark reuses one shuffle of the texts
for all steps of a job. Nothing depends on the order of rows in a block, so recomputed tasks ask the same questions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.llm.words import text_bytes
from estatelake.session import shared_dir, ship_code

BLOCK_BYTES = 8 << 20
NO_ID = np.iinfo(np.int64).max
PACKED = "_part int, _block int, step int, keys binary, facts binary"
ANSWERS = "_block int, _part int, step int, answer binary"


def pack(values: np.ndarray) -> bytes:
    """Compress unsigned numbers, most of them small: one run of bytes per byte position."""
    n = len(values)
    planes = values.astype("<u8", copy=False).view(np.uint8).reshape(n, 8).T
    width = max((i + 1 for i in range(8) if planes[i].any()), default=0)
    body = pa.compress(np.ascontiguousarray(planes[:width]).tobytes(), "zstd", asbytes=True) if n and width else b""
    return np.array([n, width], "<u8").tobytes() + body


def unpack(packed: bytes) -> np.ndarray:
    n, width = (int(x) for x in np.frombuffer(packed, "<u8", 2))
    planes = np.zeros((n, 8), np.uint8)
    if n and width:
        body = pa.decompress(packed[16:], n * width, "zstd", asbytes=True)
        planes[:, :width] = np.frombuffer(body, np.uint8).reshape(width, n).T
    return planes.reshape(-1).view("<u8")


@dataclass
class Block:
    """Texts of one block inside a task. ``ids`` has the largest number for a null id."""

    table: pa.Table
    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(table: pa.Table) -> "Block":
        ids = table["id"].combine_chunks().fill_null(NO_ID) if table.num_rows else pa.array([], pa.int64())
        return Block(table, np.asarray(ids, np.int64), *text_bytes(table["text"]))


@dataclass
class Question:
    """One key per item of a block. ``facts``: what the block adds to what is known of the key, 1 if None."""

    keys: np.ndarray
    facts: np.ndarray | None = None


@dataclass
class Blocks:
    """``frame``: _block, id, text and ``row``, a struct of the other columns."""

    frame: DataFrame
    count: int
    columns: list[str]

    @property
    def filter_bits(self) -> int:
        """Bits of a hash that tell a block's keys from all others, but for one in some hundred."""
        return min(64, 31 + math.ceil(math.log2(self.count + 1)))


def in_blocks(docs: DataFrame, id_column: str, text_column: str, block_bytes: int = BLOCK_BYTES) -> Blocks:
    """Deal ``docs`` into blocks of about ``block_bytes`` of text, rows of one id together."""
    shared_dir(docs.sparkSession)
    ship_code()
    size = docs.agg(F.sum(F.octet_length(F.col(text_column).cast("string")))).first()[0] or 0
    count = max(1, math.ceil(size / block_bytes))
    others = [c for c in docs.columns if c not in (id_column, text_column)]
    ident, text = F.col(id_column).cast("bigint"), F.col(text_column).cast("string")
    block = F.pmod(F.xxhash64(ident, F.when(ident.isNull(), text)), F.lit(count)).cast("int")
    frame = docs.select(
        block.alias("_block"), ident.alias("id"), text.alias("text"),
        F.struct(*(F.col(f"`{c}`") for c in others)).alias("row") if others else F.struct(F.lit(0).alias("none")).alias("row"),
    )
    return Blocks(frame.repartition(F.col("_block")), count, others)


def ask(blocks: Blocks, answers: DataFrame | None, question: Callable[[Block, dict], Question], step: int, how: str,
        bits: int = 64, value: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Combine the facts about each key over all blocks; see ``replies`` for reading the result.

    ``how``: ``sum`` gives each key's total, ``repeated`` whether the total is over one, ``first`` whether the
    smallest fact is the block's own; ``census`` is ``sum`` with numbers on all keys for ``summary``. With fewer
    ``bits`` different keys may be taken as one, never equal ones as two. ``value`` turns the distinct keys of a part
    and their totals into what is told instead of the totals; keys that are equal in their first 32 bits meet there.
    """
    count = blocks.count
    low = how == "first"

    def packed(block: Block, known: dict) -> pa.Table:
        asked = question(block, known)
        keys, facts = own_facts(asked, bits, low)
        if how == "repeated":
            facts = np.minimum(facts, np.uint64(2))
        part = ((keys >> np.uint64(bits - 32)) * np.uint64(count)) >> np.uint64(32)
        to = np.arange(count, dtype=np.uint64) if how == "census" else np.unique(part)
        mine = block.table["_block"][0].as_py()
        rows = [(int(p), mine, step, pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(facts[a:b]))
                for p, a, b in zip(to, np.searchsorted(part, to), np.searchsorted(part, to, "right"))]
        return as_table(rows, [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()], PACKED)

    def combined(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(x), dtype=np.uint64) for x in table["keys"].to_pylist()]
        ends = np.cumsum([len(x) for x in keys])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        facts = np.concatenate([unpack(x) for x in table["facts"].to_pylist()])
        if low:
            least = np.full(len(distinct), np.uint64(2**64 - 1))
            np.minimum.at(least, place, facts)
            reply = least[place] == facts
        else:
            totals = np.bincount(place, facts.astype(np.float64), len(distinct)).astype(np.uint64)
            reply = (value(distinct, totals) if value else totals > 1 if how == "repeated" else totals)[place]
        blobs = [pack(x) for x in np.split(reply.astype(np.uint64), ends[:-1])]
        if how == "census":
            about = np.array([np.count_nonzero(totals), totals.sum()], "<u8").tobytes()
            blobs = [about + x for x in blobs]
        return pa.table({"_block": table["_block"], "_part": table["_part"], "step": table["step"],
                         "answer": pa.array(blobs, pa.binary())})

    sent = finish(blocks, answers, packed, PACKED)
    return sent.groupBy("_part").applyInArrow(combined, ANSWERS)


def own_facts(asked: Question, bits: int, low: bool) -> tuple[np.ndarray, np.ndarray]:
    """The block's distinct keys in order, with the sum (or the least) of the facts about each."""
    keys = asked.keys >> np.uint64(64 - bits)
    if asked.facts is None:
        keys, facts = np.unique(keys, return_counts=True)
        return keys, facts.astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    keys, facts = keys[order], asked.facts[order].astype(np.uint64)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if len(keys):
        facts = (np.minimum if low else np.add).reduceat(facts, first)
    return keys[first], facts


def replies(keys: np.ndarray, known: dict, step: int, bits: int = 64) -> np.ndarray:
    """The answer of a step for every item of the question, given the same keys again."""
    if not len(keys):
        return np.zeros(0, np.uint64)
    _, place = np.unique(keys >> np.uint64(64 - bits), return_inverse=True)
    return told(known, step)[place]


def told(known: dict, step: int) -> np.ndarray:
    """The answers of a step in the order of the block's distinct keys."""
    return np.concatenate([unpack(x) for x in known[step]])


def summary(known: dict, step: int) -> tuple[int, int]:
    """Of a ``census``: how many different keys have a total above 0, and the sum of all totals. Ends the census:
    after it, the step's answers are read like those of ``sum``."""
    heads = [np.frombuffer(x, "<u8", 2) for x in known[step]]
    known[step] = [x[16:] for x in known[step]]
    return sum(int(h[0]) for h in heads), sum(int(h[1]) for h in heads)


def as_table(rows: list[tuple], kinds: list, schema: str) -> pa.Table:
    names = [x.split()[0] for x in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [[] for _ in names]
    return pa.table({n: pa.array(list(c), k) for n, c, k in zip(names, columns, kinds)})


def finish(blocks: Blocks, answers: DataFrame | None, work: Callable[[Block, dict], pa.Table], schema) -> DataFrame:
    """Run ``work`` on each block with the answers it got, by step."""
    if answers is None:
        return blocks.frame.groupBy("_block").applyInArrow(lambda t: work(Block.of(t), {}), schema)

    def joined(texts: pa.Table, told: pa.Table) -> pa.Table:
        rows = sorted(zip(told["step"].to_pylist(), told["_part"].to_pylist(), told["answer"].to_pylist()))
        known: dict = {}
        for step, _, answer in rows:
            known.setdefault(step, []).append(answer)
        return work(Block.of(texts), known)

    return blocks.frame.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(joined, schema)


def restored(out: DataFrame, docs: DataFrame, id_column: str, text_column: str, **more) -> DataFrame:
    """The columns of ``docs`` in their order, from a frame of id, text and row, and ``more`` columns after them."""
    own = {id_column: F.col("id").cast(docs.schema[id_column].dataType), text_column: F.col("text")}
    columns = [own[c] if c in own else F.col("row").getField(c) for c in docs.columns]
    clash = set(docs.columns) & set(more)
    if clash:
        raise ValueError(f"the input already has columns named {sorted(clash)}")
    return out.select(*(c.alias(name) for c, name in zip(columns, docs.columns)),
                      *(c.alias(name) for name, c in more.items()))
