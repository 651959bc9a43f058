"""Find benchmark items in documents, also with words changed, left out or put in.

An item and a window of a document are embedded by the same random walk: at each step it notes the word it stands on
and moves on or stays, as a random bit of step and word says. Few edits leave most notes equal, so edit distance turns
into Hamming distance (the embedding of Chakraborty, Goldenberg and Koucký). Each repetition compares a sample of
notes. How many repetitions reach the wanted recall is measured for each size of items, with copies that have as many
edits as allowed. The edit distance of every match is then computed exactly.

Two walks drift apart with every edit that they pass and meet again some steps later. Scattered edits thus leave most of
the first notes equal, and edits in one place the notes of steps elsewhere, so repetitions take turns between the first
steps and all of them.

A window is walked only if it holds enough of the items' word pairs: an edit breaks at most two, so windows with fewer
cannot be close to any item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.llm.words import mixed, slices, split_words, stretch_hashes, text_bytes
from estatelake.session import ship_code
from estatelake.sources.tables import read_table

EDIT_PERCENT = 20
RECALL = 0.98
MOST_REPETITIONS = 60
NOTES = 2
FIRST_STEPS = 20
TRIALS = 1000
ITEMS_AT_ONCE = 5000
LEAK = "array<struct<item_id:bigint,first_word:bigint,edits:bigint>>"


@dataclass
class SizeClass:
    """Items of about one size. ``width``: words of the shortest, the size of the windows walked."""

    width: int
    edits: int
    items: np.ndarray
    keys: list[np.ndarray]  # by repetition, sorted
    owners: list[np.ndarray]


def walk(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, repetition: int) -> np.ndarray:
    """Hash of the notes that a repetition samples of the walk from each start; after ``width`` words or its end it notes 0."""
    rng = np.random.default_rng([width, repetition])
    steps = 2 * width if repetition % 2 else min(2 * width, FIRST_STEPS)
    sampled = set(rng.choice(steps, min(NOTES, steps), replace=False).tolist())
    salts = rng.integers(1, 2**63, steps, dtype=np.uint64)
    at, end, out = starts.copy(), np.minimum(starts + width, ends), np.zeros(len(starts), np.uint64)
    for step in range(max(sampled) + 1):
        inside = at < end
        word = np.where(inside, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0))
        if step in sampled:
            out = mixed(out * np.uint64(31) + word + np.uint64(1))
        at += (inside & ((((word ^ salts[step]) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(63)) > 0)).astype(np.int64)
    return out


@lru_cache(maxsize=1000)
def repetitions(width: int, edits: int, recall: float = RECALL) -> int:
    """Repetitions after which ``recall`` of random items of ``width`` words have met a copy with ``edits`` edits.

    In one copy of four the edits follow each other.
    """
    rng = np.random.default_rng([width, edits])
    size = 2 * width + 1
    items = rng.integers(1, 2**63, (TRIALS, size), dtype=np.uint64)
    copies = np.zeros_like(items)
    for trial, (item, copy) in enumerate(zip(items, copies)):
        kind = np.full(width, -1)
        run = rng.integers(0, width - edits + 1) + np.arange(edits)
        kind[run if trial % 4 == 0 else rng.choice(width, edits, replace=False)] = rng.integers(0, 3, edits)
        other = rng.integers(1, 2**63, width, dtype=np.uint64)
        # Left out, replaced, or followed by another word; what comes after the item stands behind the copy.
        own = [w for i, k in enumerate(kind) for w in ((item[i],), (), (other[i],), (item[i], other[i]))[k + 1]]
        copy[:] = np.concatenate([np.array(own, np.uint64), rng.integers(1, 2**63, size, dtype=np.uint64)])[:size]
    starts = np.arange(TRIALS) * size
    met = np.zeros(TRIALS, bool)
    for done in range(MOST_REPETITIONS):
        met |= walk(items.ravel(), starts, starts + width, width, done) == walk(copies.ravel(), starts, starts + size, width, done)
        if met.mean() >= recall:
            return done + 1
    return MOST_REPETITIONS


def edit_distances(items: np.ndarray, lengths: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Edits between each item and the nearest beginning of its window; rows are padded with 0 and 1."""
    span = np.arange(windows.shape[1] + 1)
    row = np.tile(span, (len(items), 1))
    out = np.where(lengths == 0, 0, np.iinfo(np.int64).max)
    for i in range(items.shape[1]):
        change = row[:, :-1] + (windows != items[:, i : i + 1])
        new = np.concatenate([np.full((len(items), 1), i + 1), np.minimum(change, row[:, 1:] + 1)], 1)
        row = np.minimum.accumulate(new - span, 1) + span
        out = np.where(lengths == i + 1, row.min(1), out)
    return out


class Items:
    """A block of benchmark items, ready to be looked for."""

    def __init__(self, rows: list[tuple[int, str]], edit_percent: int) -> None:
        data, offsets = text_bytes(pa.array([t for _, t in rows], pa.string()))
        words = split_words(data, offsets, fold_case=True)
        self.ids, self.hash, self.length = [i for i, _ in rows], words.hash, words.counts()
        self.first = np.searchsorted(words.row, np.arange(len(rows)))
        self.edits = self.length * edit_percent // 100
        self.pairs = np.unique(words.windows(2)[1])
        self.classes, size = [], 1
        while size <= self.length.max(initial=0):
            after = max(size + 1, size * 3 // 2)
            if len(own := np.flatnonzero((self.length >= size) & (self.length < after))):
                width = int(self.length[own].min())
                rounds = repetitions(width, width * edit_percent // 100)
                keys = [walk(self.hash, self.first[own], self.first[own] + width, width, r) for r in range(rounds)]
                order = [np.argsort(k, kind="stable") for k in keys]
                self.classes.append(SizeClass(width, int(self.edits[own].max()), own,
                                              [k[o] for k, o in zip(keys, order)], [own[o] for o in order]))
            size = after

    def found(self, hashes: np.ndarray, row: np.ndarray) -> list[tuple[int, int, int]]:
        """First word, item and edits of every match in the texts that ``row`` tells apart."""
        n = len(hashes)
        if not n:
            return []
        known = np.zeros(n + 1, np.int64)
        known[1:n] = np.isin(stretch_hashes(hashes, np.arange(n - 1), 2), self.pairs) & (row[1:] == row[:-1])
        sums = np.cumsum(known)
        ends = np.searchsorted(row, row, "right")
        matches = []
        for c in self.classes:
            starts = np.arange(n)
            held = sums[np.minimum(starts + c.width + c.edits, ends) - 1] - sums[starts]
            starts = np.flatnonzero((held >= c.width - 1 - 2 * c.edits) & (ends - starts >= c.width - c.edits))
            pairs = []
            for r in range(len(c.keys) if len(starts) else 0):
                keys = walk(hashes, starts, ends[starts], c.width, r)
                a, b = np.searchsorted(c.keys[r], keys), np.searchsorted(c.keys[r], keys, "right")
                hit = np.flatnonzero(b > a)
                times = (b - a)[hit]
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                pairs.append(np.stack([np.repeat(starts[hit], times), c.owners[r][np.repeat(a[hit], times) + nth]], 1))
            if pairs:
                matches += self.verified(hashes, ends, np.unique(np.concatenate(pairs), axis=0))
        return matches

    def verified(self, hashes: np.ndarray, ends: np.ndarray, pairs: np.ndarray) -> list[tuple[int, int, int]]:
        out = []
        for part in range(0, len(pairs), 2000):
            at, item = pairs[part : part + 2000].T
            length, edits = self.length[item], self.edits[item]
            i, j = np.arange(length.max()), np.arange((length + edits).max())
            own = np.where(i < length[:, None], self.hash[np.minimum(self.first[item][:, None] + i, len(self.hash) - 1)], 0)
            place = at[:, None] + j
            window = np.where(place < ends[at][:, None], hashes[np.minimum(place, len(hashes) - 1)], np.uint64(1))
            distance = edit_distances(own, length, window)
            for k in np.flatnonzero(distance <= edits):
                out.append((int(at[k]), int(item[k]), int(distance[k])))
        return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_id: str = "item_id",
               item_text: str = "text", edit_percent: int = EDIT_PERCENT) -> DataFrame:
    """Add ``leaks`` to ``docs``: the benchmark items that each text holds, with first word and number of edits.

    An item is held if a stretch of the text is at most ``edit_percent`` percent of the item's words away from it, in
    words changed, left out or put in; A-Z count as a-z. Of several places the nearest counts, then the first. Items
    pass through the driver in blocks of ``ITEMS_AT_ONCE``, each compared with all documents.

    Null and empty texts hold nothing, and items without words are nowhere. Every row gets its own list.
    """
    ship_code()
    if "leaks" in docs.columns:
        raise ValueError("the input already has a column named leaks")
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                         F.col(text_column).cast("string").alias("text"), F.lit(None).cast(LEAK).alias("leaks"))
    rows = benchmark.select(F.col(item_id).cast("bigint"), F.col(item_text).cast("string")).where(
        F.col(item_text).isNotNull()).distinct().toLocalIterator()
    for block in batched(rows, ITEMS_AT_ONCE):
        packed = packed.mapInArrow(searcher(Items([tuple(r) for r in block], edit_percent)), packed.schema)
    return packed.select("row.*", F.coalesce("leaks", F.array().cast(LEAK)).alias("leaks"))


def searcher(items: Items):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            leaks = [x or [] for x in batch.column("leaks").to_pylist()]
            for a, b in slices(offsets):
                words = split_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], fold_case=True)
                firsts = np.searchsorted(words.row, np.arange(b - a))
                best: dict = {}
                for at, item, edits in items.found(words.hash, words.row):
                    row = int(words.row[at])
                    best[row, item] = min(best.get((row, item), (edits, at)), (edits, at))
                for (row, item), (edits, at) in sorted(best.items()):
                    leaks[a + row].append({"item_id": items.ids[item], "first_word": at - int(firsts[row]), "edits": edits})
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(leaks, pa.list_(pa.struct(
                    [("item_id", pa.int64()), ("first_word", pa.int64()), ("edits", pa.int64())])))],
                ["row", "text", "leaks"])

    return searched


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds: document, item, place and number of edits."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
