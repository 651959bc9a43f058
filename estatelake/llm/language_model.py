"""Score texts by prediction by partial matching: a trie of byte contexts, learnt from the corpus itself.

The model predicts each byte of a text, and its end, from the bytes before it. It looks for the longest context in
which the byte was seen; each context passed on the way costs the chance of an escape (as likely as its number of
different next bytes), and bytes that a longer context would have predicted no longer count in a shorter one.

Contexts are keys that begin with the latest byte, so all contexts with the same last two bytes lie together. One part
holds them all and can follow escapes down to length two. Shorter contexts fit a table of 256 x 256 counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm import blocks as B
from estatelake.llm.words import mixed, slices, split_words
from estatelake.session import ship_code
from estatelake.sources.tables import read_table

CONTEXT_BYTES = 5  # with the byte itself and a hash of the last two, what fits 64 bits
KEY_BITS = 8 * (CONTEXT_BYTES + 1)
END = 0xFF  # never part of UTF-8: the end of a text, and what comes before its first byte
END_WORD = np.uint64(0x5EED0FE2D)
PRECISION = 1 << 12  # code lengths are told in this fraction of a bit
PRIOR = 0.1
SCORES = ("id bigint, learnt boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
          "score double")


def with_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts, each followed by its end, and the new offsets."""
    return np.insert(data, offsets[1:], END), offsets + np.arange(len(offsets))


def contexts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte and end: a hash of the two bytes before, then the bytes before (latest first), then itself."""
    since = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys = np.zeros(len(data), np.uint64)
    for back in range(1, CONTEXT_BYTES + 1):
        before = np.full(len(data), END, np.uint8)
        before[back:] = np.where(since[back:] >= back, data[:-back], END) if len(data) > back else before[back:]
        keys = (keys << np.uint64(8)) | before
        if back == 2:
            spread = PAIR_HASHES[keys.astype(np.int64)]
    return (spread << np.uint64(KEY_BITS)) | (keys << np.uint64(8)) | data


PAIR_HASHES = mixed(np.arange(65536, dtype=np.uint64)) >> np.uint64(KEY_BITS)


def code_lengths(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Bits that the model needs for the last byte of each key.

    ``keys``: all contexts and next bytes that share their last two bytes with one of them; ``counts``: how often each
    was learnt; ``pairs``: counts of each byte after each byte.
    """
    keys = keys & np.uint64((1 << KEY_BITS) - 1)
    symbol = (keys & np.uint64(255)).astype(np.int64)
    seen_before = np.zeros(len(keys), np.int64)  # different bytes that longer contexts predict, no longer in question
    weight_before = np.zeros(len(keys))  # what those count in the present context
    bits, open_ = np.zeros(len(keys)), np.ones(len(keys), bool)
    for length in range(CONTEXT_BYTES, -1, -1):
        if length >= 2:
            context = keys >> np.uint64(8 * (CONTEXT_BYTES - length + 1))
            grams, gram = np.unique((context << np.uint64(8)) | symbol.astype(np.uint64), return_inverse=True)
            number = np.bincount(gram, counts, len(grams))
            _, place = np.unique(grams >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(place, number), np.bincount(place, number > 0)
            own, total, kinds = number[gram], total[place][gram], kinds[place][gram]
            shorter = (((context >> np.uint64(8)) << np.uint64(8)) | symbol.astype(np.uint64))
            if length > 2:
                below, at = np.unique(shorter, return_inverse=True)
                less = np.bincount(at, counts, len(below))[at]
            else:
                less = pairs[(keys >> np.uint64(KEY_BITS - 8)).astype(np.int64), symbol]
            first = np.zeros(len(grams), np.int64)
            first[gram] = np.arange(len(keys))
            weight_next = np.bincount(place, np.where(number > 0, less[first], 0))[place][gram]
        elif length == 1:
            last = (keys >> np.uint64(KEY_BITS - 8)).astype(np.int64)
            own, total, kinds = pairs[last, symbol], pairs.sum(1)[last], (pairs > 0).sum(1)[last]
            weight_next = ((pairs > 0) @ pairs.sum(0))[last]
        else:
            every = pairs.sum(0)
            own, total, kinds = every[symbol], np.full(len(keys), every.sum()), np.full(len(keys), (every > 0).sum())
            weight_next = np.zeros(len(keys))
        room = (total - weight_before) + (kinds - seen_before)
        hit, miss = open_ & (own > 0), open_ & (own == 0) & (kinds > seen_before)
        bits[hit] -= np.log2(own[hit] / room[hit])
        bits[miss] -= np.log2((kinds - seen_before)[miss] / room[miss])
        open_ &= own == 0
        seen_before, weight_before = kinds, weight_next
    bits[open_] += np.log2(256 - seen_before[open_])
    return np.rint(bits * PRECISION).astype(np.uint64)


def looked_up(keys: np.ndarray, among: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` of each of ``keys``, all of which are in the sorted ``among``: by a hash table, then by search."""
    size = max(4, int(len(among)).bit_length() + 2)
    slot = lambda x: ((x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - size)).astype(np.int64)
    table = np.zeros(1 << size, np.int32)
    table[slot(among)] = np.arange(len(among))
    place = table[slot(keys)]
    missed = np.flatnonzero(among[place] != keys)
    place[missed] = np.searchsorted(among, keys[missed])
    return values[place]


def pair_counts(docs: DataFrame) -> np.ndarray:
    """How often each byte follows each byte in the texts to learn from; 65,536 counts whatever the corpus."""

    def counted(batches):
        total = np.zeros(65536, np.int64)
        for batch in batches:
            data, offsets = B.text_bytes(batch.column(0))
            for a, b in slices(offsets):
                part, inner = with_ends(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                before = np.concatenate([[END], part[:-1]]).astype(np.int64)
                total += np.bincount(before * 256 + part, minlength=65536)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])

    rows = docs.where("learn").select("text").mapInArrow(counted, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n"))
    out = np.zeros(65536)
    for pair, n in rows.collect():
        out[pair] = n
    return out.reshape(256, 256)


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text",
                block_bytes: int = B.BLOCK_BYTES) -> DataFrame:
    """Score every text with models learnt from the rows where ``learn`` is true.

    Returns id, learnt, n_tokens (words with A-Z as a-z, and one end), n_known (tokens that were learnt), train_tokens,
    base_score (log10 probability by smoothed word frequencies) and score (log10 probability by the byte model).

    Null and empty texts consist of their end. A null ``learn`` counts as false. Each row gets its own result.
    """
    ship_code()
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    pairs = pair_counts(docs)
    blocks = B.in_blocks(docs, "id", "text", block_bytes)
    learnt = lambda block: np.array([x["learn"] for x in block.table["row"].to_pylist()], bool)

    def tokens(block: B.Block):
        words = split_words(block.data, block.offsets, fold_case=True)
        row = np.concatenate([words.row, np.arange(words.n_rows)])
        return row, np.concatenate([words.hash, np.full(words.n_rows, END_WORD)])

    def grams(block: B.Block):
        for a, b in slices(block.offsets):
            data, offsets = with_ends(block.data[block.offsets[a] : block.offsets[b]],
                                      block.offsets[a : b + 1] - block.offsets[a])
            yield a, b, offsets, contexts(data, offsets)

    def word_question(block: B.Block, known: dict) -> B.Question:
        row, keys = tokens(block)
        return B.Question(keys, learnt(block)[row])

    def byte_question(block: B.Block, known: dict) -> B.Question:
        use, keys, counts = learnt(block), [], []
        for a, b, offsets, own in grams(block):
            taken = np.repeat(use[a:b], np.diff(offsets))
            k, n = np.unique(own[taken], return_counts=True)
            rest = np.unique(own[~taken])
            keys += [k, rest]
            counts += [n, np.zeros(len(rest), np.int64)]
        return B.Question(np.concatenate(keys), np.concatenate(counts))

    def scored(block: B.Block, known: dict) -> pa.Table:
        kinds, total = B.summary(known, 0)
        row, keys = tokens(block)
        held = B.replies(keys, known, 0).astype(np.float64)
        n = len(block.ids)
        base = np.bincount(row, np.log10((held + PRIOR) / (total + PRIOR * (kinds + 1))), n)
        among = np.unique(np.concatenate([np.unique(own) for *_, own in grams(block)]))
        lengths, score = B.told(known, 1), np.zeros(n)
        for a, b, offsets, own in grams(block):
            score[a:b] = np.add.reduceat(looked_up(own, among, lengths).astype(np.int64), offsets[:-1])
        return pa.table({
            "id": block.table["id"], "learnt": pa.array(learnt(block)), "n_tokens": np.bincount(row, minlength=n),
            "n_known": np.bincount(row[held > 0], minlength=n), "train_tokens": np.full(n, total),
            "base_score": base, "score": -score / PRECISION * np.log10(2)})

    words = B.ask(blocks, None, word_question, 0, "census")
    contexts_seen = B.ask(blocks, None, byte_question, 1, "sum", value=lambda keys, counts: code_lengths(keys, counts, pairs))
    return B.finish(blocks, words.unionByName(contexts_seen), scored, SCORES).withColumnRenamed("id", id_column)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with models learnt from nine tenths of them, chosen by a checksum of the id."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    out = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return out.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                      "base_score", "score")
