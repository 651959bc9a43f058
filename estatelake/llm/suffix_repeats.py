"""Find passages that repeat anywhere in a corpus, with a sparse suffix array.

Only suffixes at minimisers are kept: places whose next few words have the smallest hash in reach. Equal passages
select equal places, and every passage of the wanted length holds one. The kept suffixes are sorted by the hash of
their first words and equal neighbours found; around those alone a match is extended to the left and to the right, as
far as whole passages of the wanted length repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from estatelake.llm import blocks as B
from estatelake.llm.words import Words, split_words
from estatelake.sources.tables import read_table

PASSAGE_WORDS = 50
FIRST_WORDS = 10
SPANS = "id bigint, first_word bigint, n_words bigint, copies bigint"


def sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of every ``width`` values in a row."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out, done = best(out[: len(out) - step], out[step:]), done + step
    return out


def minimisers(words: Words, passage: int, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all passages, the smallest hash of ``first`` words in each, and the distinct such hashes per text.

    A passage is ``passage`` words of one text; its minimiser stands for the suffix that starts there.
    """
    at, keys = words.windows(first)
    hashes = np.zeros(len(words.row), np.uint64)
    hashes[at] = keys
    starts, _ = words.windows(passage)
    width = passage - first + 1
    least = sliding(hashes, width, np.minimum)[starts] if len(starts) else np.zeros(0, np.uint64)
    # Passages in a row mostly share their minimiser: count it once for each place where it stands.
    change = np.ones(len(starts), bool)
    change[1:] = (least[1:] != least[:-1]) | (np.diff(starts) != 1)
    place = np.flatnonzero(change)
    standing = []
    for a, b in zip(place, np.append(place[1:], len(starts))):
        low, high = starts[a], starts[b - 1] + width
        standing.append(np.count_nonzero(hashes[low:high] == least[a]))
    return starts, least, np.repeat(least[place], standing)


def find_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", passage: int = PASSAGE_WORDS,
                 first: int = FIRST_WORDS, block_bytes: int = B.BLOCK_BYTES) -> DataFrame:
    """Find all stretches of ``passage`` words or more that stand more than once in the corpus.

    Returns one row per stretch: id, first_word (from 0), n_words, and copies: how often its most frequent passage of
    ``passage`` words occurs. Stretches that overlap in a text are one. Case and punctuation count.

    Null and short texts hold none. Rows with a null id are searched too; repeated rows are copies of each other.
    """
    if passage < first:
        raise ValueError("a passage must be at least as long as the words that suffixes are sorted by")
    blocks = B.in_blocks(docs.select(id_column, text_column), id_column, text_column, block_bytes)
    bits = blocks.filter_bits

    def suffixes(block: B.Block, known: dict) -> B.Question:
        return B.Question(minimisers(split_words(block.data, block.offsets), passage, first)[2])

    def extended(block: B.Block, known: dict) -> tuple[Words, np.ndarray, np.ndarray]:
        words = split_words(block.data, block.offsets)
        starts, least, kept = minimisers(words, passage, first)
        distinct = np.unique(kept >> np.uint64(64 - bits))
        again = B.told(known, 0) > 0 if len(distinct) else np.zeros(0, bool)
        near = again[np.searchsorted(distinct, least >> np.uint64(64 - bits))] if len(starts) else np.zeros(0, bool)
        at, keys = words.windows(passage)
        return words, at[near], keys[near]

    def spans(block: B.Block, known: dict) -> pa.Table:
        words, at, keys = extended(block, known)
        copies = B.replies(keys, known, 1).astype(np.int64)
        at, copies = at[copies > 1], copies[copies > 1]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > passage) | (words.row[at[1:]] != words.row[at[:-1]])
        head = np.flatnonzero(new)
        last = np.append(head[1:], len(at)) - 1
        row = words.row[at[head]]
        return pa.table({
            "id": block.table["id"].combine_chunks().take(pa.array(row)),
            "first_word": at[head] - np.searchsorted(words.row, row), "n_words": at[last] - at[head] + passage if len(head) else head,
            "copies": np.maximum.reduceat(copies, head) if len(head) else head})

    answers = B.ask(blocks, None, suffixes, 0, "repeated", bits)
    answers = answers.unionByName(B.ask(blocks, answers, lambda b, k: B.Question(extended(b, k)[2]), 1, "sum"))
    return B.finish(blocks, answers, spans, SPANS).withColumnRenamed("id", id_column)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of 50 words or more of a document that stands elsewhere too."""
    return find_repeats(read_table(spark, data_dir, "documents"))
