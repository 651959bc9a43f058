"""Remove passages that repeat, found by doubling the length of repeated word windows.

All windows of a short length are compared first. Only a window whose two halves (or overlapping parts, where the
wanted length is no double) both repeat somewhere can repeat itself, so each further level looks at what the level
before left over, until the wanted length is reached or no candidate survives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.llm import blocks as B
from estatelake.llm.words import Words, split_words
from estatelake.sources.tables import read_table

WINDOW_WORDS = 20
SHORTEST_WORDS = 10


def window_lengths(window: int, shortest: int) -> list[int]:
    """Lengths to compare, each at most double the one before: 20 from 10 gives 10, 20."""
    lengths = [window]
    while lengths[0] > shortest and lengths[0] > 1:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def candidates(words: Words, known: dict, lengths: list[int], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the windows of the last of ``lengths`` whose parts repeated at each length before."""
    at, keys = words.windows(lengths[0])
    for step, length in enumerate(lengths[1:]):
        repeated = np.zeros(len(words.row) + 1, bool)
        repeated[at[B.replies(keys, known, step, bits) > 0]] = True
        longer, hashes = words.windows(length)
        both = repeated[longer] & repeated[longer + length - lengths[step]]
        at, keys = longer[both], hashes[both]
    return at, keys


def later_copies(block: B.Block, known: dict, at: np.ndarray, keys: np.ndarray, row: np.ndarray, step: int) -> np.ndarray:
    """Which windows also start earlier: in a text of smaller id, or before in the same text."""
    if not len(at):
        return np.zeros(0, bool)
    ids = block.ids[row[at]]
    place = at - np.searchsorted(row, row[at])
    order = np.lexsort((place, ids, keys))
    k, i, p = keys[order], ids[order], place[order]
    group = np.cumsum(np.concatenate([[True], k[1:] != k[:-1]])) - 1
    head = np.searchsorted(group, np.arange(group[-1] + 1))[group]
    here = B.replies(keys, known, step)[order] > 0
    late = np.empty(len(at), bool)
    late[order] = ~here | (i != i[head]) | (p != p[head])
    return late


def cut(data: np.ndarray, offsets: np.ndarray, words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without the words marked in ``gone``; white space around them stays."""
    keep = np.zeros(len(data) + 1, np.int32)
    np.add.at(keep, words.start[gone], 1)
    np.add.at(keep, words.end[gone], -1)
    keep = np.cumsum(keep[:-1]) == 0
    sums = np.concatenate([[0], np.cumsum(keep)])
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(sums[offsets].astype(np.int64)), pa.py_buffer(data[keep])).cast(pa.string())


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_WORDS,
                   shortest: int = SHORTEST_WORDS, block_bytes: int = B.BLOCK_BYTES) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts earlier.

    Earlier means in a text of smaller id, or before in the same text. Windows are judged on the texts as given, so a
    passage stays where it comes first. Case and punctuation count. Returns all columns of ``docs`` with the text
    shortened, and ``removal``: n_words and n_removed.

    Null text: returned as null, with no words. Texts shorter than a window stay as they are. Null ids come last in
    order; rows that share an id (or have none) are the same text in two places, so neither is earlier than the other.
    """
    blocks = B.in_blocks(docs, id_column, text_column, block_bytes)
    lengths, bits = window_lengths(window, shortest), blocks.filter_bits
    answers = None
    for step in range(len(lengths)):
        final = step == len(lengths) - 1

        def question(block, known, step=step, final=final):
            words = split_words(block.data, block.offsets)
            at, keys = candidates(words, known, lengths[: step + 1], bits)
            return B.Question(keys, block.ids[words.row[at]] if final else None)

        told = B.ask(blocks, answers, question, step, "first" if final else "repeated", 64 if final else bits)
        answers = told if answers is None else answers.unionByName(told)

    def shortened(block: B.Block, known: dict) -> pa.Table:
        words = split_words(block.data, block.offsets)
        at, keys = candidates(words, known, lengths, bits)
        late = at[later_copies(block, known, at, keys, words.row, len(lengths) - 1)]
        cover = np.zeros(len(words.row) + 1, np.int32)
        np.add.at(cover, late, 1)
        np.add.at(cover, late + window, -1)
        gone = np.cumsum(cover[:-1]) > 0
        text = cut(block.data, block.offsets, words, gone)
        removed = np.bincount(words.row[gone], minlength=words.n_rows)
        table = block.table.drop_columns(["_block", "text"])
        table = table.append_column("text", pc.if_else(block.table["text"].is_valid().combine_chunks(), text, None))
        return table.append_column("n_words", pa.array(words.counts())).append_column("n_removed", pa.array(removed))

    row = blocks.frame.schema["row"]
    schema = T.StructType([T.StructField("id", T.LongType()), row, T.StructField("text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    out = B.finish(blocks, answers, shortened, schema)
    return B.restored(out, docs, id_column, text_column, removal=F.struct("n_words", "n_removed"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words, and a digest of the words that stay."""
    out = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return out.select("doc_id", "removal.n_words", "removal.n_removed", F.sha2(words, 256).alias("kept_sha256"))
