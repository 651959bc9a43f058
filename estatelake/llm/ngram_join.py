"""Link documents whose sets of word shingles overlap, by a grouped prefix join.

If two sets reach the wanted Jaccard similarity, they share one of their rarest shingles: one of the first
``size - needed overlap + 1`` in the order of how many documents hold a shingle. Documents with the same such prefix
and size behave alike in that search, so they form one group; groups that share a prefix shingle and fit in size are
paired, expanded to their members, and the members' whole sets compared.

Many similar documents would make pairs without end. So every document is first compared with one leader per shared
shingle. What that links is one component already, and only members of different components are paired after it. A
sketch of each set, the parity of its shingles in 2,048 cells, then rules out pairs in the join itself: two sets differ
in at least as many shingles as their sketches do in cells. No link between components is lost.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm import blocks as B
from estatelake.llm.components import components
from estatelake.llm.scratch import Scratch
from estatelake.llm.words import Words, mixed, split_words, stretch_hashes
from estatelake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
SKETCH_LONGS = 32
SETS = "id bigint, size bigint, print binary, prefix array<bigint>, shingles array<bigint>, sketch array<bigint>"


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted by hash, and the bounds of each text's set.

    A text with fewer words than a shingle has one: all its words.
    """
    at, keys = words.windows(length)
    counts = words.counts()
    firsts = np.searchsorted(words.row, np.arange(words.n_rows))
    bounds = np.searchsorted(words.row[at], np.arange(words.n_rows + 1))
    sets = [np.unique(keys[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    for n in range(1, length):
        short = np.flatnonzero(counts == n)
        for row, key in zip(short, stretch_hashes(words.hash, firsts[short], n) if len(short) else []):
            sets[row] = np.array([key])
    ends = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), ends


def needed_share(size: np.ndarray, percent: int) -> np.ndarray:
    """Least overlap of a set of ``size`` with any set that is ``percent`` similar to it."""
    return -(-size * percent // 100)


def parities(own: np.ndarray) -> np.ndarray:
    """Cells that hold an odd number of shingles, as bits."""
    odd = np.bincount((own % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def document_sets(docs: DataFrame, id_column: str, text_column: str, length: int, percent: int,
                  block_bytes: int) -> DataFrame:
    """Per document the size and digest of its shingle set, and for those that may be similar to another document:
    its prefix and all shingles that other documents hold too."""
    blocks = B.in_blocks(docs.select(id_column, text_column), id_column, text_column, block_bytes)
    bits = blocks.filter_bits

    def question(block: B.Block, known: dict) -> B.Question:
        return B.Question(shingle_sets(split_words(block.data, block.offsets, fold_case=True), length)[0])

    def described(block: B.Block, known: dict) -> pa.Table:
        keys, ends = shingle_sets(split_words(block.data, block.offsets, fold_case=True), length)
        held = B.replies(keys, known, 0, bits)
        sizes = np.diff(ends)
        prints, prefixes, shared, sketches = [], [], [], []
        for a, b in zip(ends[:-1], ends[1:]):
            own, by = keys[a:b], held[a:b]
            prints.append(own.sum().tobytes() + mixed(own ^ np.uint64(0x5DEECE66D)).sum().tobytes())
            common = own[by > 1]
            if not len(own) or len(common) < needed_share(b - a, percent):
                prefixes.append(None)
                shared.append(None)
                sketches.append(None)
                continue
            first = np.lexsort((own, by))[: b - a - needed_share(b - a, percent) + 1]
            prefixes.append(np.sort(own[first[by[first] > 1]]).view(np.int64))
            shared.append(common.view(np.int64))
            sketches.append(parities(own))
        return pa.table({"id": block.table["id"], "size": pa.array(sizes, pa.int64()),
                         "print": pa.array(prints, pa.binary()), "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                         "shingles": pa.array(shared, pa.list_(pa.int64())),
                         "sketch": pa.array(sketches, pa.list_(pa.int64()))})

    return B.finish(blocks, B.ask(blocks, None, question, 0, "sum", bits), described, SETS)


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of digests whose sets are at least ``percent`` similar."""
    side = lambda name: sets.select(F.col("print").alias(name), F.struct("size", "shingles").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a.shingles", "set_b.shingles"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * both >= percent * (F.col("set_a.size") + F.col("set_b.size") - both)).select("a", "b")


def may_link(x: Column, y: Column, percent: int) -> Column:
    """Whether two sets of different components can be similar, by their sizes and sketches.

    ``x`` is outside the shingle's main component; pairs of two such sets come in one order only."""
    cells = reduce(add, (F.bit_count(x["sketch"][i].bitwiseXOR(y["sketch"][i])) for i in range(SKETCH_LONGS)))
    return ((x["label"] != y["label"]) & (y["main"] | (x["label"] < y["label"])) & (100 * F.least(x["size"], y["size"]) >= percent * F.greatest(x["size"], y["size"]))
            & ((100 + percent) * cells <= (100 - percent) * (x["size"] + y["size"])))


def link_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = SHINGLE_WORDS,
                   percent: int = SIMILAR_PERCENT, block_bytes: int = B.BLOCK_BYTES) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Words are compared with A-Z as a-z. Returns one row per document: id, n_shingles, print (a digest of the set,
    equal for equal sets) and component_id, the smallest id reachable over links, its own included.

    Null and empty texts have no shingles and no links. A null id takes part but never names a component, unless no
    member has an id. Rows that share an id are documents of their own.
    """
    scratch = Scratch(docs.sparkSession)
    all_sets = scratch.keep(document_sets(docs, id_column, text_column, length, percent, block_bytes))
    likely = all_sets.where(F.col("prefix").isNotNull())
    sets = scratch.keep(likely.groupBy("print").agg(F.min("size").alias("size"), F.first("prefix").alias("prefix"),
                                                    F.first("shingles").alias("shingles"), F.first("sketch").alias("sketch"))
                        .withColumn("group", F.xxhash64("size", "prefix")))
    members = sets.select("print", "group", "size", "sketch", "prefix")
    groups = sets.groupBy("group", "size").agg(F.first("prefix").alias("prefix"), F.min("print").alias("head"))
    entries = scratch.keep(groups.select("group", "size", "head", F.explode("prefix").alias("shingle")))

    leaders = entries.groupBy("shingle").agg(F.min("head").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    starts = entries.join(leaders, "shingle").select("a", F.col("head").alias("b"))
    inside = members.join(groups.select("group", "head"), "group").select(F.col("head").alias("a"), F.col("print").alias("b"))
    links = scratch.keep(similar(starts.union(inside).where("a != b").distinct(), sets, percent))
    labels = components(links, scratch)

    of_member = members.join(labels.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "label", F.coalesce("label", "print"))
    found = entries.select("group", "shingle").join(of_member.select("group", "print", "label"), "group")
    torn = found.groupBy("shingle").agg(F.min("label").alias("x"), F.max("label").alias("y"),
                                        F.min_by("label", "print").alias("main")).where("x != y")
    found = found.select("shingle", "print").join(torn.select("shingle", "main"), "shingle").join(of_member, "print")
    found = scratch.keep(found.select(
        "shingle", F.struct("print", "label", "size", "sketch", "prefix", (F.col("label") == F.col("main")).alias("main")).alias("x")))
    outside = found.where("not x.main")
    pairs = outside.join(found.withColumnRenamed("x", "y"), "shingle").where(
        may_link(F.col("x"), F.col("y"), percent)
        & (F.col("shingle") == F.array_min(F.array_intersect("x.prefix", "y.prefix"))))  # a pair comes once only
    pairs = pairs.select(F.col("x.print").alias("a"), F.col("y.print").alias("b")).distinct()
    more = scratch.keep(similar(pairs, sets, percent))
    named = of_member.select("print", "label")
    joins = more.join(named.toDF("a", "x"), "a").join(named.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    joined = components(joins.distinct(), scratch).toDF("label", "least_label")
    labels = named.join(joined, "label", "left").select(F.col("print").alias("node"), F.coalesce("least_label", "label").alias("label"))

    known = all_sets.select("id", "size", "print").join(labels.withColumnRenamed("node", "print"), "print", "left")
    known = known.withColumn("label", F.when(F.col("size") > 0, F.coalesce("label", "print")))
    least = known.where("size > 0").groupBy("label").agg(F.min("id").alias("least"))
    result = known.join(least, "label", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), "print",
        F.coalesce("least", "id").alias("component_id"))
    result = result.checkpoint()
    scratch.clear()
    return result


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each linked group the document of the smallest id stays.

    Documents without words are linked with nothing and stay, and so do rows without an id, which nothing tells apart.
    Rows that share the smallest id of their group stay together.
    """
    linked = link_documents(docs, id_column, text_column, **options)
    gone = linked.where(F.col("component_id") != F.col(id_column)).select(id_column).distinct()
    return docs.join(gone, id_column, "left_anti").select(*docs.columns)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the size of its shingle set and the smallest document it is linked with."""
    return link_documents(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")
