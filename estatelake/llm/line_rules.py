"""Clean documents line by line, then reject those that lose too much.

Does a line read as prose, or as shouting, a navigation bar, a menu, a notice, decoration or a stuck key? Lines that fail
go. A document is kept if enough of its words stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.llm.words import Words, slices, split_words, text_bytes
from estatelake.session import ship_code
from estatelake.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
LOST_PERCENT = 50
# A line fails when more than this share (in percent) of its words ...
SYMBOL_PERCENT = 15  # ... holds one of SYMBOLS, as decoration and navigation bars do,
SHOUT_PERCENT = 30  # ... ends in "!!",
STUCK_PERCENT = 40  # ... equals the word before it,
NOTICE_WORDS = 30  # ... or the line is no longer than this and matches a rule of NOTICES,
BAR_WORDS = 3  # ... has separators that stand alone, at least two, with no more than so many words to each,
CAPITAL_WORDS = 4  # ... has at least so many words and no small letters,
MENU_LINES, MENU_WORDS = 4, 2  # ... or stands among so many lines in a row that have no more than so many words and no end mark.
SEPARATOR = re.compile(r"(?:^|\s)[|/·•»›>→–—](?=\s|$)")
END_MARKS = b".!?:;,"
# What notices and links say, in English, German, French and Spanish. A line of links says little else, so these rules
# take the whole line; notices are known by their words. They are matched in lower case.
NOTICES = re.compile("|".join([
    r"all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados",
    r"^\W*(?:copyright\b|©|\(c\)\s*\d{4})",
    r"(?:cookie|privacy) policy|terms of (?:use|service)|datenschutzerklärung|nutzungsbedingungen|allgemeine geschäftsbedingungen",
    r"politique de confidentialité|conditions d['’]utilisation|política de (?:privacidad|cookies)|términos (?:de uso|y condiciones)",
    r"\b(?:we|this (?:web)?site|our (?:web)?site) uses? cookies|\baccept (?:all )?cookies|verwende[nt] (?:\w+ )?cookies",
    r"cookies (?:akzeptieren|zulassen)|utilis(?:e|ons) des cookies|accepter les cookies|utiliza(?:mos)? cookies|aceptar (?:las )?cookies",
    r"click here|sign up (?:now|today|for|to)|subscribe to our newsletter|enable javascript|skip to (?:main )?content",
    r"newsletter abonnieren|zum inhalt springen|abonnez-vous à|aller au contenu|suscríbete a|saltar al contenido",
    r"^\W*(?:read|learn|show|see|view) (?:more|all)\W*$|^\W*(?:sign up|log ?in|sign in|register|next page|back to top)\W*$",
    r"^\W*(?:weiterlesen|mehr (?:lesen|erfahren|anzeigen)|anmelden|nach oben)\W*$",
    r"^\W*(?:lire la suite|en savoir plus|voir plus|se connecter|haut de page)\W*$",
    r"^\W*(?:leer más|ver más|más información|iniciar sesión|volver arriba)\W*$",
    r"^\W*(?:share (?:this|on|via)|follow us|teilen auf|folgen sie uns|partager sur|suivez-nous|compartir en|síguenos)\b",
    r"^\W*(?:(?:share|tweet|pin|like|facebook|twitter|linkedin|whatsapp|instagram|pinterest|email|print)\b\W*){2,}$",
]))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_kept_words", "n_failed_lines"]


def marked(data: np.ndarray, offsets: np.ndarray, where: np.ndarray) -> np.ndarray:
    """How many marked bytes each stretch of ``data`` between two ``offsets`` holds."""
    sums = np.concatenate([[0], np.cumsum(where)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def lines_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every line (and the end of the data), and the text that each belongs to."""
    feeds = np.flatnonzero(data == 10) + 1
    starts = np.unique(np.concatenate([feeds[feeds < len(data)], offsets[:-1][offsets[:-1] < offsets[1:]]]))
    return np.append(starts, len(data)).astype(np.int64), np.searchsorted(offsets, starts, "right") - 1


def repeated_words(words: Words, length: int) -> np.ndarray:
    """Words in a window of ``length`` that the same text holds twice or more."""
    at, keys = words.windows(length)
    order = np.lexsort((keys, words.row[at]))
    k, r = keys[order], words.row[at][order]
    same = (k[1:] == k[:-1]) & (r[1:] == r[:-1])
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    cover = np.zeros(len(words.row) + 1, np.int32)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + length, -1)
    return np.cumsum(cover[:-1]) > 0


def failed_lines(data: np.ndarray, words: Words, starts: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line whether it fails a rule; each word's line; and each line's number of words."""
    line = np.searchsorted(starts, words.start, "right") - 1
    n = np.bincount(line, minlength=len(starts) - 1)
    sums = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))])
    symbol = sums[words.end] > sums[words.start]
    shout = (words.end - words.start > 2) & (data[words.end - 1] == 33) & (data[words.end - 2] == 33)
    stuck = np.concatenate([[False], (words.hash[1:] == words.hash[:-1]) & (line[1:] == line[:-1])])[: len(line)]
    per_line = lambda flag: 100 * np.bincount(line[flag], minlength=len(n))
    failed = (per_line(symbol) > SYMBOL_PERCENT * n) | (per_line(shout) > SHOUT_PERCENT * n) | (
        per_line(stuck) > STUCK_PERCENT * n)
    for at in np.flatnonzero((n > 0) & (n <= NOTICE_WORDS) & ~failed):
        text = data[starts[at] : starts[at + 1]].tobytes().decode("utf-8", "replace")
        bars = len(SEPARATOR.findall(text))
        failed[at] = bool(NOTICES.search(text.lower()) or bars > 1 and n[at] - bars <= BAR_WORDS * (bars + 1)
                          or n[at] >= CAPITAL_WORDS and text.isupper())
    return failed | menus(data, words, line, n, owner), line, n


def menus(data: np.ndarray, words: Words, line: np.ndarray, n: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Lines of menus: short ones without an end mark that follow one another in a text, lines without words aside."""
    full = np.flatnonzero(n > 0)
    last = np.cumsum(n[full]) - 1
    short = (n[full] <= MENU_WORDS) & ~np.isin(data[words.end[last] - 1], np.frombuffer(END_MARKS, np.uint8))
    new = np.ones(len(full), bool)
    new[1:] = (short[1:] != short[:-1]) | (owner[full][1:] != owner[full][:-1])
    run = np.cumsum(new) - 1
    out = np.zeros(len(n), bool)
    out[full] = short & (np.bincount(run, minlength=1)[run] >= MENU_LINES)
    return out


def judge(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], list[bytes]]:
    """All measures of each text, and the texts without their failed lines."""
    words = split_words(data, offsets)
    rows = len(offsets) - 1
    starts, owner = lines_of(data, offsets)
    failed, line, n = failed_lines(data, words, starts, owner)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    inside = np.cumsum(inside[:-1]) > 0
    # Equal lines of one text: the same bytes but for the line feed.
    texts: dict = {}
    again = np.zeros(len(n), bool)
    for at in np.flatnonzero(n > 0):
        key = (owner[at], data[starts[at] : starts[at + 1]].tobytes().removesuffix(b"\n"))
        again[at] = texts.setdefault(key, at) != at
    repeated = repeated_words(words, REPEAT_WINDOW)
    tally = lambda row: np.bincount(row, minlength=rows).astype(np.int64)
    keep = ~np.repeat(failed, np.diff(starts))
    bounds = np.concatenate([[0], np.cumsum(keep)])[offsets]
    kept = data[keep].tobytes()
    return {
        "n_words": words.counts(), "word_chars": marked(data, offsets, inside & ((data & 0xC0) != 0x80)),
        "n_symbols": marked(data, offsets, np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
        "n_dup_lines": tally(owner[again]), "n_repeat_words": tally(words.row[repeated]),
        "n_kept_words": tally(words.row[~failed[line]]), "n_failed_lines": tally(owner[failed]),
    }, [kept[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def clean_lines(docs: DataFrame, text_column: str = "text", lost_percent: int = LOST_PERCENT) -> DataFrame:
    """Judge each document line by line.

    Returns the columns of ``docs`` and ``cleaned``: the text without failed lines, counts of words, word characters,
    symbols, repeated lines and words, ``base_failed`` (under 10 words, or over a fifth of them in repeated windows)
    and ``kept``. A document is kept if it passes the base rules and loses less than ``lost_percent`` percent of its
    words.

    Null and empty texts have no words and are not kept. Every row is judged by itself, repeated rows alike.
    """
    ship_code()
    if "cleaned" in docs.columns:
        raise ValueError("the input already has a column named cleaned")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, last in slices(offsets):
                part = data[offsets[first] : offsets[last]]
                measures, texts = judge(part, offsets[first : last + 1] - offsets[first])
                columns = [batch.column("row").slice(first, last - first), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(measures[m], pa.int64()) for m in MEASURES],
                                                 ["row", "cleaned_text", *MEASURES])

    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                         F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([packed.schema["row"], T.StructField("cleaned_text", T.StringType()),
                           *(T.StructField(m, T.LongType()) for m in MEASURES)])
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    enough = 100 * (F.col("n_words") - F.col("n_kept_words")) < lost_percent * F.col("n_words")
    return packed.mapInArrow(judged, schema).select("row.*", F.struct(
        F.col("cleaned_text").alias("text"), *MEASURES, base.alias("base_failed"), (~base & enough).alias("kept")
    ).alias("cleaned"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    out = clean_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", *(f"cleaned.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_kept_words", "n_failed_lines")))
