"""Helpers shared by the text operators: word splitting, hash splits and bounded samples of labelled rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def bucket_of(key: Column, modulus: int) -> Column:
    """A stable bucket of a row: CRC-32 of the key as text, modulo ``modulus``; null keys fall into bucket 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % modulus, F.lit(0)).cast("int")


def broadcast_if_small(rows: DataFrame, most: int = 50_000) -> DataFrame:
    """``rows`` marked for a broadcast join if there are at most ``most``; beyond that Spark joins by shuffling."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows


def labelled_sample(rows: DataFrame, label: str, per_class: int, key: str = "doc_id") -> DataFrame:
    """About ``per_class`` rows of every label value, or all where there are fewer.

    The choice depends on the key's hash alone, so reruns agree.  Only the
    count of each label value, one row per value, is used to set the rates.
    """
    rates = rows.groupBy(F.col(label).alias("_label")).agg((F.lit(float(per_class)) / F.count("*")).alias("_rate"))
    draw = F.pmod(F.xxhash64(F.lit(17), F.col(key)), F.lit(1_000_003)) / 1_000_003.0
    chosen = rows.join(broadcast_if_small(rates), F.col(label) == F.col("_label")).filter(draw < F.col("_rate"))
    return chosen.drop("_label", "_rate")


class WordCodes:
    """Maps words to small integers through a Python function that runs once per remembered word.

    The memory is emptied when it holds ``limit`` words, so a worker's memory
    stays bounded whatever the vocabulary.
    """

    def __init__(self, code_of, limit: int = 400_000):
        self._code_of, self._limit, self._known = code_of, limit, {}

    def __call__(self, tokens: list) -> list:
        known = self._known
        if len(known) > self._limit:
            known.clear()
        codes = list(map(known.get, tokens))
        if None in codes:
            for i, code in enumerate(codes):
                if code is None:
                    word = tokens[i]
                    code = known.get(word)
                    if code is None:
                        code = known[word] = self._code_of(word)
                    codes[i] = code
        return codes


#: Longer runs without white space count as running text, and the characters of each of its pieces.
LONGEST_WORD, PIECE = 64, 6


def word_lists(text: str) -> Iterator[list]:
    """The words of a text in order, as lists of bounded length.

    A run of more than ``LONGEST_WORD`` characters, as in scripts that do not
    part words, is read in pieces, one from each character on; so every part
    of it counts, wherever its words begin.
    """
    short = []
    for word in text.split():
        if len(word) <= LONGEST_WORD:
            short.append(word)
            continue
        yield short
        short = []
        for start in range(0, len(word) - PIECE + 1, 100_000):
            yield [word[i:i + PIECE] for i in range(start, min(start + 100_000, len(word) - PIECE + 1))]
    yield short


def coded_words(text: str, codes: WordCodes) -> np.ndarray:
    """The code of each word of :func:`word_lists`."""
    return np.concatenate([np.array(codes(part), np.int64) for part in word_lists(text)])


def filled(texts: pd.Series) -> list:
    """The texts of an Arrow batch as Python strings, null as the empty string."""
    return [t if isinstance(t, str) else "" for t in texts]
