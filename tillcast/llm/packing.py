"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tillcast.llm.text import filled

#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

    Its ids are those of ``tokenizers``, found several times faster.  Special
    tokens written out in a text become their own ids, as they do there.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


#: White space that is encoded apart: the split pattern fails on runs of about a million characters.
_LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def token_ids(encoder: tiktoken.Encoding, text: str, special: bool = True) -> np.ndarray:
    """The ids of a whole text; with ``special``, written special tokens become their own ids."""
    allowed = {"allowed_special": "all"} if special else {"disallowed_special": ()}
    parts, start = [], 0
    for gap in _LONG_GAP.finditer(text) if len(text) >= 10_000 else ():
        # The last space before a word belongs to the word.
        alone = gap.end() == len(text) or (special and text.startswith(tuple(encoder.special_tokens_set), gap.end()))
        end = gap.end() if alone else gap.end() - 1
        parts += [encoder.encode_to_numpy(text[start:gap.start()], **allowed),
                  np.array(encoder._encode_single_piece(text[gap.start():end]), np.uint32)]
        start = end
    return np.concatenate([*parts, encoder.encode_to_numpy(text[start:], **allowed)])


def tokenized_pieces(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                     capacity: int = 2048, end_id: int = 0, id_bytes: int = 4) -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``capacity``.

    A document is the ids of its text followed by ``end_id``; null texts count
    as empty, so every document has a piece.  Only longer documents are cut,
    into full pieces with a shorter first one where needed.  Returns the key,
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``token_ids``, little-endian unsigned numbers of ``id_bytes`` bytes; 2
    are enough for vocabularies of up to 65,536 ids.
    """
    # Keys travel as text: pandas would round large numbers beside nulls.
    kept = docs.select(F.col(key).cast("string").alias("doc"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, kind = byte_level_encoder(vocabulary), f"<u{id_bytes}"
        if encoder.n_vocab > 1 << (8 * id_bytes):
            raise ValueError(f"the vocabulary's ids do not fit into {id_bytes} bytes")
        for batch in batches:
            rows = []
            for doc, value in zip(batch["doc"], filled(batch["text"])):
                ids = np.append(token_ids(encoder, value), end_id).astype(kind)
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                if len(rows) >= 2000:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            yield pd.DataFrame(rows, columns=names)

    names = ["doc", "piece", "start", "length", "token_ids"]
    pieces = kept.mapInPandas(cut, "doc string, piece int, start bigint, length bigint, token_ids binary")
    return pieces.select(F.col("doc").cast(kind).alias(key), "piece", "start", "length", "token_ids")


class OpenBins:
    """Open bins by their remaining room, filled by the sum-of-squares rule.

    An item goes to the open bin for which the sum, over all sizes of
    remaining room, of the squared number of bins with that room becomes
    smallest; ties go to the tighter bin.  A bin is opened only when none has
    room.  (Csirik et al., "On the sum-of-squares algorithm for bin packing",
    2006; items here come longest first.)
    """

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self._count = np.zeros(capacity + 1, np.int64)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, size: int) -> tuple[int, int]:
        """The bin's number and the item's offset in it."""
        count = self._count
        room = np.flatnonzero(count[size:])
        if len(room):
            # Moving a bin from room g to g - size changes the sum by 2 (count[g - size] - count[g]) + 2; a bin
            # that is filled up leaves the sum.
            change = 2 * (count[room] - count[room + size]) + 2
            if room[0] == 0:
                change[0] = 1 - 2 * count[size]
            left = int(room[change.argmin()])
            before = left + size
            chosen = self._bins[before].pop()
            count[before] -= 1
        else:
            before, left, chosen = self.capacity, self.capacity - size, self.opened
            self.opened += 1
        if left:
            self._bins[left].append(chosen)
            count[left] += 1
        return chosen, self.capacity - before


def pack(items: DataFrame, length: str = "length", capacity: int = 2048, tasks: int = 1) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: a place in as few sequences of ``capacity`` as possible.

    Lengths are from 1 to ``capacity``; other lengths are an error.  Any other
    columns are carried along.  Items are dealt out evenly over ``tasks``, so
    equal rows do not gather in one; each task packs its own sequences, longest
    item first, and keeps only the open ones in memory.  With tens of thousands
    of items each, a task ends with a sequence or two that are not full.
    """
    items = items.drop("sequence_id", "offset")
    schema = StructType([*items.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = OpenBins(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes = batch.column(length).to_numpy(zero_copy_only=False)
            if len(sizes) and not (sizes.min() >= 1 and sizes.max() <= capacity):
                raise ValueError(f"lengths must be from 1 to {capacity}")
            places = np.array([bins.place(int(s)) for s in sizes], np.int64).reshape(-1, 2)
            columns = [*batch.columns, pa.array(places[:, 0] + base), pa.array(places[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "sequence_id", "offset"])

    order = [F.col(length).desc(), *[F.col(f.name) for f in items.schema.fields
                                     if isinstance(f.dataType, (LongType, IntegerType)) and f.name != length]]
    return items.repartition(tasks).sortWithinPartitions(*order).mapInArrow(fill, schema)


def tasks_for(docs: DataFrame, per_task: int = 40_000) -> int:
    """How many tasks to pack ``docs`` in, at about ``per_task`` documents each."""
    return max(1, round(docs.count() / per_task))
