"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Links are found by anchor-point covering (Afrati et al., "Fuzzy joins using
MapReduce", 2012).  A 64-bit fingerprint is two halves of 32 bits, and of two
fingerprints that differ in at most three bits one half differs in at most
one.  The anchors of a half are the words of the Hamming code of length 31,
with the 32nd bit kept as it is: a covering code of radius 1.  So a half is
sent to every anchor within 2 bits (covering radius plus threshold), at most
17 of 2^27, and two halves that differ in one bit meet at an anchor.

An anchor that very many fingerprints reach is split by the other half: as two
that are linked differ there in at most three bits, one of its four bytes is
the same in both, and they meet again where this byte is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillcast.llm.components import connected_components
from tillcast.llm.text import filled
from tillcast.session import cut_lineage

MAX_BITS = 3
#: Fingerprints that are compared at one anchor; anchors with more are split.
ANCHOR_ROWS = 20_000
#: The set bits of every byte, most significant first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_COLUMN = np.arange(8, dtype=np.int64) * 256


def simhash(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text over its word shingles, as a signed integer.

    ASCII letters are lower-cased and words end at ASCII white space.  Every
    shingle counts as often as it occurs, hashed by XXH64 with seed 42; a bit
    is set if more than half of the hashes have it.  A text with fewer words
    is one shingle, and a text without words has the fingerprint 0.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    digest, joined = xxhash.xxh64_digest, b" ".join(found)
    if len(found) <= shingle_words:
        hashes = digest(joined, 42)
    else:
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
        starts = [0, *(ends[: len(found) - shingle_words] + 1).tolist()]
        hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle_words - 1:].tolist())])
    octets = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    counts = np.bincount((octets + _COLUMN).ravel(), minlength=2048).reshape(8, 256)
    bits = (2 * (counts @ _BITS).ravel() > len(octets)).astype(np.uint8)
    return int.from_bytes(np.packbits(bits).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with the bigint column ``simhash``; a null text counts as empty."""

    @F.pandas_udf(LongType())
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in filled(texts)], dtype="int64")

    return docs.withColumn("simhash", of.asNondeterministic()(F.col(text)))


def _at_anchors(prints: DataFrame) -> DataFrame:
    """A row for each anchor within 2 bits of either half of a fingerprint.

    With e(0) = 0 and e(i) the i-th bit, the syndrome s of a 31-bit word w is
    the exclusive or of the numbers of its set bits.  The code words within 2
    bits of w are w ^ e(i) ^ e(i ^ s), each met once if i lacks the lowest set
    bit of s; if s is 0 only w itself.  Taking i = 0 gives the nearest one,
    which is also within 2 bits after a change of the 32nd bit.
    """
    halves = prints.select("*", F.posexplode(F.array(F.expr("simhash & 4294967295L"),
                                                     F.expr("shiftrightunsigned(simhash, 32)"))).alias("half", "bits"))
    masks = [sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1) for k in range(5)]
    syndrome = " + ".join(f"bit_count(bits & {m}L) % 2 * {1 << k}" for k, m in enumerate(masks))
    halves = halves.withColumn("s", F.expr(f"cast({syndrome} as int)"))
    steps = halves.withColumn("i", F.explode(F.array(*[F.lit(i) for i in range(-1, 32)])))
    steps = steps.filter("i <= 0 or (s <> 0 and i & (s & -s) = 0)")
    one = "shiftright(shiftleft(1L, {0}), 1)".format
    anchor = (f"case when i < 0 then bits ^ {one('s')} ^ 2147483648L "
              f"else bits ^ {one('i')} ^ {one('(i ^ s)')} end + shiftleft(cast(half as bigint), 32)")
    return steps.select(F.expr(anchor).alias("anchor"), "simhash", "doc")


def _stars(anchor: np.ndarray, prints: np.ndarray, docs: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links each fingerprint at an anchor to the smallest document that it reaches there."""
    a, b = [], []
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[starts, len(anchor)])
    pairs = starts[sizes == 2]
    near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
    a.append(docs[near])
    b.append(docs[near + 1])
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        left = np.arange(start, start + size)
        left = left[np.argsort(docs[left], kind="stable")]
        while len(left) > 1:
            root, queue, left = left[0], [left[0]], left[1:]
            while queue and len(left):
                close = np.bitwise_count(prints[left] ^ prints[queue.pop()]) <= max_bits
                if close.any():
                    found, left = left[close], left[~close]
                    queue.extend(found)
                    a.append(np.full(len(found), docs[root]))
                    b.append(docs[found])
    return a, b


def near_duplicate_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at ``max_bits`` or fewer differing bits.

    ``prints`` holds distinct fingerprints ``simhash`` with a document ``doc``
    each.  At each anchor the fingerprints are compared, and each is linked to
    the smallest document that it reaches there: a group gets as many links as
    it has members, not as many as it has pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")

    met = cut_lineage(_at_anchors(prints).repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        _comparer(max_bits, ANCHOR_ROWS), _MET))
    links, crowded = met.filter("anchor < 0").select("a", "b"), met.filter("anchor >= 0")
    if crowded.isEmpty():
        return links
    # The half that did not lead to the anchor, byte by byte; the anchor's number is hashed together with the byte's place.
    other = F.expr("case when anchor >= 4294967296L then a & 4294967295L else shiftrightunsigned(a, 32) end")
    split = crowded.select("anchor", F.col("a").alias("simhash"), F.col("b").alias("doc"),
                           F.posexplode(F.array(*[F.shiftrightunsigned(other, 8 * i).bitwiseAND(F.lit(255)) for i in range(4)])))
    split = split.select(F.xxhash64("anchor", "pos", "col").alias("anchor"), "simhash", "doc")
    more = split.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_comparer(max_bits, None), _MET)
    return links.union(more.select("a", "b"))


_MET = "a bigint, b bigint, anchor bigint"


def _comparer(max_bits: int, most: int | None) -> Callable:
    """A function for ``mapInPandas`` that compares the fingerprints at each anchor; rows come sorted by anchor.

    Links have the anchor -1.  The fingerprints and documents of anchors with
    more than ``most`` rows are passed on as they are, with their anchor, so a
    task never holds all of them.
    """

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = _stars(rows["anchor"].to_numpy(), rows["simhash"].to_numpy().view(np.uint64), rows["doc"].to_numpy(), max_bits)
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b), "anchor": -1}).drop_duplicates()

    def passed_on(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.rename(columns={"simhash": "a", "doc": "b"})[["a", "b", "anchor"]]

    def finished(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if most is not None and len(rows) > most:
            many = rows.groupby("anchor")["anchor"].transform("size") > most
            yield passed_on(rows[many])
            rows = rows[~many]
        if len(rows):
            yield links(rows)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # the rows so far of the last anchor, which may go on in the next batch
        crowded = None  # the last anchor, if it had too many rows already
        for batch in batches:
            if crowded is not None:
                yield passed_on(batch[batch["anchor"] == crowded])
                batch = batch[batch["anchor"] != crowded]
            if batch.empty:
                continue
            crowded, last = None, batch["anchor"].iloc[-1]
            ready = batch[batch["anchor"] != last]
            if held and (len(ready) or held[-1]["anchor"].iloc[-1] != last):
                ready, held = pd.concat([*held, ready]), []
            if len(ready):
                yield from finished(ready)
            held.append(batch[batch["anchor"] == last])
            if most is not None and sum(map(len, held)) > most:
                yield passed_on(pd.concat(held))
                held, crowded = [], last
        if held:
            yield from finished(pd.concat(held))

    return compare


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns one row per row of ``docs``: the key, its fingerprint ``simhash``
    and ``component_id``, the smallest key reachable over fingerprints that
    differ in at most ``max_bits`` bits, its own included.  Null and empty
    texts share the fingerprint 0.  Rows with a null key get a fingerprint but
    no component.  Other columns are not returned, whatever their names.
    """
    marked = fingerprints(docs.select(F.col(key), F.col(text).alias("_text")), "_text", shingle_words)
    marked = cut_lineage(marked.select(F.col(key).cast("long").alias("doc"), "simhash"))
    groups = cut_lineage(marked.filter("doc is not null").groupBy("simhash").agg(F.min("doc").alias("doc")))
    found = connected_components(near_duplicate_links(groups, max_bits))
    joined = groups.join(found, groups["doc"] == found["node"], "left")
    labels = joined.select(F.col("simhash").alias("_print"), F.coalesce("component", "doc").alias("component_id"))
    out = marked.join(labels, marked["simhash"] == labels["_print"], "left")
    return out.select(F.col("doc").alias(key), "simhash",
                      F.when(F.col("doc").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest key.

    Of rows that repeat a key one stays; rows with a null key all stay.
    """
    found = cut_lineage(near_duplicates(docs, key, text, shingle_words, max_bits))
    dropped = found.filter(F.col(key) != F.col("component_id")).select(F.col(key).alias("_dropped")).distinct()
    kept = docs.join(dropped, docs[key] == dropped["_dropped"], "left_anti")
    repeats = found.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1")
    if repeats.isEmpty():
        return kept
    return kept.filter(F.col(key).isNotNull()).dropDuplicates([key]).unionByName(kept.filter(F.col(key).isNull()))
