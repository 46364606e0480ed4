"""Near-duplicate documents by SimHash, searched through a Gray-order index.

A document's fingerprint has the majority bits of the hashes of its word
shingles. Documents whose fingerprints differ in few bits are linked, and the
documents that links connect form a group.

Equal fingerprints are merged first. Of two others that differ in at most
``distance`` bits, at least one of ``distance + 1`` blocks of bits is equal, so
fingerprints are dealt out by the value of each block and compared only within
such a group. A group too large for one task is dealt out again by its remaining
bits; as its members are distinct, this ends. Within a task the fingerprints are
sorted by Gray rank, which puts similar ones together. Bits that neighbours share
move to upper nodes of a tree; a search adds up differences on its way down and
leaves a whole branch once they exceed the distance. No link is missed and no list
of all pairs is ever built.

A text without words, a null one included, has fingerprint zero. A row without an
id takes part, but never names a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from larder.llm.components import components, join_labels
from larder.llm.text import blocks, new_name
from larder.storage import keep

SHINGLE_WORDS = 3
DISTANCE = 2
HASH_SEED = 42
GROUP = 8192  # most fingerprints compared as one group
FANOUT_BITS = 3
QUERIES = 1024  # fingerprints searched at once

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_ALL = 2**64 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits over the hashes of all shingles, as a signed number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:last], ends[-last:]
    ones = np.zeros((8, 8), np.int64)
    for at in range(0, last, 1 << 16):
        spans = zip(starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist(), strict=True)
        digests = b"".join(map(xxh64_digest, [joined[a:b] for a, b in spans], repeat(HASH_SEED)))
        by_byte = np.frombuffer(digests, np.uint8).reshape(-1, 8)
        for k in range(8):
            ones[k] += np.bincount(by_byte[:, k], minlength=256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > last).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            text, at = data.tobytes(), offsets.tolist()
            prints = [fingerprint(text[a:b], shingle_words) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, fingerprint long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the Gray sequence, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


class GrayIndex:
    """A tree over fingerprints sorted by group and Gray rank.

    ``levels`` holds, from the leaves up, the bits that all fingerprints below a
    node share and the mask of those bits which its parent does not already hold.
    """

    def __init__(self, group: np.ndarray, prints: np.ndarray):
        self.prints = prints
        self.end = np.searchsorted(group, group, "right")
        largest = int((self.end - np.searchsorted(group, group, "left")).max())
        pattern, mask = prints, np.full(len(prints), _ALL, np.uint64)
        self.levels = []
        while True:
            if largest <= 1 << (FANOUT_BITS * len(self.levels)):
                self.levels.append((pattern, mask))
                return
            pad = -len(pattern) % (1 << FANOUT_BITS)
            below, masks = (np.append(x, np.repeat(x[-1:], pad)).reshape(-1, 1 << FANOUT_BITS) for x in (pattern, mask))
            ones, any_one = np.bitwise_and.reduce(below, axis=1), np.bitwise_or.reduce(below, axis=1)
            shared = np.bitwise_and.reduce(masks, axis=1) & ~(ones ^ any_one)
            self.levels.append((pattern, mask & ~np.repeat(shared, 1 << FANOUT_BITS)[: len(mask)]))
            pattern, mask = ones & shared, shared

    def links(self, first: int, last: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Links from fingerprints ``first`` to ``last`` to later ones of their group."""
        query = np.arange(first, last)
        query = query[query + 1 < self.end[first:last]]
        level = len(self.levels) - 1
        low, high = (query + 1) >> (FANOUT_BITS * level), (self.end[query] - 1) >> (FANOUT_BITS * level)
        query, node = np.append(query, query[low < high]), np.append(low, high[low < high])
        differ = np.zeros(len(query), np.uint8)
        while True:
            pattern, mask = self.levels[level]
            differ = differ + np.bitwise_count((self.prints[query] ^ pattern[node]) & mask[node])
            near = differ <= distance
            query, node, differ = query[near], node[near], differ[near]
            if not level:
                return query, node
            level -= 1
            node = ((node << FANOUT_BITS)[:, None] + np.arange(1 << FANOUT_BITS)).ravel()
            query, differ = np.repeat(query, 1 << FANOUT_BITS), np.repeat(differ, 1 << FANOUT_BITS)
            size = FANOUT_BITS * level
            inside = (((node + 1) << size) > query + 1) & ((node << size) < self.end[query])
            query, node, differ = query[inside], node[inside], differ[inside]


def link_groups(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect the fingerprints of each group; returns each with the one that stands for its links."""
    order = np.lexsort((gray_rank(prints), group))
    group, prints = group[order], prints[order]
    index, label = GrayIndex(group, prints), np.arange(len(prints))
    for at in range(0, len(prints), QUERIES):
        label = join_labels(label, *index.links(at, min(at + QUERIES, len(prints)), distance))
    linked = label != np.arange(len(label))
    return prints[linked], prints[label[linked]]


def _split(mask: int, parts: int) -> list[int]:
    """Masks that each add an equal part of the missing bits to ``mask``."""
    free = [1 << k for k in range(64) if not mask >> k & 1]
    return [mask | sum(free[k * len(free) // parts : (k + 1) * len(free) // parts]) for k in range(parts)]


def _long(bits: int) -> Column:
    """64 bits as a literal of Spark's signed type."""
    return F.lit(bits - 2**64 if bits >> 63 else bits).cast("long")


def _dealt(prints: DataFrame, distance: int, group: int) -> DataFrame:
    """Each fingerprint once per group it is compared in: ``mask``, the group's bits, and ``part``, their value."""
    masks, done = {0: _split(0, distance + 1)}, None
    rows = prints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while True:
        finer = F.create_map(*(x for m, v in masks.items() for x in (_long(m), F.array(*map(_long, v)))))
        rows = rows.select("fingerprint", F.explode(finer[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("part", F.col("fingerprint").bitwiseAND(F.col("mask")))
        large = keep(rows.groupBy("mask", "part").count().where(F.col("count") > group).select("mask", "part"))
        if large.isEmpty():
            return rows if done is None else done.unionAll(rows)
        small = rows.join(large, ["mask", "part"], "left_anti").select("fingerprint", "mask", "part")
        done = small if done is None else done.unionAll(small)
        rows = rows.join(large, ["mask", "part"], "left_semi").select("fingerprint", "mask")
        masks = {m: _split(m, distance + 1) for children in masks.values() for m in children}


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Join sorted batches into tables of about ``rows`` rows that end where a group ends."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        same = np.ones(count, bool)
        for column in ("mask", "part"):
            values = table.column(column).to_numpy()
            same &= values == values[-1]
        cut = count - int(same.sum())
        if cut:
            yield table.slice(0, cut)
            held, count = table.slice(cut).to_batches(), count - cut
    if count:
        yield pa.Table.from_batches(held)


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE, group: int = GROUP) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            mask, part, prints = (table.column(c).to_numpy() for c in ("mask", "part", "fingerprint"))
            new = np.append(True, (mask[1:] != mask[:-1]) | (part[1:] != part[:-1]))
            a, b = link_groups(np.cumsum(new), prints.view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    dealt = _dealt(prints.select("fingerprint").distinct(), distance, group)
    return dealt.repartition("mask", "part").sortWithinPartitions("mask", "part").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``fingerprint`` is in hexadecimal; ``component_id`` is the smallest id among the
    documents that links reach, the document itself included.
    """
    prints = keep(fingerprints(docs, id_column, text_column, shingle_words))
    first = keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    linked = components(fingerprint_links(first, distance))
    linked = keep(linked.unionAll(linked.select(F.col("root").alias("node"), "root").distinct()))
    lowest = (
        linked.join(first, F.col("node") == F.col("fingerprint"))
        .groupBy(F.col("root").alias("group")).agg(F.min("first").alias("lowest"))
    )
    named = linked.join(lowest, F.col("root") == F.col("group")).select("node", "lowest")
    groups = keep(
        first.join(named, F.col("fingerprint") == F.col("node"), "left")
        .select(F.col("fingerprint").alias("of"), F.coalesce("lowest", "first").alias("component_id"))
    )
    return prints.join(groups, F.col("fingerprint") == F.col("of")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
) -> DataFrame:
    """The documents without those that nearly equal one with a smaller id; columns unchanged.

    Rows without an id stay, as do rows that repeat the id of one that stays.
    """
    found = near_duplicates(docs, id_column, text_column, shingle_words, distance)
    copy = new_name(docs, "copy")
    copies = keep(found.where("component_id < doc_id").select(F.col("doc_id").alias(copy)).distinct())
    return docs.join(copies, docs[id_column] == F.col(copy), "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
