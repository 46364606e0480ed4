"""Near-duplicate documents by MinHash, each candidate verified batch by batch.

A document is the set of its word shingles; documents whose sets overlap by at least
``percent`` (intersection over union) are linked. Of each set only the smallest values of
``HASHES`` hash functions are compared at first. Two sets agree in each with a probability
that equals their similarity, so those that agree in all rows of some band are candidates.

The rest of their signatures is compared in batches. After each one, the values seen so far
give the posterior probability that the pair is similar enough; a pair for which it has
fallen below ``MISS`` is given up. The sets of the survivors are then compared in full.

Equal sets are merged first. Every member of a band's bucket is compared with one of
them, its hub, which connects most of a group at once. Only what that leaves apart is compared with
all other members, in tiles of bounded size. So a group of any size is spread over many
tasks, and no list of its pairs is made.

A text without words, a null one included, is linked with nothing. Rows that share an id
count as one document. A row without an id joins the group of documents with an equal set,
and has none if there are none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from larder.llm.components import components, join_labels
from larder.llm.decontaminate import word_numbers
from larder.llm.text import blocks, mix
from larder.storage import keep

PERCENT = 80
SHINGLE_WORDS = 2
HASHES = 128
BATCH = 16
MISS = 1e-6
BANDS, ROWS = 64, 8
TILE = 256  # members of a bucket compared with as many others at once

_RNG = np.random.default_rng(19)
_MASKS = _RNG.integers(0, 2**32, HASHES, np.uint32)
_FACTORS = _RNG.integers(0, 2**31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_ROWS = np.stack([_RNG.permutation(HASHES)[:ROWS] for _ in range(BANDS)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle, repeats included, and each text's first; a short text is one shingle."""
    word, bounds = word_numbers(data, offsets)
    word = word.view(np.uint64)
    many = np.diff(bounds)
    n = np.where(many >= size, many - size + 1, np.minimum(many, 1))
    ends = np.cumsum(n)
    start = np.repeat(bounds[:-1] - ends + n, n) + np.arange(n.sum())
    left = np.repeat(np.minimum(many, size), n)
    value = np.zeros(len(start), np.uint64)
    for k in range(size):
        inside = left > k
        value[inside] = mix(value[inside] * _STEP + word[start[inside] + k])
    return value, np.append(0, ends)


def signatures(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The low bits of each text's smallest hash by every function, one text a row."""
    short, filled = value.astype(np.uint32), np.diff(bounds) > 0
    out = np.zeros((len(filled), HASHES), np.uint16)
    for k in range(HASHES if filled.any() else 0):
        out[filled, k] = np.minimum.reduceat((short ^ _MASKS[k]) * _FACTORS[k], bounds[:-1][filled]).astype(np.uint16)
    return out


def fewest_matches(percent: int = PERCENT, miss: float = MISS) -> list[int]:
    """Matches below which a pair is given up, after each batch.

    With m of n values equal and any similarity as likely beforehand, the probability of
    at least ``percent`` is that of at most m successes in n + 1 draws that succeed at that rate.
    """
    similarity, needed = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance = np.cumsum([comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m) for m in range(n + 1)])
        needed.append(int(np.searchsorted(chance, miss)))
    return needed


def likely(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of signatures, row ``a`` of one with row ``b`` of the other, are not given up."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for batch, needed in enumerate(fewest_matches(percent)):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        matches = matches + (left[a[alive], part] == right[b[alive], part]).sum(axis=1)
        alive, matches = alive[matches >= needed], matches[matches >= needed]
    return alive


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets, given as sorted arrays, overlap enough."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _numbers(values: pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), kind) for v in values]


def _sets(docs: DataFrame, size: int, whole: bool = False) -> DataFrame:
    """Each document's number of shingles, digest and signature, and the ``whole`` set if asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            value, bounds = shingles(data, offsets, size)
            sets = [np.unique(value[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            digests = np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64).reshape(-1, 2)
            prints = signatures(value, bounds)
            columns = [
                rows.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                pa.array([p.tobytes() for p in prints], pa.binary()), pa.array([s.tobytes() if whole else None for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "high", "low", "signature", "shingles"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, high long, low long, signature binary, shingles binary")


def _bands(signed: DataFrame) -> DataFrame:
    """Every node once per band, with the hash of its signature's rows there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, HASHES)
            for number, rows in enumerate(_BAND_ROWS):
                value = np.full(len(prints), number, np.uint64)
                for row in rows:
                    value = mix(value * _STEP + prints[:, row])
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), batch.column("node")], ["band", "node"])

    return signed.select("node", "signature").mapInArrow(run, "band long, node long")


def _hub_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the members of the buckets and their hubs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, HASHES) for c in ("signature", "hub_signature")
            )
            every = np.arange(len(left))
            alive = pa.array(likely(left, right, every, every, percent))
            pairs = zip(*(_numbers(batch.column(c).take(alive), np.uint64) for c in ("shingles", "hub_shingles")), strict=True)
            links = batch.select(["node", "hub"]).take(alive).filter(pa.array([similar(a, b, percent) for a, b in pairs], pa.bool_()))
            yield pa.RecordBatch.from_arrays(links.columns, ["a", "b"])

    hubs = sets.select(F.col("node").alias("hub"), F.col("signature").alias("hub_signature"), F.col("shingles").alias("hub_shingles"))
    pairs = members.where("node <> hub").select("node", "hub").distinct()
    return pairs.join(sets, "node").join(hubs, "hub").mapInArrow(run, "a long, b long")


def _tile_links(tiles: DataFrame, percent: int) -> DataFrame:
    """Links that connect what is still apart among the members of each tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, lambda r: (r["band"], r["first"], r["second"])):
            held = list(group)
            prints = np.frombuffer(b"".join(r["signature"] for r in held), np.uint16).reshape(-1, HASHES)
            sets = [np.frombuffer(r["shingles"], np.uint64) for r in held]
            _, label = np.unique([r["root"] for r in held], return_inverse=True)
            own = np.array([r["own"] for r in held])
            opposite = own[:, None] != own if held[0]["first"] != held[0]["second"] else True
            a, b = np.nonzero(np.triu(label[:, None] != label, 1) & opposite)
            links, group_of = [], np.arange(label.max() + 1)
            for k in likely(prints, prints, a, b, percent):
                ends = label[a[k]], label[b[k]]
                if group_of[ends[0]] != group_of[ends[1]] and similar(sets[a[k]], sets[b[k]], percent):
                    group_of = join_labels(group_of, *(np.array([e]) for e in ends))
                    links.append((held[a[k]]["node"], held[b[k]]["node"]))
            found = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    keys = ["band", "first", "second"]
    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def _tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Deal the members of buckets that hubs left apart into tiles in which any two not yet connected meet.

    Members connected with the hub are compared with the others alone, not with each other.
    """
    hub_roots = roots.select(F.col("node").alias("hub"), F.col("root").alias("hub_root"))
    placed = keep(
        members.where("members > 2").join(roots, "node", "left").join(hub_roots, "hub", "left")
        .select("band", "node", F.coalesce("root", "node").alias("root"), F.coalesce("hub_root", "hub").alias("main"))
        .withColumn("apart", F.expr("root <> main"))
    )
    sizes = keep(
        placed.groupBy("band").agg(F.count_if("apart").alias("apart_rows"), F.count("*").alias("rows")).where("apart_rows > 0")
        .selectExpr("band", f"ceil((rows - apart_rows) / {TILE}) main_tiles", f"ceil(apart_rows / {TILE}) apart_tiles")
    )
    own = "if(apart, main_tiles + pmod(xxhash64(node), apart_tiles), pmod(xxhash64(node), main_tiles))"
    others = "explode(sequence(if(apart, 0L, main_tiles), main_tiles + apart_tiles - 1))"
    dealt = placed.join(sizes, "band").selectExpr("band", "node", "root", f"{own} own", f"{others} other")
    return dealt.selectExpr("band", "node", "root", "own", "least(own, other) first", "greatest(own, other) second")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and whether it is ``kept``.

    ``component_id`` is the smallest id among the documents that links reach, the document
    itself included; that one is kept.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    found = keep(_sets(texts, shingle_words).drop("shingles"))
    same = keep(found.where("n_shingles > 0").groupBy("high", "low").agg(F.min("doc_id").alias("node")))
    bands = _bands(found.join(same, ["high", "low"]).where("doc_id = node"))
    hubs = keep(bands.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("members")).where("members > 1"))
    members = keep(bands.join(hubs, "band"))
    wanted = keep(members.select(F.col("node").alias("doc_id")).distinct())
    sets = keep(
        _sets(texts.join(wanted, "doc_id", "left_semi"), shingle_words, whole=True)
        .select(F.col("doc_id").alias("node"), "signature", "shingles")
    )
    links = keep(_hub_links(members, sets, percent))
    tiles = _tiles(members, components(links))
    linked = components(links.unionAll(_tile_links(tiles.join(sets, "node"), percent)))
    groups = keep(
        same.join(linked, "node", "left").select("high", "low", F.coalesce("root", "node").alias("group"))
    )
    component = F.coalesce("group", "doc_id")
    return found.join(groups, ["high", "low"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), component.isNull()).alias("kept")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by its word pairs."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
