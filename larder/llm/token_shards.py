"""Token ids of a corpus in searchable compressed files.

Each shard holds the ids of many documents, in order of document id, as a wavelet
matrix: one plane of bits per binary digit of the ids, sorted stably by each digit in
turn, with counts of set bits so far. From the same file one reads any token, counts
a token in any range and finds its occurrences, without unpacking the rest.

A document's ids end with ``END``. A null text counts as empty and has that id alone.
Rows without an id come first; repeated rows are stored as often as they occur.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.bpe import encoded_blocks, tokenizer_text
from larder.llm.files import create, new_folder, open_file
from larder.storage import keep

TOKENIZER = "byte_bpe_50k.json"
END = 0
SHARD_TOKENS = 1 << 23  # a shard is closed when it holds as many

_MAGIC = b"WVLTMTX1"
_BLOCK = 512  # bits between stored counts
_NO_ID = -(2**63)  # stored for a document without an id


class WaveletMatrix:
    """A sequence of ids as planes of bits with rank and select."""

    def __init__(self, length: int, planes: np.ndarray, counts: np.ndarray):
        self.length = length
        self.planes = planes  # levels x 64-bit words
        self.counts = counts  # levels x blocks: set bits before each block
        self.zeros = [length - int(self._ones(level, np.array([length]))[0]) for level in range(len(planes))]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        blocks = len(ids) // _BLOCK + 1
        planes, counts = np.zeros((levels, blocks * _BLOCK // 8), np.uint8), np.zeros((levels, blocks), np.int64)
        for level in range(levels):
            bit = (ids & ids.dtype.type(1 << (levels - 1 - level))) != 0
            packed = np.packbits(bit, bitorder="little")
            planes[level, : len(packed)] = packed
            ids = np.concatenate([ids[~bit], ids[bit]])
        planes = planes.view(np.uint64)
        counts[:, 1:] = np.cumsum(np.bitwise_count(planes).reshape(levels, blocks, -1).sum(axis=2), axis=1)[:, :-1]
        return cls(len(ids), planes, counts)

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """Set bits of a plane before each place."""
        block, words = at // _BLOCK, _BLOCK // 64
        ones = self.counts[level][block].astype(np.int64)
        for k in range(words):
            bits = np.clip(at - block * _BLOCK - 64 * k, 0, 64).astype(np.uint64)
            part = self.planes[level][block * words + k]
            ones += np.where(bits > 0, np.bitwise_count(part << (np.uint64(64) - np.maximum(bits, np.uint64(1)))), 0)
        return ones

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level].view(np.uint8), count=self.length, bitorder="little").view(bool)

    def tokens(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given places."""
        value = np.zeros(len(at), np.int64)
        for level, zeros in enumerate(self.zeros):
            bit = (self.planes[level][at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1) == 1
            ones = self._ones(level, at)
            at = np.where(bit, zeros + ones, at - ones)
            value = 2 * value + bit
        return value

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of a token between two places lie after the last plane."""
        place = np.array([start, stop])
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, place)
            place = zeros + ones if token >> (len(self.zeros) - 1 - level) & 1 else place - ones
        return int(place[0]), int(place[1])

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often a token occurs from ``start`` up to ``stop``."""
        if token >> len(self.zeros):
            return 0
        low, high = self._range(token, start, self.length if stop is None else stop)
        return high - low

    def find(self, token: int) -> np.ndarray:
        """Every place where a token occurs, in order."""
        if token >> len(self.zeros):
            return np.zeros(0, np.int64)
        place = np.arange(*self._range(token, 0, self.length))
        for level in reversed(range(len(self.zeros))):
            one = token >> (len(self.zeros) - 1 - level) & 1
            place = self._select(level, bool(one), place - self.zeros[level] * one)
        return place

    def _select(self, level: int, one: bool, number: np.ndarray) -> np.ndarray:
        """Place of each so-manieth set, or unset, bit of a plane, by halving the range."""
        low, high = np.zeros(len(number), np.int64), np.full(len(number), self.length)
        while (high - low > 1).any():
            middle = (low + high) // 2
            before = self._ones(level, middle) if one else middle - self._ones(level, middle)
            low, high = np.where(before <= number, middle, low), np.where(before <= number, high, middle)
        return low

    def all_tokens(self) -> np.ndarray:
        """The whole sequence, by undoing the sort of each plane."""
        value = np.zeros(self.length, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for level in reversed(range(len(self.zeros))):
            bit, before = self._bits(level), np.empty_like(value)
            before[~bit], before[bit] = value[: self.zeros[level]], value[self.zeros[level] :]
            value = before | (bit.astype(value.dtype) << value.dtype.type(len(self.zeros) - 1 - level))
        return value


def pack(doc_ids: np.ndarray, ends: np.ndarray, matrix: WaveletMatrix) -> Iterator[bytes]:
    """A shard as bytes: a header, then each part compressed on its own."""
    parts = [doc_ids.astype("<i8"), ends.astype("<i8"), matrix.counts.astype("<i8"), *matrix.planes.astype("<u8")]
    packed = [zstandard.compress(np.ascontiguousarray(x), 1) for x in parts]
    header = {"tokens": matrix.length, "levels": len(matrix.planes), "sizes": [len(x) for x in packed]}
    head = json.dumps(header).encode()
    yield _MAGIC + len(head).to_bytes(4, "little") + head
    yield from packed


def unpack(content: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, the end of each document's tokens, and the tokens of a shard."""
    if content[:8] != _MAGIC:
        raise ValueError("not a token shard")
    at = 12 + int.from_bytes(content[8:12], "little")
    header, parts = json.loads(content[12:at]), []
    for size in header["sizes"]:
        parts.append(zstandard.decompress(content[at : at + size]))
        at += size
    doc_ids, ends, counts = (np.frombuffer(x, "<i8") for x in parts[:3])
    planes = np.stack([np.frombuffer(x, "<u8") for x in parts[3:]])
    return doc_ids, ends, WaveletMatrix(header["tokens"], planes, counts.reshape(header["levels"], -1))


def write_shards(docs: DataFrame, content: str, folder: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode the documents and write them in order of id.

    Returns one row per shard: ``path``, ``tokens``, ``documents`` and ``before``, the
    number of tokens in earlier shards.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def write(ids: list, tokens: list, sizes: list, number: int) -> pa.RecordBatch:
        path, file = create(folder, ".tokens")
        every = pa.concat_arrays(ids)
        known = every.fill_null(_NO_ID).to_numpy()
        with file:
            for part in pack(known, np.cumsum(np.concatenate(sizes)), WaveletMatrix.build(np.concatenate(tokens))):
                file.write(part)
        row = [TaskContext.get().partitionId(), number, path, int(np.concatenate(sizes).sum()), len(every)]
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["part", "number", "path", "tokens", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tokens, sizes, number = [], [], [], 0
        for rows, flat, bounds, _ in encoded_blocks(batches, shared.value):
            ids.append(rows.column(0))
            tokens.append(np.insert(flat, bounds[1:], END))
            sizes.append(np.diff(bounds) + 1)
            if sum(map(len, tokens)) >= SHARD_TOKENS:
                yield write(ids, tokens, sizes, number)
                ids, tokens, sizes, number = [], [], [], number + 1
        if ids:
            yield write(ids, tokens, sizes, number)

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = chosen.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    shards = keep(ordered.mapInArrow(run, "part long, number long, path string, tokens long, documents long"))
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("path", "tokens", "documents", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))


def read_shards(shards: DataFrame) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start``, ``n_tokens`` and the checksum ``ids_crc32``."""
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                with open_file(path) as file:
                    doc_ids, ends, matrix = unpack(file.read())
                ids, starts = matrix.all_tokens().astype("<u4"), np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, mask=doc_ids == _NO_ID),
                        pa.array(starts + before),
                        pa.array(ends - starts),
                        pa.array(sums, pa.int64()),
                    ],
                    names,
                )

    parts = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(parts).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards and list every document as read back from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return read_shards(write_shards(docs, tokenizer_text(TOKENIZER), new_folder(spark, "tokens")))
