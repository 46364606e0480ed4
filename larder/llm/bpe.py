"""Encode texts with a byte-pair tokenizer, each recurring chunk once, and decode them.

A gear hash over the last few bytes cuts texts into short chunks, which recur within
and across documents; each distinct chunk is encoded once. A cut may split a token,
so every join is encoded again with the text around it. That stretch widens until it
begins and ends where the tokenizer starts afresh whatever surrounds it. From there on
the ids agree exactly with those of the whole text. Such places lie between a letter and an
ASCII character that is none, or between a visible ASCII character and white space.
Each such pair of characters is first tried on the tokenizer's own way to split text, in
several surroundings, and used only if it is always split; a tokenizer that splits
nothing encodes whole texts. Special tokens hold no such place but before a bar (``<|endoftext|>``).

A null text counts as empty and has no ids. Repeated rows are encoded like others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.text import SPACE, blocks, count_by_text, gear_hash

HASH_BYTES = 4
BLOCK_BYTES = 4 << 20  # of text encoded at once: the more, the more chunks recur
CUT_SHARE = 0.5  # of bytes that end a chunk
KNOWN_CHUNKS = 400_000  # distinct chunks a worker remembers before it forgets the less used half
TOKENIZER = "word_bpe_49k.json"

_LETTER = np.zeros(256, bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True
_BREAKS = (np.arange(256) < 128) & ~_LETTER & (np.arange(256) != ord("|"))
_VISIBLE = (np.arange(256) < 128) & ~SPACE
# Second bytes of the letters from U+00C0 to U+00FF, whose first byte is C3.
_ACCENTED = (np.arange(256) >= 0x80) & (np.arange(256) < 0xC0) & ~np.isin(np.arange(256), [0x97, 0xB7])


def tokenizer_text(name: str = TOKENIZER, folder: str | None = None) -> str:
    """A tokenizer file's content; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def split_pairs(tokenizer: Tokenizer) -> np.ndarray:
    """Whether the tokenizer always splits text between one byte and the next; ``a`` stands for all letters."""
    pairs = np.zeros((256, 256), bool)
    if tokenizer.pre_tokenizer is None:
        return pairs
    candidates = [(ord("a"), b) for b in np.flatnonzero(_BREAKS)]
    candidates += [(a, b) for a in np.flatnonzero(_VISIBLE & ~_LETTER) for b in np.flatnonzero(SPACE)]
    for a, b in candidates:
        tried = [(before + chr(a), chr(b) + after) for before in ("", "b ", "x", ". ", "!?", "7") for after in ("", "c", "\n\n", " d", "?!", "7")]
        pairs[a, b] = all(
            not any(start < len(left) < end for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(left + right))
            for left, right in tried
        )
    return pairs


def restarts(data: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Bytes at which the tokenizer starts afresh, whatever comes before."""
    letter = _LETTER[data[:-1]]
    letter[1:] |= (data[:-2] == 0xC3) & _ACCENTED[data[1:-1]]
    return np.flatnonzero((letter & pairs[ord("a")][data[1:]]) | pairs.ravel()[data[:-1].astype(np.int32) * 256 + data[1:]]) + 1


@cache
def chunk_encoder(content: str) -> ChunkEncoder:
    """The process's own encoder, which later tasks find with all it has seen."""
    return ChunkEncoder(content)


class ChunkEncoder:
    """Encodes blocks of texts and remembers the ids of chunks it has seen."""

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task's core is all it has
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pairs = split_pairs(self.tokenizer)
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.used = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep the more used half of the chunks; older uses count for less and less."""
        size = np.diff(self.ends)
        kept = np.zeros(len(size), bool)
        kept[np.argsort(-self.used, kind="stable")[: KNOWN_CHUNKS // 2]] = True
        self.known = dict(zip([c for c, k in zip(self.known, kept.tolist(), strict=True) if k], range(int(kept.sum())), strict=True))
        self.ids, self.ends, self.used = self.ids[np.repeat(kept, size)], np.append(0, np.cumsum(size[kept])), self.used[kept] // 2

    def _numbers(self, chunks: list[bytes]) -> np.ndarray:
        """The number under which each chunk's ids are kept; new ones are encoded."""
        if len(self.known) > KNOWN_CHUNKS:
            self._forget()
        numbers = np.fromiter(map(self.known.get, chunks, repeat(-1)), np.int64, len(chunks))
        unseen = np.flatnonzero(numbers < 0)
        new = [chunks[i] for i in unseen]
        parts, sizes = [self.ids], []
        for at in range(0, len(new), 10_000):
            texts = [c.decode() for c in new[at : at + 10_000]]
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes += map(len, encoded)
            parts += [np.fromiter(chain.from_iterable(encoded), np.int32)]
        numbers[unseen] = np.arange(len(self.known), len(self.known) + len(new))
        self.known.update(zip(new, numbers[unseen].tolist(), strict=True))
        self.ids = np.concatenate(parts)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int64))
        self.used = np.append(self.used, np.zeros(len(new), np.int64))
        return numbers

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        edge = np.zeros(len(data) + 1, bool)
        edge[restarts(data, self.pairs)] = True
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        # The stretch between two restarts that holds a cut is a join, and the rest lies between joins.
        joins = np.append(count_by_text(gear_hash(data, HASH_BYTES) < int(CUT_SHARE * 65536), edges) > 0, False)
        bounds = joins.copy()
        bounds[1:] |= joins[:-1]
        bounds[np.searchsorted(edges, offsets)] = True
        edges = edges[bounds]
        spans = pa.Array.from_buffers(
            pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        number = self._numbers(spans.dictionary.to_pylist())[spans.indices.to_numpy()]
        self.used += np.bincount(number, minlength=len(self.used))
        first, size = self.ends[number], self.ends[number + 1] - self.ends[number]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(first - ends + size, size) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(edges, offsets)]


def encoded_blocks(batches: Iterator[pa.RecordBatch], content: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, Tokenizer]]:
    """Rows, ids and where each row's ids begin, for every block of texts."""
    encoder = chunk_encoder(content)
    for rows, data, offsets in blocks(batches, size=BLOCK_BYTES):
        yield rows, *encoder.encode(data, offsets), encoder.tokenizer


def encode(docs: DataFrame, content: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, bounds, _ in encoded_blocks(batches, shared.value):
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([rows.column(0), lists], ["doc_id", "ids"])

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, content: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every document, and return what identifies both results.

    ``ids_sha256`` is the digest of the ids in decimal, joined by a space, and
    ``decoded_sha256`` that of the decoded text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, bounds, tokenizer in encoded_blocks(batches, shared.value):
            digests: tuple[list, list] = ([], [])
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                own = ids[a:b].tolist()
                digests[0].append(sha256(" ".join(map(str, own)).encode()).hexdigest())
                digests[1].append(sha256(tokenizer.decode(own, skip_special_tokens=False).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(bounds)), *map(pa.array, digests)], names)

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_text())
