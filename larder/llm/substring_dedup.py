"""Remove passages that documents share, found by content-defined chunks.

A gear hash rolls over each text; a chunk begins at a word whose hash is the
smallest among its neighbours. The cut thus depends only on the text around it,
and an insertion shifts no cut further on. A passage is a run of neighbouring chunks that
together reach ``min_words`` words, one from every chunk on, and is known by a
digest of 96 bits. It stays in the document with the smallest id that holds it
and goes from the others. Text that recurs in shorter pieces only, from however many documents, stays,
as do a common phrase or a licence line, and so does what one document repeats within itself.

A null text stays null and a text without shared passages is returned as it is. Rows
without an id are returned unchanged, and rows that repeat an id share nothing with each other.
Text without white space is cut between the characters of scripts that do not separate
words; any other unbroken run is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from larder.llm.text import GEAR_BITS, SPACE, blocks, gear_hash, hashes, mix, new_name, span_hashes
from larder.storage import keep

MIN_WORDS = 20
REACH = 2  # a chunk begins where no word so near has a smaller hash

# First bytes of the characters from U+3000 on that are written without spaces.
_UNSPACED = (np.arange(256) >= 0xE3) & (np.arange(256) <= 0xED)


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte and number of words of every chunk, and each text's first chunk."""
    spaced = SPACE[data]
    begins = ~spaced
    begins[1:] &= spaced[:-1] | _UNSPACED[data[1:]]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = ~spaced[firsts]
    word = np.flatnonzero(begins)
    bounds = np.searchsorted(word, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    # The hash before a word; none so early in a text that it would reach beyond its start.
    early = word - offsets[text] < GEAR_BITS
    value = np.where(early, 1 << GEAR_BITS, gear_hash(data)[word - 1].astype(np.int32))
    place = np.arange(len(word)) + REACH * (text + 1)
    spread = np.full(len(word) + REACH * (len(offsets) + 1), 1 << GEAR_BITS, np.int32)
    spread[place] = value
    cut = ~early
    for k in range(1, REACH + 1):
        cut &= (value < spread[place - k]) & (value <= spread[place + k])
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    at = np.flatnonzero(cut)
    starts, last_words = word[at], np.append(at[1:], len(word))
    # A chunk ends with its last word, without the white space behind it.
    filled = np.flatnonzero(~spaced)
    following = np.minimum(np.append(starts[1:], len(data)), offsets[text[at] + 1])
    stops = filled[np.searchsorted(filled, following) - 1] + 1 if len(at) else starts
    return starts, stops, last_words - at, np.searchsorted(starts, offsets)


def passages(n_words: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First chunk and last chunk + 1 of the shortest passage from each chunk on that is long enough."""
    total = np.append(0, np.cumsum(n_words))
    stops = np.searchsorted(total, total[:-1] + min_words)
    starts = np.flatnonzero(stops <= np.repeat(bounds[1:], np.diff(bounds)))
    return starts, stops[starts]


def _passage_digests(docs: DataFrame, min_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            starts, stops, n_words, bounds = chunks(data, offsets)
            first, after = passages(n_words, bounds, min_words)
            text = np.searchsorted(bounds, first, "right") - 1
            values = hashes(data, starts, stops)
            digests, more = span_hashes(values, first, after), span_hashes(mix(values), first, after)
            columns = [digests.view(np.int64), more.astype(np.uint32).view(np.int32), (first - bounds[text]).astype(np.int32)]
            arrays = [*map(pa.array, columns), rows.column(0).take(pa.array(text))]
            yield pa.RecordBatch.from_arrays(arrays, ["digest", "more", "number", "id"])

    return docs.mapInArrow(run, "digest long, more int, number int, id long")


def _without(data: np.ndarray, offsets: np.ndarray, shared: list[np.ndarray], min_words: int) -> list[bytes]:
    """Each text without the passages that begin at the ``shared`` chunks."""
    starts, stops, n_words, bounds = chunks(data, offsets)
    first, after = passages(n_words, bounds, min_words)
    out = []
    for i, numbers in enumerate(shared):
        text = data[offsets[i] : offsets[i + 1]].tobytes()
        pieces, done = [], 0
        for k in np.searchsorted(first, np.sort(numbers) + bounds[i]):
            # Overlapping and neighbouring passages go as one.
            begin, end = int(starts[first[k]] - offsets[i]), int(stops[after[k] - 1] - offsets[i])
            pieces.append(text[done:begin])
            done = max(done, end)
        out.append(b"".join([*pieces, text[done:]]))
    return out


def remove_shared_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = MIN_WORDS,
    removed_column: str | None = None,
) -> DataFrame:
    """The documents with each shared passage left in one of them only; other columns unchanged.

    ``removed_column`` names an added column with the number of characters removed.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    digests, key = _passage_digests(texts, min_words), ["digest", "more"]
    shared = keep(digests.groupBy(*key).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last"))
    of, numbers = new_name(docs, "of"), new_name(docs, "numbers")
    repeats = digests.join(shared, key).where("id > first").groupBy(F.col("id").alias(of)).agg(F.collect_set("number").alias(numbers))
    columns, place = docs.columns, docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = pc.or_(batch.column(numbers).is_null(), batch.column(text_column).is_null())
            yield result(batch.filter(same), None)
            for rows, data, offsets in blocks([batch.filter(pc.invert(same))], text_column):
                yield result(rows, _without(data, offsets, [x.values.to_numpy() for x in rows.column(numbers)], min_words))

    def result(rows: pa.RecordBatch, texts: list[bytes] | None) -> pa.RecordBatch:
        values, before = rows.columns[: len(columns)], rows.column(place)
        if texts is not None:
            values[place] = pa.array(texts, pa.binary()).cast(before.type)
        if removed_column:
            length = [pc.fill_null(pc.utf8_length(x), 0).cast(pa.int64()) for x in (before, values[place])]
            values = [*values, pc.subtract(*length)]
        return pa.RecordBatch.from_arrays(values, [*columns, *[removed_column] * bool(removed_column)])

    added = [StructField(removed_column, LongType())] if removed_column else []
    schema = StructType([*docs.schema.fields, *added])
    return docs.join(repeats, docs[id_column] == F.col(of), "left").drop(of).mapInArrow(run, schema)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_shared_passages(docs, removed_column="removed_chars")
