"""Find benchmark items that leaked into documents, also where words were changed.

Words are compared without regard to the case of A to Z. A random walk reads a
window of words and at each step stays or moves on, as a coin tossed by the current
word says (the CGK embedding). Two windows within a small edit distance soon read in
step again, so the walks' outputs agree at most places, which turns edit distance
into Hamming distance. Hashes of the output at a few sampled places find windows of a
text that may match a window of an item. Windows are as long as the item allows, to a
power of two. Walks with new coins and places are added until copies of the items,
edited as much as allowed, are found at the target recall. Each find is then checked:
the exact edit distance of the whole item to the best stretch of the document.

An item matches at up to ``max_edits`` changed, missing or added words per item word.
Items of fewer than ``MIN_ITEM_WORDS`` words hold no window and are looked up whole, word for
word. An item without words, a null one included, matches nothing, and neither does a
document without any. Repeated items and documents match each on its own. Items are
searched for in blocks of bounded size, each in one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text import blocks, hashes, words

MIN_ITEM_WORDS = 8
MAX_EDITS = 0.2
RECALL = 0.98
BLOCK_WORDS = 200_000  # words of items searched for in one pass

_LONGEST_WINDOW = 64
_PLACES = 4  # places sampled for one hash
_HASHES = 4  # hashes taken from one walk
_MOST_WALKS = 200  # beyond which the search for the target recall is given up
_CELLS = 1 << 18  # of the edit distance tables computed at once
_FILTER_BITS = 17
_STEP = np.int64(0x1E3779B97F4A7C15)
_ROOM = np.zeros(2 * _LONGEST_WINDOW, np.int64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def word_numbers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, equal for equal words, and each text's first word."""
    starts, stops, bounds = words(data, offsets)
    return hashes(_LOWER[data], starts, stops).view(np.int64), bounds


@dataclass
class Walk:
    """One random walk over windows of one length, and the places where its output is sampled."""

    window: int
    coins: np.ndarray  # which bit of a word's number is its coin at each step
    places: np.ndarray

    def hashes(self, word: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        """Hashes of the sampled output for the windows that begin at words ``at``.

        ``word`` ends with room for a walk from its last word.
        """
        out: list = [0] * len(self.places)
        number = word.take(at)
        for step in range(int(self.places.max()) + 1):
            for k in np.flatnonzero((self.places == step).any(axis=1)):
                out[k] = (out[k] ^ number) * _STEP
            at = at + ((number >> self.coins[step]) & 1)
            number = word.take(at)
        return [x.view(np.uint64) for x in out]


@dataclass
class Items:
    """A block of benchmark items, and the hashes by which their windows are found."""

    ids: list
    word: list[np.ndarray]
    max_edits: float = MAX_EDITS
    recall: float = RECALL
    walks: list[Walk] = field(default_factory=list)
    tables: list[list[tuple]] = field(default_factory=list)

    def __getstate__(self) -> dict:
        """Filters are large and quickly made, so each process makes its own."""
        return {k: v for k, v in self.__dict__.items() if k != "filters"}

    def _filter(self, number: int, known: np.ndarray) -> np.ndarray:
        """Whether any known hash begins with given bits."""
        filters = self.__dict__.setdefault("filters", {})
        if number not in filters:
            filters[number] = np.zeros(1 << _FILTER_BITS, bool)
            filters[number][known >> np.uint64(64 - _FILTER_BITS)] = True
        return filters[number]

    def __post_init__(self) -> None:
        rng = np.random.default_rng(3)
        size = np.array([len(w) for w in self.word])
        # The longest window of which an item holds one wherever the text's windows begin.
        fitting = 2 ** np.floor(np.log2((size + 1) / 1.25)).astype(np.int64)
        self.window = np.where(size < MIN_ITEM_WORDS, 0, np.minimum(fitting, _LONGEST_WINDOW))
        edited, bounds = self._edited_copies(rng)
        found = self.window == 0
        while found.mean() < self.recall:
            if len(self.walks) >= _MOST_WALKS * len(np.unique(self.window)):
                raise RuntimeError(f"only {found.mean():.3f} of edited items are found, not {self.recall}")
            before = len(self.walks)
            for window in np.unique(self.window[self.window > 0]):
                steps = 3 * window // 2
                # One place in each part of the walk: neighbouring steps often read the same word.
                places = (np.arange(_PLACES) + rng.random((_HASHES, _PLACES))) * steps / _PLACES
                self._add(Walk(int(window), rng.integers(0, 64, steps), places.astype(np.int64)))
            text, item, _ = self.candidates(edited, bounds, before)
            found[item[text == item]] = True

    def _edited_copies(self, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Each item with as many random edits as allowed, amid other words."""
        copies = []
        for word in self.word:
            copy = word.tolist()
            for _ in range(int(self.max_edits * len(word))):
                at, kind = rng.integers(len(copy)), rng.integers(3)
                copy[at : at + (kind != 1)] = [] if kind == 2 else [int(rng.integers(1, 2**62))]
            copies.append(np.concatenate([rng.integers(1, 2**62, rng.integers(3, 40)), copy, rng.integers(1, 2**62, 40)]))
        return np.concatenate(copies).astype(np.int64), np.cumsum([0, *map(len, copies)])

    def _add(self, walk: Walk) -> None:
        """Hash every window of the items that the walk is for."""
        own = np.flatnonzero(self.window == walk.window)
        every = [np.arange(len(self.word[i]) - walk.window + 1) for i in own]
        item, offset = np.repeat(own, [len(x) for x in every]), np.concatenate(every)
        # Items lie apart, so that no walk reads on into the next one.
        begins = np.cumsum([0, *(len(self.word[i]) + len(_ROOM) for i in own)])[:-1]
        joined = np.concatenate([x for i in own for x in (self.word[i], _ROOM)])
        tables = []
        for value in walk.hashes(joined, np.repeat(begins, [len(x) for x in every]) + offset):
            order = np.argsort(value)
            tables.append((value[order], item[order], offset[order]))
        self.walks.append(walk)
        self.tables.append(tables)

    def candidates(self, word: np.ndarray, bounds: np.ndarray, first_walk: int = 0) -> tuple[np.ndarray, ...]:
        """Distinct (text, item, word where the item would begin) that share a hash."""
        place = np.arange(len(word)) - np.repeat(bounds[:-1], np.diff(bounds))
        found, word = [np.zeros((0, 2), np.int64)], np.append(word, _ROOM)
        for number in range(first_walk, len(self.walks)):
            walk = self.walks[number]
            at = np.flatnonzero(place % (walk.window // 4) == 0)
            for k, (value, (known, item, offset)) in enumerate(zip(walk.hashes(word, at), self.tables[number], strict=True)):
                seen = self._filter(number * _HASHES + k, known)
                likely = np.flatnonzero(seen.take((value >> np.uint64(64 - _FILTER_BITS)).view(np.int64)))
                low, high = (np.searchsorted(known, value[likely], side) for side in ("left", "right"))
                many = high - low
                entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
                start = np.repeat(at[likely], many)
                text = np.searchsorted(bounds, start, "right") - 1
                begin = np.maximum(start - offset[entry], bounds[text])
                found.append(np.unique(np.stack([text * len(self.ids) + item[entry], begin], axis=1), axis=0))
        found = np.unique(np.concatenate(found), axis=0)
        return found[:, 0] // len(self.ids), found[:, 0] % len(self.ids), found[:, 1]

    def matches(self, word: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and edit distance of every find that the exact check confirms."""
        text, item, begin = self.candidates(word, bounds)
        # Longest items first, so that the first of a part tells how much room the part takes.
        size = np.array([len(w) for w in self.word])[item]
        order = np.argsort(-size, kind="stable")
        text, item, begin, size = (x[order] for x in (text, item, begin, size))
        edits, at = np.zeros(len(text), np.int64), 0
        while at < len(text):
            part = slice(at, at + max(1, int(_CELLS // (2 * size[at] + _LONGEST_WINDOW))))
            edits[part] = self._edit_distance(word, bounds, text[part], item[part], begin[part])
            at = part.stop
        short = self._whole_items(word, bounds)
        text, item = np.append(text, short[0]), np.append(item, short[1])
        edits, size = np.append(edits, np.zeros(len(short[0]), np.int64)), np.append(size, np.ones(len(short[0]), np.int64))
        good = edits <= self.max_edits * size
        pair, inverse = np.unique(np.stack([text[good], item[good]], axis=1), axis=0, return_inverse=True)
        least = np.full(len(pair), np.iinfo(np.int64).max)
        np.minimum.at(least, inverse.ravel(), edits[good])
        return pair[:, 0], pair[:, 1], least

    def _whole_items(self, word: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text and item wherever all words of a short item stand in a row."""
        every = np.array([len(w) for w in self.word])
        texts, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in np.unique(every[self.window == 0]):
            own = np.flatnonzero(every == size)
            known = np.stack([self.word[i] for i in own])
            order = np.argsort(known[:, 0], kind="stable")
            at = np.arange(max(0, len(word) - size + 1))
            text = np.searchsorted(bounds, at, "right") - 1
            at = at[at + size <= bounds[text + 1]]
            low, high = (np.searchsorted(known[order, 0], word[at], side) for side in ("left", "right"))
            many = high - low
            entry = order[np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())]
            start = np.repeat(at, many)
            same = np.ones(len(start), bool)
            for k in range(1, size):
                same &= word[start + k] == known[entry, k]
            texts.append(np.searchsorted(bounds, start[same], "right") - 1)
            items.append(own[entry[same]])
        return np.concatenate(texts), np.concatenate(items)

    def _edit_distance(
        self, word: np.ndarray, bounds: np.ndarray, text: np.ndarray, item: np.ndarray, begin: np.ndarray
    ) -> np.ndarray:
        """Fewest edits between each item and any stretch of its text about ``begin``."""
        size = np.array([len(self.word[i]) for i in item])
        slack = int(self.max_edits * size.max()) + _LONGEST_WINDOW // 4
        at = begin[:, None] + np.arange(-slack, size.max() + slack)
        inside = (at >= bounds[text][:, None]) & (at < bounds[text + 1][:, None])
        stretch = np.where(inside, word.take(at, mode="clip"), 0)
        items = np.zeros((len(item), size.max()), np.int64)
        for row, i in enumerate(item):
            items[row, : size[row]] = self.word[i]
        ahead = np.arange(stretch.shape[1] + 1)
        cost, least = np.zeros((len(item), len(ahead)), np.int64), np.zeros(len(item), np.int64)
        for k in range(size.max()):
            below = cost + 1
            below[:, 1:] = np.minimum(below[:, 1:], cost[:, :-1] + (stretch != items[:, k : k + 1]))
            cost = np.minimum.accumulate(below - ahead, axis=1) + ahead
            done = size == k + 1
            least[done] = cost[done].min(axis=1)
        return least


def item_blocks(items: DataFrame, id_column: str = "item_id", text_column: str = "text", max_edits: float = MAX_EDITS) -> Iterator[Items]:
    """Read the benchmark in blocks of about BLOCK_WORDS words; only one is on the driver at a time."""
    ids, held, count = [], [], 0
    for key, text in items.select(id_column, text_column).toLocalIterator():
        data = np.frombuffer((text or "").encode(), np.uint8)
        word, _ = word_numbers(data, np.array([0, len(data)]))
        if len(word):
            ids.append(key)
            held.append(word)
            count += len(word)
        if count >= BLOCK_WORDS:
            yield Items(ids, held, max_edits)
            ids, held, count = [], [], 0
    if held:
        yield Items(ids, held, max_edits)


def leaked_items(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_edits: float = MAX_EDITS
) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``edits``, ``item_words``."""
    schema = "doc_id long, item_id long, edits long, item_words long"
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, max_edits=max_edits):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for rows, data, offsets in blocks(batches):
                text, item, edits = known.matches(*word_numbers(data, offsets))
                columns = [
                    rows.column(0).take(pa.array(text)),
                    pa.array([known.ids[i] for i in item], pa.int64()),
                    pa.array(edits),
                    pa.array([len(known.word[i]) for i in item], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "item_words"])

        found = found.unionAll(texts.mapInArrow(run, schema))
    return found


def without_leaks(docs: DataFrame, items: DataFrame, text_column: str = "text", max_edits: float = MAX_EDITS) -> DataFrame:
    """The documents that hold no benchmark item; columns unchanged, nothing shuffled."""
    schema = docs.schema
    for block in item_blocks(items, max_edits=max_edits):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in blocks(batches, text_column):
                clean = np.ones(rows.num_rows, bool)
                clean[shared.value.matches(*word_numbers(data, offsets))[0]] = False
                yield rows.filter(pa.array(clean))

        docs = docs.mapInArrow(run, schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return leaked_items(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
