"""Quality rules: statistics of each text, and an isolation forest that finds odd ones.

Two fixed rules reject texts that are too short or repeat themselves. For the
rest, an isolation forest measures how few random splits set a document's rule
statistics apart from those of good documents; documents that come apart early
are rejected. The threshold comes from the labelled documents, all of them.

The forest is fitted on a bounded sample (``sample_rows``) of documents labelled
good, or of all documents where there are none. Every other step covers all rows.

A null text has no words, so it fails the fixed rules. Repeated rows are judged
alike. Without labels, or with labels of one kind only, only the fixed rules reject.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text import SPACE, blocks, count_by_text, hashes, mix, words
from larder.storage import keep

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["upper_letters", "ascii_letters", "marks"]

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LETTER = _UPPER | np.roll(_UPPER, 32)
_DIGIT = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
_MARK = (np.arange(256) < 128) & ~_LETTER & ~_DIGIT & ~SPACE
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _repeated_words(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mark the words inside any window of WINDOW words that its text holds twice or more."""
    n = len(starts)
    covered = np.zeros(n + 1, np.int64)
    if n >= WINDOW:
        word, text = hashes(data, starts, stops), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        last = n - WINDOW + 1
        window = text[:last].astype(np.uint64)
        for k in range(WINDOW):
            window = window * np.uint64(0x9E3779B97F4A7C15) + word[k : k + last]
        at = np.flatnonzero(text[:last] == text[WINDOW - 1 :])
        window = mix(window[at])
        order = np.argsort(window)
        same = window[order][1:] == window[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        covered[at[twice]] += 1
        np.subtract.at(covered, at[twice] + WINDOW, 1)
    return np.cumsum(covered)[:n] > 0


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: how many lines that hold a word equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    stops = np.append(starts[1:], len(data))
    stops = stops - (data[stops - 1] == 10)
    full = count_by_text(~SPACE[data], np.append(starts, len(data))) > 0
    starts, stops = starts[full], stops[full]
    text = np.searchsorted(offsets, starts, "right") - 1
    key = mix(hashes(data, starts, stops) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.unique(key, return_index=True)[1]
    lines, distinct = (np.bincount(t, minlength=len(offsets) - 1) for t in (text, text[first]))
    return lines - distinct


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The statistics named in COUNTS and MEASURES, one value per text."""
    starts, stops, bounds = words(data, offsets)
    repeated_lines = _repeated_lines(data, offsets)
    return {
        "n_words": np.diff(bounds),
        "word_chars": count_by_text((_STARTS_CHARACTER & ~SPACE)[data], offsets),
        "n_symbols": count_by_text(_SYMBOL[data], offsets),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": count_by_text(_repeated_words(data, starts, stops, bounds), bounds),
        "upper_letters": count_by_text(_UPPER[data], offsets),
        "ascii_letters": count_by_text(_LETTER[data], offsets),
        "marks": count_by_text(_MARK[data], offsets),
    }


def base_failed(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Texts that are too short, or that repeat more than a fifth of their words."""
    return (stats["n_words"] < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]
    )


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Rule statistics as rates, so that long and short texts compare.

    A few usual words and letters are added to each text: a single odd character
    says less about a short text than its bare rate would. Repeated lines and
    windows are left to the fixed rules: most texts have none, so one repeated
    line would already set a good text apart.
    """
    n_words, n_chars = stats["n_words"], stats["word_chars"]
    return np.stack(
        [
            (n_chars + 5.5 * 40) / (n_words + 40),
            stats["n_symbols"] / (n_words + 40),
            stats["upper_letters"] / (stats["ascii_letters"] + 200),
            stats["marks"] / (n_words + 40),
        ],
        axis=1,
    )


@dataclass
class IsolationForest:
    """Random trees over feature rows; a row's score is high when few splits isolate it."""

    split_on: np.ndarray  # trees x nodes; a tree is a full binary tree in level order
    split_at: np.ndarray
    path: np.ndarray  # path length when a row ends in the node
    usual: float
    threshold: float = np.inf

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = 200, rows_per_tree: int = 256, seed: int = 1) -> IsolationForest:
        rng = np.random.default_rng(seed)
        size = min(rows_per_tree, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        nodes = 2 ** (depth + 1) - 1
        on, at = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf)
        path = np.zeros((trees, nodes))
        for t in range(trees):
            held = {0: rows[rng.choice(len(rows), size, replace=False)]}
            for node in range(nodes):
                part = held.pop(node, rows[:0])
                level = int(np.log2(node + 1))
                path[t, node] = level + _mean_path(len(part))
                spread = np.flatnonzero(np.ptp(part, axis=0) > 0) if len(part) > 1 else []
                if level == depth or not len(spread):
                    # Rows go left from a node without a split, and take its path length along.
                    if node and at[t, (node - 1) // 2] == np.inf:
                        path[t, node] = path[t, (node - 1) // 2]
                    continue
                on[t, node] = f = rng.choice(spread)
                at[t, node] = rng.uniform(part[:, f].min(), part[:, f].max())
                right = part[:, f] > at[t, node]
                held[2 * node + 1], held[2 * node + 2] = part[~right], part[right]
        return cls(on, at, path, max(_mean_path(size), 1e-9))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; near 1 for rows that few splits isolate."""
        total = np.zeros(len(rows))
        flat, each = np.ascontiguousarray(rows).ravel(), np.arange(len(rows)) * rows.shape[1]
        for on, at, path in zip(self.split_on, self.split_at, self.path, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(on)))):
                node = 2 * node + 1 + (flat[each + on[node]] > at[node])
            total += path[node]
        return 2.0 ** (-total / len(self.path) / self.usual)


def _mean_path(rows: int) -> float:
    """Mean number of splits that isolate one of so many rows."""
    return 0.0 if rows < 2 else 1.0 if rows == 2 else 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows


def rule_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and the values of COUNTS and MEASURES."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, "text"):
            stats = measure(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(v.astype(np.int64)) for v in stats.values())], ["doc_id", *stats]
            )

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS + MEASURES))


def _as_arrays(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {c: batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS + MEASURES}


def judge(stats: DataFrame, forest: IsolationForest) -> DataFrame:
    """Add ``base_failed``, the forest's ``anomaly`` score and the verdict ``kept``."""
    shared = stats.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _as_arrays(batch)
            failed, anomaly = base_failed(values), shared.value.score(features(values))
            kept = ~failed & (anomaly <= shared.value.threshold)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: 1 + len(COUNTS)], pa.array(failed), pa.array(kept), pa.array(anomaly)],
                ["doc_id", *COUNTS, "base_failed", "kept", "anomaly"],
            )

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    return stats.mapInArrow(run, f"{schema}, base_failed boolean, kept boolean, anomaly double")


def fit_forest(
    stats: DataFrame, labels: DataFrame, sample_rows: int = 20_000, good_weight: float = 5.0
) -> IsolationForest:
    """Fit the forest, and set its threshold on all labelled documents.

    The threshold makes the share of rejected bad documents (``quality`` 0), less
    ``good_weight`` times the share of rejected good ones (``quality`` 1), greatest.
    """
    marked = labels.where("quality is not null").groupBy(F.col("doc_id").alias("id")).agg(F.min("quality").alias("quality"))
    labelled = keep(stats.join(marked, stats.doc_id == marked.id).drop("id"))
    good = labelled.where("quality = 1")
    source = stats if good.isEmpty() else good
    sample = source.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).toArrow().combine_chunks()
    if not sample.num_rows:
        return IsolationForest.fit(np.zeros((1, len(features(_empty())[0]))), trees=1)
    forest = IsolationForest.fit(features(_as_arrays(sample)))
    # Scores of labelled documents are counted in a thousand steps, whatever their number.
    counted = (
        judge(labelled, forest).where("not base_failed").join(marked, F.col("doc_id") == F.col("id"))
        .groupBy(F.ceil(F.col("anomaly") * 1000).alias("step"), "quality").count().collect()
    )
    by_kind = np.zeros((2, 1002), np.int64)
    for step, quality, count in counted:
        by_kind[int(quality > 0), min(int(step), 1001)] += count
    if by_kind.sum(axis=1).all():
        bad, good_share = (k[::-1].cumsum()[::-1] / k.sum() for k in by_kind)  # in a step or above
        gain = bad - good_weight * good_share
        best = np.flatnonzero(gain == gain.max())[-1]
        forest.threshold = (best - 1) / 1000 if gain[best] > 0 else np.inf
    return forest


def _empty() -> dict[str, np.ndarray]:
    return dict.fromkeys(COUNTS + MEASURES, np.zeros(1))


def keep_good(docs: DataFrame, forest: IsolationForest, text_column: str = "text") -> DataFrame:
    """The documents that pass the fixed rules and the forest, all columns unchanged.

    One pass without a shuffle: statistics and verdict are computed where the text is.
    """
    shared, schema = docs.sparkSession.sparkContext.broadcast(forest), docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, text_column):
            values = measure(data, offsets)
            good = ~base_failed(values) & (shared.value.score(features(values)) <= shared.value.threshold)
            yield rows.filter(pa.array(good))

    return docs.mapInArrow(run, schema)


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    stats = keep(rule_statistics(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return judge(stats, fit_forest(stats, spark.read.parquet(f"{data_dir}/labels.parquet")))
