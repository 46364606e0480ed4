"""Language of a text, by multinomial logistic regression on character n-grams.

Features are TF-IDF weights of the n-grams of one to three lower-case characters,
hashed to ``2 ** BITS`` places. Document frequencies are counted over all documents
with a known language. The weights are learnt from a bounded sample of those
(``sample_rows``) by follow-the-regularised-leader with elastic-net penalties, which
leaves most of them at zero. A temperature, set on a part of the sample that the
weights have not seen, makes the scores honest probabilities.

A text that is null or has no letter has the language ``und`` and score 0, and so has
every text if no language is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text import blocks, count_by_text, mix
from larder.storage import keep

BITS = 14
LONGEST = 3
SAMPLE_ROWS = 5_000
UNKNOWN = "und"


def ngram_counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each text, how often an n-gram falls on each place."""
    bounds = np.append(0, np.cumsum(count_by_text((data & 0xC0) != 0x80, offsets)))
    letters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    places, value = [], np.zeros(len(letters), np.uint64)
    for n in range(LONGEST):
        value = value[: len(letters) - n] * np.uint64(0x9E3779B97F4A7C15) + letters[n:] + np.uint64(1)
        places.append((mix(value) >> np.uint64(64 - BITS)).view(np.int64))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.bincount(np.concatenate([p[a : max(a, b - n)] for n, p in enumerate(places)]), minlength=1 << BITS)


@dataclass
class LanguageModel:
    """Weights per n-gram place and language."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> np.ndarray:
        weighted = counts * self.rarity
        return weighted / max(np.sqrt(weighted @ weighted), 1e-12)

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        scaled = np.exp((scores - scores.max(axis=-1, keepdims=True)) / self.temperature)
        return scaled / scaled.sum(axis=-1, keepdims=True)


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]], kinds: np.ndarray, n_kinds: int, passes: int = 3, rate: float = 1.0, lasso: float = 0.02, ridge: float = 0.01
) -> np.ndarray:
    """Learn a weight per place and kind from rows of places and their values, visited one by one."""
    z, squares = np.zeros((1 << BITS, n_kinds)), np.zeros((1 << BITS, n_kinds))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - lasso, 0)
        return -shrunk / ((1 + np.sqrt(squares[at])) / rate + ridge)

    for _ in range(passes):
        for (at, values), kind in zip(rows, kinds, strict=True):
            current = weights(at)
            scores = values @ current
            wrong = np.exp(scores - scores.max())
            wrong /= wrong.sum()
            wrong[kind] -= 1
            slope = values[:, None] * wrong
            grown = squares[at] + slope**2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * current
            squares[at] = grown
    return weights(slice(None))


def _lower(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, F.lower("text").alias("text"))


def fit_language(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from documents (``doc_id``, ``text``, ``lang``) whose language is known."""
    known = docs.where("lang is not null and text is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(1 << BITS, np.int64), 0
        for rows, data, offsets in blocks(batches):
            for counts in ngram_counts(data, offsets):
                held += counts > 0
            texts += rows.num_rows
        at = np.flatnonzero(held)
        columns = [pa.array(np.append(at, -1)), pa.array(np.append(held[at], texts))]
        yield pa.RecordBatch.from_arrays(columns, ["place", "texts"])

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            counts = list(ngram_counts(data, offsets))
            places = [np.flatnonzero(c).astype(np.int32) for c in counts]
            columns = [rows.column(0), pa.array(places), pa.array([c[p].astype(np.int32) for c, p in zip(counts, places, strict=True)])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "places", "counts"])

    found = _lower(known).mapInArrow(frequencies, "place long, texts long").groupBy("place").agg(F.sum("texts")).collect()
    texts = np.zeros((1 << BITS) + 1)
    for place, count in found:
        texts[place] = count
    rarity = np.log((1 + texts[-1]) / (1 + texts[:-1])) + 1
    # As many of every language, so that rare ones are learnt too.
    spoken = keep(known.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("documents")))
    share = sample_rows / max(1, spoken.count()) / F.col("documents")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)
    chosen = known.join(spoken, F.col("lang") == F.col("of")).where(drawn).select(F.col("doc_id").alias("id"))
    sample = _lower(known.join(F.broadcast(chosen), F.col("doc_id") == F.col("id"), "left_semi"), "lang")
    rows = sample.mapInArrow(sampled, "lang string, places array<int>, counts array<int>").toArrow().combine_chunks()
    named = rows.column("lang").to_pylist()
    languages = sorted(set(named))
    model = LanguageModel(languages, rarity, np.zeros((1 << BITS, len(languages))))
    if len(languages) < 2:
        return model
    order = np.random.default_rng(5).permutation(len(named))
    kinds, features = np.array([languages.index(x) for x in named])[order], []
    for i in order.tolist():
        places, counts = (rows.column(c)[i].values.to_numpy() for c in ("places", "counts"))
        weighted = counts * rarity[places]
        features.append((places, weighted / max(np.sqrt(weighted @ weighted), 1e-12)))
    unseen = len(order) // 5
    model.weights = follow_the_leader(features[unseen:], kinds[unseen:], len(languages))
    if unseen:
        scores, best = np.stack([v @ model.weights[at] for at, v in features[:unseen]]), np.inf
        for temperature in np.geomspace(0.05, 5, 60):
            sure = LanguageModel(languages, rarity, model.weights, temperature).probabilities(scores)
            loss = -np.log(np.maximum(sure[np.arange(unseen), kinds[:unseen]], 1e-12)).mean()
            if loss < best:
                best, model.temperature = loss, temperature
    return model


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for rows, data, offsets in blocks(batches):
            written = rows.column("written").to_numpy(zero_copy_only=False)
            names, scores = [UNKNOWN] * rows.num_rows, np.zeros(rows.num_rows)
            for i, counts in enumerate(ngram_counts(data, offsets)):
                if written[i] and own.languages:
                    sure = own.probabilities(own.features(counts) @ own.weights)
                    names[i], scores[i] = own.languages[int(sure.argmax())], sure.max()
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    written = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("written")
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), written, F.lower("text").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """A fourth of all documents, never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fourth of them is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language(docs.where(~held_out()))
    return predict_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
