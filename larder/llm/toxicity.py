"""Toxicity of a text, by boosted trees over a few dense features.

A lexicon of toxic word beginnings is drawn from labelled documents: beginnings found
in many toxic documents and hardly in others, also where letters are disguised
(``1d1ot``). Features are how densely a text holds them, how often close to a word for
"you", and its rates of capitals, punctuation and disguised words. Gradient-boosted trees
score the features, and an isotonic fit turns the scores into probabilities.

Learning uses a bounded sample of labelled documents (``sample_rows``): half of it for
the lexicon, a quarter each for the trees and for the isotonic fit. Labels, language,
source and id are never features. A null text counts as empty and gets the score of a
text without any sign. Without labels of both kinds every score is the share of toxic
documents among the labelled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.language import held_out
from larder.llm.text import blocks, count_by_text, hashes, words
from larder.storage import keep

SAMPLE_ROWS = 24_000
LEXICON = 5_000  # most beginnings kept
THRESHOLD = 0.3
BEGINNINGS = (4, 5, 6, 7)  # bytes
NEAR = 4  # words between a hit and a word for "you"

# Words for "you" and "your" in English, German, French and Spanish.
YOU = "you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes tus".split()
# Characters that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[ord(c) for c in DISGUISES]] = [ord(c) for c in DISGUISES.values()]
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_PLAIN[_UPPER] += 32
_LETTER = _UPPER | np.roll(_UPPER, 32) | (np.arange(256) >= 0x80)
_DISGUISE = np.isin(np.arange(256), [ord(c) for c in DISGUISES])
_SHOUT = np.isin(np.arange(256), list(b"!?"))
_MARK = (np.arange(256) > 32) & (np.arange(256) < 127) & ~_LETTER & ~np.isin(np.arange(256), list(b"0123456789"))


def _numbers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of the words' beginnings, one row per length and one for whole words, and the words' places."""
    starts, stops, bounds = words(data, offsets)
    # Marks around a word do not belong to it.
    letter = np.append(_LETTER[data] | _DISGUISE[data], True)
    starts = starts + ~letter[starts]
    while len(stops) and (trailing := (stops - starts > 1) & (~_LETTER[data[stops - 1]])).any():
        stops = stops - trailing
    starts = np.minimum(starts, stops)
    plain = _PLAIN[data]
    whole = hashes(plain, starts, stops)
    parts = [np.where(stops - starts > n, hashes(plain, starts, np.minimum(starts + n, stops)), 0) for n in BEGINNINGS]
    return np.stack([*parts, whole]), starts, stops, bounds


_YOU = np.sort(
    np.concatenate([_numbers(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w.encode())]))[0][-1] for w in YOU])
)


def _known(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(values.shape, bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def measure(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """The feature row of every text."""
    numbers, starts, stops, bounds = _numbers(data, offsets)
    hit, you = _known(numbers, lexicon).any(axis=0), _known(numbers[-1], _YOU)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    near = np.zeros(len(hit), bool)
    for step in range(1, NEAR + 1):
        close = text[step:] == text[:-step]
        near[step:] |= you[:-step] & close
        near[:-step] |= you[step:] & close
    spans = np.stack([starts, stops], axis=1).ravel()
    inside = [count_by_text(kind[data], spans)[::2] if len(spans) else np.zeros(0, int) for kind in (_DISGUISE, _LETTER)]
    disguised = (inside[0] > 0) & (inside[1] > 1)
    n_words = np.maximum(np.diff(bounds), 1)
    letters, size = np.maximum(count_by_text(_LETTER[data], offsets), 1), np.maximum(np.diff(offsets), 1)
    hits = count_by_text(hit, bounds)
    return np.stack(
        [
            hits / n_words,
            np.minimum(hits, 20),
            count_by_text(hit & near, bounds) / n_words,
            count_by_text(you, bounds) / n_words,
            count_by_text(_UPPER[data], offsets) / letters,
            count_by_text(_MARK[data], offsets) / size,
            count_by_text(_SHOUT[data], offsets) / size,
            count_by_text(disguised, bounds) / n_words,
            count_by_text(disguised & hit, bounds) / n_words,
            np.log1p(np.diff(bounds)),
        ],
        axis=1,
    ).astype(np.float64)


def toxic_beginnings(labelled: DataFrame, most: int = LEXICON, least_share: float = 0.005, purity: float = 0.9) -> np.ndarray:
    """Hashes of beginnings that toxic texts share and others hardly have (``text``, ``toxic``).

    A beginning counts if it is in ``least_share`` of the toxic texts, and three at least,
    and ``purity`` of the texts that have it are toxic.
    """
    least_texts = max(3, least_share * labelled.where("toxic > 0").count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            numbers, *_, bounds = _numbers(data, offsets)
            toxic = rows.column("toxic").to_numpy()
            for i in range(rows.num_rows):
                own = np.unique(numbers[:, bounds[i] : bounds[i + 1]])
                own = own[own > 0].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), toxic[i]))], ["part", "toxic"])

    found = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(run, "part long, toxic int")
    counted = found.groupBy("part").agg(F.sum("toxic").alias("bad"), F.count("*").alias("texts"))
    pure = counted.where((F.col("bad") >= least_texts) & (F.col("bad") >= purity * F.col("texts")))
    rows = pure.orderBy(F.desc("bad"), "part").limit(most).select("part").collect()
    return np.sort(np.array([r[0] for r in rows], np.int64).view(np.uint64))


def text_features(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """The documents' other columns, and ``features`` in place of ``text``."""
    shared, others = docs.sparkSession.sparkContext.broadcast(lexicon), [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            values = measure(data, offsets, shared.value)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)), pa.array(values.ravel())
            )
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), lists], [*others, "features"])

    types = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in others)
    return docs.mapInArrow(run, types + "features array<double>").withColumn("features", array_to_vector("features"))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, threshold: float = THRESHOLD) -> DataFrame:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and score all ``docs``: ``doc_id``, ``score``, ``predicted``."""
    marked = labels.where("toxic is not null").groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("toxic"))
    drawn = F.broadcast(marked.orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sample = texts.join(drawn, F.col("doc_id") == F.col("id")).select(
        "text", F.col("toxic").cast("double").alias("toxic"), F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)).alias("part")
    )
    lexicon = toxic_beginnings(sample.where("part < 2"))
    measured = keep(text_features(sample.where("part >= 2"), lexicon))
    kinds = measured.groupBy("part", "toxic").count().collect()
    if len(kinds) < 4:
        share = sum(r["count"] * r["toxic"] for r in kinds) / max(1, sum(r["count"] for r in kinds))
        scored = texts.select("doc_id", F.lit(float(share)).alias("score"))
    else:
        trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1, maxBins=64).fit(measured.where("part = 2"))
        likely = vector_to_array("probability")[1]
        rate = IsotonicRegression(labelCol="toxic", featuresCol="likely").fit(
            trees.transform(measured.where("part = 3")).select("toxic", likely.alias("likely"))
        )
        raw = trees.transform(text_features(texts, lexicon)).select("doc_id", likely.alias("likely"))
        scored = rate.transform(raw).select("doc_id", F.col("prediction").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fourth of them is held out from learning."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
