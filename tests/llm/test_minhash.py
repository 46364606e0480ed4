"""Near duplicates against all pairs of sets, on texts made up here."""

import random
import re

import numpy as np
import pytest

from larder.llm import minhash
from larder.llm.components import join_labels

DOCS = "doc_id long, text string, node long, band string"
ODD = [None, "", " \n", "word", "Word", "two words", "x" * 100_000, "TWO\twords  ", "é É"]


def expected(texts, percent=80, size=2):
    """Shingle counts and groups of (id, text) rows, by comparing every pair."""
    sets = []
    for _, text in texts:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    links = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    a, b = np.array(links).reshape(-1, 2).T
    return [len(s) for s in sets], join_labels(np.arange(len(sets)), a, b).tolist()


def edited(rng, words, share):
    return " ".join(rng.choice("abcdefgh") * 3 if rng.random() < share else w for w in words)


@pytest.mark.parametrize("tile", [4, 256])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(minhash, "TILE", tile)
    rng = random.Random(6)
    texts = []
    for _ in range(12):  # families whose members lie about the limit, and so form chains
        words = ["w%d" % rng.randrange(3000) for _ in range(rng.choice([12, 60, 300]))]
        texts += [edited(rng, words, rng.choice([0, 0.02, 0.05, 0.08])) for _ in range(25)]
    rows = list(enumerate([*texts, *texts[:9], *ODD]))
    rng.shuffle(rows)
    got = {r.doc_id: r for r in minhash.near_duplicates(spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS)).collect()}
    sizes, groups = expected(sorted(rows))
    assert [got[i].n_shingles for i in range(len(rows))] == sizes
    assert [got[i].component_id for i in range(len(rows))] == groups
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_candidates_are_given_up_only_when_similarity_is_unlikely():
    rng = np.random.default_rng(3)
    left = rng.integers(0, 65536, (4000, minhash.HASHES)).astype(np.uint16)
    every = np.arange(len(left))
    for share, low, high in ((0.8, 0.999, 1), (0.5, 0, 0.01)):
        right = np.where(rng.random(left.shape) < share, left, left + np.uint16(1))
        assert low <= len(minhash.likely(left, right, every, every, 80)) / len(left) <= high


def test_rows_without_ids_and_empty_tables(spark):
    rows = [(None, "one two", 1, ""), (None, "alone here", 1, ""), (5, "one two", 1, ""), (5, "one two", 1, "")]
    got = minhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 5, False), (5, 5, True), (5, 5, True)]
    assert minhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
