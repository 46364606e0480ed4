"""The manifest against one made by plain recursion, on rows made up here."""

from hashlib import sha256

import pytest

from larder.llm import merkle

COLUMNS = ["doc_id", "source", "text"]
ROWS = "doc_id long, source string, text string, arrived string, tree string, place long"


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def fold(nodes):
    """The root over (digest, {leaf: siblings}) nodes and every leaf's siblings."""
    while len(nodes) > 1:
        runs, nodes = [nodes[i : i + 16] for i in range(0, len(nodes), 16)], []
        for run in runs:
            below = {}
            for k, (_, leaves) in enumerate(run):
                others = [digest for j, (digest, _) in enumerate(run) if j != k]
                below |= {leaf: siblings + others for leaf, siblings in leaves.items()}
            nodes.append((H(*(digest for digest, _ in run)), below))
    return nodes[0]


def expected(rows):
    def leaf(values):
        return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    sources = {}
    for n, row in enumerate(rows):
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row[:3]), n))
    subroots = []
    for name in sorted(sources, key=lambda s: (s is not None, (s or "").encode())):
        subroots.append(fold([(digest, {n: []}) for *_, digest, n in sorted(sources[name])]))
    root, siblings = fold(subroots)
    return [(leaf(row[:3]), next(d for d, below in subroots if n in below), root, H(*siblings[n])) for n, row in enumerate(rows)]


@pytest.mark.parametrize("sizes", [[1], [1, 1, 1], [17, 256, 3, 1], [5000, 40], [1] * 20])
def test_manifest_equals_plain_recursion(spark, sizes):
    names = [None, "", "é", "web", *map(str, range(20))]
    rows = [(i * 100 + k, names[k], f"Text {i}", None, "x", 0) for k, size in enumerate(sizes) for i in range(size)]
    got = merkle.manifest(spark.createDataFrame(rows, ROWS), COLUMNS).collect()
    want = {row[0]: values for row, values in zip(rows, expected(rows), strict=True)}
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want
    assert len(got) == len(rows) and all(r.verified for r in got)


def test_altered_rows_are_found_and_odd_rows_have_a_place(spark):
    # Made-up rows, some repeated, null or very long; the last column but two is what arrived.
    rows = [(1, "a", "one", "one", "", 1), (1, "a", "one", "one", "", 1), (2, "a", None, None, "", 1), (3, None, "Three", "three", "", 1)]
    rows += [(None, None, None, None, None, None), (4, "b", "y" * 300_000, "y" * 300_000, "", 1), (5, "b", "", None, "", 1)]
    got = merkle.manifest(spark.createDataFrame(rows, ROWS), COLUMNS, received={"text": "arrived"}).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in got) == [(0, True), (1, True), (1, True), (2, True), (3, False), (4, True), (5, False)]
    assert sorted(r.leaf for r in got) == sorted(leaf for leaf, *_ in expected(rows))
    assert {(r.root, r.folded_root == r.root) for r in got} >= {(expected(rows)[0][2], True)}


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], ROWS), COLUMNS).count() == 0
