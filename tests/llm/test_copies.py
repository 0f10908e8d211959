"""Near copies of vectors and texts against brute force, and their groups."""

import math
import random

import numpy as np
import pytest

from keelson.llm.links import BlockLinks
from keelson.llm.tables import connected_groups
from keelson.llm.text_copies import banding, group_texts, one_per_group, shingle_set, similar_pairs
from keelson.llm.vector_copies import calibrated, link_vectors


def brute_groups(n, linked):
    """(number of links, smallest reachable index) per item."""
    links, group = [0] * n, list(range(n))
    for i, j in linked:
        links[i] += 1
        links[j] += 1
        low, high = sorted((group[i], group[j]))
        group = [low if g == high else g for g in group]
    return links, group


def test_connected_groups_of_a_long_chain_a_star_and_a_ring(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(101, 160)]
    ring = [(200 + i, 200 + (i + 1) % 20) for i in range(20)]
    edges = spark.createDataFrame(chain + star + ring + [(300, 300)], "src long, dst long")
    roots = {r["id"]: r["root"] for r in connected_groups(edges).collect()}
    assert set(roots) == {x for e in chain + star + ring for x in e}
    for low, high in ((1, 61), (100, 160), (200, 220)):
        assert len({roots[i] for i in range(low, high)}) == 1
    assert len(set(roots.values())) == 3


def test_connected_groups_without_edges(spark):
    assert connected_groups(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_block_links_join_a_complete_bipartite_block():
    rows, columns = (x.ravel() for x in np.meshgrid(np.arange(30), np.arange(30, 70)))
    links = BlockLinks(np.arange(1000, 1071), np.full(71, 2))
    links.add(rows, columns)
    frame = links.frame()
    assert len(frame) == 70 and set(frame["neighbour"]) == {1000}
    assert set(frame["links"][:30]) == {80} and set(frame["links"][30:]) == {60}


@pytest.fixture(scope="module")
def vectors():
    """Clusters around random centres, copies, and vectors that cannot be compared."""
    rng = np.random.default_rng(1)
    rows = []
    for label in (0, 1, None):
        for centre in rng.standard_normal((25, 24)):
            for _ in range(int(rng.integers(1, 6))):
                rows.append((len(rows), (centre + 0.25 * rng.standard_normal(24)).tolist(), label))
    rows += [(len(rows) + i, rows[0][1], 0) for i in range(5)]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    return rows + [(len(rows) + i, v, 0) for i, v in enumerate(odd)]


def test_linked_vectors_equal_brute_force(spark, vectors):
    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        return np.array(v) / np.linalg.norm(v)

    units = [unit(v) for _, v, _ in vectors]
    near = [(i, j) for j in range(len(vectors)) for i in range(j)
            if vectors[i][2] is not None and vectors[i][2] == vectors[j][2]
            and units[i] is not None and units[j] is not None and len(units[i]) == len(units[j])
            and units[i] @ units[j] >= 0.93]
    assert len(near) > 50
    links, group = brute_groups(len(vectors), near)
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    for block in (2048, 16):
        found = {r["vec_id"]: r for r in link_vectors(table, block=block).collect()}
        assert len(found) == len(vectors)
        for i in range(len(vectors)):
            assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (links[i], group[i], group[i] == i)


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_calibration_reaches_its_recall():
    half, least = calibrated(0.93, 48, 0.9999, 0.7)
    apart = np.random.default_rng(2).standard_normal((20_000, 48)) * math.sqrt(0.14)
    assert (np.count_nonzero(np.abs(apart) <= half, axis=1) >= least).mean() > 0.999


def test_banding_reaches_its_recall():
    bands, rows = banding(0.8, 0.998)
    assert bands * rows <= 128 and 1 - (1 - 0.8**rows) ** bands >= 0.998
    with pytest.raises(ValueError):
        banding(0.1, 0.999, 16)


def edited(words, rng, share):
    return [rng.choice("abcdefgh") * 5 if rng.random() < share else w for w in words]


@pytest.fixture(scope="module")
def texts():
    """Invented words in groups of edited copies, with exact copies and short, empty and missing texts."""
    rng = random.Random(3)
    rows = []
    for _ in range(12):
        words = ["".join(rng.choices("bcdfglmnaeiou", k=5)) for _ in range(rng.choice([30, 120, 400]))]
        rows += [" ".join(edited(words, rng, rng.choice([0, 0.01, 0.03]))) for _ in range(rng.randint(1, 9))]
    return rows + ["", None, "  ", "one two", "One, two!", "one", "x" * 50_000, "again " * 20_000]


def jaccard(a, b):
    common = len(np.intersect1d(a, b))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def test_linked_texts_equal_brute_force(spark, texts):
    sets = [shingle_set(t or "") for t in texts]
    near = [(i, j) for j in range(len(sets)) for i in range(j) if jaccard(sets[i], sets[j]) >= 0.8]
    assert len(near) > 20
    links, group = brute_groups(len(sets), near)
    table = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "row_id long, doc_id long, text string")
    for block in (512, 3):
        found = {r["row_id"]: r for r in group_texts(table, block=block).collect()}
        assert [(found[i]["n_links"], found[i]["group_id"]) for i in range(len(texts))] == list(zip(links, group))


def test_similar_pairs_across_a_cut():
    rng = np.random.default_rng(5)
    base = np.arange(100, dtype=np.uint32)
    sets = [np.unique(np.concatenate([base[:int(n)], rng.integers(1000, 9000, 5, dtype=np.uint32)])) for n in rng.integers(70, 100, 12)]
    want = {(i, j) for j in range(12) for i in range(j) if jaccard(sets[i], sets[j]) >= 0.8}
    assert set(zip(*map(np.ndarray.tolist, similar_pairs(sets, 0, 0.8)))) == want
    assert set(zip(*map(np.ndarray.tolist, similar_pairs(sets, 5, 0.8)))) == {(i, j) for i, j in want if i < 5 <= j}


def test_one_row_stays_of_each_group_with_its_columns(spark, texts):
    rows = [(None if i % 3 else 1, t, i) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    kept = one_per_group(table)
    assert kept.columns == ["doc_id", "text", "digest"]
    sets = [shingle_set(t or "") for t in texts]
    _, group = brute_groups(len(sets), [(i, j) for j in range(len(sets)) for i in range(j) if jaccard(sets[i], sets[j]) >= 0.8])
    assert sorted(group[r["digest"]] for r in kept.collect()) == sorted(set(group))
