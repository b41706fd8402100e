"""Near-duplicate vectors against the cosines of all pairs."""

import math

import numpy as np

from quarry.llm import vector_duplicates


def plain_links(rows, threshold):
    """(id, links, smallest reachable id, kept) over all pairs; ids are distinct."""
    root, links = {i: i for i, *_ in rows}, dict.fromkeys((i for i, *_ in rows), 0)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    def sound(vector, label):
        return label is not None and vector and any(vector) and all(x is not None and math.isfinite(x) for x in vector)

    usable = [(i, np.array(v, float), label) for i, v, label in rows if sound(v, label)]
    for n, (i, v, label) in enumerate(usable):
        for j, w, other in usable[:n]:
            if label == other and len(v) == len(w) and v @ w >= threshold * math.sqrt((v @ v) * (w @ w)):
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return sorted((i, links[i], find(i), find(i) == i) for i, *_ in rows)


def made_up_vectors(count, dimensions=8):
    rng = np.random.default_rng(11)
    middles = rng.normal(size=(12, dimensions))
    near = middles[rng.integers(0, 12, count)] + rng.normal(0, 0.3, (count, dimensions))
    return [(k, (v * 10.0 ** rng.integers(-3, 4)).tolist(), int(rng.integers(0, 3))) for k, v in enumerate(near)]


def test_links_match_all_pairs_in_one_and_in_many_blocks(spark):
    rows = made_up_vectors(500)
    rows += [(k, rows[0][1], rows[0][2]) for k in range(500, 560)]  # copies
    rows += [(601, None, 1), (602, [], 1), (603, [0.0] * 8, 1), (604, rows[0][1], None), (605, [None] + [1.0] * 7, 1),
             (606, [float("nan")] + [1.0] * 7, 1), (607, [1.0] * 7, 1), (608, [2.0] * 7, 1), (609, [-1.0] * 7, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    expected = plain_links(rows, 0.93)
    assert 0 < sum(r[3] for r in expected) < len(rows) - 100
    for block_rows in (65_536, 40):
        found = vector_duplicates.near_duplicate_vectors(table, block_rows=block_rows)
        assert sorted(map(tuple, found.collect())) == expected


def test_tiles_leave_no_pair_near_the_threshold_to_rounding():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1_500, 64))
    vectors[750:] = vectors[:750] + rng.normal(0, 0.39, (750, 64))  # cosines around 0.93
    block = vector_duplicates.Block(vectors)
    pairs = {(int(i), int(j)) for a, b in vector_duplicates.block_links(block, None, 0.93) for i, j in zip(a, b, strict=True)}
    exact = np.triu(block.unit @ block.unit.T >= 0.93, 1)
    assert pairs == set(zip(*(x.tolist() for x in np.nonzero(exact)), strict=True))
    assert 100 < len(pairs) < 740


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(5, [1.0, 0.0], 1, "a"), (5, [1.0, 0.0], 1, "b"), (None, [1.0, 0.01], 1, "c"), (None, [0.0, 1.0], 1, "d")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node string")
    found = [tuple(r) for r in vector_duplicates.near_duplicate_vectors(table).collect()]
    assert sorted(found, key=str) == [(5, 2, 5, True), (5, 2, 5, True), (None, 0, None, True), (None, 2, 5, False)]
    assert vector_duplicates.near_duplicate_vectors(table.limit(0)).count() == 0
