"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np

from amity.llm import vectors


def plain(rows, threshold=0.9):
    good = {
        i: np.array(v, float)
        for i, v in rows
        if i is not None and v and None not in v and np.isfinite(v).all() and any(v)
    }
    links = {i: set() for i, _ in rows}
    for i, x in good.items():
        for j, y in good.items():
            if i < j and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                links[i].add(j)
                links[j].add(i)
    group = {}
    for i in sorted(links):
        todo = [i]
        while todo and i not in group or todo:
            j = todo.pop()
            if j not in group:
                group[j] = i if j == i else group[i]
                todo += links[j]
    return {i: (len(links[i]), group[i], group[i] == i) for i in links}


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_SIZE", 8)
    monkeypatch.setattr(vectors, "PART_ROWS", 40)  # so that cells are compared in several blocks
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(60):
        base = rng.standard_normal(20)
        for _ in range(rng.integers(1, 9)):
            x = base + rng.standard_normal(20) * rng.choice([0, 0.1, 0.3, 0.45])
            rows.append((len(rows) * 2, [float(a) for a in np.float32(x)]))
    odd = [None, [], [0.0] * 20, [1.0, None] * 10, [float("nan")] * 20, [float("inf")] * 20, [1.0, 2.0], [2.0, 4.0], [-1.0, 2.0], [1e-30] * 20, [1e30] * 20]
    rows += [(1001 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, id int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicate_vectors(df).collect()}
    assert got == plain(rows)


def test_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0])], "vec_id long, embedding array<float>")
    got = sorted((tuple(r) for r in vectors.near_duplicate_vectors(df).collect()), key=repr)
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (None, 0, None, False)]
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_pairs_at_the_limit_of_a_block_count_once(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_SIZE", 8)
    rng = np.random.default_rng(2)

    def halves(distance):
        """Two vectors of squared length 0.5 at a squared distance."""
        q = np.linalg.qr(rng.standard_normal((8, 2)))[0].T * np.sqrt(0.5)
        return q[0], (1 - distance) * q[0] + np.sqrt(1 - (1 - distance) ** 2) * q[1]

    rows = []
    for _ in range(300):
        # The first block is as far apart as it may be, up to rounding.
        for x in zip(halves(0.1 + 1e-5), halves(0.0995)):
            x = np.float32(np.concatenate(x) @ vectors.rotation(16).T)
            rows.append((len(rows), [float(a) for a in x]))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicate_vectors(df).collect()}
    assert got == plain(rows)


def test_pairs_at_the_edges_of_a_cell(spark, monkeypatch):
    """The first coordinates of a pair lie as far apart as a block allows, a
    little more or a little less, around the ends of its cells."""
    monkeypatch.setattr(vectors, "BLOCK_SIZE", 8)
    rng = np.random.default_rng(4)
    share, rows = 0.1, []
    for _ in range(400):
        apart = np.sqrt(share + rng.choice([-2e-5, 2e-6, 5e-6, 9e-6, 2e-5]))
        first = (np.sqrt(share) + 1e-9) * rng.choice([-1, 0, 1]) - rng.choice([1e-9, 1e-6, 3e-6, 0])
        rest = rng.standard_normal(15)
        rest /= np.linalg.norm(rest)
        for x in (first, first + apart):
            x = np.concatenate([[x], rest * np.sqrt(1 - x * x)]) @ vectors.rotation(16).T
            rows.append((len(rows), x.tolist()))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicate_vectors(df).collect()}
    assert sum(n for n, _, _ in got.values()) >= 600
    assert got == plain(rows)


def test_vectors_are_placed_a_few_times_each(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.standard_normal(64).tolist()) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    assert vectors._placed(df, 64, 0.9).count() <= 4 * len(rows)
