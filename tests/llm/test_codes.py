"""Vector codes against plain k-means over all entries."""

import numpy as np
import pytest

from wearcast.llm.codes import nearest_entries, vector_codes, with_label_error

SCHEMA = "vec_id long, embedding array<double>, label int, error string"


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    points = np.floor(4096 * vectors).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        apart = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        if step < rounds:
            for part in range(parts):
                for entry in set(codes[:, part]):
                    books[part, entry] = points[codes[:, part] == entry, part].sum(axis=0) // (codes[:, part] == entry).sum()
    return codes, apart.min(axis=2).sum(axis=1), ",".join(map(str, books.ravel()))


def test_balls_lose_no_nearest_entry():
    draw = np.random.default_rng(4)
    for size in (2, 9):
        for _ in range(60):
            book = draw.integers(-size, size, (draw.integers(1, 12), 3))
            points = draw.integers(-size, size, (80, 3))
            home = draw.integers(0, len(book), 80)
            apart = ((points[:, None] - book[None]) ** 2).sum(axis=2)
            nearest, distance = nearest_entries(points, home, book)
            assert (nearest == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


@pytest.mark.parametrize("entries", [4, 300])
def test_codes_equal_plain_k_means(spark, entries):
    draw = np.random.default_rng(5)
    vectors = np.concatenate([draw.normal(0, 0.2, (150, 8)), np.repeat(draw.normal(0, 0.2, (1, 8)), 70, axis=0)])
    rows = [(k, v.tolist(), None if k % 5 == 0 else int(k % 3), "x") for k, v in enumerate(vectors)]
    # Rows that have no part in the codes.
    odd = [None, [], [float("nan")] * 8, [0.1, None] * 4, [float("-inf")] * 8, [0.5] * 6]
    rows += [(1000 + k, v, 1, None) for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)
    codes, error, books = plain_codes(vectors, 4, entries, 3)
    found = {r.vec_id: r for r in with_label_error(vector_codes(table, parts=4, entries=entries, rounds=3)).collect()}
    assert sorted(found) == list(range(220))
    labels = np.array([-1 if k % 5 == 0 else k % 3 for k in range(220)])
    for k, row in found.items():
        assert (row.codes, row.error, row.codebooks) == (codes[k].tolist(), error[k], books)
        assert row.label_error == error[labels == labels[k]].sum()


def test_lengths_that_parts_do_not_divide_and_no_rows(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25, 0.125], 0, ""), (None, [0.5, 0.25, 0.0], 0, "")], SCHEMA)
    found = {r.vec_id: (r.codes, r.error) for r in vector_codes(table, parts=2, entries=2).collect()}
    assert found == {1: ([0, 0], 0), None: ([0, 1], 0)}
    assert not with_label_error(vector_codes(table.where("vec_id = 9"))).collect()
