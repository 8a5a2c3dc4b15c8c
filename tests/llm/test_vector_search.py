import numpy as np

from fieldspark.llm.vector_search import nearest

ROWS = "vec_id long, embedding array<float>, score double"


def brute_force(vectors, queries, k):
    result = {}
    for q in queries:
        own = np.array(vectors[q])
        scored = [(-round(float(own @ v / np.linalg.norm(own) / np.linalg.norm(v)), 12), i) for i, v in vectors.items() if i != q]
        result[q] = [i for _, i in sorted(scored)[:k]]
    return result


def found(frame):
    result = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        result.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(result[r.query_id])
    return result


def test_finds_nine_of_ten_neighbours(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    vectors = {n: (centres[n % 12] + 0.7 * rng.normal(size=16)).astype(np.float32) for n in range(3000)}
    for n in range(2000, 2500):
        vectors[n] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist(), 0.0) for i, v in vectors.items()], ROWS)
    result = found(nearest(table.filter("vec_id % 20 = 0"), table, parts=12))
    wanted = brute_force({i: v.astype(float) for i, v in vectors.items()}, range(0, 3000, 20), 5)
    assert result[0] == [2000, 2001, 2002, 2003, 2004]
    assert result[2020] == [0, 2000, 2001, 2002, 2003]
    assert set(result) == set(wanted)
    assert sum(len(set(result[q]) & set(wanted[q])) for q in wanted) >= 0.9 * sum(map(len, wanted.values()))


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
            (7, [2.0, 0.0]), (7, [2.0, 0.0]), (8, [1.0, 1.0]), (9, [1e-30, 3e38]), (10, [1.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame([(*r, 0.0) for r in rows], ROWS)
    assert found(nearest(table, table)) == {1: [7, 8, 9], 7: [1, 8, 9], 8: [1, 7, 9], 9: [8, 1, 7]}
    assert nearest(table.limit(0), table.limit(0)).collect() == []


def test_the_table_decides_on_the_length_of_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (20, [1.0]), (40, [2.0])]
    table = spark.createDataFrame([(*r, 0.0) for r in rows], ROWS)
    assert found(nearest(table.filter("vec_id in (1, 20, 40)"), table)) == {1: [2, 3]}
    assert nearest(table.filter("vec_id >= 20"), table).collect() == []
