import itertools
import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm.curve_search import SearchConfig, nearest_neighbours
from tillhouse.llm.exact_search import quantize, top_k
from tillhouse.llm.hilbert import hilbert_keys

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (-10, None),
    (-20, [1.0, None]),
    (-30, [math.nan, 1.0]),
    (-40, [math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def create_vectors_df(spark, matrix, extra_rows=()):
    rows = list(enumerate(matrix.astype(float).tolist()))
    return with_conflicting_columns(
        spark.createDataFrame([*rows, *rows[:3], *extra_rows], VECTOR_SCHEMA).coalesce(
            2
        )
    )


def brute_force_search(matrix, query_stride, k):
    rows = []
    for query_id in range(0, len(matrix), query_stride):
        scores = (matrix * matrix[query_id]).sum(axis=1).tolist()
        top_ids = sorted(
            set(range(len(matrix))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("spread", "count", "bin_bits"), [(1, 200, 2), (2**28, 90, 16), (9, 4, 11)]
)
def test_exact_search_matches_brute_force(spark, spread, count, bin_bits):
    matrix = np.random.default_rng(0).integers(-spread, spread + 1, (count, 3))
    vectors = create_vectors_df(
        spark, matrix, [*INVALID_VECTORS, (-50, [1e30, math.nan]), (-60, [1e15, None])]
    )
    vectors = vectors.withColumn("embedding", quantize("embedding", 1))
    result_df = top_k(
        vectors.filter("vec_id % 10 = 0"),
        vectors,
        7,
        query_block=8,
        candidate_block=40,
        bin_bits=bin_bits,
    )
    assert sorted(result_df.collect()) == brute_force_search(matrix, 10, 7)


@pytest.mark.parametrize(
    "rows",
    [
        [[1, 2], [10**15, 0], [3, -1], [-(10**15), 7], [2, 2]],
        [[2**63 - 1, 0], [1, 5], [-1, 0], [0, 3], [1, 1]],
        [[2**40, 2**40], [2**40 + 1, -(2**40)], [1, 2]],
    ],
)
def test_exact_search_handles_large_magnitude_vectors(spark, rows):
    vectors = spark.createDataFrame(
        list(enumerate(rows)), "vec_id long, embedding array<long>"
    ).coalesce(1)
    result_df = top_k(vectors.filter("vec_id % 2 = 0"), vectors, 4, bin_bits=16)
    assert sorted(result_df.collect()) == brute_force_search(
        np.array(rows, object), 2, 4
    )


@pytest.mark.parametrize("component", [1e15, 1e30])
def test_raises_on_bigint_overflow(spark, component):
    vectors = spark.createDataFrame(
        [(0, [2.0**28]), (1, [component])], VECTOR_SCHEMA
    ).coalesce(1)
    vectors = vectors.withColumn("embedding", quantize("embedding", 1))
    with pytest.raises(PySparkException, match="does not fit a bigint"):
        top_k(vectors.filter("vec_id = 0"), vectors, 1).collect()


def test_quantize_rounds_down(spark):
    vectors = spark.createDataFrame(
        [(0, [0.9999, -0.0001, math.nan, None])], VECTOR_SCHEMA
    )
    assert vectors.select(quantize("embedding", 1024)).first()[0] == [
        1023,
        -1,
        None,
        None,
    ]


@pytest.mark.parametrize(("axes", "bits"), [(2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("clusters", [1, 60])
def test_approximate_search_recall_against_brute_force(spark, clusters):
    rng = np.random.default_rng(clusters)
    centroids = rng.normal(size=(clusters, 24)) * 3 * (clusters > 1)
    matrix = (
        centroids[rng.integers(clusters, size=3000)] + rng.normal(size=(3000, 24))
    ) * rng.uniform(0.5, 1, (3000, 1))
    matrix[::7] = matrix[0]
    vectors = create_vectors_df(
        spark, matrix, [*INVALID_VECTORS, (-60, [0.0, 0.0]), (-80, [])]
    )
    result_df = nearest_neighbours(
        vectors.filter("vec_id % 20 = 0"),
        vectors,
        10,
        tuning=SearchConfig(curves=8, segment_rows=32),
    )
    rows = sorted(result_df.collect())
    expected = brute_force_search(matrix, 20, 10)
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert len(
        {(row[0], row[2]) for row in rows} & {(row[0], row[2]) for row in expected}
    ) >= 0.93 * len(expected)
    assert all(
        row.score == pytest.approx(matrix[row.query_id] @ matrix[row.vec_id], rel=1e-12)
        for row in rows
    )
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))


def test_returns_all_mixed_dimension_candidates_when_fewer_than_k(spark):
    vectors = spark.createDataFrame(
        [(0, [1.0, 2.0]), (1, [3.0]), (2, [-1.0, 0.0, 5.0])], VECTOR_SCHEMA
    ).coalesce(1)
    assert sorted(nearest_neighbours(vectors.limit(1), vectors, 5).collect()) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, -1.0),
    ]


@pytest.mark.parametrize("search", [top_k, nearest_neighbours])
def test_returns_no_rows_for_empty_input_or_self_match(spark, search):
    single_row_df = spark.createDataFrame(
        [(0, [1, 2])], "vec_id long, embedding array<long>"
    ).coalesce(1)
    for queries, candidates in (
        (single_row_df.limit(0), single_row_df),
        (single_row_df, single_row_df.limit(0)),
        (single_row_df, single_row_df),
    ):
        result_df = search(queries, candidates, 3)
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and result_df.collect() == []
        )
