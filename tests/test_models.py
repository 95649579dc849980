import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.support import add_rows, assert_matches_sql, assert_same_rows, collect_rows
from tillroll.jobs import JOBS
from tillroll.operators import neighbours
from tillroll.operators.frames import local_frame
from tillroll.operators.kdtree import KdTree, PointIndex
from tillroll.operators.neighbours import BlockLimits, nearest_neighbours
from tillroll.operators.splitting import with_random_split
from tillroll.plans.models import classification, regression
from tillroll.sources.tables import read_table

EXAMPLES_SCHEMA = "id bigint, vector array<double>, label int, fold int"


def generate_point_cloud(shape, count, seed=0):
    rng = np.random.default_rng(seed)
    if shape == "wide":
        return rng.normal(size=(count, 24))
    if shape == "offset":
        return rng.integers(0, 50, (count, 4)) + 1e9
    if shape == "flat":
        return np.where(
            rng.random((count, 4)) < 0.85, 0.0, -rng.integers(0, 99, (count, 4))
        )
    vectors = rng.integers(0, 12, (count, 4)).astype(float)
    vectors[::3] = 5
    vectors[1::50, 0] *= 1000
    return vectors


def brute_force_knn(vectors, folds, k):
    """Yield (query, rank, neighbour, distance) for each row's k nearest neighbours in other folds."""
    for query, vector in enumerate(vectors):
        candidates = np.flatnonzero(folds != folds[query])
        squared_distances = np.square(vectors[candidates] - vector).sum(axis=1)
        for rank, idx in enumerate(np.argsort(squared_distances, kind="stable")[:k], 1):
            yield query, rank, int(candidates[idx]), math.sqrt(squared_distances[idx])


def search(spark, vectors, folds, k, **options):
    rows = [(n, vector, 0, int(folds[n])) for n, vector in enumerate(vectors.tolist())]
    examples_df = local_frame(spark, rows, EXAMPLES_SCHEMA)
    neighbours_df = nearest_neighbours(
        examples_df, examples_df, k, vectors.shape[1], **options
    )
    return collect_rows(
        neighbours_df.select("id", "neighbour_rank", "neighbour_id", "distance")
    )


@pytest.mark.parametrize("share_of_ones", [0.2, 0.6, 0.8])
def test_kdtree_splits_binary_features(share_of_ones):
    vectors = (np.random.default_rng(0).random((4000, 16)) < share_of_ones).astype(
        float
    )
    assert len(set(KdTree.fit(vectors, 8).locate(vectors))) == 8


@pytest.mark.parametrize("shape", ["tied", "wide", "offset", "flat"])
@pytest.mark.parametrize("k", [1, 300])
def test_local_knn_matches_brute_force(shape, k):
    vectors = generate_point_cloud(shape, 1500)
    folds = np.arange(1500) % 3
    queries, matches, _ = PointIndex(vectors, folds).nearest(
        vectors, folds, np.full(1500, np.inf), k
    )
    assert list(zip(queries, matches)) == [
        (q, n) for q, _, n, _ in brute_force_knn(vectors, folds, k)
    ]


@pytest.mark.parametrize("shape", ["tied", "wide", "flat"])
def test_distributed_knn_matches_brute_force_with_small_blocks(spark, shape):
    vectors = generate_point_cloud(shape, 500)
    folds = np.arange(500) % 4
    limits = BlockLimits(
        min_cell_rows=10, max_values=60 * vectors.shape[1], first_wave_cells=2
    )
    actual = search(spark, vectors, folds, 23, limits=limits)
    assert_same_rows(actual, brute_force_knn(vectors, folds, 23))


@pytest.fixture
def visits(monkeypatch):
    """Record the query DataFrame passed to each ``_PartitionedPoints.visit`` call."""
    query_dfs = []
    original_visit = neighbours._PartitionedPoints.visit

    def spy_visit(points, queries_df, *args):
        query_dfs.append(queries_df)
        return original_visit(points, queries_df, *args)

    monkeypatch.setattr(neighbours._PartitionedPoints, "visit", spy_visit)
    return query_dfs


def test_approximate_knn_probes_fewer_cells(spark, sample_dir, visits):
    def run_and_count_cross_cell_probes(job):
        visits.clear()
        result_df = job(spark, sample_dir).select("specimen_id", "distance")
        return collect_rows(result_df), sum(
            df.where("cell != home").count() for df in visits[1:]
        )

    exact_rows, exact_probes = run_and_count_cross_cell_probes(
        classification.knn_neighbours
    )
    approx_rows, approx_probes = run_and_count_cross_cell_probes(
        classification.knn_approx_neighbours
    )
    kth_distance = dict(sorted(exact_rows))
    assert len(approx_rows) == len(exact_rows)
    assert sum(
        distance <= kth_distance[query] for query, distance in approx_rows
    ) >= 0.9 * len(exact_rows)
    assert approx_probes < 0.5 * exact_probes


def test_high_dimensional_queries_omit_probe_lists(spark, visits):
    vectors = generate_point_cloud("wide", 300)
    search(spark, vectors, np.arange(300) % 4, 5, limits=BlockLimits(10, 24 * 20, 2))
    assert len(visits) == 2
    assert all(df.count() == 300 and "probes" not in df.columns for df in visits)


@pytest.mark.parametrize("shape", ["offset", "wide", "sharded"])
def test_approximate_knn_meets_target_recall(spark, monkeypatch, shape):
    vectors = generate_point_cloud(shape.replace("sharded", "offset"), 1500)
    folds = np.arange(1500) % 4
    limits = BlockLimits(min_cell_rows=100)
    if shape == "sharded":
        # Force eight cells of four shards each, and tune on 20% of the queries.
        monkeypatch.setattr(neighbours, "MAX_INDEX_VALUES", 8 * 4)
        monkeypatch.setattr(neighbours, "TUNING_QUERIES", 300)
        limits = BlockLimits(min_cell_rows=100, max_values=50 * 4)
    actual = search(spark, vectors, folds, 23, recall=0.9, limits=limits)
    kth_distance = {
        q: distance
        for q, rank, _, distance in brute_force_knn(vectors, folds, 23)
        if rank == 23
    }
    assert Counter(q for q, _ in {(q, n) for q, _, n, _ in actual}) == dict.fromkeys(
        kth_distance, 23
    )
    assert all(
        math.isclose(d, math.dist(vectors[q], vectors[n])) for q, _, n, d in actual
    )
    assert sum(d <= kth_distance[q] + 1e-9 for q, _, _, d in actual) >= 0.9 * len(
        actual
    )


@pytest.mark.parametrize("ids", [[0, 1], [3, 13], [0, 3, 4, 14]])
@pytest.mark.parametrize("name", ["knn_classify", "knn_cross_validation"])
def test_classifiers_handle_too_few_rows(spark, data, ids, name):
    data_dir = add_rows(data, specimens=[(n, "ab"[n > 4], n, 1, 1, 1) for n in ids])
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, name)


@pytest.mark.parametrize("count", [1, 10, 11, 100_001])
def test_random_split_has_exact_size_and_is_independent_of_partitioning(spark, count):
    def get_test_ids(ids_df):
        split_df = with_random_split(ids_df, "id", Fraction(3, 10), seed=7)
        return sorted(collect_rows(split_df.where("split = 'test'").select("id")))

    test_ids = get_test_ids(spark.range(count))
    assert len(test_ids) == -(-3 * count // 10)
    assert test_ids == get_test_ids(spark.range(count).repartition(5))


def test_random_split_is_uniform_and_depends_on_seed(spark, data):
    data_dir = add_rows(data, specimens=[(n * 10,) for n in range(10_000)])
    split_df = classification.train_test_split(spark, data_dir)
    decile_counts = Counter(
        n // 10_000 for n, split in collect_rows(split_df) if split == "test"
    )
    assert all(240 <= decile_counts[decile] <= 360 for decile in range(10))
    assert not split_df.exceptAll(
        classification.train_test_split(spark, data_dir, seed=8)
    ).isEmpty()


def test_random_holdout_accuracy_matches_brute_force(spark, awkward_dir):
    specimens_df = read_table(spark, awkward_dir, "specimens")
    eras = list(
        dict.fromkeys(
            era for _, era, *_ in sorted(collect_rows(specimens_df)) if era is not None
        )
    )
    rows = sorted(
        collect_rows(
            with_random_split(specimens_df.dropna(), "specimen_id", Fraction(3, 10), 7)
        )
    )
    test_rows, train_rows = (
        [row for row in rows if row[-1] == split] for split in ("test", "train")
    )
    correct_by_k = Counter()
    for test_row in test_rows:
        features = np.array(test_row[2:6])
        nearest = sorted(
            train_rows, key=lambda row: np.square(features - row[2:6]).sum()
        )
        for k in classification.NEIGHBOUR_COUNTS:
            correct_by_k[k] += (
                max(eras, key=[row[1] for row in nearest[:k]].count) == test_row[1]
            )
    assert_same_rows(
        classification.knn_random_holdout(spark, awkward_dir),
        [
            (k, len(test_rows), correct, correct / len(test_rows))
            for k, correct in correct_by_k.items()
        ],
    )


def test_random_holdout_regression_fits_on_training_rows_only(spark, awkward_dir):
    patients_df = read_table(spark, awkward_dir, "patients").select(
        "patient_id", "bmi", "progression"
    )
    rows = np.array(collect_rows(patients_df), dtype=float)
    rows = rows[np.isfinite(rows).all(axis=1)]
    actual = np.array(
        collect_rows(regression.linreg_random_holdout(spark, awkward_dir))
    )
    train_rows = rows[~np.isin(rows[:, 0], actual[:, 0])]
    assert len(actual) == -(-3 * len(rows) // 10)
    coefficients = np.polyfit(train_rows[:, 1], train_rows[:, 2], 1)
    assert actual[:, 3] == pytest.approx(np.polyval(coefficients, actual[:, 1]))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_multiple_regression_matches_numpy_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = np.array(collect_rows(read_table(spark, data_dir, "patients")), dtype=float)
    rows = rows[np.isfinite(rows).all(axis=1)]
    is_test, labels = rows[:, 0] % 10 < 3, rows[:, -1]
    design_matrix = np.column_stack([np.ones(len(rows)), rows[:, 1:-1]])
    coefficients = np.linalg.lstsq(design_matrix[~is_test], labels[~is_test])[0]
    rmse = np.sqrt(
        np.mean(np.square(design_matrix[is_test] @ coefficients - labels[is_test]))
    )

    actual = regression.linreg_all_features(spark, data_dir).collect()
    assert [row.term for row in actual] == ["intercept", *regression.FEATURES]
    assert [row.coefficient for row in actual] == pytest.approx(coefficients, rel=1e-6)
    assert actual[0][2:] == pytest.approx(
        ((~is_test).sum(), is_test.sum(), rmse), rel=1e-6
    )


@pytest.mark.parametrize("flaw", ["no rows", "few rows", "constant", "dependent"])
def test_rank_deficient_regression_returns_nulls(spark, data, flaw):
    count = {"no rows": 0, "few rows": 14}.get(flaw, 99)
    measurements = np.random.default_rng(0).normal(50, 9, (count, 11))
    if flaw == "constant":
        measurements[:, 1] = 0.1
    if flaw == "dependent":
        measurements[:, 5] = measurements[:, 3] - 0.3 * measurements[:, 4] + 7
    data_dir = add_rows(
        data, patients=[(n, *row) for n, row in enumerate(measurements.tolist())]
    )
    result_df = regression.linreg_all_features(spark, data_dir)
    assert (
        collect_rows(result_df.select("coefficient", "test_rmse"))
        == [(None, None)] * 11
    )
