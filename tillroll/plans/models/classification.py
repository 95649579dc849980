"""K-nearest-neighbour (k-NN) classification of specimens and other labelled vectors."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.frames import aggregate, derive, local_frame
from tillroll.operators.joins import lookup_join
from tillroll.operators.least_squares import all_finite
from tillroll.operators.neighbours import nearest_neighbours
from tillroll.operators.ordering import with_row_index
from tillroll.operators.splitting import (
    SPLIT_SEED,
    TEST_FOLDS,
    TEST_SHARE,
    fold_expr,
    with_random_split,
)
from tillroll.scratch import materialize
from tillroll.sources.tables import read_table

MEASURES = ("breadth", "height", "depth", "aperture")

# The values of k to compare, and the default k for listing neighbours.
NEIGHBOUR_COUNTS = (1, 23, 90)
LISTED_NEIGHBOURS = 23

_IS_HOLDOUT = f"(fold < {TEST_FOLDS})"


def encode_eras(specimens: DataFrame) -> DataFrame:
    """Map each distinct ``era`` to a zero-based ``era_code``, in order of first appearance."""
    eras = aggregate(
        specimens.where("era IS NOT NULL"), ["era"], first_seen="min(specimen_id)"
    )
    indexed = with_row_index(eras, [], ["first_seen"], "place")
    return materialize(indexed.selectExpr("era", "int(place) AS era_code"))


def label_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each specimen's era as an integer, in order of first appearance."""
    specimens = read_table(spark, data_dir, "specimens")
    encoded = lookup_join(
        specimens, encode_eras(specimens), ["era"], spread_by=["specimen_id"]
    )
    return encoded.select("specimen_id", "era", "era_code")


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_share: Fraction = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Return a reproducible, exact-size random split of the specimens (70/30 by default)."""
    ids = read_table(spark, data_dir, "specimens").select("specimen_id")
    return with_random_split(ids, "specimen_id", test_share, seed)


def knn_classify(
    spark: SparkSession,
    data_dir: str,
    neighbour_counts: Sequence[int] = NEIGHBOUR_COUNTS,
) -> DataFrame:
    """Predict each holdout specimen's era by k-NN majority vote (k = 1, 23 and 90 by default).

    Ties resolve to the era that appears first in the table.
    """
    specimens = read_table(spark, data_dir, "specimens")
    return classify(
        _encode_specimens(specimens), len(MEASURES), neighbour_counts
    ).selectExpr(
        "id AS specimen_id",
        "k",
        "label.era AS actual_era",
        "predicted.era AS predicted_era",
        "predicted.era_code AS predicted_code",
        "votes",
    )


def knn_random_holdout(
    spark: SparkSession,
    data_dir: str,
    test_share: Fraction = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Compute accuracy per k on a seeded random holdout of complete specimens (30% by default).

    Use this when a pattern in the ids would bias an id-based holdout.
    """
    examples = _encode_specimens(read_table(spark, data_dir, "specimens"))
    split = with_random_split(materialize(examples), "id", test_share, seed)
    with_folds = derive(split, fold=f"IF(split = 'test', 0, {TEST_FOLDS})")
    return aggregate(
        classify(with_folds, len(MEASURES), NEIGHBOUR_COUNTS),
        ["k"],
        test_rows="count(*)",
        correct="count_if(predicted = label)",
        accuracy="count_if(predicted = label) / count(*)",
    )


def knn_embeddings_classify(
    spark: SparkSession,
    data_dir: str,
    neighbour_counts: Sequence[int] = NEIGHBOUR_COUNTS,
    dimensions: int = 64,
) -> DataFrame:
    """Classify high-dimensional embeddings with k-NN. Ties resolve to the smallest label."""
    valid_embeddings = read_table(spark, data_dir, "embeddings").where(
        f"""label IS NOT NULL AND size(embedding) = {dimensions}
            AND forall(embedding, value -> {all_finite("value")})"""
    )
    examples = valid_embeddings.selectExpr(
        "vec_id AS id",
        "CAST(embedding AS array<double>) AS vector",
        "label",
        f"{fold_expr('vec_id')} AS fold",
    )
    return classify(examples, dimensions, neighbour_counts).selectExpr(
        "id AS vec_id",
        "k",
        "label AS actual_label",
        "predicted AS predicted_label",
        "votes",
    )


def knn_neighbours(
    spark: SparkSession, data_dir: str, k: int = LISTED_NEIGHBOURS
) -> DataFrame:
    """List each holdout specimen's exact nearest training neighbours to explain its prediction."""
    return _list_neighbours(read_table(spark, data_dir, "specimens"), k, recall=1.0)


def knn_approx_neighbours(
    spark: SparkSession, data_dir: str, k: int = LISTED_NEIGHBOURS, recall: float = 0.9
) -> DataFrame:
    """Find approximate nearest neighbours with a cheaper search that meets a minimum ``recall``."""
    specimens = read_table(spark, data_dir, "specimens")
    return _list_neighbours(specimens, k, recall).drop("neighbour_era")


def knn_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, per-era recall and accuracy for each k."""
    keys = ["k", "actual_era", "predicted_era"]
    matrix = materialize(
        aggregate(knn_classify(spark, data_dir), keys, test_rows="count(*)")
    )
    era_totals = aggregate(matrix, ["k", "actual_era"], era_rows="sum(test_rows)")
    accuracy_by_k = aggregate(
        matrix,
        ["k"],
        accuracy="sum(IF(actual_era = predicted_era, test_rows, 0)) / sum(test_rows)",
    )
    with_totals = lookup_join(
        matrix, era_totals, ["k", "actual_era"], spread_by=["predicted_era"]
    )
    metrics = lookup_join(
        with_totals, accuracy_by_k, ["k"], spread_by=keys, key_source=matrix
    )
    recall_expr = "test_rows / era_rows AS share_of_actual"
    return metrics.selectExpr(*matrix.columns, recall_expr, "accuracy")


def knn_cross_validation(
    spark: SparkSession, data_dir: str, largest_k: int = max(NEIGHBOUR_COUNTS)
) -> DataFrame:
    """Compute cross-validated accuracy on the training folds for every k up to ``largest_k``.

    A single neighbour search covers every k: votes are accumulated in neighbour rank order, and
    the label with the most votes at rank k is the prediction for k.
    """
    training = _encode_specimens(read_table(spark, data_dir, "specimens")).where(
        f"NOT {_IS_HOLDOUT}"
    )
    encoded = derive(training, label="label.era_code")
    running_window = "ORDER BY neighbour_rank ROWS UNBOUNDED PRECEDING"
    running_votes = derive(
        nearest_neighbours(encoded, encoded, largest_k, len(MEASURES)),
        votes=f"count(*) OVER (PARTITION BY id, neighbour_label {running_window})",
    )
    predictions = derive(
        running_votes,
        leader=f"""max_by(neighbour_label, shiftleft(votes, 32) - neighbour_label)
                   OVER (PARTITION BY id {running_window})""",
        next_rank="lead(neighbour_rank) OVER (PARTITION BY id ORDER BY neighbour_rank)",
    )
    # Forward-fill a row's last prediction when k exceeds its number of neighbours.
    correct_predictions = predictions.where("leader = label").selectExpr(
        f"explode(sequence(neighbour_rank, coalesce(next_rank - 1, {largest_k}))) AS k"
    )
    correct_by_k = dict(correct_predictions.groupBy("k").count().collect())
    row_count = training.count()
    scores = {k: correct_by_k.get(k, 0) for k in range(1, largest_k + 1) if row_count}
    best_k = max(scores, key=scores.get, default=None)
    return local_frame(
        spark,
        [
            (k, row_count, count, count / row_count, k == best_k)
            for k, count in scores.items()
        ],
        "k int, scored bigint, correct bigint, accuracy double, is_best boolean",
    )


def classify(
    examples: DataFrame, dimensions: int, neighbour_counts: Sequence[int]
) -> DataFrame:
    """Return the ``predicted`` label and its ``votes`` for each holdout example and ``k``.

    All values of ``k`` share one search. ``examples`` must have the columns required by
    ``nearest_neighbours``. Ties resolve to the smallest label.
    """
    neighbours = _find_holdout_neighbours(examples, max(neighbour_counts), dimensions)
    vote_counts = aggregate(
        neighbours,
        ["id", "label", "neighbour_label"],
        **{
            f"votes_{k}": f"int(count_if(neighbour_rank <= {k}))"
            for k in neighbour_counts
        },
    )
    prediction_exprs = ", ".join(f"""named_struct(
            'k', {k},
            'predicted', min_by(neighbour_label, struct(-votes_{k}, neighbour_label)),
            'votes', max(votes_{k}))""" for k in neighbour_counts)
    predictions = aggregate(
        vote_counts, ["id", "label"], verdicts=f"array({prediction_exprs})"
    )
    return predictions.selectExpr("id", "label", "inline(verdicts)")


def _find_holdout_neighbours(
    examples: DataFrame, k: int, dimensions: int, recall: float = 1.0
) -> DataFrame:
    holdout = examples.where(_IS_HOLDOUT)
    training = examples.where(f"NOT {_IS_HOLDOUT}")
    return nearest_neighbours(holdout, training, k, dimensions, recall)


def _list_neighbours(specimens: DataFrame, k: int, recall: float) -> DataFrame:
    return _find_holdout_neighbours(
        _build_examples(specimens, "era"), k, len(MEASURES), recall
    ).selectExpr(
        "id AS specimen_id",
        "neighbour_rank",
        "neighbour_id",
        "neighbour_label AS neighbour_era",
        "distance",
    )


def _encode_specimens(specimens: DataFrame) -> DataFrame:
    encoded = lookup_join(
        specimens, encode_eras(specimens), ["era"], spread_by=["specimen_id"]
    )
    return _build_examples(encoded, "struct(era_code, era)")


def _build_examples(specimens: DataFrame, label_expr: str) -> DataFrame:
    """Build labelled feature vectors, dropping specimens with a missing era or measurement.

    Only the measurements are used as features, never the row index or the label.
    """
    return specimens.dropna(subset=["era", *MEASURES]).selectExpr(
        "specimen_id AS id",
        f"CAST(array({', '.join(MEASURES)}) AS array<double>) AS vector",
        f"{label_expr} AS label",
        f"{fold_expr('specimen_id')} AS fold",
    )
