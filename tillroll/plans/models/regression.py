"""Linear regression models that predict patient progression from baseline measurements."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.frames import aggregate, local_frame
from tillroll.operators.least_squares import (
    all_finite,
    fit_linear_model,
    simple_regression_aggregates,
)
from tillroll.operators.splitting import (
    SPLIT_SEED,
    TEST_SHARE,
    holdout_condition,
    with_random_split,
)
from tillroll.sources.tables import read_table

FEATURES = ("age", "sex", "bmi", "pressure", *(f"serum_{i}" for i in range(1, 7)))
MAIN_FEATURE = "bmi"
LABEL = "progression"

_IS_HOLDOUT = holdout_condition("patient_id")


def fit_linear_regression(
    patients: DataFrame, feature: str = MAIN_FEATURE
) -> DataFrame:
    """Return the least-squares fit on the training set as one row. Supports streaming input."""
    training = patients.where(f"{all_finite(feature, LABEL)} AND NOT {_IS_HOLDOUT}")
    return aggregate(training, [], **simple_regression_aggregates(feature, LABEL))


def linreg_predict(
    spark: SparkSession, data_dir: str, feature: str = MAIN_FEATURE
) -> DataFrame:
    """Regress progression on one feature and return holdout predictions for plotting."""
    patients = read_table(spark, data_dir, "patients")
    holdout = patients.where(f"{all_finite(feature, LABEL)} AND {_IS_HOLDOUT}")
    return _predict(holdout, feature, fit_linear_regression(patients, feature))


def linreg_random_holdout(
    spark: SparkSession,
    data_dir: str,
    feature: str = MAIN_FEATURE,
    test_share: Fraction = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Fit a single-feature model and predict on a seeded random holdout (30% by default)."""
    valid_patients = read_table(spark, data_dir, "patients").where(
        all_finite(feature, LABEL)
    )
    patients = with_random_split(valid_patients, "patient_id", test_share, seed)
    model = aggregate(
        patients.where("split = 'train'"),
        [],
        **simple_regression_aggregates(feature, LABEL),
    )
    return _predict(patients.where("split = 'test'"), feature, model)


def linreg_feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate a univariate regression per feature to compare predictive power."""
    feature_values = (
        read_table(spark, data_dir, "patients")
        .unpivot(["patient_id", LABEL], list(FEATURES), "feature", "reading")
        .where(all_finite("reading", LABEL))
    )
    training = feature_values.where(f"NOT {_IS_HOLDOUT}")
    fits = aggregate(
        training, ["feature"], **simple_regression_aggregates("reading", LABEL)
    )
    fits_by_feature = {fit.feature: fit for fit in fits.collect()}
    models = local_frame(
        spark,
        [
            fits_by_feature.get(feature, (feature, 0, None, None))
            for feature in FEATURES
        ],
        "feature string, train_rows bigint, slope double, intercept double",
    )
    metrics = aggregate(
        feature_values.where(_IS_HOLDOUT).join(F.broadcast(models), "feature"),
        ["feature"],
        test_rows="count(*)",
        squared_error=f"avg(pow({LABEL} - (intercept + slope * reading), 2))",
        variance=f"IF(min({LABEL}) < max({LABEL}), var_pop({LABEL}), NULL)",
    )
    return models.join(metrics, "feature", "left").selectExpr(
        "feature",
        "train_rows",
        "coalesce(test_rows, 0) AS test_rows",
        "slope",
        "intercept",
        "sqrt(squared_error) AS test_rmse",
        "1 - try_divide(squared_error, variance) AS test_r2",
    )


def linreg_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple regression on all ten features and evaluate it on the holdout set."""
    valid_patients = read_table(spark, data_dir, "patients").where(
        all_finite(*FEATURES, LABEL)
    )
    model = fit_linear_model(
        valid_patients.where(f"NOT {_IS_HOLDOUT}"), FEATURES, LABEL
    )
    predicted = model.prediction() if model else F.lit(None).cast("double")
    metrics = aggregate(
        valid_patients.withColumn("predicted", predicted),
        [],
        train_rows=f"count_if(NOT {_IS_HOLDOUT})",
        test_rows=f"count_if({_IS_HOLDOUT})",
        test_rmse=f"sqrt(avg(pow({LABEL} - predicted, 2)) FILTER (WHERE {_IS_HOLDOUT}))",
    ).first()
    coefficients = {"intercept": model.intercept, **model.coefficients} if model else {}
    return local_frame(
        spark,
        [(term, coefficients.get(term), *metrics) for term in ("intercept", *FEATURES)],
        "term string, coefficient double, train_rows bigint, test_rows bigint, test_rmse double",
    )


def _predict(patients: DataFrame, feature: str, model: DataFrame) -> DataFrame:
    coefficients = model.select("slope", "intercept").first()
    slope, intercept = (F.lit(value).cast("double") for value in coefficients)
    return patients.select(
        "patient_id",
        feature,
        LABEL,
        (intercept + slope * F.col(feature)).alias("predicted"),
        slope.alias("slope"),
        intercept.alias("intercept"),
    )
