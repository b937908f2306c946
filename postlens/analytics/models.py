"""Engagement regression and author type classification models, trained on Spark."""

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.analytics.facts import build_post_facts
from postlens.functions.dates import seconds_between
from postlens.functions.text import extract_words
from postlens.scratch import materialize
from postlens.sources.versions import publish_table

# Effectively unlimited, so the convergence tolerance decides when training stops.
MAX_ITERATIONS = 2**31 - 1

_NUM_TEXT_FEATURES = 2**16
# A fit has no unique solution if the feature correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-10


def engagement_drivers(records: DataFrame) -> DataFrame:
    """Return least-squares coefficients for ln(1 + engagement), all null if there is no unique solution.

    A single aggregation computes the means and covariances; only these are collected to solve on the driver.
    """
    features = _explanatory_terms()
    posts = build_post_facts(records, "content", "shared_url").where(
        F.isnotnull("followers") & (F.col("engagement") >= 0)
    )
    train = posts.select(
        *(value.alias(name) for name, value in features.items()),
        F.log1p("engagement").alias("outcome"),
    )
    count, means, covariances = train.agg(
        F.count("*"),
        F.array(*map(F.avg, train.columns)),
        F.array(
            *(
                F.array(*(F.covar_pop(row, column) for column in train.columns))
                for row in features
            )
        ),
    ).first()
    names = ["intercept", *features]
    solution = (
        _solve_least_squares(np.array(means), np.array(covariances))
        if count >= len(names)
        else None
    )
    coefficients = solution or [None] * len(names)
    rows = (
        F.struct(
            F.lit(name).alias("term"), F.lit(value).cast("double").alias("coefficient")
        )
        for name, value in zip(names, coefficients)
    )
    return records.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*rows)), F.lit(count).cast("bigint").alias("posts")
    )


def _solve_least_squares(
    means: np.ndarray, covariances: np.ndarray
) -> list[float] | None:
    """Return the intercept and slopes, or None if not unique. The target is the last column of each input."""
    feature_cov = covariances[:, :-1]
    target_cov = covariances[:, -1]
    stddev = np.sqrt(np.diag(feature_cov).clip(min=0))
    if stddev.min() < _COLLINEARITY_TOLERANCE:
        return None
    if (
        np.linalg.eigvalsh(feature_cov / np.outer(stddev, stddev)).min()
        < _COLLINEARITY_TOLERANCE
    ):
        return None
    slopes = np.linalg.solve(feature_cov, target_cov)
    return [float(means[-1] - means[:-1] @ slopes), *map(float, slopes)]


def predict_likes(records: DataFrame, output_dir: str) -> DataFrame:
    """Predict every post's likes from its other attributes, so missing like counts can be imputed.

    The model is saved under the new directory ``output_dir`` and reloaded for scoring. The ``quality``
    table next to it compares its test RMSE with that of a followers-only linear baseline.
    """
    facts = build_post_facts(
        records,
        "parsed_at",
        "content",
        "shared_url",
        "images",
        "likes",
        "comments",
        "reposts",
    )
    has_label = F.col("likes") >= 0
    posts = materialize(
        facts.select(
            "url",
            F.when(has_label, _train_test_split()).otherwise("missing").alias("split"),
            "likes",
            F.when(has_label, F.log1p("likes")).alias("label"),
            _log_count("followers").alias("log_followers"),
            F.array(*_like_features()).alias("features"),
        )
    ).withColumn("features", array_to_vector("features"))
    train = posts.where(F.col("split") == "train")
    mean, slope, intercept = train.agg(
        F.avg("label"),
        F.regr_slope("label", "log_followers"),
        F.regr_intercept("label", "log_followers"),
    ).first()
    if mean is None:
        return posts.select(
            "url", "split", "likes", F.lit(0.0).alias("predicted_likes")
        )

    LinearRegression(solver="normal", regParam=1e-3).fit(train).save(
        f"{output_dir}/model"
    )
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(0.0)), F.lit(math.log(2**63))
    )
    scored = LinearRegressionModel.load(f"{output_dir}/model").transform(posts)
    baseline = (
        F.lit(mean) if slope is None else intercept + slope * F.col("log_followers")
    )

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg(F.pow(prediction - F.col("label"), 2)))

    metrics = scored.where(F.col("split") == "test").agg(
        F.count("*").alias("test_posts"),
        rmse(clipped_prediction).alias("model_error"),
        rmse(baseline).alias("baseline_error"),
    )
    publish_table(metrics, f"{output_dir}/quality")
    return scored.select(
        "url", "split", "likes", F.expm1(clipped_prediction).alias("predicted_likes")
    )


def classify_voice(records: DataFrame, output_dir: str) -> DataFrame:
    """Predict from each post's text the probability that its author is a company rather than a person.

    The model is saved under the new directory ``output_dir`` and reloaded for scoring. The ``quality``
    table next to it holds the area under the ROC curve on the test set, along with
    convergence statistics.
    """
    facts = build_post_facts(records, "parsed_at", "content").where(
        F.col("content") != ""
    )
    posts = materialize(
        facts.select(
            "url",
            F.when(F.col("author_type") == "unknown", "unlabelled")
            .otherwise(_train_test_split())
            .alias("split"),
            "author_type",
            _indicator(F.col("author_type") == "organization").alias("label"),
            extract_words(F.col("content")).alias("words"),
        )
    )
    # Number of distinct labels in each of the three splits.
    classes_per_split = dict(
        posts.groupBy("split").agg(F.size(F.collect_set("label"))).collect()
    )
    if classes_per_split.get("train") != 2:
        return posts.select(
            "url", "split", "author_type", F.lit(0.5).alias("company_score")
        )

    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_TEXT_FEATURES,
        binary=True,
    )
    featurized = hashing_tf.transform(posts)
    estimator = LogisticRegression(
        regParam=0.01, standardization=False, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    model = estimator.fit(featurized.where(F.col("split") == "train"))
    model.save(f"{output_dir}/model")
    scored = LogisticRegressionModel.load(f"{output_dir}/model").transform(featurized)
    scored = materialize(
        scored.select(
            *posts.columns[:4], vector_to_array("probability")[1].alias("company_score")
        )
    )

    test = scored.where(F.col("split") == "test")
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="company_score").evaluate(test)
        if classes_per_split.get("test") == 2
        else None
    )
    losses = model.summary.objectiveHistory
    metrics = test.agg(
        F.count("*").alias("test_posts"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.lit(model.summary.totalIterations).alias("iterations"),
        F.lit(losses[-2:][0] - losses[-1]).alias("last_improvement"),
    )
    publish_table(metrics, f"{output_dir}/quality")
    return scored.drop("label")


def _train_test_split() -> Column:
    """Hold out posts parsed on every fifth day of the month as the test set."""
    return F.when(F.dayofmonth("parsed_at") % 5 == 0, "test").otherwise("train")


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)


def _log_count(count: Column | str) -> Column:
    return F.log1p(F.greatest(count, F.lit(0)))


def _explanatory_terms() -> dict[str, Column]:
    return {
        "log_followers": _log_count("followers"),
        "is_video": _indicator(F.col("post_type") == "video"),
        "is_organization": _indicator(F.col("author_type") == "organization"),
        "has_link": _indicator(F.col("shared_url") != ""),
        "log_length": _log_count(F.length("content")),
    }


def _like_features() -> list[Column]:
    """Build the predictors of likes. The final interaction term lets followers weigh less on posts with comments."""
    age_in_hours = seconds_between(F.col("published_utc"), F.col("parsed_at")) / 3600
    numeric_features = [
        F.col("comments"),
        F.col("reposts"),
        F.size("images"),
        age_in_hours,
    ]
    return [
        *_explanatory_terms().values(),
        *map(_log_count, numeric_features),
        *(
            _indicator(feature > 0)
            for feature in [*numeric_features, F.col("followers")]
        ),
        _log_count("followers") * _indicator(F.col("comments") > 0),
    ]
