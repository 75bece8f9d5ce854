"""A reusable category classifier: multinomial logistic regression on a name's vector and its first word."""

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.products import first_word
from tillroll.operators.labels import build_label_codes
from tillroll.operators.skew import lookup_join
from tillroll.plans.categorizing import is_held_out
from tillroll.plans.outcome import JobResult, finish_job
from tillroll.sources.scratch import checkpoint
from tillroll.sources.tables import Table

WORD_BUCKETS = 1_024
REGULARIZATION = 0.01
# Training converges when the relative loss improvement drops below this. It fails if it hits the iteration limit.
TOLERANCE = 1e-4
MAX_ITERATIONS = 2_000


def train_classifier(points: DataFrame, model: Table) -> None:
    """Train an ``item_type`` classifier on the labelled points, and save its weights and categories.

    The category table is committed last and references its weights, so the two are always consistent.
    """
    categories = build_label_codes(points)
    weights_dir = None
    iterations = 0
    if not categories.isEmpty():
        estimator = LogisticRegression(
            labelCol="label_code",
            family="multinomial",
            regParam=REGULARIZATION,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
        )
        weights_dir = f"weights-{uuid.uuid4().hex}"
        train_df = checkpoint(lookup_join(points, categories, "item_type"))
        fitted_model = estimator.fit(_with_features(train_df))
        iterations = fitted_model.summary.totalIterations
        if iterations >= MAX_ITERATIONS:
            raise RuntimeError(
                f"the classifier did not converge in {MAX_ITERATIONS} iterations"
            )
        fitted_model.save(f"{model.path}/{weights_dir}")
    model.replace(categories, {"weights": weights_dir, "iterations": iterations})


def score_names(points: DataFrame, model: Table) -> DataFrame:
    """Add the saved model's ``predicted_type`` and ``confidence``; both are null if it had no training data."""
    categories = model.read().withColumnRenamed("item_type", "predicted_type")
    weights_dir = model.note()["weights"]
    if weights_dir is None or points.isEmpty():
        null_predictions = {
            "predicted_type": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        return points.drop("vector").withColumns(null_predictions)
    scored = LogisticRegressionModel.load(f"{model.path}/{weights_dir}").transform(
        _with_features(points)
    )
    # Gradients are summed in task completion order, so round off the nondeterministic trailing digits.
    confidence = F.bround(F.array_max(vector_to_array(F.col("probability"))), 6).alias(
        "confidence"
    )
    label_code = F.col("prediction").cast("int").alias("label_code")
    predictions = scored.select(*points.drop("vector").columns, label_code, confidence)
    return lookup_join(checkpoint(predictions), categories, "label_code").drop(
        "label_code"
    )


def train_and_score(points: DataFrame, model: Table) -> JobResult:
    """Train without the holdout set, score all names with the saved model, and report its test accuracy."""
    role = (
        F.when(F.col("item_type").isNull(), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    dataset = points.withColumn("role", role)
    train_classifier(dataset.filter("role = 'train'"), model)
    scored = score_names(dataset, model)
    (accuracy,) = (
        scored.filter("role = 'test'")
        .selectExpr("avg(int(predicted_type <=> item_type))")
        .first()
    )
    iterations = model.note()["iterations"]
    return finish_job(
        "train_and_score",
        scored,
        test_accuracy=accuracy,
        converged_after=iterations,
        model=model.path,
    )


def _with_features(points: DataFrame) -> DataFrame:
    prepared = points.withColumns(
        {
            "dense": array_to_vector(F.col("vector")),
            "words": F.array_compact(F.array(first_word("item"))),
        }
    )
    hashed = HashingTF(
        inputCol="words", outputCol="sparse", numFeatures=WORD_BUCKETS
    ).transform(prepared)
    return VectorAssembler(
        inputCols=["dense", "sparse"], outputCol="features"
    ).transform(hashed)
