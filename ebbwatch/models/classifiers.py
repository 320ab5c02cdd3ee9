"""Training, scoring and comparison of the four baseline classifiers."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ebbwatch.concurrency import run_concurrently
from ebbwatch.models.examples import Examples
from ebbwatch.operators.evaluation import confusion_counts
from ebbwatch.schema import SEED

# Listed in tie-breaking order of preference. Unspecified parameters use MLlib's defaults.
BASELINES = {
    "logistic_regression": partial(LogisticRegression, maxIter=100, regParam=0.0),
    "random_forest": partial(
        RandomForestClassifier,
        numTrees=20,
        maxDepth=2,
        featureSubsetStrategy="4",
        seed=SEED,
    ),
    "boosted_trees": partial(
        GBTClassifier, maxIter=20, maxDepth=2, stepSize=0.1, seed=SEED
    ),
    "naive_bayes": partial(NaiveBayes, modelType="multinomial", smoothing=1.0),
}

CHURN_THRESHOLD = 0.5

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_NEGLIGIBLE_WEIGHT = 1e-100


def fit(estimator: Estimator, examples: Examples) -> Model:
    """Fit a binary classifier, even if the examples are empty or contain only one class."""
    train_df = examples.rows.select("label", "features", "weight")
    if examples.n_rows == 0:
        train_df = _placeholder_example_per_class(examples, 1.0)
    elif isinstance(estimator, RandomForestClassifier):
        # Bootstrap sampling would otherwise select all copies of a merged example or none.
        train_df = examples.one_by_one().withMetadata("label", _BINARY_LABEL_METADATA)
    elif isinstance(estimator, NaiveBayes):
        # Naive Bayes omits any class that has no training rows.
        train_df = train_df.unionByName(
            _placeholder_example_per_class(examples, _NEGLIGIBLE_WEIGHT)
        )
    return estimator.copy({estimator.weightCol: "weight"}).fit(train_df)


def _placeholder_example_per_class(examples: Examples, weight: float) -> DataFrame:
    return examples.rows.sparkSession.range(0, 2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"),
        array_to_vector(F.array_repeat(F.lit(0.0), examples.width)).alias("features"),
        F.lit(weight).alias("weight"),
    )


def truncate_boosted_model(
    model: GBTClassificationModel, n_rounds: int
) -> GBTClassificationModel:
    """Return the model truncated to its first `n_rounds` trees, as if training had stopped there."""
    if n_rounds >= model.getNumTrees:
        return model
    gateway = SparkSession.active().sparkContext._gateway
    jmodel = model._java_obj
    ml = gateway.jvm.org.apache.spark.ml
    trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, n_rounds)
    weights = gateway.new_array(gateway.jvm.double, n_rounds)
    for i in range(n_rounds):
        trees[i], weights[i] = jmodel.trees()[i], jmodel.treeWeights()[i]
    # The constructor is public, but PySpark does not wrap it.
    model_class = ml.classification.GBTClassificationModel
    truncated = model_class(
        jmodel.uid(), trees, weights, jmodel.numFeatures(), jmodel.numClasses()
    )
    return GBTClassificationModel(truncated.copy(jmodel.extractParamMap()))


def fit_baselines(
    examples: Examples, names: Sequence[str] = tuple(BASELINES)
) -> dict[str, Model]:
    """Fit the named baselines concurrently on the same examples."""
    fit_jobs = [partial(fit, BASELINES[name](), examples) for name in names]
    return dict(zip(names, run_concurrently(examples.rows.sparkSession, fit_jobs)))


def score(model: Model, df: DataFrame) -> DataFrame:
    """Score rows using the `features` column, which may be an array or a vector.

    Adds `raw_prediction` (raw scores for the non-churn and churn classes), `probability` (of
    churn) and `prediction`.
    """
    vectors_df = df.withColumn("_given", F.col("features"))
    if isinstance(df.schema["features"].dataType, ArrayType):
        vectors_df = vectors_df.withColumn("features", array_to_vector("features"))
    return (
        model.transform(vectors_df)
        .withColumns(
            {
                "features": F.col("_given"),
                "raw_prediction": vector_to_array("rawPrediction"),
                "probability": vector_to_array("probability")[1],
            }
        )
        .selectExpr(
            *df.columns,
            "raw_prediction",
            "probability",
            f"double(probability > {CHURN_THRESHOLD}) AS prediction",
        )
    )


def compare_models(
    models: Mapping[str, Model], df: DataFrame, weight_expr: str = "1"
) -> DataFrame:
    """Compute confusion counts per `model` in a single pass over the data."""
    scored_df = df.selectExpr("label", "features", f"{weight_expr} AS weight")
    for name, model in models.items():
        scored_df = score(model, scored_df).select(
            *scored_df.columns, F.col("prediction").alias(name)
        )
    # A zero-weight row keeps every model in the result when the input is empty.
    placeholder_df = df.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "0D AS label", "0L AS weight", *(f"0D AS {name}" for name in models)
    )
    unpivoted_df = (
        scored_df.drop("features")
        .unionByName(placeholder_df)
        .unpivot(["label", "weight"], list(models), "model", "prediction")
    )
    return confusion_counts(unpivoted_df, ["model"], "weight")
