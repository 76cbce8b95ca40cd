"""A decision tree that predicts the weather code from the other measures, the hour and the coordinates."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmart.functions.measures import finite, measured
from stationmart.schemas import HOUR, MEASURES
from stationmart.warehouse.validation import get_valid_reports

LABEL_COLUMN = "significant_weather_code"
INPUT_COLUMNS = [
    name for name in (*MEASURES, HOUR, "latitude", "longitude") if name != LABEL_COLUMN
]

# Lower than any valid value, so that the tree can split missing values into their own branch.
_MISSING_SENTINEL = -1000.0
_FEATURES = [f"_{name}" for name in INPUT_COLUMNS]


def train_code_model(reports: DataFrame, depth: int = 8) -> PipelineModel | None:
    """Fit the tree on the valid reports that have a weather code. Return None if there are no such reports."""
    examples = (
        _with_features(reports)
        .select("row_id", *_FEATURES, F.col(LABEL_COLUMN).alias("code"))
        .dropna(subset="code")
    )
    indexer = StringIndexer(inputCol="code", outputCol="label").fit(
        examples.select("code").distinct()
    )
    if not indexer.labelsArray[0]:
        return None
    # The tree derives its split thresholds from a sample. Repartition and sort deterministically so that the
    # sample, and therefore the model, is independent of the input's partitioning and row order.
    n_partitions = int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_examples = examples.repartition(n_partitions, "row_id").sortWithinPartitions(
        "row_id"
    )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    tree = DecisionTreeClassifier(
        maxDepth=depth, maxBins=64, minInstancesPerNode=10, seed=0
    )
    return PipelineModel(
        [
            indexer,
            assembler,
            tree.fit(assembler.transform(indexer.transform(sorted_examples))),
        ]
    )


def predict_codes(model: PipelineModel | None, reports: DataFrame) -> DataFrame:
    """Add a `predicted_code` to valid reports. It is null if `model` is None."""
    if model is None:
        return reports.withColumn("predicted_code", F.lit(None).cast("int"))
    indexer, *prediction_stages = model.stages
    codes = F.lit([int(label) for label in indexer.labelsArray[0]])
    scored = PipelineModel(prediction_stages).transform(_with_features(reports))
    return scored.select(
        *reports.columns,
        F.get(codes, F.col("prediction").cast("int")).alias("predicted_code"),
    )


def predict_latest_batch(observations: DataFrame) -> DataFrame:
    """Train on all earlier batches, and return the actual and predicted codes for the latest batch."""
    reports = get_valid_reports(observations)
    is_latest = F.col("dt") == F.lit(reports.agg(F.max("dt")).first()[0])
    predictions = predict_codes(
        train_code_model(reports.filter(~is_latest)), reports.filter(is_latest)
    )
    return predictions.select(
        "row_id", F.col(LABEL_COLUMN).alias("actual_code"), "predicted_code"
    )


def _with_features(reports: DataFrame) -> DataFrame:
    values = (
        F.coalesce(finite(measured(name).cast("double")), F.lit(_MISSING_SENTINEL))
        for name in INPUT_COLUMNS
    )
    return reports.withColumns(dict(zip(_FEATURES, values)))
