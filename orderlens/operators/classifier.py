"""Repeat-purchase classifier using Spark ML gradient-boosted trees on named feature columns."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, try_element_at, when

from orderlens.errors import EmptyInputError, MissingFeaturesError
from orderlens.functions.scores import is_held_out
from orderlens.operators.frames import literal_rows
from orderlens.operators.profile import compute_exact_quantiles
from orderlens.schemas import DOUBLE, INT, MODEL_INPUTS, STRING, record
from orderlens.session import materialize
from orderlens.settings import BoostingConfig

BINS = 32
"""Number of approximately equal-frequency bins per feature. Trees split on bin boundaries."""

_CELLS_PER_TASK = (10_000, 1_000_000)
_VECTOR = "_bins"
_WEIGHT = "_weight"
_CLASS_PROBABILITIES = "_class_probabilities"
_MARGINS = "_margins"


def has_inputs(feature_cols: Sequence[str] = MODEL_INPUTS) -> Column:
    """Return a predicate that is true when all feature columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in feature_cols))


def split_labelled(
    df: DataFrame, config: BoostingConfig = BoostingConfig()
) -> tuple[DataFrame, DataFrame]:
    """Split rows with non-null features and a target of 0 or 1 into training and holdout sets."""
    valid_df = df.filter(has_inputs() & col("target").isin(0, 1))
    return valid_df.filter(~is_held_out(config)), valid_df.filter(is_held_out(config))


def fit_classifier(
    train_df: DataFrame,
    config: BoostingConfig = BoostingConfig(),
    feature_cols: Sequence[str] = MODEL_INPUTS,
    cores: int | None = None,
) -> PipelineModel:
    """Fit gradient-boosted trees that predict ``target`` from ``feature_cols``.

    Boosting scans its input once per level of every tree, 600 times by default, and uses only the bin of
    each value. Rows are therefore binned first, and rows with the same bins and target are aggregated into
    one weighted row. Exact bin edges also make the model independent of row order.
    ``cores`` is the number of cores assumed to be available for training; it defaults to all of them.
    """
    examples_df = materialize(
        train_df.select("target", *(col(name).cast("double") for name in feature_cols))
    )
    if examples_df.isEmpty():
        raise EmptyInputError("there are no rows to train on")
    bucketizer = _fit_binner(examples_df, feature_cols)
    group_cols = [*bucketizer.getOutputCols(), "target"]
    weighted_df = materialize(
        bucketizer.transform(examples_df)
        .groupBy(*group_cols)
        .agg(count("*").alias(_WEIGHT))
    )
    assembler = VectorAssembler(
        inputCols=bucketizer.getOutputCols(), outputCol=_VECTOR, handleInvalid="keep"
    )
    vectors_df = assembler.transform(
        weighted_df.repartition(
            _choose_fit_task_count(weighted_df, cores), *group_cols
        ).sortWithinPartitions(*group_cols)
    )

    gbt = GBTClassifier(
        featuresCol=_VECTOR,
        labelCol="target",
        weightCol=_WEIGHT,
        predictionCol="",
        maxIter=config.trees,
        maxDepth=config.depth,
        maxBins=BINS,
        stepSize=config.learning_rate,
        seed=config.seed,
    )
    gbt.setProbabilityCol(_CLASS_PROBABILITIES).setRawPredictionCol(_MARGINS)
    # Bucketizer marks its output as unordered categories; replace that metadata so splits respect bin order.
    ordinal_df = vectors_df.select(
        col(_VECTOR).alias(_VECTOR, metadata={"ordinal": True}), "target", _WEIGHT
    )
    return PipelineModel([bucketizer, assembler, gbt.fit(materialize(ordinal_df))])


def _fit_binner(examples_df: DataFrame, feature_cols: Sequence[str]) -> Bucketizer:
    """Build a Bucketizer from each feature's quantiles. A value spanning multiple quantiles gets its own bin."""
    edges = {name: {-math.inf, math.inf} for name in feature_cols}
    for name, _, quantile in compute_exact_quantiles(
        examples_df, [n / BINS for n in range(1, BINS)], features=feature_cols
    ).collect():
        edges[name].add(
            math.nextafter(quantile, math.inf) if quantile in edges[name] else quantile
        )
    return Bucketizer(
        splitsArray=[sorted(edges[name]) for name in feature_cols],
        inputCols=list(feature_cols),
        outputCols=[f"_{name}_bin" for name in feature_cols],
        handleInvalid="keep",
    )


def _choose_fit_task_count(weighted_df: DataFrame, cores: int | None) -> int:
    """Choose one task per core, unless tasks would be too large or too small to justify their overhead."""
    row_count = weighted_df.count()
    max_tasks, min_tasks = (math.ceil(row_count / size) for size in _CELLS_PER_TASK)
    return max(
        min_tasks,
        min(
            max_tasks, cores or weighted_df.sparkSession.sparkContext.defaultParallelism
        ),
    )


def get_input_names(model: PipelineModel) -> list[str]:
    """Return the model's feature column names in training order."""
    return model.stages[0].getInputCols()


def predict(
    model: PipelineModel, df: DataFrame, output_col: str = "probability"
) -> DataFrame:
    """Add the repeat-purchase probability, or null if any feature is null. Supports streaming DataFrames.

    Features are resolved by name, so column order and extra columns do not matter.
    """
    feature_cols = get_input_names(model)
    if missing := [name for name in feature_cols if name not in df.columns]:
        raise MissingFeaturesError(
            f"the model needs the missing columns {', '.join(missing)}"
        )
    probability = when(
        has_inputs(feature_cols), vector_to_array(col(_CLASS_PROBABILITIES))[1]
    )
    return model.transform(df).select(
        *(name for name in df.columns if name != output_col),
        probability.alias(output_col),
    )


def get_feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each feature's share of the impurity reduction, ranked from 1 with ties broken by name."""
    importances = zip(
        get_input_names(model), model.stages[-1].featureImportances.toArray().tolist()
    )
    ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
    schema = record(feature_name=STRING, importance=DOUBLE, importance_rank=INT)
    return literal_rows(
        spark,
        schema,
        (dict(zip(schema.names, (*pair, rank))) for rank, pair in enumerate(ranked, 1)),
    )


def loss_curve(
    model: PipelineModel, train_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Return the mean training and holdout log loss after each tree, evaluating all trees in one pass per split."""
    *preprocessing_stages, gbt_model = model.stages
    tree_count = col("id").cast("int")
    losses, row_counts = {}, {}
    for split, df in {"train": train_df, "holdout": holdout_df}.items():
        row_count = df.count()
        vectors_df = (
            PipelineModel(preprocessing_stages)
            .transform(df)
            .withColumn(_WEIGHT, lit(1.0))
        )
        # Spark reports the deviance, which is twice the log loss.
        deviances = gbt_model.evaluateEachIteration(vectors_df) if row_count else []
        losses[f"{split}_loss"] = (
            try_element_at(lit(list(deviances)).cast("array<double>"), tree_count) / 2
        )
        row_counts[f"{split}_rows"] = lit(row_count).cast("long")
    iterations_df = train_df.sparkSession.range(
        1, gbt_model.getNumTrees + 1, numPartitions=1
    )
    return iterations_df.withColumns(
        {"tree_count": tree_count, **losses, **row_counts}
    ).drop("id")
