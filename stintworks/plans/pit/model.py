"""Fit, save and apply the pit model."""

from __future__ import annotations

import hashlib
import logging
import math
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.operators.binning import Edges, compute_bin_edges, bin_number
from stintworks.operators.frames import with_sql_columns, aggregate_by
from stintworks.plans.pit import training
from stintworks.plans.pit.training import (
    COMPOUND_FLAGS,
    FEATURES,
    MIN_PITTED_ROWS,
    TRAINING_TABLES,
)
from stintworks.sources.files import HadoopFiles
from stintworks.sources.store import Store, Tables
from stintworks.sources.workspace import get_shared_folder, written

log = logging.getLogger(__name__)

RANDOM_FOREST_PARAMS = {
    "numTrees": 100,
    "seed": 42,
    "featureSubsetStrategy": "sqrt",
    # Cache each row's node IDs to avoid sending the trees to every task at every level.
    "cacheNodeIds": True,
    "checkpointInterval": -1,
}
DEFAULT_MAX_DEPTH = 12

# Above this many distinct examples, pre-aggregating them by bin saves more than it costs.
MAX_UNBINNED_EXAMPLES = 500_000
# Features with at most this many distinct values, such as lap counts, are left for Spark to bin.
_LOW_CARDINALITY_THRESHOLD = 128

# Map the pit probability to an advice category, with thresholds at 0.7 and 0.3.
ADVICE_EXPR = """CASE WHEN pit_probability > 0.7D THEN 'box' WHEN pit_probability > 0.3D THEN 'monitor'
    ELSE 'stay_out' END"""

_HAS_FEATURES = " AND ".join(f"{feature} IS NOT NULL" for feature in FEATURES)
# Every task shuffles statistics for every tree node, so small tasks are mostly overhead. Task size
# grows from the minimum to the maximum once there are `_SMALL_INPUT_PARTITIONS` partitions.
_MIN_EXAMPLES_PER_TASK = 10_000
_MAX_EXAMPLES_PER_TASK = 200_000
_SMALL_INPUT_PARTITIONS = 8

# Multiples of this step sum exactly in any order, so shuffle order cannot change a near-tied split.
_WEIGHT_STEP = 2.0**-16


@dataclass(frozen=True)
class PitModel:
    """A random forest that predicts the probability of pitting on this lap, given the race state.

    Features in `edges` are encoded as bin numbers; all others are passed through unchanged.
    """

    forest: RandomForestRegressionModel
    edges: Edges = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        max_depth: int = DEFAULT_MAX_DEPTH,
        max_unbinned: int = MAX_UNBINNED_EXAMPLES,
    ) -> PitModel | None:
        """Fit on training rows, each representing `row_count` rows if that column is present.

        Rows with a null feature or weight are skipped. Returns None if there is too little data.

        Spark's random forest discretises features into equal-weight bins and splits only at their
        edges. Above `max_unbinned` distinct examples, the bins are computed up front and examples
        with the same bins and label are aggregated, summing their weights. Every row still
        contributes, but training cost is bounded by the number of distinct race states rather
        than by the size of the history.
        """
        row_count_expr = "row_count" if "row_count" in df.columns else "1"
        examples = written(
            aggregate_by(
                with_sql_columns(
                    df, usable=f"{_HAS_FEATURES} AND sample_weight IS NOT NULL"
                ),
                [*FEATURES, "pitted", "usable"],
                weight=f"round(sum(sample_weight) / {_WEIGHT_STEP}D) * {_WEIGHT_STEP}D",
                row_count=f"sum({row_count_expr})",
            )
        )
        pitted_count, skipped_count, usable_count = examples.selectExpr(
            "coalesce(sum(pitted * row_count), 0)",
            "coalesce(sum(IF(usable, 0, row_count)), 0)",
            "count_if(usable)",
        ).first()
        if skipped_count:
            log.warning(
                "Skipped %d training rows with a null feature or weight", skipped_count
            )
        if pitted_count < MIN_PITTED_ROWS or not usable_count:
            log.warning(
                "Too little history for a pit model: %d rows with a stop", pitted_count
            )
            return None

        # On a 0/1 label, variance picks the same splits as Gini impurity and leaf means are class
        # probabilities. Spark's classifier would also merge leaves with the same majority class,
        # which flattens nearly every probability when the classes are this imbalanced.
        estimator = RandomForestRegressor(
            labelCol="pitted",
            weightCol="weight",
            maxDepth=max_depth,
            **RANDOM_FOREST_PARAMS,
        )
        examples, edges = examples.where("usable"), {}
        if usable_count > max_unbinned:
            edges = compute_bin_edges(
                examples,
                FEATURES,
                "weight",
                estimator.getMaxBins(),
                _LOW_CARDINALITY_THRESHOLD,
            )
            binned = with_sql_columns(examples, **_build_feature_exprs(edges))
            examples = written(
                aggregate_by(binned, [*FEATURES, "pitted"], weight="sum(weight)")
            )
            usable_count = examples.count()

        # Bootstrap samples are drawn per partition, so partitioning and sorting based only on the
        # data makes the forest reproducible on any cluster.
        min_partitions = min(
            _SMALL_INPUT_PARTITIONS, math.ceil(usable_count / _MIN_EXAMPLES_PER_TASK)
        )
        num_partitions = max(
            min_partitions, math.ceil(usable_count / _MAX_EXAMPLES_PER_TASK)
        )
        sorted_examples = examples.repartition(
            num_partitions, *FEATURES
        ).sortWithinPartitions(*FEATURES, "pitted")
        forest = estimator.fit(
            sorted_examples.select(_build_feature_vector(FEATURES), "pitted", "weight")
        )
        return cls(forest, edges)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PitModel | None:
        """Load the model from `folder`, or return None if it is missing or its features differ."""
        metadata = HadoopFiles(spark).read_record(f"{folder}/current.json")
        if not metadata or tuple(metadata["features"]) != FEATURES:
            return None
        reader = RandomForestRegressionModel.read().session(spark)
        return cls(
            reader.load(f"{folder}/{metadata['forest']}"), metadata.get("edges", {})
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the forest as a new version, marking it current only after the write succeeds."""
        name = f"forest-{uuid.uuid4().hex}"
        self.forest.write().session(spark).save(f"{folder}/{name}")
        metadata = {"forest": name, "features": FEATURES, "edges": self.edges}
        HadoopFiles(spark).write_record(f"{folder}/current.json", metadata)


def fit_on_history(
    tables: Tables, max_depth: int = DEFAULT_MAX_DEPTH
) -> PitModel | None:
    """Fit on all laps and weather readings in a store."""
    return PitModel.fit(training.aggregate_rows_per_reading(tables), max_depth)


def load_or_fit_model(
    tables: Tables, folder: str, refit: bool = False, max_depth: int = DEFAULT_MAX_DEPTH
) -> PitModel | None:
    """Load the model from `folder`, fitting and saving it first if missing or `refit` is set."""
    spark = tables["laps"].sparkSession
    model = None if refit else PitModel.load(spark, folder)
    if model is None and (fitted_model := fit_on_history(tables, max_depth)):
        fitted_model.save(spark, folder)
        model = PitModel.load(spark, folder)
    return model


def default_model_folder(store: Store, max_depth: int = DEFAULT_MAX_DEPTH) -> str:
    """Return a shared-folder path keyed by training table fingerprints and hyperparameters."""
    files = HadoopFiles(store.spark)
    fingerprints = [
        files.stamp(store.location(table) or store.root) for table in TRAINING_TABLES
    ]
    digest = hashlib.sha256(
        repr((fingerprints, RANDOM_FOREST_PARAMS, max_depth)).encode()
    ).hexdigest()
    return f"{get_shared_folder(store.spark)}/stintworks/pit-model-{digest[:20]}"


def predict_advice(model: PitModel | None, states: DataFrame) -> DataFrame:
    """Add `pit_probability` and `advice` to race states, dropping rows with a null feature.

    `states` may have a `compound` column instead of the one-hot flags, and may be a streaming
    DataFrame. Returns an empty DataFrame if `model` is None.
    """
    if model is None:
        return with_sql_columns(
            states, pit_probability="DOUBLE(NULL)", advice="STRING(NULL)"
        ).where("false")
    encoded = (
        with_sql_columns(states, **COMPOUND_FLAGS)
        if "compound" in states.columns
        else states
    )
    feature_vector = _build_feature_vector(_build_feature_exprs(model.edges).values())
    predictions = model.forest.transform(
        encoded.where(_HAS_FEATURES).select("*", feature_vector)
    )
    clipped = with_sql_columns(
        predictions, pit_probability="least(1D, greatest(0D, prediction))"
    )
    return clipped.selectExpr(
        *states.columns, "pit_probability", f"{ADVICE_EXPR} AS advice"
    )


def _build_feature_exprs(edges: Edges) -> dict[str, str]:
    return {
        name: bin_number(name, edges[name]) if name in edges else name
        for name in FEATURES
    }


def _build_feature_vector(feature_exprs: Iterable[str]) -> Column:
    values = ", ".join(f"DOUBLE({expr})" for expr in feature_exprs)
    return array_to_vector(F.expr(f"array({values})")).alias("features")
