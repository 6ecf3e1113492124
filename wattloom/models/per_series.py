"""Per-series boosted-tree models, stored as a DataFrame with one row per model."""

from collections.abc import Sequence
from dataclasses import asdict, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wattloom.models.encoding import encode, encode_for_training
from wattloom.models.forest import Forest, fit_forest
from wattloom.models.trees import TreeSettings
from wattloom.operators.blocks import replicate_to_blocks, with_block
from wattloom.operators.forecasting import to_matrix
from wattloom.schemas import HOUR_KEY, SERIES_KEY

MODEL_SCHEMA = "series_id STRING, trees INT, feature ARRAY<INT>, threshold ARRAY<DOUBLE>, leaf ARRAY<DOUBLE>"


def _serialize_forest(series_id: str, forest: Forest) -> pa.Table:
    arrays = {name: [array.ravel()] for name, array in asdict(forest).items()}
    return pa.table(
        {
            "series_id": [series_id],
            "trees": pa.array([len(forest.leaf)], pa.int32()),
            **arrays,
        }
    )


def _deserialize_forest(model_row: pa.Table) -> Forest:
    n_trees = model_row["trees"][0].as_py()
    return Forest(
        *[
            model_row[field.name][0].values.to_numpy().reshape(n_trees, -1)
            for field in fields(Forest)
        ]
    )


def fit_per_series(features: DataFrame, settings: TreeSettings) -> DataFrame:
    """Fit an independent model for each series on all of that series' rows.

    Series are fitted in parallel, each within a single task. A series has one row per hour, so its time span bounds
    task memory: a decade is under 90,000 rows, or about 160 MB while fitting.
    """
    if settings != TreeSettings(
        settings.trees, settings.learning_rate, settings.max_depth
    ):
        raise ValueError(
            "per-series models take only trees, learning_rate and max_depth"
        )
    hyperparameters = (settings.trees, settings.max_depth, settings.learning_rate)

    def fit_series(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("ts")
        inputs = to_matrix(rows["inputs"].combine_chunks())
        forest = fit_forest(
            inputs,
            rows["label"].to_numpy(),
            rows["weight"].to_numpy(),
            *hyperparameters
        )
        return _serialize_forest(rows["series_id"][0].as_py(), forest)

    training_rows = encode_for_training(features).select(
        *SERIES_KEY, "ts", "inputs", "label", "weight"
    )
    return training_rows.groupBy(*SERIES_KEY).applyInArrow(fit_series, MODEL_SCHEMA)


def predict_per_series(
    features: DataFrame, models: DataFrame, keep_columns: Sequence[str] = HOUR_KEY
) -> DataFrame:
    """Return ``keep_columns`` and ``predicted_value`` for the feature rows whose series has a model.

    The model is replicated to every time block, so a long series is scored by many tasks.
    """
    group_key, keep_columns = (*SERIES_KEY, "block"), list(keep_columns)
    encoded = with_block(encode(features)).select(
        *dict.fromkeys([*group_key, *keep_columns]), "level", "scale", "inputs"
    )
    schema = features.selectExpr(
        *keep_columns, "double(NULL) AS predicted_value"
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def score_block(block: pa.Table, model: pa.Table) -> pa.Table:
        if not model.num_rows:
            return arrow_schema.empty_table()
        scaled_predictions = _deserialize_forest(model).predict(
            to_matrix(block["inputs"].combine_chunks())
        )
        predictions = (
            np.asarray(block["level"]) + np.asarray(block["scale"]) * scaled_predictions
        )
        return pa.table(
            [*block.select(keep_columns).columns, predictions], schema=arrow_schema
        )

    replicated_models = replicate_to_blocks(models, features)
    return (
        encoded.groupBy(*group_key)
        .cogroup(replicated_models.groupBy(*group_key))
        .applyInArrow(score_block, schema)
    )
