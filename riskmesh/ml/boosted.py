"""Gradient-boosted severity model: training, persistence and distributed scoring."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct

from riskmesh.ml.binning import to_bins, quantise
from riskmesh.ml.blocks import retain_freed_memory
from riskmesh.ml.boosting import BoostingSettings, LearningCurve, fit_ensemble
from riskmesh.ml.encoding import CategoryEncoder, assign_fold
from riskmesh.ml.split import IS_TRAIN
from riskmesh.ml.trees import Ensemble, Tree
from riskmesh.sources import filesystem
from riskmesh.sources.lake import Lake

SHAP_PREFIX = "shap_"

_ROWS_SCORED_AT_ONCE = 40_000


@dataclass(frozen=True)
class BoostedModel:
    """A tree ensemble over target-encoded categorical features and numeric features (`numbers`).

    The ensemble's size depends on the number of rounds and the depth, not on the data, so it is
    shipped in the task closure. Rows are scored in Arrow batches.
    """

    encoder: CategoryEncoder
    numbers: list[str]
    ensemble: Ensemble

    @classmethod
    def fit(
        cls,
        split_df: DataFrame,
        key_col: str,
        categorical_cols: Sequence[str],
        numeric_cols: Sequence[str],
        label_col: str,
        settings: BoostingSettings,
    ) -> tuple[BoostedModel, LearningCurve]:
        """Train the model on the output of `split_by_time`."""
        fold = assign_fold(key_col, settings.seed)
        encoder = CategoryEncoder.fit(
            split_df.filter(IS_TRAIN), categorical_cols, label_col, fold
        )
        features_df = encoder.apply(split_df, fold).select(
            expr(IS_TRAIN).alias("trains"),
            col(label_col).cast("double").alias("label"),
            "weight",
            _assemble_features(encoder, numeric_cols).alias("inputs"),
        )
        ensemble, curve = fit_ensemble(
            features_df, len(categorical_cols) + len(numeric_cols), settings
        )
        return cls(encoder, list(numeric_cols), ensemble), curve

    @property
    def features(self) -> list[str]:
        """The names of the input feature columns."""
        return self.encoder.features + self.numbers

    @property
    def shap_columns(self) -> list[str]:
        """The SHAP value columns that `explain` adds, one per feature."""
        return [SHAP_PREFIX + name for name in self.features]

    @property
    def base_value(self) -> float:
        """The SHAP base value: the expected log prediction when no feature is known."""
        return self.ensemble.start + sum(tree.mean() for tree in self.ensemble.trees)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, which is finite and positive for any feature values."""
        ensemble = self.ensemble

        @arrow_udf("double")
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            merged, _ = ensemble.merged()
            for bins in _bins(ensemble, batches):
                yield pa.array(merged.predict(bins))

        prediction = predict_batches(_assemble_features(self.encoder, self.numbers))
        return self.encoder.apply(df).select(*df.columns, prediction.alias(output_col))

    def explain(self, df: DataFrame) -> DataFrame:
        """Add `prediction`, plus the `base_value` and SHAP values that sum to its log."""
        ensemble = self.ensemble
        field_names = ["prediction", *self.shap_columns]
        leaf_shap = [tree.shapley_values() for tree in ensemble.trees]

        @arrow_udf(", ".join(f"{name} double" for name in field_names))
        def explain_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            merged, merged_shap = ensemble.merged(leaf_shap)
            for bins in _bins(ensemble, batches):
                prediction, contributions = merged.explain(bins, merged_shap)
                yield pa.StructArray.from_arrays(
                    [prediction, *contributions], field_names
                )

        return self._with_explanation(
            df, explain_batches(_assemble_features(self.encoder, self.numbers))
        )

    def explain_groups(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Like `explain`, but pre-aggregate SHAP values that will only be summed by `group_cols`.

        Every row gets its own prediction. Within a scoring batch, the first row of each group
        holds the group's SHAP sums and the rest are null, which greatly reduces storage.
        """
        ensemble = self.ensemble
        field_names = ["prediction", *self.shap_columns]
        leaf_shap = [tree.shapley_values() for tree in ensemble.trees]

        @arrow_udf(", ".join(f"{name} double" for name in field_names))
        def explain_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            merged, merged_shap = ensemble.merged(leaf_shap)
            key_buffer = []

            def iter_inputs() -> Iterator[pa.Array]:
                for batch in batches:
                    key_buffer.append(batch.field("keys"))
                    yield batch.field("inputs")

            for bins in _bins(ensemble, iter_inputs()):
                group_ids, is_first = _factorise_keys(pa.concat_arrays(key_buffer))
                key_buffer.clear()
                prediction, contributions = merged.explain(bins, merged_shap)
                group_sums = (
                    np.bincount(group_ids, values)[group_ids]
                    for values in contributions
                )
                columns = (pa.array(values, mask=~is_first) for values in group_sums)
                yield pa.StructArray.from_arrays([prediction, *columns], field_names)

        keyed_inputs = struct(
            _assemble_features(self.encoder, self.numbers).alias("inputs"),
            struct(*group_cols).alias("keys"),
        )
        return self._with_explanation(df, explain_batches(keyed_inputs))

    def _with_explanation(self, df: DataFrame, explanation: Column) -> DataFrame:
        return (
            self.encoder.apply(df)
            .withColumn("_explained", explanation)
            .selectExpr(
                *df.columns,
                "_explained.prediction",
                f"{self.base_value!r}D AS base_value",
                *(f"_explained.{name}" for name in self.shap_columns),
            )
        )

    def save(self, lake: Lake, name: str) -> None:
        """Save the model, with its feature names and category encodings, to the lake."""
        self.encoder.save(lake, name)
        document = {"numbers": self.numbers, **self.ensemble._asdict()}
        filesystem.write_json(lake.spark, lake.path(f"{name}/trees.json"), document)

    @classmethod
    def load(cls, lake: Lake, name: str) -> BoostedModel:
        """Load a model written by `save`."""
        document = filesystem.read_json(lake.spark, lake.path(f"{name}/trees.json"))
        trees = [Tree(*fields) for fields in document["trees"]]
        ensemble = Ensemble(document["borders"], document["start"], trees)
        return cls(CategoryEncoder.load(lake, name), document["numbers"], ensemble)


def _assemble_features(encoder: CategoryEncoder, numeric_cols: Sequence[str]) -> Column:
    return expr(
        f"array({', '.join(f'double({name})' for name in [*encoder.outputs, *numeric_cols])})"
    )


def _factorise_keys(keys: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based group IDs and a mask of each group's first row. Null is a valid key."""
    group_ids = first_indices = np.zeros(len(keys), np.intp)
    for key in keys.flatten():
        encoded = key.dictionary_encode(null_encoding="encode")
        combined_codes = (
            group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        _, first_indices, group_ids = np.unique(
            combined_codes, return_index=True, return_inverse=True
        )
    return group_ids, first_indices[group_ids] == np.arange(len(keys))


def _bins(ensemble: Ensemble, batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
    """Yield binned features, combining Arrow batches to amortise each tree's per-batch overhead."""
    retain_freed_memory()
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(quantise(batch, len(ensemble.borders)))
        num_rows += len(batch)
        if num_rows >= _ROWS_SCORED_AT_ONCE:
            yield to_bins(np.hstack(buffer), ensemble.borders)
            buffer, num_rows = [], 0
    if buffer:
        yield to_bins(np.hstack(buffer), ensemble.borders)
