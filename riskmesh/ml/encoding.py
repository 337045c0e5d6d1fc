"""Target encoding: replace each category with the smoothed mean label of its training rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from riskmesh.functions.text import UNKNOWN
from riskmesh.ml.split import IS_TRAIN
from riskmesh.operators.joins import lookup_join
from riskmesh.sources import filesystem
from riskmesh.sources.lake import Lake
from riskmesh.sources.scratch import materialize_observed

NUM_FOLDS = 5
PRIOR_WEIGHT = 20

# Missing-value placeholders written by other tools.
MISSING_CATEGORIES = ("", "nan", "NaN", "None", "<NA>")

_LOW_CARDINALITY_THRESHOLD = 64
_TABLE_SCHEMA = """
    feature string, category string, train_rows bigint, label_mean double, encoded double,
    by_fold array<double>"""


def normalise_category(col_name: str) -> Column:
    """Normalise a column of any type to a category string, so `6`, `6.0` and `'6'` all match."""
    return expr(_category_sql(col_name))


def assign_fold(key_col: str, seed: int) -> Column:
    """Assign each training row a fold by hashing its key. Other rows get `NUM_FOLDS` (no fold)."""
    return expr(
        f"if({IS_TRAIN}, int(pmod(xxhash64({key_col}, {seed}), {NUM_FOLDS})), {NUM_FOLDS})"
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """Out-of-fold target encoder. Each encoding lists one value per fold, then one for scoring.

    Each fold's value and prior are computed without that fold to prevent target leakage. `table`
    holds every category. Low-cardinality features are also stored in `inline`, which avoids one
    join per feature.
    """

    features: list[str]
    table: DataFrame
    priors: list[float | None]
    inline: dict[str, dict[str, list[float]]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label_col: str, fold: Column
    ) -> CategoryEncoder:
        """Fit on the rows assigned to a fold, using one aggregation for all features."""
        # Every feature covers all rows, so the ratio over all features is the mean label.
        mean_exprs = (
            f"try_divide(sum(sums[{k}]), sum(counts[{k}]))"
            for k in range(NUM_FOLDS + 1)
        )
        totals_df, metrics = materialize_observed(
            _compute_out_of_fold_totals(df, features, label_col, fold),
            f"array({', '.join(mean_exprs)}) AS _priors",
            *(f"count_if(feature = '{name}') AS {name}" for name in features),
        )
        priors = list(metrics["_priors"])
        encodings_df = _smooth_means(totals_df, priors)
        inline = {
            name: {}
            for name in features
            if 0 < metrics[name] <= _LOW_CARDINALITY_THRESHOLD
        }
        for row in encodings_df.filter(col("feature").isin(*inline)).collect():
            inline[row.feature][row.category] = row.by_fold
        return cls(list(features), encodings_df, priors, inline)

    @property
    def outputs(self) -> list[str]:
        """The columns that `apply` adds."""
        return [f"_encoded_{name}" for name in self.features]

    def apply(self, df: DataFrame, fold: Column | None = None) -> DataFrame:
        """Add the encodings for scoring, or for each row's `fold`. Unseen values get the prior.

        Scoring joins a single value per category rather than the full per-fold array.
        """
        encoded_df = df if fold is None else df.withColumn("_fold", fold)
        output_exprs = []
        fold_index, source_col = (
            (NUM_FOLDS, "encoded") if fold is None else ("_fold", "by_fold")
        )
        for name, output_col in zip(self.features, self.outputs):
            if name in self.inline:
                value_sql = f"{_map_literal_sql(_expand_category_variants(self.inline[name]))}[{_text_sql(name)}][{fold_index}]"
            else:
                lookup_df = self.table.filter(col("feature") == name)
                lookup_df = lookup_df.selectExpr(
                    "category AS _category", f"{source_col} AS {output_col}"
                )
                encoded_df = encoded_df.withColumn(
                    "_category", normalise_category(name)
                )
                encoded_df = lookup_join(
                    encoded_df, lookup_df, ["_category"], unique_keys=True
                )
                value_sql = (
                    output_col if fold is None else f"{output_col}[{fold_index}]"
                )
            output_exprs.append(
                f"coalesce({value_sql}, {_array_literal_sql(self.priors)}[{fold_index}]) AS {output_col}"
            )
        return encoded_df.selectExpr(*df.columns, *output_exprs)

    def save(self, lake: Lake, name: str) -> None:
        """Save the encodings to the lake under `name`."""
        lake.write(f"{name}/categories", self.table)
        settings = {
            "features": self.features,
            "priors": self.priors,
            "inline": self.inline,
        }
        filesystem.write_json(lake.spark, lake.path(f"{name}/encoder.json"), settings)

    @classmethod
    def load(cls, lake: Lake, name: str) -> CategoryEncoder:
        """Load an encoder written by `save`."""
        settings = filesystem.read_json(lake.spark, lake.path(f"{name}/encoder.json"))
        encodings_df = lake.spark.read.schema(_TABLE_SCHEMA).parquet(
            lake.path(f"{name}/categories")
        )
        return cls(table=encodings_df, **settings)


def _compute_out_of_fold_totals(
    df: DataFrame, features: Sequence[str], label_col: str, fold: Column
) -> DataFrame:
    """Compute arrays of out-of-fold training `counts` and label `sums` per feature and category."""
    feature_structs = ", ".join(
        f"struct('{name}' AS feature, string({name}) AS value)" for name in features
    )

    def sum_out_of_fold(col_name: str) -> Column:
        sum_exprs = (
            f"sum(if(fold IN ({k}, {NUM_FOLDS}), 0, {col_name}))"
            for k in range(NUM_FOLDS + 1)
        )
        return expr(f"array({', '.join(sum_exprs)}) AS {col_name}")

    return (
        df.withColumn("fold", fold)
        .selectExpr(
            f"{label_col} AS label", "fold", f"inline(array({feature_structs}))"
        )
        .groupBy("feature", "value", "fold")
        .agg(expr("count(*) AS counts"), expr("sum(label) AS sums"))
        .groupBy("feature", normalise_category("value").alias("category"))
        .agg(sum_out_of_fold("counts"), sum_out_of_fold("sums"))
    )


def _smooth_means(totals_df: DataFrame, priors: Sequence[float | None]) -> DataFrame:
    """Shrink each category mean towards the prior, which counts as `PRIOR_WEIGHT` extra rows."""
    weight_sql = f"counts[k] / (counts[k] + {PRIOR_WEIGHT})"
    adjustment_sql = (
        f"coalesce((try_divide(sums[k], counts[k]) - prior) * {weight_sql}, 0)"
    )
    by_fold_sql = f"transform({_array_literal_sql(priors)}, (prior, k) -> prior + {adjustment_sql})"
    return totals_df.selectExpr("*", f"{by_fold_sql} AS by_fold").selectExpr(
        "feature",
        "category",
        f"counts[{NUM_FOLDS}] AS train_rows",
        f"try_divide(sums[{NUM_FOLDS}], counts[{NUM_FOLDS}]) AS label_mean",
        f"by_fold[{NUM_FOLDS}] AS encoded",
        "by_fold",
    )


def _expand_category_variants(
    encodings: dict[str, list[float]],
) -> dict[str, list[float]]:
    """Key each category's encodings by every raw string that `normalise_category` maps to it.

    This allows lookups without normalising each row. Variants without a `.0` suffix come first.
    """
    variants = dict(sorted(encodings.items()))
    if UNKNOWN in encodings:
        variants |= dict.fromkeys(MISSING_CATEGORIES, encodings[UNKNOWN])
    unsuffixed = {
        text: value for text, value in variants.items() if not text.endswith(".0")
    }
    return unsuffixed | {f"{text}.0": value for text, value in variants.items()}


def _text_sql(col_name: str) -> str:
    return f"coalesce(string({col_name}), '')"


def _category_sql(col_name: str) -> str:
    text = _text_sql(col_name)
    stripped = f"if(endswith({text}, '.0'), left({text}, length({text}) - 2), {text})"
    return f"if({stripped} IN {MISSING_CATEGORIES}, '{UNKNOWN}', {stripped})"


def _array_literal_sql(values: Sequence[float | None]) -> str:
    literals = ("double(NULL)" if value is None else f"{value!r}D" for value in values)
    return f"array({', '.join(literals)})"


def _map_literal_sql(values: dict[str, list[float]]) -> str:
    """Build a SQL map literal. Keys come from the data, so they are hex-encoded, not quoted."""
    entries = (
        f"string(X'{key.encode().hex()}'), {_array_literal_sql(values[key])}"
        for key in values
    )
    return f"map({', '.join(entries)})"
