"""A log-linear Tweedie model: a fast, interpretable baseline for the boosted model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmesh.ml.encoding import CategoryEncoder, assign_fold
from riskmesh.ml.split import IS_TRAIN
from riskmesh.sources import filesystem
from riskmesh.sources.lake import Lake


@dataclass(frozen=True)
class LinearModel:
    """A Tweedie GLM whose log prediction is the intercept plus a weighted sum of feature terms."""

    encoder: CategoryEncoder
    numbers: list[str]
    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls,
        split_df: DataFrame,
        key_col: str,
        categorical_cols: Sequence[str],
        numeric_cols: Sequence[str],
        label_col: str,
        seed: int = 42,
    ) -> LinearModel:
        """Fit the model on the training rows in the output of `split_by_time`."""
        train_df = split_df.filter(IS_TRAIN)
        fold = assign_fold(key_col, seed)
        encoder = CategoryEncoder.fit(train_df, categorical_cols, label_col, fold)
        fitted_params = fit_tweedie(
            encoder.apply(train_df, fold),
            _build_terms(encoder, numeric_cols),
            label_col,
        )
        return cls(encoder, list(numeric_cols), *fitted_params)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column using native Spark SQL expressions."""
        margin_sql = build_margin_sql(
            _build_terms(self.encoder, self.numbers), self.intercept, self.coefficients
        )
        return self.encoder.apply(df).selectExpr(
            *df.columns, f"exp({margin_sql}) AS {output_col}"
        )

    def save(self, lake: Lake, name: str) -> None:
        """Save the model, with its feature names and category encodings, to the lake."""
        self.encoder.save(lake, name)
        document = {key: value for key, value in vars(self).items() if key != "encoder"}
        filesystem.write_json(
            lake.spark, lake.path(f"{name}/coefficients.json"), document
        )

    @classmethod
    def load(cls, lake: Lake, name: str) -> LinearModel:
        """Load a model written by `save`."""
        document = filesystem.read_json(
            lake.spark, lake.path(f"{name}/coefficients.json")
        )
        return cls(CategoryEncoder.load(lake, name), **document)


def fit_tweedie(
    df: DataFrame,
    terms: dict[str, str],
    label_col: str,
    power: float = 1.6,
    penalty: float = 1e-3,
) -> tuple[float, dict[str, float]]:
    """Fit a Tweedie GLM with MLlib and return the intercept and each SQL term's coefficient.

    `df` needs a `weight` column. The small ridge `penalty` stabilises constant or collinear terms.
    """
    features = array_to_vector(expr(f"array({', '.join(terms.values())})"))
    df = df.select(features.alias("features"), label_col, "weight")
    regression = GeneralizedLinearRegression(
        family="tweedie",
        variancePower=power,
        linkPower=0.0,
        regParam=penalty,
        tol=1e-4,
        labelCol=label_col,
        weightCol="weight",
    )
    try:
        model = regression.fit(df.persist())
    finally:
        df.unpersist()
    return model.intercept, dict(zip(terms, map(float, model.coefficients)))


def build_margin_sql(
    terms: dict[str, str], intercept: float, coefficients: dict[str, float]
) -> str:
    """Build the SQL expression for the margin (the log of the prediction)."""
    weighted_terms = (
        f"({coefficients[name]!r}D) * {term}" for name, term in terms.items()
    )
    return " + ".join([f"{intercept!r}D", *weighted_terms])


def log_term_sql(value_sql: str) -> str:
    """Build the SQL for a signed log1p transform. Missing or non-finite values map to 0."""
    return f"if({_is_finite_sql(value_sql)}, signum({value_sql}) * log1p(abs({value_sql})), 0D)"


def _is_finite_sql(value_sql: str) -> str:
    return f"abs({value_sql}) < double('inf')"


def _build_terms(
    encoder: CategoryEncoder, numeric_cols: Sequence[str]
) -> dict[str, str]:
    """Build named SQL terms: log-transformed features and numeric missing-value indicators."""
    terms = {
        name: f"ln(greatest({encoded_col}, 1e-9))"
        for name, encoded_col in zip(encoder.features, encoder.outputs)
    }
    for name in numeric_cols:
        terms[name] = log_term_sql(name)
        terms[f"{name} is missing"] = f"if({_is_finite_sql(name)}, 0D, 1D)"
    return terms
