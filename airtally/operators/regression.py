"""Ridge models, fitted by MLlib on pre-aggregated rows and applied with built-in expressions.

A factor is a categorical column and a level is one of its values. A `penalty` of 100 shrinks each
level's effect towards zero as much as 100 rows with zero effect would.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit, zeroifnull

from airtally.operators.joins import broadcast_if_small
from airtally.operators.rows import union_by_name
from airtally.sources.scratch import materialize

# MLlib broadcasts a model's coefficients to every task, so their number has to be bounded.
MAX_LEVELS = 2**22

_MAX_ITERATIONS = 2000


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept (`base`) and a table of `effect` and `weight` per `factor` and `level`."""

    factors: Sequence[str]
    base: float
    effects: DataFrame

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col`: the base plus the effects of a row's levels (0 for unseen levels)."""
        effects = broadcast_if_small(materialize(self.effects, "effects"))
        scored = df
        for factor in self.factors:
            lookup = effects.filter(col("factor") == factor).select("level", "effect")
            condition = col(factor).cast("string") == col(f"{factor}_level")
            scored = scored.join(
                lookup.toDF(f"{factor}_level", f"{factor}_effect"), condition, "left"
            )
        total = sum(
            (zeroifnull(f"{factor}_effect") for factor in self.factors), lit(self.base)
        )
        return scored.select(*df.columns, total.alias(output_col))


def fit_additive(
    train_df: DataFrame, factors: Sequence[str], penalty: float
) -> AdditiveModel:
    """Fit a ridge model that decomposes `label` into its weighted mean and per-level effects.

    `train_df` should be materialized and have `label` and `weight` columns. MLlib solves the normal
    equations exactly for up to 4,096 levels and uses L-BFGS beyond that.
    """
    levels = _aggregate_levels(train_df, factors)
    (mean,) = train_df.agg(
        F.sum(col("label") * col("weight")) / F.sum("weight")
    ).first()
    if mean is None:
        return _build_model(factors, 0.0, levels, lit(0.0))

    centered = train_df.select(
        _build_terms(factors), (col("label") - mean).alias("label"), "weight"
    )
    # One extra row per level encodes the penalty exactly, whereas MLlib rescales its `regParam`.
    priors = levels.select(
        "terms", lit(0.0).alias("label"), lit(penalty).alias("weight")
    )
    encode = _fit_one_hot_encoder(levels)
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, tol=1e-15, maxIter=_MAX_ITERATIONS
    )
    model = estimator.fit(encode(union_by_name([centered, priors])))
    return _build_model(
        factors, mean, model.transform(encode(levels)), col("prediction")
    )


def fit_logistic(
    train_df: DataFrame, factors: Sequence[str], penalty: float
) -> AdditiveModel:
    """Fit a logistic regression on a materialized table with a `weight` and both 0/1 `label`s."""
    levels = _aggregate_levels(train_df, factors)
    (total_weight,) = train_df.agg(F.sum("weight")).first()
    encode = _fit_one_hot_encoder(levels)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty / total_weight,
        standardization=False,
        tol=1e-3,
        maxIter=_MAX_ITERATIONS,
    )
    model = estimator.fit(
        encode(train_df.select(_build_terms(factors), "label", "weight"))
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"The logistic fit did not converge in {_MAX_ITERATIONS} iterations"
        )
    effect = vector_to_array(col("rawPrediction"))[1] - model.intercept
    return _build_model(
        factors, model.intercept, model.transform(encode(levels)), effect
    )


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, weight_col: str
) -> Column:
    """Fit weighted least squares on numeric features and return the prediction expression."""
    features = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
    estimator = LinearRegression(
        labelCol=label_col, weightCol=weight_col, regParam=0.01, solver="normal"
    )
    model = estimator.fit(features)
    terms = (
        float(slope) * col(name)
        for name, slope in zip(feature_cols, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def _aggregate_levels(train_df: DataFrame, factors: Sequence[str]) -> DataFrame:
    string_df = train_df.select(
        "weight", *(col(factor).cast("string") for factor in factors)
    )
    levels = string_df.unpivot("weight", list(factors), "factor", "level").groupBy(
        "factor", "level"
    )
    terms = array(concat_ws("=", "factor", "level")).alias("terms")
    return materialize(levels.agg(F.sum("weight").alias("weight"), terms), "levels")


def _build_terms(factors: Sequence[str]) -> Column:
    return array(*(concat_ws("=", lit(factor), factor) for factor in factors)).alias(
        "terms"
    )


def _fit_one_hot_encoder(levels: DataFrame) -> Callable[[DataFrame], DataFrame]:
    count = levels.count()
    if count > MAX_LEVELS:
        raise ValueError(
            f"{count} levels are more than the {MAX_LEVELS} that a model can hold"
        )
    encoder = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=count)
    return encoder.fit(levels).transform


def _build_model(
    factors: Sequence[str], base: float, levels: DataFrame, effect: Column
) -> AdditiveModel:
    effects = levels.select("factor", "level", "weight", effect.alias("effect"))
    return AdditiveModel(factors, base, effects)
