"""Additive models over categorical features such as carrier and airport: a baseline plus one effect per category."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktime.operators.skew import join_sized_lookup, materialize_sized
from blocktime.workspace import materialize_with_metrics


def fit_ridge_effects(
    df: DataFrame, factors: Sequence[str], target_col: str, l2_penalty: float
) -> DataFrame:
    """Fit per-category effects around the global mean using ridge regression with strength `l2_penalty`.

    Returns `factor`, `code`, `n_flights` and `effect`. Rows are pre-aggregated, so the regression sees one weighted
    observation per combination of categories. The penalty is applied by adding one pseudo-observation
    per category, with weight `l2_penalty` and target 0, whose fitted value is that category's effect.
    """
    aggregated = df.groupBy(*factors).agg(
        F.count("*").alias("n_flights"), F.sum(target_col).alias("total")
    )
    aggregated, metrics = materialize_with_metrics(
        aggregated, mean=F.expr("sum(total) / sum(n_flights)")
    )
    category_counts = (
        aggregated.unpivot("n_flights", list(factors), "factor", "code")
        .groupBy("factor", "code")
        .agg(F.sum("n_flights").alias("n_flights"))
    )
    if metrics["mean"] is None:
        return category_counts.withColumn("effect", F.lit(0.0))

    pseudo_observations = category_counts.withColumns(
        {
            "terms": F.expr("array(factor || '=' || code)"),
            "label": F.lit(0.0),
            "weight": F.lit(float(l2_penalty)),
        }
    )
    observations = aggregated.select(
        F.array(*(F.expr(f"'{factor}=' || {factor}") for factor in factors)).alias(
            "terms"
        ),
        (F.expr("total / n_flights") - metrics["mean"]).alias("label"),
        F.expr("CAST(n_flights AS DOUBLE) AS weight"),
    )
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=2**31 - 1
    )
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, maxIter=10_000, tol=1e-14
    )
    model = Pipeline(stages=[vectorizer, regression]).fit(
        observations.unionByName(pseudo_observations.select(observations.columns))
    )
    return model.transform(pseudo_observations).selectExpr(
        "factor", "code", "n_flights", "prediction AS effect"
    )


@dataclass(frozen=True)
class Scorecard:
    """An additive model that predicts a baseline plus one effect per feature value.

    Each effect is the deviation of that value's rows from the global mean, shrunk towards zero for rare values.
    Fitting takes a single aggregation and needs no random seed. Unseen values have zero effect.
    """

    features: Mapping[str, Column]
    log_odds: bool
    level: float
    effects: DataFrame
    effects_bytes: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        target: Column,
        prior_rows: float,
        log_odds: bool = False,
    ) -> "Scorecard":
        """Fit the mean of `target`, or the probability that it is true if `log_odds` is set.

        Each value is smoothed with `prior_rows` pseudo-observations, which shrinks rare values towards the global mean.
        """
        string_features = {
            f"feature_{name}": value.cast("string") for name, value in features.items()
        }
        totals, size_bytes = materialize_sized(
            df.withColumns(string_features | {"target": target.cast("double")})
            .unpivot("target", list(string_features), "feature", "value")
            .groupBy("feature", "value")
            .agg(F.count("*").alias("n"), F.sum("target").alias("total"))
        )
        n, total = (
            (amount or 0) / len(string_features)
            for amount in totals.selectExpr("sum(n)", "sum(total)").first()
        )
        mean = (total + 0.5) / (n + 1) if log_odds else total / max(n, 1)

        def apply_link(estimate: Column) -> Column:
            return F.log(estimate / (1 - estimate)) if log_odds else estimate

        smoothed_mean = (F.col("total") + prior_rows * mean) / (F.col("n") + prior_rows)
        effects = totals.select(
            "feature",
            "value",
            (apply_link(smoothed_mean) - apply_link(F.lit(mean))).alias("effect"),
        )
        return cls(string_features, log_odds, mean, effects, size_bytes)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`."""
        scored = df.withColumns({**self.features, "score": F.lit(0.0)})
        for feature in self.features:
            effects = self.effects.filter(f"feature = '{feature}'").selectExpr(
                f"value AS {feature}", "effect"
            )
            scored = join_sized_lookup(
                scored, effects, self.effects_bytes, [feature], "left"
            )
            scored = scored.withColumn(
                "score", F.expr("score + coalesce(effect, 0)")
            ).drop("effect")
        if self.log_odds:
            prediction = 1 / (
                1 + F.exp(-F.col("score")) * ((1 - self.level) / self.level)
            )
        else:
            prediction = F.col("score") + self.level
        return scored.select(*df.columns, prediction.alias(output_col))
