"""An additive effects model: a global mean plus one effect for each level of each factor."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from keyloom.operators.joins import lookup_join
from keyloom.plans.lineage import Snapshot

# Use fixed-point integers (thousandths) so that sums, and therefore the fitted model, don't depend on row order.
_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model. Effects are stored as DataFrames because a factor may have as many levels as there are rows."""

    overall: int
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Factor levels not seen in training have zero effect."""
        return (
            _with_estimate(df, self)
            .withColumn(output_col, col("_estimate") / _FIXED_POINT_SCALE)
            .drop("_estimate")
        )


def fit_effects_model(
    history_df: DataFrame,
    target_col: str,
    shrinkage: Mapping[str, float],
    sweeps: int = 1,
    fallback: float = 0.0,
) -> EffectsModel:
    """Fit ridge-penalised effects by backfitting: each factor in turn is fitted to the residuals of the others.

    ``shrinkage`` maps each factor to a pseudo-count that shrinks the effects of rare levels towards zero. Each of the
    ``sweeps`` scans the history once per factor, and the first gives most of the improvement. ``fallback`` is the
    prediction when the history is empty.
    """
    observed = (
        F.round(col(target_col).cast("double") * _FIXED_POINT_SCALE)
        .cast("bigint")
        .alias("_observed")
    )
    history_df = history_df.select(*shrinkage, observed).dropna(subset="_observed")
    total, count = history_df.agg(F.sum("_observed"), F.count("*")).first()
    global_mean = total // count if count else int(fallback * _FIXED_POINT_SCALE)

    fitted: dict[str, Snapshot] = {}
    for _ in range(sweeps):
        for factor, pseudo_count in shrinkage.items():
            stale_snapshot = fitted.pop(factor, None)
            partial_model = EffectsModel(
                global_mean, {name: effects.rows for name, effects in fitted.items()}
            )
            effect = expr("sum(_observed - _estimate)") / (F.count("*") + pseudo_count)
            residuals_df = _with_estimate(
                history_df.dropna(subset=factor), partial_model
            )
            fitted[factor] = Snapshot(
                residuals_df.groupBy(factor).agg(
                    F.round(effect).cast("bigint").alias("_effect")
                )
            )
            if stale_snapshot:
                stale_snapshot.discard()
    return EffectsModel(
        global_mean, {name: effects.rows for name, effects in fitted.items()}
    )


def _with_estimate(df: DataFrame, model: EffectsModel) -> DataFrame:
    df = df.withColumn("_estimate", lit(model.overall))
    for factor, effects_df in model.effects.items():
        joined_df = lookup_join(df, effects_df, factor, "left")
        df = joined_df.withColumn(
            "_estimate", expr("_estimate + coalesce(_effect, 0)")
        ).drop("_effect")
    return df
