"""Combine several models' predictions for the same loans into an ensemble.

Member scores are in wide format, with one ``<model>_prob`` column per model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.verdicts import (
    ensemble_prediction,
    ensemble_probability,
    prediction,
)
from creditloom.operators.metrics import CONFUSION_COLUMNS
from creditloom.operators.reshape import (
    explode_structs,
    build_struct,
    fill_missing_keys,
)
from creditloom.schema import LABEL
from creditloom.sources.tables import create_small_df

MEMBERS = ("lr", "rf", "gbt")
ENSEMBLE = "ensemble"


def probability_column(model_name: str) -> str:
    """Return the name of the column that holds a model's probability of default."""
    return f"{model_name}_prob"


def latest_member_scores(
    scores_df: DataFrame, members: Sequence[str] = MEMBERS
) -> DataFrame:
    """Return one row per loan scored by all members, with each member's latest logged score.

    The label comes from the first member's row, and ``decided_at`` is the latest timestamp of the
    selected rows. A single aggregation avoids a join per member and supports streaming, where
    loans are held in the aggregation state and only emitted once all members have scored them.
    """

    def latest_value(column: str, member: str) -> Column:
        return F.max_by(
            column, F.when(F.col("model_name") == member, F.col("score_id"))
        )

    member_scores_df = scores_df.filter(
        F.isnotnull("loan_id") & F.col("model_name").isin(*members)
    )
    pivoted_df = member_scores_df.groupBy("loan_id").agg(
        latest_value(LABEL, members[0]).alias(LABEL),
        *(
            latest_value("p_default", member).alias(probability_column(member))
            for member in members
        ),
        F.array_max(
            F.array(*(latest_value("scored_at", name) for name in members))
        ).alias("decided_at"),
    )
    return pivoted_df.dropna(subset=[probability_column(member) for member in members])


def with_ensemble(df: DataFrame, members: Sequence[str] = MEMBERS) -> DataFrame:
    """Add ``ensemble_prob`` and ``ensemble_prediction``."""
    mean = ensemble_probability([probability_column(member) for member in members])
    return df.withColumns(
        {
            probability_column(ENSEMBLE): mean,
            "ensemble_prediction": ensemble_prediction(mean),
        }
    )


def unpivot_model_scores(
    df: DataFrame, models: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot wide-format scores into ``model_name``, ``p_default`` and ``prediction`` rows."""

    def build_score_struct(model: str) -> Column:
        score = F.col(probability_column(model))
        predict = ensemble_prediction if model == ENSEMBLE else prediction
        return build_struct(
            model_name=model, p_default=score, prediction=predict(score)
        )

    return df.select(LABEL, *keep, explode_structs(map(build_score_struct, models)))


def fill_missing_models(metrics_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Add a row of zero counts for each model that had no loans to evaluate."""
    models_df = create_small_df(
        metrics_df.sparkSession, [(name,) for name in models], "model_name string"
    )
    return fill_missing_keys(metrics_df, models_df, ["row_count", *CONFUSION_COLUMNS])
