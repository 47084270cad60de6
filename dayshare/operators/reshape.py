"""Quantile mapping: match predictions to the distribution of observed phases.

A regression predicts the mean, so its output varies much less within a month than real data does,
with no zeros or spikes. Reshaping preserves the ranking of days within a month and takes their
values from the historical phase distribution. Use it where variance matters, such as planning for
peak days. It increases the squared error, which the mean minimises.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayshare.functions.numeric import sorted_quantile
from dayshare.functions.windows import partition_window
from dayshare.keys import SEASON_KEYS, SERIES_MONTH_KEYS
from dayshare.operators.postprocess import (
    NO_NEGATIVES,
    apply_corrections,
    monthly_share,
)
from dayshare.operators.quantiles import quantiles_from_counts

# Every possible percentile rank in a month of up to 31 days, with ties assigned their mid-rank.
_QUANTILE_FRACTIONS = sorted(
    {
        half_steps / 2 / n_days
        for n_days in range(1, 32)
        for half_steps in range(1, 2 * n_days)
    }
)


def reshape(predictions: DataFrame, past_days: DataFrame) -> DataFrame:
    """Convert log-scale predictions to shares that follow the phase distribution of prior years.

    Adds ``plain_share``, the share without reshaping, and ``fitted_on``: 'season'; 'panel' if the
    season has no prior phases and falls back to those of all series; or 'nothing' if no prior year
    has a phase and the plain share is kept. All quantiles are exact. Negative phases represent
    returns rather than demand and are clipped to 0. A null prediction gets a share of 0. A month
    whose days would all map to 0 keeps its plain shares so that it still sums to 1.
    """
    demand_df = past_days.filter(F.col("phase").isNotNull()).withColumn(
        "phase", F.greatest("phase", F.lit(0.0))
    )

    month_window = partition_window(*SERIES_MONTH_KEYS)
    rank_window = month_window.orderBy(F.col("prediction").asc_nulls_last())
    mid_rank = (
        F.rank().over(rank_window) - 1 + F.count("prediction").over(rank_window)
    ) / 2
    percentile_rank = F.when(
        F.col("prediction").isNotNull(),
        mid_rank / F.count("prediction").over(month_window),
    ).otherwise(0.5)
    ranked_df = predictions.withColumn("_fraction", percentile_rank)
    joined_df = ranked_df.join(
        _season_phases(demand_df, predictions), list(SEASON_KEYS), "left"
    ).join(
        F.broadcast(_panel_quantiles(demand_df, predictions)),
        ["year", "_fraction"],
        "left",
    )

    season_phases = F.col("_by_year")[F.col("year")]
    plain_value = apply_corrections(predictions, NO_NEGATIVES)
    mapped_value = F.coalesce(
        sorted_quantile(season_phases, F.col("_fraction")), "_panel", plain_value
    )
    fitted_on = (
        F.when(season_phases.isNotNull(), "season")
        .when(F.col("_panel").isNotNull(), "panel")
        .otherwise("nothing")
    )
    mapped_df = joined_df.select(
        *[name for name in predictions.columns if name != "prediction"],
        fitted_on.alias("fitted_on"),
        plain_value.alias("plain_share"),
        F.when(F.col("prediction").isNotNull(), mapped_value).alias("prediction"),
    )
    plain_share = monthly_share(F.col("plain_share"))
    share = F.when(
        F.sum("prediction").over(month_window) > 0, monthly_share(F.col("prediction"))
    ).otherwise(plain_share)
    return mapped_df.withColumns({"plain_share": plain_share, "prediction": share})


def _season_phases(demand_df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Build a per-season map from each prediction year to the sorted phases of prior years."""
    years_df = predictions.groupBy(*SEASON_KEYS).agg(
        F.collect_set("year").alias("years")
    )
    phases_df = demand_df.groupBy(*SEASON_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("phase", "year"))).alias("phases")
    )
    prior_phases = F.transform(
        "years",
        lambda year: F.filter("phases", lambda day: day["year"] < year)["phase"],
    )
    phases_by_year = F.map_filter(
        F.map_from_arrays("years", prior_phases), lambda _, phases: F.size(phases) > 0
    )
    return years_df.join(phases_df, list(SEASON_KEYS)).select(
        *SEASON_KEYS, phases_by_year.alias("_by_year")
    )


def _panel_quantiles(demand_df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute panel-wide quantiles of prior-year phases for each prediction year and possible percentile rank."""
    prediction_years = F.lit(predictions.agg(F.collect_set("year")).first()[0]).cast(
        "array<int>"
    )
    prior_df = demand_df.withColumn("until", F.explode(prediction_years)).filter(
        F.col("year") < F.col("until")
    )
    counts_df = prior_df.select("until", "phase", F.lit(1).alias("n"))
    return quantiles_from_counts(counts_df, "until", "phase", _QUANTILE_FRACTIONS).toDF(
        "year", "_fraction", "_panel"
    )
