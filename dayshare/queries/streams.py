"""Streaming jobs that process the files of an input table incrementally.

Each job processes all available files and returns its stored result. Rerun it with the same ``out``
directory to process only new files. Set ``every`` to a trigger interval to keep it running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from dayshare.queries import inputs
from dayshare.sources.tables import stream_table, table_fingerprint
from dayshare.sources.workspace import new_folder
from dayshare.streaming import jobs


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Ingest the delivery feed into a table with the latest record for each series and date."""
    feed = stream_table(spark, data_dir, "phase_feed")
    return jobs.FeedIngest(feed, _resolve_job_folder(spark, out, "feed_ingest")).run(
        every
    )


def stream_month_sum_check(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Monitor whether the shares of each series-month in the feed sum to 1."""
    feed = stream_table(spark, data_dir, "phase_feed")
    return jobs.MonthSumCheck(
        feed, _resolve_job_folder(spark, out, "month_sum_check")
    ).run(every)


def stream_forecast_score(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain a running score per forecast and month as forecast rows arrive."""
    forecasts = stream_table(spark, data_dir, "forecasts")
    history = inputs.history(spark, data_dir)
    history_version = table_fingerprint(spark, data_dir, "phase_history")
    return jobs.RunningScore(
        forecasts,
        history,
        _resolve_job_folder(spark, out, "forecast_score"),
        history_version,
    ).run(every)


def stream_horizon_features(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Enrich incoming horizon rows with historical features for their series."""
    horizon = stream_table(spark, data_dir, "phase_horizon")
    history = inputs.history(spark, data_dir)
    history_version = table_fingerprint(spark, data_dir, "phase_history")
    return jobs.HorizonFeatures(
        horizon,
        history,
        _resolve_job_folder(spark, out, "horizon_features"),
        history_version,
    ).run(every)


def _resolve_job_folder(spark: SparkSession, out: str | None, job: str) -> str:
    return f"{out or new_folder(spark, 'stream')}/{job}"
