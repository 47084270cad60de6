"""Streaming jobs. Each stores its tables and checkpoint under one directory and resumes from there.

Late data is never dropped, and results are independent of arrival order and batch size.
"""

from abc import ABC, abstractmethod
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dayshare.functions.metric import sums_to_one
from dayshare.functions.numeric import array_sum
from dayshare.keys import DAY_KEYS, SEASON_KEYS, SERIES_MONTH_KEYS
from dayshare.operators import feed, scoring
from dayshare.operators.panel import deduplicate_days, with_year_and_month
from dayshare.operators.past_stats import BY_SEASON
from dayshare.operators.rollups import PAST_STATISTICS, alias_columns, phase_statistics
from dayshare.sources.tables import create_small_dataframe
from dayshare.sources.workspace import cached
from dayshare.streaming import sink
from dayshare.streaming.arrivals import deduplicate_stream
from dayshare.streaming.lookup import StoredLookup

_DAYS_OF_MONTH = range(1, 32)


class StreamJob(ABC):
    """Base class for jobs that update a stored table from a stream's micro-batches."""

    # Merges output rows that share a key; None if each key is only ever written once.
    merge = None

    # Static table joined to each batch. If set, a batch is scanned twice: first to prune the lookup, then to join.
    lookup: StoredLookup | None = None

    def __init__(self, stream: DataFrame, output_dir: str):
        self.spark: SparkSession = stream.sparkSession
        self.stream = stream
        self.folder = output_dir
        self.table = sink.RunningTable(self.spark, f"{output_dir}/table", self.merge)

    def track(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateful transformations."""
        return stream

    @abstractmethod
    def contribute(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Transform one micro-batch from :meth:`track` into output table rows."""

    @staticmethod
    def present(stored_df: DataFrame) -> DataFrame:
        """Transform the stored rows into the final result."""
        return stored_df

    @classmethod
    def read(cls, spark: SparkSession, output_dir: str) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call from any session while the job runs."""
        return cls.present(
            sink.RunningTable(spark, f"{output_dir}/table", cls.merge).read()
        )

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start the job. Without a trigger interval such as '5 minutes', it processes available data and stops."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if self.lookup else nullcontext():
                self.table.add(self.contribute(batch_df, batch_id), batch_id)

        writer = (
            self.track(self.stream)
            .writeStream.outputMode("update")
            .foreachBatch(write_batch)
        )
        return [sink.start(self.spark, writer, f"{self.folder}/checkpoint", every)]

    def run(self, every: str | None = None) -> DataFrame:
        """Start the job, await termination and return the result."""
        queries = self.start(every)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def result(self) -> DataFrame:
        """Return the result of :meth:`read`, or an empty DataFrame if no batch has been committed."""
        if self.table.is_started():
            return self.read(self.spark, self.folder)
        empty_df = create_small_dataframe(self.spark, [], self.stream.schema)
        return self.present(self.contribute(self.track(empty_df), 0))


class FeedIngest(StreamJob):
    """Upserts the latest version of each daily record and quarantines invalid rows in ``OUTPUT_DIR/rejected``."""

    @staticmethod
    def merge(versions_df: DataFrame) -> DataFrame:
        """Keep the latest version of each day and sum its version counts."""
        latest = F.max(feed.version("phase", "monthly")).alias("current")
        days_df = versions_df.groupBy(*DAY_KEYS).agg(
            latest, F.sum("n_versions").alias("n_versions")
        )
        fields = [
            f"current.{name}" for name in ("feed_id", "received_at", "phase", "monthly")
        ]
        return days_df.select(*DAY_KEYS, *fields, "n_versions")

    def track(self, stream: DataFrame) -> DataFrame:
        """Deduplicate valid feed records across batches."""
        return deduplicate_stream(
            feed.get_valid_rows(stream).select(
                *DAY_KEYS, *feed.VERSION_ORDER, "phase", "monthly"
            )
        )

    def contribute(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate new feed records to one row per day."""
        return self.merge(batch_df.withColumn("n_versions", F.lit(1)))

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start the ingest query and a second query that writes rejected rows."""
        path = f"{self.folder}/rejected"
        rejected_writer = (
            feed.get_rejected_rows(self.stream)
            .writeStream.format("parquet")
            .option("path", path)
        )
        return [
            *super().start(every),
            sink.start(self.spark, rejected_writer, f"{path}_checkpoint", every),
        ]

    def rejected(self) -> DataFrame:
        """Return the rejected rows, each with its ``reason``."""
        return self.spark.read.schema(
            feed.get_rejected_rows(self.stream).schema
        ).parquet(f"{self.folder}/rejected")


class MonthSumCheck(StreamJob):
    """Checks whether the latest daily shares sum to 1 for each series-month in the feed."""

    @staticmethod
    def merge(status_df: DataFrame) -> DataFrame:
        """Keep each month's latest status."""
        fields = [name for name in status_df.columns if name not in SERIES_MONTH_KEYS]
        latest_df = status_df.groupBy(*SERIES_MONTH_KEYS).agg(
            F.max_by(F.struct(*fields), "batch_id").alias("latest")
        )
        return latest_df.select(*SERIES_MONTH_KEYS, "latest.*")

    def track(self, stream: DataFrame) -> DataFrame:
        """Track each day's latest version. State per series-month is fixed-size and unaffected by duplicates."""
        valid_df = with_year_and_month(feed.get_valid_rows(stream)).withColumn(
            "version", feed.version("phase")
        )
        latest_by_day = [
            F.expr(f"max(version) FILTER (WHERE day = {day})") for day in _DAYS_OF_MONTH
        ]
        grouped = valid_df.withColumn("day", F.dayofmonth("date")).groupBy(
            *SERIES_MONTH_KEYS
        )
        return grouped.agg(
            F.array_compact(F.array(*latest_by_day))["phase"].alias("phases")
        )

    def contribute(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Compute the status of each month updated in the batch."""
        non_null_phases = F.array_compact("phases")
        return batch_df.select(
            *SERIES_MONTH_KEYS,
            F.size("phases").cast("long").alias("n_days"),
            (F.size("phases") - F.size(non_null_phases))
            .cast("long")
            .alias("null_phases"),
            array_sum(non_null_phases).alias("phase_sum"),
            sums_to_one(array_sum(non_null_phases)).alias("complete"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )

    @staticmethod
    def present(stored_df: DataFrame) -> DataFrame:
        """Drop the internal ``batch_id`` column."""
        return stored_df.drop("batch_id")


class RunningScore(StreamJob):
    """Updates the weighted error per forecast and month. Losses are additive, so the query is stateless."""

    def __init__(
        self,
        stream: DataFrame,
        history_df: DataFrame,
        output_dir: str,
        history_version: str | None = None,
    ):
        super().__init__(stream, output_dir)
        labels_df = with_year_and_month(scoring.labels(history_df))
        self.lookup = StoredLookup(
            labels_df, f"{output_dir}/labels", ("year", "month"), history_version
        )

    @staticmethod
    def merge(losses_df: DataFrame) -> DataFrame:
        """Sum losses by forecast and month, then compute the score."""
        return scoring.with_score(scoring.sum_losses(losses_df, ["year", "month"]))

    def contribute(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Score the batch against the labels for its months and series."""
        labels_df = self.lookup.touched_by(with_year_and_month(batch_df))
        return self.merge(
            with_year_and_month(scoring.day_losses_from_labels(batch_df, labels_df))
        )

    @staticmethod
    def present(stored_df: DataFrame) -> DataFrame:
        """Drop the intermediate ``loss`` column."""
        return stored_df.drop("loss")


class HorizonFeatures(StreamJob):
    """Enriches deduplicated days with seasonal statistics and prior-year phases by calendar and working day."""

    def __init__(
        self,
        stream: DataFrame,
        history_df: DataFrame,
        output_dir: str,
        history_version: str | None = None,
    ):
        super().__init__(stream, output_dir)
        self.lookup = StoredLookup(
            self._seasons(history_df),
            f"{output_dir}/seasons",
            ("month",),
            history_version,
        )

    def track(self, stream: DataFrame) -> DataFrame:
        """Deduplicate days across batches."""
        return deduplicate_stream(stream.select(*DAY_KEYS, "wd"))

    def contribute(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Join the batch to the seasonal lookup table and select its features."""

        def get_prior_year_phase(keys_col: str, day_number: Column) -> Column:
            first_match = F.array_position(
                keys_col, _place(F.col("year") - 1, day_number)
            )
            return F.get("phases", first_match.cast("int") - 1)

        days_df = with_year_and_month(batch_df)
        return days_df.join(
            self.lookup.touched_by(days_df), list(SEASON_KEYS), "left"
        ).select(
            *DAY_KEYS,
            *BY_SEASON.columns,
            get_prior_year_phase("day_places", F.dayofmonth("date")).alias("phase_1"),
            get_prior_year_phase("wd_places", F.col("wd")).alias("phase_wd_1"),
        )

    @staticmethod
    def _seasons(history_df: DataFrame) -> DataFrame:
        """Aggregate the history to one row per season.

        Incoming days are later than the history, so prior-year lookups need only its last two years.
        Their ``phases`` are sorted in descending order, so the first match is the maximum.
        """
        year = F.col("year")
        is_recent = year >= history_df.agg(F.year(F.max("date")) - 1).scalar()
        fields = {
            "phases": F.col("phase"),
            "day_places": _place(year, F.dayofmonth("date")),
            "wd_places": _place(year, F.col("wd")),
        }
        recent_days = F.sort_array(
            F.collect_list(F.when(is_recent, F.struct(*alias_columns(fields)))),
            asc=False,
        )
        return (
            deduplicate_days(history_df.select(*DAY_KEYS, "wd", "phase"))
            .groupBy(*SEASON_KEYS)
            .agg(
                *alias_columns(phase_statistics(PAST_STATISTICS, BY_SEASON.prefix)),
                recent_days.alias("recent"),
            )
            .select(
                *SEASON_KEYS, *BY_SEASON.columns, *[f"recent.{name}" for name in fields]
            )
        )


def _place(year: Column, day_number: Column) -> Column:
    """Pack a year and a calendar or working day of the month into a single lookup key."""
    return F.shiftleft(year.cast("long"), 32) + day_number
