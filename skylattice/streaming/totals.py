"""Running totals: streaming aggregations whose changed rows are upserted into a stored table.

Each batch is pre-aggregated before the shuffle, so a hot key needs only one state store update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from skylattice.operators.graph.degrees import degrees
from skylattice.operators.graph.model import with_endpoints
from skylattice.operators.text.keywords import keywords_per_book
from skylattice.operators.traffic.counting import count_flights, movements
from skylattice.plans.ranking import top_n_per_group
from skylattice.sources.batch_table import BatchTable, UpsertTable
from skylattice.streaming.job import StreamJob


class RunningTotalsJob(StreamJob):
    """Base class for jobs whose ``transform`` aggregates by ``keys`` into rows of ``schema``."""

    output_mode = "update"
    keys: tuple[str, ...]
    schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._totals = UpsertTable(
            BatchTable(spark, f"{folder}/totals", self.schema), self._latest
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if not self._totals.upsert(batch, batch_id):
            # A replayed batch must still be fully evaluated for the state store to commit.
            batch.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self._totals.read()

    def _latest(self, versions: DataFrame) -> DataFrame:
        return top_n_per_group(versions, self.keys, [desc("batch")]).drop("batch")


class MonthlyTrafficJob(RunningTotalsJob):
    """Totals flights (arrivals plus departures) and miles per airport and month."""

    keys = ("airport", "year", "month")
    schema = "airport string, year int, month int, flights bigint, miles bigint"

    def transform(self, stream: DataFrame) -> DataFrame:
        miles = expr("coalesce(sum(distance), 0) AS miles")
        return movements(stream).groupBy(*self.keys).agg(count_flights(), miles)


class AirportDegreesJob(RunningTotalsJob):
    """Tracks the in-degree, out-degree and degree ratio of each airport in the flight graph."""

    keys = ("id",)
    schema = "id string, in_degree bigint, out_degree bigint, degree_ratio double"

    def transform(self, stream: DataFrame) -> DataFrame:
        return degrees(with_endpoints(stream))


class KeywordCountsJob(RunningTotalsJob):
    """Tracks each search word's occurrence count and first line per book in a stream of lines.

    Search words are read at each startup, so a newly added word is counted only from then on.
    """

    keys = ("book_id", "keyword")
    schema = "book_id bigint, keyword string, occurrences bigint, first_line bigint"

    def __init__(
        self, spark: SparkSession, folder: str, search_words: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._search_words = search_words

    def transform(self, stream: DataFrame) -> DataFrame:
        return keywords_per_book(stream, self._search_words)
