"""Incrementally load new ratings into a stored fact table without a full rebuild."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelmart.jobs import job
from reelmart.operators.ordering import with_row_number
from reelmart.plans.history.fixed_members import find_new_members, read_if_exists
from reelmart.plans.star import dimensions
from reelmart.plans.star.legacy_fact import fact_columns
from reelmart.plans.star.rating_grain import latest_eligible_ratings
from reelmart.session import map_concurrently
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import materialize, short_lived
from reelmart.storage.stored import StoredTable
from reelmart.storage.warehouse import incremental_table


@dataclass(frozen=True)
class IncrementalStar:
    """A rating-grain fact table and its calendar dimensions, all append-only."""

    facts: StoredTable
    times: StoredTable
    dates: StoredTable

    def load(self, ratings: DataFrame, load_no: int) -> None:
        """Append ``ratings``, which must have one row per id.

        All three appends are idempotent, and facts are written last. An interrupted load is
        therefore safe to rerun, and a fact never references a missing dimension member.
        """
        spark = ratings.sparkSession
        with short_lived(spark):
            new_ratings = self._not_yet_stored(ratings)
            map_concurrently(
                spark, lambda add: add(new_ratings), (self._add_times, self._add_dates)
            )
            keyed = dimensions.with_calendar_keys(
                new_ratings, self.times.read(), self.dates.read()
            )
            load_no_col = lit(load_no).cast("long").alias("load_no")
            self.facts.append(keyed.select(*fact_columns(), load_no_col))

    def _add_times(self, ratings: DataFrame) -> None:
        times = dimensions.observed_times(ratings)
        new_members = find_new_members(read_if_exists(self.times), times, "dim_time_id")
        self.times.append(dimensions.describe_times(new_members))

    def _add_dates(self, ratings: DataFrame) -> None:
        dates = dimensions.observed_dates(ratings)
        new_members = find_new_members(read_if_exists(self.dates), dates, "dim_date_id")
        self.dates.append(dimensions.describe_dates(new_members))

    def _not_yet_stored(self, ratings: DataFrame) -> DataFrame:
        if not self.facts.exists():
            return ratings
        # Ids increase in arrival order, so predicate pushdown skips nearly all Parquet row groups.
        (min_id,) = ratings.agg(F.min("id")).first()
        recent_facts = self.facts.read().where(col("fact_rating_id") >= lit(min_id))
        existing_ids = recent_facts.select(col("fact_rating_id").alias("id"))
        return materialize(ratings.join(existing_ids, "id", "left_anti"), "new-ratings")


@job
def fact_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first 80% of the ratings, then append the rest without renumbering keys."""
    ratings = with_row_number(
        latest_eligible_ratings(open_tables(spark, data_dir)), ["id"], "arrival"
    )
    in_first_load = col("arrival") <= ratings.count() * 4 // 5
    table_names = ("incremental_facts", "incremental_times", "incremental_dates")
    star = IncrementalStar(*(incremental_table(spark, name) for name in table_names))
    star.load(ratings.where(in_first_load), load_no=1)
    star.load(ratings.where(~in_first_load), load_no=2)
    return star.facts.read()
