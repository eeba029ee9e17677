"""The legacy fact table, ``fact_ratings``, with its three known defects preserved.

* A tags row is matched when its *movie* id equals the rating's *own* id.
* That row's id is treated as a surrogate key of the tag dimension.
* A genre link's source genre id is treated as a surrogate key of the genre dimension.

As a result, a rating is retained only where unrelated ids coincide, and then fans out to every
matching genre link and tags row. ``fact_loss_funnel`` measures the effect.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from reelmart.functions.predicates import all_not_null
from reelmart.jobs import job
from reelmart.operators.joins import skew_join
from reelmart.plans.star.dimensions import (
    build_calendar,
    build_users,
    with_calendar_keys,
)
from reelmart.session import shuffle_partitions
from reelmart.sources.tables import Tables, open_tables
from reelmart.storage.scratch import materialize, short_lived
from reelmart.storage.warehouse import default_warehouse


@dataclass(frozen=True)
class LegacyJoins:
    """The legacy fact joins. Surrogate keys are contiguous from 1, so lookups use range checks."""

    tables: Tables
    dim_users: DataFrame
    genre_keys: int
    tag_keys: int

    @classmethod
    def from_sources(cls, tables: Tables) -> LegacyJoins:
        """Create from source tables, sizing the genre and tag dimensions without building them."""
        return cls(
            tables,
            build_users(tables.users, tables.occupations),
            tables.genres.select("name").distinct().count(),
            tables.tags.select("tags").distinct().count(),
        )

    @classmethod
    def from_dimensions(
        cls, tables: Tables, dimensions: Mapping[str, DataFrame]
    ) -> LegacyJoins:
        """Create from dimensions that are already built."""
        genre_count = dimensions["dim_genres"].count()
        tag_count = dimensions["dim_tags"].count()
        return cls(tables, dimensions["dim_users"], genre_count, tag_count)

    def is_genre_key(self) -> Column:
        """Check whether a genre link's ``genre_id`` is in the genre dimension's key range."""
        return col("genre_id").between(1, self.genre_keys)

    def is_tag_key(self) -> Column:
        """Check whether a tags row's ``id`` is in the tag dimension's key range."""
        return col("id").between(1, self.tag_keys)

    def _accounts(self) -> DataFrame:
        return self.dim_users.select(col("dim_user_id").alias("user_id"))

    def _links(self) -> DataFrame:
        return self.tables.genres_movies.where(self.is_genre_key()).select(
            "movie_id", col("genre_id").alias("dim_genres_id")
        )

    def _tag_rows(self) -> DataFrame:
        return self.tables.tags.where(self.is_tag_key()).select(
            col("movie_id").alias("id"), col("id").alias("dim_tags_id")
        )

    def tagged_ratings(self) -> DataFrame:
        """Semi-join timestamped ratings to tags. This is the most selective join, so it is first."""
        timestamped = self.tables.ratings.where(all_not_null("rated_at"))
        tagged_ids = materialize(self._tag_rows().select("id").distinct(), "tagged-ids")
        return skew_join(timestamped, tagged_ids, "id", "left_semi")

    def multiply(self, ratings: DataFrame) -> DataFrame:
        """Fan out each rating per users row, genre link and tags row, adding genre and tag keys."""
        with_users = skew_join(ratings, self._accounts(), "user_id")
        return skew_join(
            skew_join(with_users, self._links(), "movie_id"), self._tag_rows(), "id"
        )

    def weighted_ratings(self) -> DataFrame:
        """Return one row per matched rating and genre key, with its fact row count as ``copies``.

        This allows fact table aggregates to be computed without the full join fan-out.
        """
        tag_counts = self._tag_rows().groupBy("id").agg(count("*").alias("tag_rows"))
        user_counts = (
            self._accounts().groupBy("user_id").agg(count("*").alias("accounts"))
        )
        links = (
            self._links()
            .groupBy("movie_id", "dim_genres_id")
            .agg(count("*").alias("links"))
        )
        timestamped = self.tables.ratings.where(all_not_null("rated_at"))
        tagged = skew_join(timestamped, materialize(tag_counts, "tagged-ids"), "id")
        joined = skew_join(skew_join(tagged, user_counts, "user_id"), links, "movie_id")
        return joined.withColumn("copies", expr("tag_rows * accounts * links"))


def fact_columns() -> list[Column | str]:
    """Return the columns shared by both fact models, to select from ratings with calendar keys."""
    return [
        col("id").alias("fact_rating_id"),
        "rating",
        col("user_id").alias("dim_user_id"),
        col("movie_id").alias("dim_movie_id"),
        "dim_time_id",
        "dim_date_id",
    ]


def build_fact(joins: LegacyJoins, times: DataFrame, dates: DataFrame) -> DataFrame:
    """Build the legacy fact table, with keys from the given time and date dimensions."""
    # Few ratings remain, but each may fan out, so repartition to spread the work across tasks.
    tagged = joins.tagged_ratings().repartition(shuffle_partitions(times.sparkSession))
    keyed = with_calendar_keys(materialize(tagged, "tagged-ratings"), times, dates)
    return joins.multiply(keyed).select(*fact_columns(), "dim_genres_id", "dim_tags_id")


@job
def fact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the legacy fact table, including its mismatched tag and genre joins."""
    tables = open_tables(spark, data_dir)
    with short_lived(spark):
        fact = build_fact(
            LegacyJoins.from_sources(tables), *build_calendar(tables.ratings)
        )
        return default_warehouse(spark).replace("fact_ratings", fact)
