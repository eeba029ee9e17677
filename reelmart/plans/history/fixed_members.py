"""SCD Type 0 dimensions: new members are appended, and existing rows and keys never change."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, when

from reelmart.functions.predicates import is_before, all_not_null
from reelmart.jobs import job
from reelmart.operators.joins import null_safe_anti_join
from reelmart.operators.ordering import assign_dense_keys
from reelmart.operators.ranking import top_k_per_group
from reelmart.plans.star.dimensions import build_tags
from reelmart.sources.tables import open_tables
from reelmart.storage.stored import StoredTable
from reelmart.storage.warehouse import incremental_table


def read_if_exists(table: StoredTable) -> DataFrame | None:
    """Read the table, or return ``None`` if it has not been written yet."""
    return table.read() if table.exists() else None


def find_new_members(
    dimension: DataFrame | None, values: DataFrame, key_col: str
) -> DataFrame:
    """Return the single-column ``values`` missing from the dimension, with new surrogate keys.

    Keys continue from the dimension's current maximum.
    """
    max_key = None if dimension is None else dimension.agg(F.max(key_col)).first()[0]
    return assign_dense_keys(
        null_safe_anti_join(values, dimension), key_col, start=(max_key or 0) + 1
    )


def find_new_movies(dimension: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivered record of each movie missing from the dimension.

    Multiple deliveries are processed in one pass, with the same result as applying them in order.
    """
    precedence = [
        "delivered_on",
        desc_nulls_last("title"),
        desc_nulls_last("release_year"),
    ]
    movies = top_k_per_group(
        deliveries.where(all_not_null("id")), ["id"], precedence, 1
    ).select(
        col("id").alias("dim_movie_id"),
        "title",
        "release_year",
        col("delivered_on").alias("added_on"),
    )
    return (
        movies
        if dimension is None
        else movies.join(dimension, "dim_movie_id", "left_anti")
    )


def as_first_delivery(movies: DataFrame) -> DataFrame:
    """Add a null ``delivered_on`` so that the catalogue sorts before all dated deliveries."""
    return movies.withColumn("delivered_on", lit(None).cast("date"))


def append_new_tags(dimension: StoredTable, tags: DataFrame, load_no: int) -> None:
    """Append the tag values that are not yet in the stored tag dimension."""
    tag_values = tags.select(col("tags").alias("tag"))
    new_members = find_new_members(read_if_exists(dimension), tag_values, "dim_tags_id")
    dimension.append(new_members.withColumn("load_no", lit(load_no).cast("long")))


def append_new_movies(dimension: StoredTable, deliveries: DataFrame) -> None:
    """Append the delivered movies that are not yet in the stored movie dimension."""
    dimension.append(find_new_movies(read_if_exists(dimension), deliveries))


def key_drift(old_build: DataFrame, new_build: DataFrame) -> DataFrame:
    """Compare each surrogate key in a rebuilt tag dimension with the key in the earlier build."""
    old = old_build.select(
        col("dim_tags_id").alias("old_id"), col("tag").alias("old_tag")
    )
    new = new_build.withColumnRenamed("dim_tags_id", "new_id")
    status = (
        when(col("old_id").isNull(), "added")
        .when(col("old_id") == col("new_id"), "kept")
        .otherwise("moved")
    )
    joined = new.join(old, col("tag").eqNullSafe(col("old_tag")), "left")
    return joined.select("new_id", "old_id", "tag", status.alias("status"))


@job
def scd0_movies_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly delivered movies to the movie dimension, leaving existing rows unchanged."""
    tables = open_tables(spark, data_dir)
    dimension = incremental_table(spark, "scd0_movies")
    append_new_movies(dimension, as_first_delivery(tables.movies))
    append_new_movies(dimension, tables.movie_deliveries)
    return dimension.read()


@job
def scd0_tags_append(
    spark: SparkSession, data_dir: str, new_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Append tags used from a cutoff date onward to the tag dimension, preserving existing keys."""
    tags = open_tables(spark, data_dir).tags
    dimension = incremental_table(spark, "scd0_tags")
    append_new_tags(dimension, tags.where(is_before("created_at", new_from)), load_no=1)
    append_new_tags(
        dimension, tags.where(~is_before("created_at", new_from)), load_no=2
    )
    return dimension.read()


@job
def tag_key_drift(
    spark: SparkSession, data_dir: str, built_on: date = date(2024, 1, 1)
) -> DataFrame:
    """Map tag keys from an earlier full rebuild to current keys, so old extracts can be repaired."""
    tags = open_tables(spark, data_dir).tags
    return key_drift(
        build_tags(tags.where(is_before("created_at", built_on))), build_tags(tags)
    )
