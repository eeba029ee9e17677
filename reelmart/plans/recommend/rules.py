"""Association rules between liked movies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, inline, struct

from reelmart.functions.measures import is_liked
from reelmart.jobs import job
from reelmart.operators.cooccurrence import FrequentItemsets
from reelmart.operators.joins import skew_join, union_by_name
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import materialize


def _generate_rules(itemsets: DataFrame, antecedents: DataFrame) -> DataFrame:
    """Generate a rule per item, with that item as consequent and the rest as antecedent.

    Both inputs must have ``support`` as their last column.
    """
    *item_cols, _ = itemsets.columns
    antecedent_cols = [f"if_movie_{i}" for i in range(1, len(item_cols))]

    def build_rule(consequent: str) -> Column:
        other_items = (col(item) for item in item_cols if item != consequent)
        return struct(
            *map(Column.alias, other_items, antecedent_cols),
            col(consequent).alias("then_movie"),
        )

    rules = itemsets.select(inline(array(*map(build_rule, item_cols))), "support")
    return skew_join(
        rules, antecedents.toDF(*antecedent_cols, "premise_fans"), antecedent_cols
    )


def mine_association_rules(
    ratings: DataFrame, min_support: int = 15, min_confidence: float = 0.3
) -> DataFrame:
    """Return all rules with one or two antecedent movies that meet both thresholds."""
    likes = FrequentItemsets(
        ratings.where(is_liked()), ["user_id"], "movie_id", min_support
    )
    pairs = materialize(likes.pairs(), "liked-pairs")
    pair_supports = pairs.select("item_1", "item_2", "support")
    rules = union_by_name(
        [
            _generate_rules(pair_supports, likes.items),
            _generate_rules(likes.triples(pairs), pair_supports),
        ]
    )
    strong_rules = rules.withColumn(
        "confidence", col("support") / col("premise_fans")
    ).where(col("confidence") >= min_confidence)
    user_count = likes.members.agg(count_distinct("user_id")).scalar()
    return skew_join(
        strong_rules, likes.items.toDF("then_movie", "fans"), "then_movie"
    ).select(
        "if_movie_1",
        "if_movie_2",
        "then_movie",
        "support",
        "confidence",
        (col("confidence") * user_count / col("fans")).alias("lift"),
    )


@job
def liked_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules of the form: users who like A (and B) also like C."""
    return mine_association_rules(open_tables(spark, data_dir).ratings)
