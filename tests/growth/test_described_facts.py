"""Scalability tests for denormalizing facts with movie and user attributes."""

from __future__ import annotations

from datetime import date

from reelmart.plans.history.star_growth import FACT_TABLE, denormalize_facts
from tests.support import assert_same_rows, make_dataframe, count_shuffled_rows


def test_facts_are_shuffled_once_per_large_table_join(spark, many_partitions):
    days = [date(2024, 1, day) for day in range(1, 31)]
    facts = [(30 * user + day, user, 7, day) for user in range(20) for day in range(30)]
    versions = [
        (0, "a", None, days[5], days[9], False),
        (0, "b", "cook", days[9], None, True),
    ]
    scd2_columns = "user_id age_group occupation valid_from valid_to is_current"
    denormalized = denormalize_facts(
        {
            FACT_TABLE: make_dataframe(
                spark, "fact_rating_id dim_user_id dim_movie_id dim_date_id", facts
            ),
            "dim_date": make_dataframe(spark, "dim_date_id timestamp", enumerate(days)),
            "dim_movies": make_dataframe(spark, "dim_movie_id title", [(7, "Seven")]),
            "tag_bridge": make_dataframe(spark, "fact_rating_id dim_tags_id", [(6, 1)]),
            "scd2_users": make_dataframe(spark, scd2_columns, versions),
        }
    )
    assert count_shuffled_rows(denormalized) < 3.5 * len(facts)
    user_attrs = {
        fact_id: ("a", None) if fact_id < 9 else ("b", "cook")
        for fact_id in range(5, 30)
    }
    assert_same_rows(
        denormalized,
        [
            (*f, 1 if f[0] == 6 else None, "Seven", *user_attrs.get(f[0], (None, None)))
            for f in facts
        ],
    )
