"""Fixtures that simulate scale with a synthetic dataset and a reduced task size."""

from __future__ import annotations

import pytest

from reelmart.sources.schemas import SOURCES


@pytest.fixture(scope="session")
def blockbuster_site(spark, tmp_path_factory) -> str:
    """Write a skewed dataset of 40,000 ratings by 2,000 users, half of them for one movie."""
    data_dir = tmp_path_factory.mktemp("blockbuster")
    exprs = {
        "id": "id",
        "user_id": "id DIV 20",
        "movie_id": "if(id % 2 = 0, 0, pmod(xxhash64(id), 200))",
        "rating": "1 + pmod(xxhash64(id, 1), 5)",
        "rated_at": "timestampadd(MINUTE, int(id), timestamp_ntz '2024-01-01')",
        "occupation_id": "0",
        "genre_id": "id % 3",
        "name": "string(id)",
    }
    sizes = dict(
        ratings=40_000,
        users=2000,
        movies=200,
        genres_movies=600,
        genres=3,
        occupations=1,
    )
    for name, size in sizes.items():
        casts = (
            f"CAST({exprs.get(f.name, 'NULL')} AS {f.type}) {f.name}"
            for f in SOURCES[name]
        )
        spark.range(0, size, 1, 8).selectExpr(*casts).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def tiny_tasks(monkeypatch) -> None:
    """Target 1,000 narrow rows per task on a simulated two-core cluster."""
    monkeypatch.setattr("reelmart.operators.portions.ROWS_PER_TASK", 1000)
    monkeypatch.setattr("reelmart.operators.portions.cores", lambda spark: 2)
