"""Non-negative factorization of a sparse matrix by alternating least squares.

Each half-step is one pass over the matrix entries. Only a ``rank`` by ``rank`` Gram matrix is
collected to the driver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, pandas_udf, posexplode, xxhash64

from reelmart.operators.propagation import PartitionedEdges
from reelmart.storage.scratch import IterationCheckpointer


class Factors(NamedTuple):
    """A ``loadings`` vector per row and column key; their dot products approximate the matrix."""

    rows: DataFrame
    columns: DataFrame


def _weighted_sum(weight_col: str, rank: int) -> Column:
    return array(*(expr(f"sum(`{weight_col}` * loadings[{i}])") for i in range(rank)))


def _gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    exploded = factors.select("loadings", posexplode("loadings").alias("at", "loading"))
    gram = np.zeros((rank, rank))
    for i, sums in exploded.groupBy("at").agg(_weighted_sum("loading", rank)).collect():
        gram[i] = sums
    return gram


def _fit_other_side(
    matrix: PartitionedEdges, value_col: str, factors: DataFrame, rank: int
) -> DataFrame:
    """Solve for the least-squares loadings with ``factors`` fixed, clipping negatives to zero."""
    gram_inverse = np.linalg.pinv(_gram_matrix(factors, rank), 1e-10, hermitian=True)

    @pandas_udf("array<double>")
    def solve(moments: pd.Series) -> pd.Series:
        return pd.Series(list(np.maximum(np.stack(moments) @ gram_inverse, 0)))

    moments = matrix.send(
        factors, _weighted_sum(value_col, rank).alias("loadings"), width=rank
    )
    return moments.withColumn("loadings", solve("loadings"))


def factorize(entries: DataFrame, rank: int, iterations: int, seed: int = 0) -> Factors:
    """Factorize a materialized (row key, column key, value) table. Missing entries are zero."""
    row_key, _, value_col = entries.columns
    # Raising uniform samples to a high power biases each row's initial loadings to a few factors.
    samples = (xxhash64(row_key, lit(i), lit(seed)) / 2.0**63 for i in range(rank))
    initial = array(*(F.pow(sample, 4) for sample in samples))

    checkpointer = IterationCheckpointer("factors")
    row_factors = checkpointer.keep(
        entries.select(row_key).distinct().withColumn("loadings", initial)
    )
    with PartitionedEdges(entries) as matrix:
        for _ in range(iterations):
            col_factors = checkpointer.keep(
                _fit_other_side(matrix, value_col, row_factors, rank)
            )
            row_factors = checkpointer.keep(
                _fit_other_side(matrix, value_col, col_factors, rank)
            )
    return Factors(row_factors, col_factors)
