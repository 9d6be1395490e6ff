"""Implicit-feedback matrix factorisation (Hu, Koren and Volinsky, 2008) using joins and aggregations.

Spark's built-in ALS holds all ratings of an item in one task. This implementation sums the normal equations with
map-side partial aggregation instead, so popular items stay distributed across tasks and the model is the same at
any scale. Ratings and user factors are bucketed identically, so an iteration shuffles only the per-item sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from starmill.operators.joins import fits_broadcast, lookup
from starmill.operators.ranking import top_n_per_group
from starmill.sources.scratch import MAX_BUCKETS, materialize, materialize_bucketed

TILE_SIZE = 2048
RATINGS_PER_BUCKET = 500_000
# Round scores so that ties do not depend on floating-point summation order.
SCORE_DIGITS = 7


@dataclass(frozen=True)
class ImplicitALS:
    """Alternating least squares. A ``rating`` of ``r`` is a positive preference with confidence ``1 + alpha * r``."""

    rank: int = 12
    iterations: int = 6
    penalty: float = 0.3
    alpha: float = 10.0

    def fit(self, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Fit ``features`` per ``user`` and per ``item``. Materialize ``ratings`` first, as it is read repeatedly."""
        initial = transform(
            sequence(lit(1), lit(self.rank)), lambda i: xxhash64("item", i) / 2.0**64
        )
        items = materialize(
            ratings.select("item").distinct().withColumn("features", initial)
        )
        parallelism = ratings.sparkSession.sparkContext.defaultParallelism
        num_buckets = min(
            max(ratings.count() // RATINGS_PER_BUCKET, parallelism), MAX_BUCKETS
        )
        by_user = materialize_bucketed(
            ratings.repartition(num_buckets, "user"), "user", buckets=num_buckets
        )
        for _ in range(self.iterations):
            joined_ratings = lookup(by_user, items, ["item"])
            if not fits_broadcast(items):
                # The join lost the partitioning by user. Ratings are far cheaper to shuffle than partial sums.
                joined_ratings = joined_ratings.repartition(num_buckets, "user")
            users = materialize_bucketed(
                self._solve(joined_ratings, "user", items), "user", buckets=num_buckets
            )
            items = materialize(
                self._solve(
                    by_user.join(users.hint("shuffle_hash"), "user"), "item", users
                )
            )
        return users, items

    def _solve(
        self, joined_ratings: DataFrame, key: str, fixed_factors: DataFrame
    ) -> DataFrame:
        """Solve for each key's features, given ratings already joined to the other side's fixed factors."""
        rank, penalty = self.rank, self.penalty
        rows, columns = np.triu_indices(rank)
        products = [
            f"features[{row}] * features[{column}]"
            for row, column in zip(rows, columns)
        ]
        gramian = np.array(
            fixed_factors.agg(_array_of_sums(products)).first()[0], float
        )
        normal_equations = (
            joined_ratings.withColumn("extra", col("rating") * self.alpha)
            .groupBy(key)
            .agg(
                _array_of_sums([f"extra * {product}" for product in products]).alias(
                    "matrix"
                ),
                _array_of_sums(
                    [f"(1 + extra) * features[{i}]" for i in range(rank)]
                ).alias("vector"),
                count("*").alias("ratings"),
            )
        )

        def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                matrices = np.empty((len(batch), rank, rank))
                matrices[:, rows, columns] = matrices[:, columns, rows] = (
                    np.stack(batch["matrix"]) + gramian
                )
                matrices += (
                    penalty * batch["ratings"].to_numpy()[:, None, None] * np.eye(rank)
                )
                solutions = np.linalg.solve(
                    matrices, np.stack(batch["vector"])[..., None]
                )[..., 0]
                yield batch[[key]].assign(features=list(solutions))

        return normal_equations.mapInPandas(
            solve_batches,
            f"{key} {dict(joined_ratings.dtypes)[key]}, features array<double>",
        )


def recommend_unrated_items(
    users: DataFrame,
    items: DataFrame,
    ratings: DataFrame,
    top_n: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the highest-scoring unrated ``item`` values for each ``user``, ranked by ``place``.

    This is an exact search using tiled matrix multiplication. Each task holds about ``tile_size`` users and as many
    items, and emits only each user's top candidates, so neither plan size nor task size grows with either input.
    """
    num_user_tiles, num_item_tiles = (
        df.count() // tile_size + 1 for df in (users, items)
    )

    def assign_tile(key: str, num_tiles: int) -> Column:
        return pmod(F.hash(key), lit(num_tiles)).alias(f"{key}_tile")

    def explode_tiles(key: str, num_tiles: int) -> Column:
        return explode(sequence(lit(0), lit(num_tiles - 1))).alias(f"{key}_tile")

    def score(users_pdf: pd.DataFrame, items_pdf: pd.DataFrame) -> pd.DataFrame:
        if users_pdf.empty or items_pdf.empty:
            return pd.DataFrame()
        items_pdf = items_pdf.set_index("item").sort_index()
        scores = (
            np.stack(users_pdf["features"]) @ np.stack(items_pdf["features"]).T
        ).round(SCORE_DIGITS)
        rated = users_pdf["rated"].explode().dropna()
        scores[rated.index, items_pdf.index.get_indexer(rated)] = -np.inf
        limit = min(top_n, len(items_pdf))
        cutoff = np.partition(scores, -limit, axis=1)[:, -limit, None]
        row, column = np.nonzero((scores >= cutoff) & np.isfinite(scores))
        return (
            users_pdf[["user"]]
            .iloc[row]
            .assign(item=items_pdf.index[column], score=scores[row, column])
        )

    rated = ratings.groupBy("user", assign_tile("item", num_item_tiles)).agg(
        collect_list("item").alias("rated")
    )
    # Force a sort-merge join: Spark underestimates the size of the collected lists and might broadcast them.
    tiled_users = users.select(
        "*", assign_tile("user", num_user_tiles), explode_tiles("item", num_item_tiles)
    ).join(rated.hint("merge"), ["user", "item_tile"], "left")
    tiled_items = items.select(
        "*", explode_tiles("user", num_user_tiles), assign_tile("item", num_item_tiles)
    )
    tiles = tiled_users.groupBy("user_tile", "item_tile").cogroup(
        tiled_items.groupBy("user_tile", "item_tile")
    )
    scored = tiles.applyInPandas(
        score,
        ratings.select("user", "item", lit(0.0).alias("score")).schema.simpleString(),
    )
    return top_n_per_group(
        scored, ["user"], [desc("score"), "item"], top_n, "place"
    ).drop("score")


def _array_of_sums(terms: list[str]) -> Column:
    return expr(f"array({', '.join(f'sum({term})' for term in terms)})")
