"""Aggregate post ratings by group and compare the best-rated and worst-rated groups."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from aisleseat.functions.ratings import sentiment_rating

BEST, WORST = "best", "worst"


class ContrastSide(NamedTuple):
    """The best-rated or the worst-rated group."""

    side: str
    name: str
    avg_rating: float


def drop_null_text(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop posts with null text. Empty strings are kept."""
    return posts.where(col(text_col).isNotNull())


def rate_posts(posts: DataFrame, label_col: str = "airline_sentiment") -> DataFrame:
    """Add a ``rating`` column derived from each post's sentiment label."""
    return posts.withColumn("rating", sentiment_rating(col(label_col)))


def group_ratings(rated_df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Compute the total (``posts``) and ``rated`` post counts and the ``avg_rating`` per group."""
    return rated_df.groupBy(*by).agg(
        count("*").alias("posts"),
        count("rating").alias("rated"),
        avg("rating").alias("avg_rating"),
    )


def rating_rank(rating: Column, name: Column) -> Column:
    """Rank by descending rating, then name; null if either is null. Expects one row per group."""
    is_rankable = rating.isNotNull() & name.isNotNull()
    window = Window.partitionBy(is_rankable).orderBy(rating.desc(), name)
    return when(is_rankable, row_number().over(window))


def best_and_worst(
    ratings: DataFrame, group_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with the highest and lowest ``avg_rating``, tagged with a ``side`` column.

    Ties are broken by ascending name. Groups with a null name or average rating are excluded.
    """
    candidates = ratings.where(
        col(group_col).isNotNull() & col("avg_rating").isNotNull()
    )
    exploded_df = candidates.withColumn("side", explode(lit([BEST, WORST])))
    rating = col("avg_rating")
    sort_key = struct(when(col("side") == BEST, -rating).otherwise(rating), group_col)
    top_row = min_by(struct(*ratings.columns), sort_key).alias("winner")
    return (
        exploded_df.groupBy(*partition_cols, "side")
        .agg(top_row)
        .select("side", "winner.*")
    )


def contrast_sides(posts: DataFrame, group_col: str = "airline") -> list[ContrastSide]:
    """Return the best and worst groups in that order, or ``[]`` if no named group has a rating."""
    extremes = best_and_worst(group_ratings(rate_posts(posts), [group_col]), group_col)
    return sorted(
        ContrastSide(*row)
        for row in extremes.select("side", group_col, "avg_rating").collect()
    )


def contrast_corpus(
    posts: DataFrame,
    sides: Sequence[ContrastSide],
    group_col: str = "airline",
    exact: bool = False,
) -> DataFrame:
    """Return the posts that match each side, tagged with a ``side`` column.

    A post matches if ``group_col`` contains the side's name as a substring. This includes
    subsidiaries and joint flights, so a post can match both sides. Set ``exact`` to require an
    exact match. Names are passed as literals to allow predicate pushdown.
    """
    group_name = col(group_col)
    matches_any_side = lit(False)
    side_labels = []
    for side in sides:
        matches_side = (
            group_name == side.name if exact else group_name.contains(side.name)
        )
        matches_any_side |= matches_side
        side_labels.append(when(matches_side, side.side))
    tagged_df = posts.where(matches_any_side).withColumn(
        "side", explode(array(*side_labels).cast("array<string>"))
    )
    return tagged_df.where(col("side").isNotNull())


def describe_sides(
    df: DataFrame, sides: Sequence[ContrastSide], group_col: str = "airline"
) -> DataFrame:
    """Add the group name and ``avg_rating`` for each row's ``side``."""
    name = lit(None).cast("string")
    rating = lit(None).cast("double")
    for side in sides:
        name = when(col("side") == side.side, side.name).otherwise(name)
        rating = when(col("side") == side.side, side.avg_rating).otherwise(rating)
    return df.withColumns({group_col: name, "avg_rating": rating})


def share_profile(df: DataFrame, group_col: str, category_col: str) -> DataFrame:
    """Compute each group's category distribution and its lift over the overall distribution.

    A ``lift`` above 1 means the category is more common in the group than overall. The window
    functions run on aggregated data with only one row per group and category.
    """
    counts = df.groupBy(group_col, category_col).agg(count("*").alias("posts"))
    n_posts = col("posts")

    def sum_posts(*by: str) -> Column:
        return F.sum(n_posts).over(Window.partitionBy(*by))

    share = n_posts / sum_posts(group_col)
    return counts.withColumns(
        {
            "share": share,
            "lift": share / (sum_posts(category_col) / sum_posts()),
            "rank": row_number().over(
                Window.partitionBy(group_col).orderBy(n_posts.desc(), category_col)
            ),
        }
    )
