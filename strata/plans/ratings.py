"""Movie-rating analytics: co-rating pairs, seed recommendations, summaries.

A "high" rating is strictly above 3. Two movies are co-rated when one user
rated both highly; repeated ratings are kept as separate rows, so they
multiply pair counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.pairs import pairs_within_groups
from strata.operators.quantiles import exact_quantiles
from strata.session import output_folder
from strata.sources.catalog import create_table_as, ensure_database, overwrite_table
from strata.sources.delimited import write_delimited
from strata.sources.tables import read_table

HIGH_RATING = 3.0
SEED_MOVIE = 296


def _high(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ratings").where(F.col("rating") > HIGH_RATING)


def _multiplicity(high: DataFrame) -> DataFrame:
    """(user_id, movie_id, c): repeated high ratings collapse to a count before pairing."""
    return high.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("c"))


def movie_pair_counts(spark: SparkSession, root: str, database: str = "movie_ratings") -> DataFrame:
    """Row pairs per (movie1, movie2) co-rated highly by the same user.

    Loads the ratings into the table ``ratings`` of ``database`` and stores
    the pairs there as ``movie_pairs``. Both tables are replaced.
    """
    ensure_database(spark, database)
    overwrite_table(read_table(spark, root, "ratings"), f"{database}.ratings")
    high = spark.table(f"{database}.ratings").where(F.col("rating") > HIGH_RATING)
    pairs = pairs_within_groups(_multiplicity(high), "user_id", "movie_id", "c")
    create_table_as(pairs.groupBy(F.col("item_a").alias("movie1"), F.col("item_b").alias("movie2")).agg(
        F.sum("weight").alias("pair_count")), f"{database}.movie_pairs")
    return spark.table(f"{database}.movie_pairs")


def recommendations_for_seed(high: DataFrame, seed: int, both_sides: bool = True) -> DataFrame:
    """Other movies scored by co-rating row pairs with ``seed``.

    Only users who rated the seed highly are paired, so the full pair table
    is never built: the seed's users are one aggregate, joined back to their
    own high ratings. Pairs are stored smaller id first; ``both_sides=False``
    searches only pairs where the seed is the second movie, which returns
    only movies with smaller ids (the older one-sided lookup).
    """
    m = _multiplicity(high)
    seed_users = m.where(F.col("movie_id") == seed).select("user_id", F.col("c").alias("c_seed"))
    others = m.where(F.col("movie_id") != seed) if both_sides else m.where(F.col("movie_id") < seed)
    scored = others.join(seed_users, "user_id").groupBy(F.col("movie_id").alias("recommended_movie")).agg(
        F.sum(F.col("c") * F.col("c_seed")).alias("score"))
    return scored


def movie_recommendations_for_seed(spark: SparkSession, root: str, seed: int = SEED_MOVIE,
                                   database: str = "movie_ratings", output: str | None = None) -> DataFrame:
    """Movies co-rated highly with ``seed``, by number of co-ratings.

    Stores the ranking as the table ``recommendations`` of ``database`` and
    exports it as tab-separated lines, score descending, then movie.
    """
    ensure_database(spark, database)
    create_table_as(recommendations_for_seed(_high(spark, root), seed), f"{database}.recommendations")
    ranking = spark.table(f"{database}.recommendations")
    write_delimited(ranking.orderBy(F.col("score").desc(), "recommended_movie"),
                    output_folder(spark, "recommendations", output), sep="\t", header=False)
    return ranking


def rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, distinct users and movies, sum, range, mean, population spread and exact median."""
    r = read_table(spark, root, "ratings")
    # one distinct count per aggregation: two in one would copy every rating for each
    users, movies = (r.agg(F.count_distinct(c)).scalar() for c in ("user_id", "movie_id"))
    stats = r.agg(F.count(F.lit(1)).alias("rows"), F.sum("rating").alias("total"),
                  F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
                  F.avg("rating").alias("mean"), F.var_pop("rating").alias("var_pop"),
                  F.stddev_pop("rating").alias("stddev_pop"))
    median = exact_quantiles(r, "rating", [0.5]).select("q0").scalar()
    return stats.select("rows", users.alias("users"), movies.alias("movies"), "total", "min_rating", "max_rating", "mean",
                        "var_pop", "stddev_pop", median.alias("median"))


def user_rating_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the ascending distinct movies rated highly and how many."""
    distinct = _high(spark, root).select("user_id", "movie_id").distinct()
    out = distinct.groupBy("user_id").agg(F.array_sort(F.collect_list("movie_id")).alias("movies"))
    return out.select("user_id", "movies", F.size("movies").alias("n"))


def movie_distinct_raters_approx(spark: SparkSession, root: str, precision: int = 14) -> DataFrame:
    """Distinct raters per movie from sketches that stay small for rarely rated movies.

    The standard error is about 1 / sqrt(2 ** precision), 0.8% by default.
    """
    r = read_table(spark, root, "ratings")
    return r.groupBy("movie_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).cast("double").alias("estimated_users"))


MOVIE_PAIR_COUNTS_SQL = """
WITH h AS (SELECT user_id, movie_id FROM ratings WHERE rating > 3)
SELECT a.movie_id AS movie1, b.movie_id AS movie2, count(*) AS pair_count
FROM h a JOIN h b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2"""

MOVIE_RECOMMENDATIONS_FOR_SEED_SQL = """
WITH h AS (SELECT user_id, movie_id FROM ratings WHERE rating > 3)
SELECT b.movie_id AS recommended_movie, count(*) AS score
FROM h a JOIN h b ON a.user_id = b.user_id AND a.movie_id = 296 AND b.movie_id <> 296 GROUP BY 1"""

RATING_SUMMARY_SQL = """
SELECT count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       sum(rating) AS total, min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean,
       var_pop(rating) AS var_pop, stddev_pop(rating) AS stddev_pop,
       quantile_cont(rating, 0.5) AS median
FROM ratings"""

USER_RATING_LISTS_SQL = """
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movies, count(DISTINCT movie_id)::INT AS n
FROM ratings WHERE rating > 3 GROUP BY user_id"""
