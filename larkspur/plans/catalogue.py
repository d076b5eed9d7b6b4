"""Film catalogue: cleaning, profiling and rating analytics.

Three preparations of the raw catalogue feed everything else:

* ``cleaned``          - rows with an original title and a director (an empty
  string counts as present); missing genres and countries become ``未知``
  ("unknown") and a missing summary ``''``.  Null years are kept.
* ``analysis_base``    - the same drop, genres and countries filled, and rows
  without a year removed.  Feeds the analysis queries.
* ``comparison_base``  - the same drop and fill but null years kept: the base of
  the two "comparison" genre rankings.

Genre lists are split at every ``/`` without trimming, so a film counts once per
listed item (``剧情/爱情`` counts for both, ``a//b`` also for the genre ``''``).
Averages are rounded exactly (see ``larkspur.functions.numbers``).  Every
ranking breaks ties on a unique column so that results are reproducible.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.alike import most_alike
from larkspur.operators.cleaning import (
    drop_missing,
    fill_defaults,
    keep_at_least,
    keep_between,
    keep_not_null,
    usable,
)
from larkspur.operators.grouping import having_min_count, rating_stats, split_explode, usable_stats
from larkspur.operators.keyed_store import latest_per_key
from larkspur.operators.link_scores import link_scores
from larkspur.operators.near_titles import one_edit_apart
from larkspur.operators.profiling import (
    cleaning_audit,
    describe_numeric,
    missing_flags as flag_missing,
    missing_profile,
    schema_report,
)
from larkspur.operators.ranking import number_rows, top_k, top_n_per_group

UNKNOWN = "未知"  # fill value for a missing genre or country list ("unknown")
REQUIRED = ("original_title", "directors")
DESCRIBED = ("rating_score", "rating_count", "year", "collect_count")
ANALYSIS_DEFAULTS = {"genres": UNKNOWN, "countries": UNKNOWN}
CLEANING_DEFAULTS = {"genres": UNKNOWN, "countries": UNKNOWN, "summary": ""}


# -- preparations -------------------------------------------------------------

def cleaned(films: DataFrame) -> DataFrame:
    """Rows with original title and director; genres, countries, summary filled."""
    return fill_defaults(drop_missing(films, REQUIRED), CLEANING_DEFAULTS)


def analysis_base(films: DataFrame) -> DataFrame:
    """Rows with original title, director and year; genres and countries filled."""
    return keep_not_null(fill_defaults(drop_missing(films, REQUIRED), ANALYSIS_DEFAULTS), "year")


def comparison_base(films: DataFrame) -> DataFrame:
    """Rows with original title and director, null years kept; genres filled."""
    return fill_defaults(drop_missing(films, REQUIRED), ANALYSIS_DEFAULTS)


def genre_pairs(base: DataFrame, keep: tuple[str, ...] = ("rating_score",)) -> DataFrame:
    """One (film row, genre item) pair per listed genre."""
    return split_explode(base, "genres", "genre", keep=keep)


# -- genre and country rankings -----------------------------------------------

def _best_by_rating(stats: DataFrame, key: str, k: int) -> DataFrame:
    # NaN sorts above every number, so a descending sort puts it first.
    return top_k(stats, [F.col("avg_rating").desc_nulls_last(), F.col(key).asc()], k)


def genre_stats_full(films: DataFrame) -> DataFrame:
    """Film count and rounded mean rating for every genre (analysis base)."""
    return rating_stats(genre_pairs(analysis_base(films)), ["genre"], "rating_score")


def genres_min_count(films: DataFrame, min_count: int = 10) -> DataFrame:
    """Genres with at least ``min_count`` films, with count and rounded mean."""
    return having_min_count(genre_stats_full(films), "movie_count", min_count)


def genre_ratings(films: DataFrame, min_count: int = 10, k: int = 15) -> DataFrame:
    """The ``k`` best-rated genres among those with at least ``min_count`` films."""
    return _best_by_rating(genres_min_count(films, min_count), "genre", k)


def genre_ratings_all_years(films: DataFrame, min_count: int = 10, k: int = 15) -> DataFrame:
    """``genre_ratings`` over the comparison base, which keeps films without a year."""
    stats = rating_stats(genre_pairs(comparison_base(films)), ["genre"], "rating_score")
    return _best_by_rating(having_min_count(stats, "movie_count", min_count), "genre", k)


def genre_rated_stats(films: DataFrame) -> DataFrame:
    """Per genre (comparison base): number of usable ratings and their exact mean."""
    return usable_stats(genre_pairs(comparison_base(films)), ["genre"], "rating_score")


def genre_ratings_rated_only(films: DataFrame, min_count: int = 10, k: int = 15) -> DataFrame:
    """Genres with at least ``min_count`` usable ratings, ranked by the unrounded
    mean; the reported mean is rounded half to even."""
    stats = usable_stats(genre_pairs(comparison_base(films)), ["genre"], "rating_score",
                         count_name="movie_count", mean_name="_mean",
                         rounded_name="avg_rating")
    best = top_k(having_min_count(stats, "movie_count", min_count),
                 [F.col("_mean").desc_nulls_last(), F.col("genre").asc()], k)
    return best.select("genre", "movie_count", "avg_rating")


def genre_year_stats(films: DataFrame, lo: int = 1990, hi: int = 2025) -> DataFrame:
    """Film count and rounded mean rating per (genre, year) for years lo..hi."""
    base = keep_between(analysis_base(films), "year", lo, hi)
    pairs = genre_pairs(base, keep=("year", "rating_score"))
    return rating_stats(pairs, ["genre", "year"], "rating_score").select(
        "genre", "year", "movie_count", "avg_rating")


def country_ratings(films: DataFrame, min_count: int = 10, k: int = 15) -> DataFrame:
    """The ``k`` best-rated country lists (never split) with at least ``min_count`` films."""
    stats = rating_stats(analysis_base(films), ["countries"], "rating_score")
    return _best_by_rating(having_min_count(stats, "movie_count", min_count), "countries", k)


def rating_quantiles(films: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the usable ratings of each genre.

    ``percentile_approx`` keeps a mergeable quantile sketch per genre, so a genre
    holding a third of all films is summarised on every partition before the
    shuffle.  The rank error is at most ``1 / accuracy`` of the genre's count.
    """
    pairs = genre_pairs(analysis_base(films)).where(usable(F.col("rating_score")))
    q = F.percentile_approx("rating_score", [0.25, 0.5, 0.75], accuracy)
    return (pairs.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("rated_count"), q.alias("_q"))
            .select("genre", "rated_count", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


def rating_histogram(films: DataFrame) -> DataFrame:
    """Films per genre and whole-point rating bucket (``floor(rating)``, 0-10).

    Over the analysis base's (film row, genre) pairs with a usable rating.
    """
    pairs = genre_pairs(analysis_base(films)).where(usable(F.col("rating_score")))
    return (pairs.groupBy("genre", F.floor("rating_score").cast("int").alias("rating_bucket"))
            .agg(F.count(F.lit(1)).alias("movie_count")))


# -- rankings of films ------------------------------------------------------------

def most_rated(films: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` analysis-base rows with the most ratings (null counts last)."""
    best = top_k(analysis_base(films),
                 [F.col("rating_count").desc_nulls_last(), F.col("film_id").asc(),
                  F.col("title").asc(), F.col("year").asc(), F.col("rating_score").asc()], k)
    return best.select("title", "year", "rating_score", "rating_count")


def yearly_trend(films: DataFrame, lo: int = 1990, hi: int = 2025) -> DataFrame:
    """Film count and rounded mean rating per year lo..hi, ascending by year."""
    base = keep_between(analysis_base(films), "year", lo, hi)
    return rating_stats(base, ["year"], "rating_score").orderBy("year")


def top_rated_per_year(films: DataFrame, lo: int = 2015, hi: int = 2020,
                       min_votes: int = 10_000, n: int = 3) -> DataFrame:
    """The ``n`` best-rated films per year lo..hi among those with ``min_votes``.

    Both filters apply before ranking; sorted by year, then rank.
    """
    base = keep_at_least(keep_between(analysis_base(films), "year", lo, hi),
                         "rating_count", min_votes)
    ranked = top_n_per_group(base, ["year"], [F.col("rating_score").desc_nulls_last(),
                                              F.col("film_id").asc(), F.col("rating_count").asc(),
                                              F.col("title").asc()], n)
    return (ranked.select("year", "title", "rating_score", "rating_count", "rank")
            .orderBy("year", "rank"))


def rating_rank_per_year(films: DataFrame) -> DataFrame:
    """Every analysis-base film numbered within its year by rating, best first."""
    base = analysis_base(films).select("year", "film_id", "title", "rating_score")
    ranked = number_rows(base, ["year"], [F.col("rating_score").desc_nulls_last(),
                                          F.col("film_id").asc(), F.col("title").asc()],
                         out="rank")
    return ranked.select("year", "film_id", "title", "rating_score",
                         F.col("rank").cast("int").alias("rank"))


def top_films_per_genre(films: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most-rated (film row, genre) pairs of each genre."""
    pairs = genre_pairs(analysis_base(films), keep=("film_id", "title", "rating_count"))
    ranked = top_n_per_group(pairs, ["genre"], [F.col("rating_count").desc_nulls_last(),
                                                F.col("film_id").asc(), F.col("title").asc()], n)
    return ranked.select("genre", "rank", "film_id", "title", "rating_count")


def catalogue_sorted(films: DataFrame) -> DataFrame:
    """All rows with their place in (year asc nulls first, rating desc, film_id)."""
    rows = films.select("film_id", "year", "rating_score", "rating_count")
    order = [F.col("year").asc_nulls_first(), F.col("rating_score").desc_nulls_last(),
             F.col("film_id").asc(), F.col("rating_count").asc()]
    return number_rows(rows, [], order, out="position").select(
        "position", "film_id", "year", "rating_score", "rating_count")


def genre_explode(films: DataFrame) -> DataFrame:
    """One row per listed genre of each film row, with its 1-based position."""
    return split_explode(films, "genres", "genre", position="position",
                         keep=("film_id",)).select("film_id", "position", "genre")


# -- cleaning and profiling ------------------------------------------------------

class CleaningReport(NamedTuple):
    """Everything the cleaning job reports, each as a DataFrame."""

    cleaned: DataFrame
    schema: DataFrame
    missing: DataFrame
    audit: DataFrame
    describe: DataFrame


def clean_catalogue(spark: SparkSession, films: DataFrame) -> CleaningReport:
    """Clean the catalogue and profile it: schema and missing values of the input,
    row counts of each step, and summary statistics of the output."""
    out = cleaned(films)
    return CleaningReport(
        cleaned=out,
        schema=schema_report(spark, films),
        missing=missing_profile(films),
        audit=cleaning_audit(films, REQUIRED),
        describe=describe_numeric(out, DESCRIBED),
    )


def catalogue_describe(films: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min, max of the cleaned catalogue's numbers."""
    return describe_numeric(drop_missing(films, REQUIRED), DESCRIBED)


def missing_flags(films: DataFrame) -> DataFrame:
    """Per row: which key fields are missing and how many of the ten are."""
    flags = {"missing_directors": "directors", "missing_genres": "genres",
             "missing_summary": "summary", "missing_year": "year",
             "missing_rating": "rating_score"}
    counted = [c for c in films.columns if c != "film_id"]
    return flag_missing(films, "film_id", flags, counted)


def drop_unrated_or_undirected(films: DataFrame) -> DataFrame:
    """Rows with a director (empty counts) and a rating that is neither null nor NaN."""
    return drop_missing(films, ["directors", "rating_score"])


def fill_missing_defaults(films: DataFrame) -> DataFrame:
    """Null genres and countries become ``未知``, a null summary ``''``."""
    return fill_defaults(films, CLEANING_DEFAULTS)


def preview(df: DataFrame, n: int = 5, order_by: tuple[str, ...] = ()) -> DataFrame:
    """The first ``n`` rows (in ``order_by`` order when given), values untruncated."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


# -- one row per film ------------------------------------------------------------

def current_catalogue(films: DataFrame) -> DataFrame:
    """The latest scrape of every film, as one whole row.

    Rating counts only grow, so the highest is the latest, then the highest collect
    count; the other columns settle ties to make reruns agree.
    """
    order = ("rating_count", "collect_count", "rating_score", "year", "title", "original_title",
             "directors", "genres", "countries", "summary")
    return latest_per_key(films, "film_id", order, [c for c in films.columns if c != "film_id"]).select(*films.columns)


def _finite_rating() -> Column:
    return F.when(F.abs("rating_score") < F.lit(float("inf")), F.col("rating_score"))


def rating_estimates(films: DataFrame, prior: float = 5.0, without_ratings: float = 5.0) -> DataFrame:
    """An estimated rating for every film, from other films' ratings only.

    The estimate is the mean over the film's genres of what other films of the genre
    are rated, each drawn to the mean of all other films as if ``prior`` ratings of the
    genre lay there.  ``without_ratings`` is returned if no other film has a rating.
    """
    rating = _finite_rating()
    each = films.groupBy("film_id").agg(
        F.coalesce(F.sum(rating), F.lit(0.0)).alias("own"), F.count(rating).alias("own_n"),
        F.array_distinct(F.flatten(F.collect_set(F.split("genres", "/")))).alias("genres"))
    listed = each.select("film_id", "own", "own_n", F.explode_outer("genres").alias("genre"))
    genres = listed.groupBy("genre").agg(F.sum("own").alias("total"), F.sum("own_n").alias("n"))
    everything = films.agg(F.struct(F.coalesce(F.sum(rating), F.lit(0.0)).alias("total"),
                                    F.count(rating).alias("n"))).scalar()
    others = F.when(everything["n"] > F.col("own_n"),
                    (everything["total"] - F.col("own")) / (everything["n"] - F.col("own_n")))
    overall = F.coalesce(others, F.lit(without_ratings))
    in_genre = (F.col("total") - F.col("own") + prior * overall) / (F.col("n") - F.col("own_n") + prior)
    return (listed.join(genres, "genre", "left").groupBy("film_id")
            .agg(F.avg(F.coalesce(in_genre, overall)).alias("estimated_rating")))


def estimate_error(films: DataFrame, estimates: DataFrame) -> DataFrame:
    """Root mean square error of ``estimates`` over all rated rows, and that of their mean."""
    rated = films.select("film_id", _finite_rating().alias("rating")).where("rating is not null")
    return rated.join(estimates, "film_id").agg(
        F.count("*").alias("ratings"),
        F.sqrt(F.avg((F.col("estimated_rating") - F.col("rating")) ** 2)).alias("error"),
        F.stddev_pop("rating").alias("error_of_mean"))


def similar_films(films: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` films most like each film by director, genre and country.

    A shared feature counts more the fewer films have it: ln(films / films with it).
    Rows of one film count as one film with the features of all of them.
    """
    lists = {"director": F.split("directors", " / ", -1), "genre": F.split("genres", "/", -1),
             "country": F.array("countries")}
    named = F.array(*(F.struct(F.lit(kind).alias("kind"), items.alias("names")) for kind, items in lists.items()))
    features = (films.select("film_id", F.inline(named)).select("film_id", "kind", F.explode("names").alias("name"))
                .where("name <> ''").select("film_id", F.xxhash64("kind", "name").alias("feature")).distinct())
    total = films.agg(F.count_distinct("film_id")).scalar()
    weights = features.groupBy("feature").agg(F.count("*").alias("films")).withColumn(
        "weight", F.ln(total / F.col("films")))
    return most_alike(features.join(weights, "feature"), "film_id", n)


def similar_titles(films: DataFrame, least_length: int = 3) -> DataFrame:
    """Films of the same year whose titles are equal (distance 0) or one edit apart (1).

    Rows that share a ``film_id`` are one film with all their titles and years.  Only
    titles of ``least_length`` characters or more are compared for edits.
    """
    titled = films.where(F.col("year").isNotNull() & (F.col("title") != "")).select("film_id", "year", "title").distinct()
    other = titled.withColumnRenamed("film_id", "other_id")
    same = titled.join(other, ["year", "title"]).where("film_id < other_id").select("film_id", "other_id", F.lit(0).alias("distance"))
    edited = (one_edit_apart(titled.select("year", "title").distinct(), "year", "title", least_length)
              .join(titled.withColumnRenamed("title", "a"), ["year", "a"])
              .join(other.withColumnRenamed("title", "b"), ["year", "b"]).where("film_id <> other_id")
              .select(F.least("film_id", "other_id").alias("film_id"), F.greatest("film_id", "other_id").alias("other_id"),
                      F.lit(1).alias("distance")))
    return same.union(edited).groupBy("film_id", "other_id").agg(F.min("distance").alias("distance"))


def director_rank(films: DataFrame) -> DataFrame:
    """How central each director is among those who direct films together.

    Rows that share a ``film_id`` are one film with the directors of all of them.
    """
    directed = split_explode(films, "directors", "director", sep=" / ", keep=["film_id"])
    return link_scores(directed.where("director <> ''"), "film_id", "director")
