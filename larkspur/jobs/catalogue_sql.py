"""Reference SQL (DuckDB dialect) stating what each catalogue query returns.

Each constant reads the raw ``films`` table by name; tests run it in DuckDB
and compare the result with the Spark job.  Rounded means use exact integer
arithmetic on micro-units, the same rule as ``larkspur.functions.numbers``.
"""

from larkspur.functions.text import WHITESPACE_CLASS
from larkspur.jobs.sql_fragments import exact_mean as _exact_mean
from larkspur.jobs.sql_fragments import rounded_mean as _rounded_mean

UNKNOWN = "未知"  # fill value for a missing genre or country list ("unknown")
_WS = WHITESPACE_CLASS


_COLUMNS = ("film_id, title, original_title, directors, genres, countries, summary, "
            "year, rating_score, rating_count, collect_count")
_KEPT = "original_title IS NOT NULL AND directors IS NOT NULL"
_FILLED = (f"film_id, title, original_title, directors, coalesce(genres, '{UNKNOWN}') AS genres, "
           f"coalesce(countries, '{UNKNOWN}') AS countries, summary, year, rating_score, "
           "rating_count, collect_count")
_BASE = f"SELECT {_FILLED} FROM films WHERE {_KEPT} AND year IS NOT NULL"
_COMPARISON_BASE = f"SELECT {_FILLED} FROM films WHERE {_KEPT}"
_PAIRS = ("SELECT *, unnest(string_split(genres, '/')) AS genre FROM base")

ANALYSIS_BASE = _BASE

CLEAN_CATALOGUE = (
    f"SELECT film_id, title, original_title, directors, coalesce(genres, '{UNKNOWN}') AS genres, "
    f"coalesce(countries, '{UNKNOWN}') AS countries, coalesce(summary, '') AS summary, year, "
    f"rating_score, rating_count, collect_count FROM films WHERE {_KEPT}"
)

GENRE_STATS_FULL = f"""
WITH base AS ({_BASE}), pairs AS ({_PAIRS})
SELECT genre, count(*) AS movie_count, {_rounded_mean('rating_score')} AS avg_rating
FROM pairs GROUP BY genre
"""

GENRES_MIN_COUNT = f"SELECT * FROM ({GENRE_STATS_FULL}) WHERE movie_count >= 10"

GENRE_RATINGS = f"""
SELECT * FROM ({GENRES_MIN_COUNT})
ORDER BY avg_rating DESC NULLS LAST, genre LIMIT 15
"""

GENRE_RATINGS_ALL_YEARS = f"""
WITH base AS ({_COMPARISON_BASE}), pairs AS ({_PAIRS}),
stats AS (SELECT genre, count(*) AS movie_count, {_rounded_mean('rating_score')} AS avg_rating
          FROM pairs GROUP BY genre)
SELECT * FROM stats WHERE movie_count >= 10
ORDER BY avg_rating DESC NULLS LAST, genre LIMIT 15
"""

_USABLE = "CASE WHEN NOT isnan(rating_score) THEN rating_score END"

GENRE_RATED_STATS = f"""
WITH base AS ({_COMPARISON_BASE}), pairs AS ({_PAIRS})
SELECT genre, count({_USABLE}) AS rated_count, {_exact_mean(_USABLE)} AS mean_rating
FROM pairs GROUP BY genre
"""

GENRE_RATINGS_RATED_ONLY = f"""
WITH base AS ({_COMPARISON_BASE}),
pairs AS (SELECT genre, {_USABLE} AS r FROM ({_PAIRS})),
stats AS (SELECT genre, count(r) AS movie_count, {_exact_mean('r')} AS mean,
                 {_rounded_mean('r', half_even=True)} AS avg_rating
          FROM pairs GROUP BY genre)
SELECT genre, movie_count, avg_rating FROM stats WHERE movie_count >= 10
ORDER BY mean DESC NULLS LAST, genre LIMIT 15
"""

GENRE_YEAR_STATS = f"""
WITH base AS ({_BASE} AND year BETWEEN 1990 AND 2025), pairs AS ({_PAIRS})
SELECT genre, year, count(*) AS movie_count, {_rounded_mean('rating_score')} AS avg_rating
FROM pairs GROUP BY genre, year
"""

COUNTRY_RATINGS = f"""
WITH base AS ({_BASE})
SELECT countries, count(*) AS movie_count, {_rounded_mean('rating_score')} AS avg_rating
FROM base GROUP BY countries HAVING count(*) >= 10
ORDER BY avg_rating DESC NULLS LAST, countries LIMIT 15
"""

RATING_HISTOGRAM = f"""
WITH base AS ({_BASE}), pairs AS ({_PAIRS})
SELECT genre, CAST(floor(rating_score) AS INTEGER) AS rating_bucket, count(*) AS movie_count
FROM pairs WHERE rating_score IS NOT NULL AND NOT isnan(rating_score)
GROUP BY 1, 2
"""

MOST_RATED = f"""
SELECT title, year, rating_score, rating_count FROM ({_BASE})
ORDER BY rating_count DESC NULLS LAST, film_id, title NULLS FIRST, year NULLS FIRST,
         rating_score NULLS FIRST LIMIT 20
"""

YEARLY_TREND = f"""
SELECT year, count(*) AS movie_count, {_rounded_mean('rating_score')} AS avg_rating
FROM ({_BASE}) WHERE year BETWEEN 1990 AND 2025 GROUP BY year ORDER BY year
"""

TOP_RATED_PER_YEAR = f"""
WITH ranked AS (
  SELECT year, title, rating_score, rating_count,
         CAST(row_number() OVER (PARTITION BY year ORDER BY rating_score DESC NULLS LAST,
              film_id, rating_count NULLS FIRST, title NULLS FIRST) AS INTEGER) AS rank
  FROM ({_BASE}) WHERE year BETWEEN 2015 AND 2020 AND rating_count >= 10000)
SELECT * FROM ranked WHERE rank <= 3 ORDER BY year, rank
"""

RATING_RANK_PER_YEAR = f"""
SELECT year, film_id, title, rating_score,
       CAST(row_number() OVER (PARTITION BY year ORDER BY rating_score DESC NULLS LAST,
            film_id, title NULLS FIRST) AS INTEGER) AS rank
FROM ({_BASE})
"""

TOP_FILMS_PER_GENRE = f"""
WITH base AS ({_BASE}), pairs AS ({_PAIRS}),
ranked AS (SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY
                  rating_count DESC NULLS LAST, film_id, title NULLS FIRST) AS INTEGER) AS rank,
                  film_id, title, rating_count FROM pairs)
SELECT * FROM ranked WHERE rank <= 3
"""

CATALOGUE_SORTED = """
SELECT row_number() OVER (ORDER BY year ASC NULLS FIRST, rating_score DESC NULLS LAST,
       film_id, rating_count NULLS FIRST) AS position, film_id, year, rating_score, rating_count
FROM films
"""

GENRE_EXPLODE = """
SELECT film_id, CAST(unnest(generate_series(1, len(string_split(genres, '/')))) AS INTEGER)
       AS position, unnest(string_split(genres, '/')) AS genre
FROM films WHERE genres IS NOT NULL
"""


def _missing(col: str, kind: str) -> str:
    if kind == "text":
        return (f"({col} IS NULL OR {col} = '' OR lower(regexp_replace({col}, "
                f"'^[{_WS}]+|[{_WS}]+$', '', 'g')) = 'nan')")
    if kind == "float":
        return f"({col} IS NULL OR isnan({col}))"
    return f"({col} IS NULL)"


_KINDS = [("film_id", "int"), ("title", "text"), ("original_title", "text"),
          ("directors", "text"), ("genres", "text"), ("countries", "text"),
          ("summary", "text"), ("year", "int"), ("rating_score", "float"),
          ("rating_count", "int"), ("collect_count", "int")]


def _pct(m: str, t: str) -> str:
    """100 * m / t rounded to one decimal, halves to even, exactly."""
    q, r = f"((1000 * {m}) // {t})", f"((1000 * {m}) % {t})"
    bump = f"(2 * {r} > {t} OR (2 * {r} = {t} AND {q} % 2 = 1))"
    return (f"CASE WHEN {t} = 0 THEN CAST(NULL AS DOUBLE) ELSE "
            f"CAST({q} + CASE WHEN {bump} THEN 1 ELSE 0 END AS DOUBLE) / 10.0 END")


CATALOGUE_MISSING_PROFILE = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {_missing(c, k)}) AS missing_count, count(*) AS total_rows, "
    f"{_pct(f'count(*) FILTER (WHERE {_missing(c, k)})', 'count(*)')} AS missing_pct FROM films"
    for i, (c, k) in enumerate(_KINDS)
)

MISSING_FLAGS = (
    "SELECT film_id, "
    + ", ".join(f"{_missing(c, k)} AS missing_{n}" for n, c, k in [
        ("directors", "directors", "text"), ("genres", "genres", "text"),
        ("summary", "summary", "text"), ("year", "year", "int"),
        ("rating", "rating_score", "float")])
    + ", CAST(" + " + ".join(f"CAST({_missing(c, k)} AS INTEGER)" for c, k in _KINDS[1:])
    + " AS INTEGER) AS missing_fields FROM films"
)

CATALOGUE_CLEANING_AUDIT = f"""
SELECT count(*) AS rows_before, count(*) FILTER (WHERE {_KEPT}) AS rows_after_drop,
       count(*) - count(*) FILTER (WHERE {_KEPT}) AS rows_dropped,
       count(*) FILTER (WHERE {_KEPT}) AS rows_after_fill
FROM films
"""

CATALOGUE_DESCRIBE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM films WHERE {_KEPT}"
    for c in ("rating_score", "rating_count", "year", "collect_count")
)

CATALOGUE_SCHEMA_REPORT = """
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, nullable FROM (VALUES
  (1, 'film_id', 'bigint', true), (2, 'title', 'string', true),
  (3, 'original_title', 'string', true), (4, 'directors', 'string', true),
  (5, 'genres', 'string', true), (6, 'countries', 'string', true),
  (7, 'summary', 'string', true), (8, 'year', 'int', true),
  (9, 'rating_score', 'double', true), (10, 'rating_count', 'bigint', true),
  (11, 'collect_count', 'bigint', true)) AS t(position, column_name, data_type, nullable)
"""

CATALOGUE_PREVIEW = f"""
SELECT {_COLUMNS} FROM films
ORDER BY film_id, rating_count NULLS FIRST, collect_count NULLS FIRST LIMIT 5
"""

CATALOGUE_CSV_ROUNDTRIP = (
    "SELECT film_id, nullif(title, '') AS title, nullif(original_title, '') AS original_title, "
    "nullif(directors, '') AS directors, nullif(genres, '') AS genres, "
    "nullif(countries, '') AS countries, nullif(summary, '') AS summary, year, rating_score, "
    "rating_count, collect_count FROM films"
)

DROP_UNRATED_OR_UNDIRECTED = (
    f"SELECT {_COLUMNS} FROM films WHERE directors IS NOT NULL "
    "AND rating_score IS NOT NULL AND NOT isnan(rating_score)"
)

FILL_MISSING_DEFAULTS = (
    f"SELECT film_id, title, original_title, directors, coalesce(genres, '{UNKNOWN}') AS genres, "
    f"coalesce(countries, '{UNKNOWN}') AS countries, coalesce(summary, '') AS summary, year, "
    "rating_score, rating_count, collect_count FROM films"
)

FILMS_IN_YEAR_RANGE = f"SELECT {_COLUMNS} FROM films WHERE year BETWEEN 1990 AND 2025"

FILMS_MIN_VOTES = f"SELECT {_COLUMNS} FROM films WHERE rating_count >= 10000"

FILM_ROW_COUNT = """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE year BETWEEN 2015 AND 2020) AS matching_rows
FROM films
"""

# Rows that tie in both counts are told apart by their other columns.
CURRENT_CATALOGUE = f"""
SELECT {_COLUMNS} FROM films
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY
  rating_count DESC NULLS LAST, collect_count DESC NULLS LAST, rating_score DESC NULLS LAST,
  year DESC NULLS LAST, title DESC NULLS LAST, original_title DESC NULLS LAST, directors DESC NULLS LAST,
  genres DESC NULLS LAST, countries DESC NULLS LAST, summary DESC NULLS LAST) = 1
"""

REFERENCE_SQL = {
    "current_catalogue": CURRENT_CATALOGUE,
    "clean_catalogue": CLEAN_CATALOGUE,
    "analysis_base": ANALYSIS_BASE,
    "genre_ratings": GENRE_RATINGS,
    "most_rated": MOST_RATED,
    "yearly_trend": YEARLY_TREND,
    "top_rated_per_year": TOP_RATED_PER_YEAR,
    "genre_ratings_all_years": GENRE_RATINGS_ALL_YEARS,
    "genre_ratings_rated_only": GENRE_RATINGS_RATED_ONLY,
    "genre_explode": GENRE_EXPLODE,
    "genre_stats_full": GENRE_STATS_FULL,
    "genre_rated_stats": GENRE_RATED_STATS,
    "rating_rank_per_year": RATING_RANK_PER_YEAR,
    "top_films_per_genre": TOP_FILMS_PER_GENRE,
    "catalogue_sorted": CATALOGUE_SORTED,
    "genre_year_stats": GENRE_YEAR_STATS,
    "country_ratings": COUNTRY_RATINGS,
    "genres_min_count": GENRES_MIN_COUNT,
    "rating_histogram": RATING_HISTOGRAM,
    "catalogue_missing_profile": CATALOGUE_MISSING_PROFILE,
    "catalogue_cleaning_audit": CATALOGUE_CLEANING_AUDIT,
    "catalogue_describe": CATALOGUE_DESCRIBE,
    "catalogue_schema_report": CATALOGUE_SCHEMA_REPORT,
    "catalogue_preview": CATALOGUE_PREVIEW,
    "catalogue_csv_roundtrip": CATALOGUE_CSV_ROUNDTRIP,
    "drop_unrated_or_undirected": DROP_UNRATED_OR_UNDIRECTED,
    "fill_missing_defaults": FILL_MISSING_DEFAULTS,
    "missing_flags": MISSING_FLAGS,
    "films_in_year_range": FILMS_IN_YEAR_RANGE,
    "films_min_votes": FILMS_MIN_VOTES,
    "film_row_count": FILM_ROW_COUNT,
}
