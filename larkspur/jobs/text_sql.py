"""Reference SQL (DuckDB dialect) stating what each text query returns.

Words are matched with the same pattern as ``larkspur.functions.text``, which
RE2 and Java regex read alike.
"""

from larkspur.functions.text import WORD_PATTERN

_WORDS = f"""
WITH tokens AS (
  SELECT line_id, source, regexp_extract_all(line, '{WORD_PATTERN}') AS words FROM text_lines),
occurrences AS (
  SELECT line_id, source, unnest(generate_series(1, len(words))) AS position,
         unnest(words) AS word FROM tokens)
"""

TOKENIZE_LINES = _WORDS + """
SELECT line_id, CAST(position AS INTEGER) AS position, word FROM occurrences
"""

WORD_COUNT = _WORDS + "SELECT word, count(*) AS word_count FROM occurrences GROUP BY word"

STREAMING_WORD_COUNT = WORD_COUNT

TOP_WORDS = _WORDS + """
SELECT word, count(*) AS word_count FROM occurrences GROUP BY word
ORDER BY word_count DESC, word LIMIT 10
"""

TOP_WORDS_PER_SOURCE = _WORDS + """
, counts AS (SELECT source, word, count(*) AS word_count FROM occurrences GROUP BY source, word),
ranked AS (SELECT source, CAST(row_number() OVER (PARTITION BY source
                  ORDER BY word_count DESC, word) AS INTEGER) AS rank, word, word_count
           FROM counts)
SELECT * FROM ranked WHERE rank <= 3
"""

SOURCE_KEYWORDS = _WORDS + """
, counts AS (SELECT source, word, count(*) AS word_count FROM occurrences GROUP BY source, word),
spread AS (SELECT word, count(*) AS source_count FROM counts GROUP BY word),
scored AS (
  SELECT source, word, word_count, source_count,
         word_count * ln((SELECT count(DISTINCT source) FROM counts) / source_count) AS score
  FROM counts JOIN spread USING (word))
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, word_count, source_count, score
FROM scored QUALIFY rank <= 10
"""

TEXT_SOURCE_STATS = f"""
WITH tokens AS (
  SELECT source, coalesce(regexp_extract_all(line, '{WORD_PATTERN}'), []) AS words
  FROM text_lines),
per_line AS (
  SELECT source, count(*) AS lines, count(*) FILTER (WHERE len(words) = 0) AS blank_lines,
         CAST(sum(len(words)) AS BIGINT) AS words
  FROM tokens GROUP BY source),
vocabulary AS (
  SELECT source, count(DISTINCT word) AS distinct_words
  FROM (SELECT source, unnest(words) AS word FROM tokens) GROUP BY source)
SELECT p.source, lines, blank_lines, words, coalesce(distinct_words, 0) AS distinct_words
FROM per_line p LEFT JOIN vocabulary v ON p.source = v.source
"""

TEXT_LINES_LOAD = r"""
SELECT coalesce(regexp_replace(line, '\r$', ''), '') AS line FROM text_lines
"""

REFERENCE_SQL = {
    "top_words": TOP_WORDS,
    "word_count": WORD_COUNT,
    "tokenize_lines": TOKENIZE_LINES,
    "text_lines_load": TEXT_LINES_LOAD,
    "streaming_word_count": STREAMING_WORD_COUNT,
    "top_words_per_source": TOP_WORDS_PER_SOURCE,
    "source_keywords": SOURCE_KEYWORDS,
    "text_source_stats": TEXT_SOURCE_STATS,
}
