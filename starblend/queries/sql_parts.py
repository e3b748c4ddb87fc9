"""Common table expressions (CTEs) shared by the jobs' SQL queries, in DuckDB dialect."""

IS_COMPLETE = """
    user_id IS NOT NULL AND parent_asin IS NOT NULL AND text IS NOT NULL
    AND rating IS NOT NULL AND NOT isnan(rating)"""

COMPLETE_CTE = f"complete AS (SELECT * FROM reviews WHERE {IS_COMPLETE})"

ARRIVALS_CTE = f"""arrivals AS (
    SELECT DISTINCT review_id, user_id, parent_asin, rating, text, reviewed_at, received_at
    FROM new_reviews WHERE {IS_COMPLETE})"""

TITLES_CTE = (
    "titles AS (SELECT parent_asin, min(title) AS title FROM product_meta GROUP BY 1)"
)

DISPLAY_TITLE = "coalesce(nullif(titles.title, ''), 'Unknown Product') AS product_title"

ENTITIES_CTE = """entities AS (
    SELECT 'user' AS kind, user_id AS id FROM complete
    UNION SELECT 'product', parent_asin FROM complete)"""

_WHITESPACE_CHARS = (
    r"\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

CLEANED_TEXT = f"""regexp_replace(
    lower(regexp_replace(coalesce(text, ''), '[^A-Za-z{_WHITESPACE_CHARS}]', '', 'g')),
    '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"""

TOKENIZED_CTE = rf"""tokenized AS (
    SELECT *, string_split(regexp_replace({CLEANED_TEXT}, '[\x09-\x0d]', ' ', 'g'), ' ') AS tokens
    FROM complete)"""

TERM_OCCURRENCES_CTE = f"""{COMPLETE_CTE}, {TOKENIZED_CTE}, uses AS (
    SELECT * FROM (SELECT review_id, parent_asin, rating, unnest(tokens) AS term FROM tokenized)
    WHERE term <> '' AND term NOT IN (SELECT lower(word) FROM stop_words))"""


def json_objects_cte(table: str) -> str:
    """Build a CTE that selects each line as ``doc``, or null if it is not a valid JSON object."""
    return f"""objects AS (
    SELECT line_id,
           CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END
           END AS doc
    FROM {table})"""
