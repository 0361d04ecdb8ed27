"""DuckDB SQL parsers for the four feeds, used to build the reference queries that tests compare jobs against.

The `*_FILES_SQL` queries add a `well_formed` flag to each file; the others return the entries of well-formed files.
"""


def _is_json_null(expr: str) -> str:
    return f"coalesce(json_type({expr}), 'NULL') = 'NULL'"


def _is_null_or_type(expr: str, json_type: str) -> str:
    return f"coalesce(json_type({expr}), 'NULL') IN ('NULL', '{json_type}')"


def _json_string(expr: str) -> str:
    return f"(CASE WHEN json_type({expr}) = 'VARCHAR' THEN ({expr}) ->> '$' END)"


def _is_date(text: str) -> str:
    return rf"(regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND try_cast({text} AS DATE) >= DATE '0001-01-01')"


def _is_number(text: str, fraction: str = r"(\.\d+)?") -> str:
    integer_part = f"try_cast(split_part({text}, '.', 1) AS BIGINT)"
    return rf"(regexp_full_match({text}, '-?\d+{fraction}') AND {integer_part} IS NOT NULL)"


def _unnest_object(expr: str) -> str:
    return f"unnest(map_entries(CASE WHEN json_type({expr}) = 'OBJECT' THEN ({expr})::MAP(VARCHAR, JSON) END))"


def _array_elements(expr: str) -> str:
    return f"json_extract({expr}, '$[*]')"


def _with_well_formed_flag(files_sql: str, schema_valid: str, entries_sql: str) -> str:
    entries_valid = (
        f"file_id NOT IN (SELECT file_id FROM ({entries_sql}) WHERE sound IS NOT TRUE)"
    )
    return f"SELECT *, (doc IS NOT NULL AND {schema_valid} AND {entries_valid}) IS TRUE AS well_formed FROM ({files_sql})"


def _file_filter(files_sql: str, condition: str = "well_formed") -> str:
    return f"file_id IN (SELECT file_id FROM ({files_sql}) WHERE {condition})"


def documents(table: str) -> str:
    """Build a landing table query that adds the parsed body as `doc` and any API error status as `refusal`."""
    return f"""
        SELECT *,
               CASE WHEN NOT {_is_json_null("doc -> 'Information'")} THEN 'quota'
                    WHEN NOT {_is_json_null("doc -> 'Note'")} THEN 'rate_limit'
                    WHEN NOT {_is_json_null("doc -> 'Error Message'")} THEN 'invalid_request' END AS refusal
        FROM (SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS doc
              FROM {table})"""


def qualify_latest(key: str) -> str:
    """Build a QUALIFY clause that keeps the most recently fetched row per key."""
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC, file_id DESC) = 1"


IS_SNAPSHOT_SQL = r"regexp_matches(path, '_\d{4}-\d\d-\d\d\.json$')"

_QUOTES = f"""
    SELECT *, doc -> 'Time Series (Daily)' AS series,
           CASE WHEN {IS_SNAPSHOT_SQL} THEN 'prices' WHEN ends_with(path, '_metadata.json') THEN 'company'
                ELSE 'stray' END AS kind
    FROM ({documents("quote_files")})"""
_BAR_TEXTS = f"""
    SELECT *, {_is_date("day")} AND {" AND ".join(map(_is_number, "ohlc"))} AND {_is_number("v", "")} AS sound
    FROM (SELECT file_id, fetched_at, symbol, bar.key AS day,
                 {_json_string("bar.value -> '/1. open'")} AS o, {_json_string("bar.value -> '/2. high'")} AS h,
                 {_json_string("bar.value -> '/3. low'")} AS l, {_json_string("bar.value -> '/4. close'")} AS c,
                 {_json_string("bar.value -> '/5. volume'")} AS v
          FROM (SELECT file_id, fetched_at, symbol, {_unnest_object("series")} AS bar
                FROM ({_QUOTES}) WHERE kind = 'prices'))"""
QUOTE_FILES_SQL = _with_well_formed_flag(
    _QUOTES,
    f"""CASE kind WHEN 'prices' THEN {_is_null_or_type("series", "OBJECT")}
                  WHEN 'company' THEN {_json_string("doc -> 'Symbol'")} <> '' AND {_is_null_or_type("doc -> 'Name'", "VARCHAR")}
                                      AND {_is_null_or_type("doc -> 'Sector'", "VARCHAR")} END""",
    _BAR_TEXTS,
)
FILE_BARS_SQL = f"""
    SELECT file_id, fetched_at, symbol, try_cast(day AS DATE) AS date, try_cast(o AS DOUBLE) AS open_price,
           try_cast(h AS DOUBLE) AS high, try_cast(l AS DOUBLE) AS low, try_cast(c AS DOUBLE) AS close_price,
           try_cast(v AS BIGINT) AS volume
    FROM ({_BAR_TEXTS}) WHERE {_file_filter(QUOTE_FILES_SQL, "well_formed AND refusal IS NULL")}"""
FILE_COMPANIES_SQL = f"""
    SELECT file_id, fetched_at, doc ->> 'Symbol' AS symbol, coalesce(doc ->> 'Name', '') AS company_name,
           coalesce(doc ->> 'Sector', '') AS sector
    FROM ({QUOTE_FILES_SQL}) WHERE kind = 'company' AND well_formed AND refusal IS NULL"""

_CONCEPTS = f"""
    SELECT file_id, symbol, entry.key AS concept, entry.value AS content
    FROM (SELECT file_id, symbol, {_unnest_object("doc -> '/facts/us-gaap'")} AS entry FROM ({documents("filing_files")}))
    WHERE concept IN ('Revenues', 'NetIncomeLoss', 'EarningsPerShareDiluted', 'LongTermDebt', 'Assets')"""
_UNITS = f"""
    SELECT file_id, symbol, concept, entry.key AS unit, entry.value AS facts
    FROM (SELECT *, {_unnest_object("content -> 'units'")} AS entry FROM ({_CONCEPTS}))"""
_FACTS = f"""
    SELECT *, {_is_null_or_type("fact -> 'start'", "VARCHAR")} AND {_is_date(_json_string("fact -> 'end'"))}
              AND json_type(fact -> 'val') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND ({_is_json_null("fact -> 'filed'")} OR {_is_date(_json_string("fact -> 'filed'"))}) AS sound
    FROM (SELECT * EXCLUDE (facts), unnest({_array_elements("facts")}) AS fact FROM ({_UNITS}))
    WHERE (fact ->> 'form') IN ('10-K', '10-Q')"""
FILING_FILES_SQL = _with_well_formed_flag(
    documents("filing_files"),
    _is_null_or_type("doc -> 'facts'", "OBJECT")
    + " AND "
    + _is_null_or_type("doc -> '/facts/us-gaap'", "OBJECT"),
    f"""SELECT file_id, sound FROM ({_FACTS})
        UNION ALL SELECT file_id, {_is_null_or_type("facts", "ARRAY")} FROM ({_UNITS})
        UNION ALL SELECT file_id, {_is_null_or_type("content", "OBJECT")} AND {_is_null_or_type("content -> 'units'", "OBJECT")}
                  FROM ({_CONCEPTS})""",
)
FILE_FACTS_SQL = f"""
    SELECT file_id, symbol, concept, unit, fact ->> 'start' AS period_start,
           try_cast(fact ->> 'end' AS DATE) AS period_end_date, fact ->> 'form' AS form_type,
           try_cast(fact ->> 'val' AS DOUBLE) AS value, try_cast(fact ->> 'filed' AS DATE) AS filed_date
    FROM ({_FACTS}) WHERE {_file_filter(FILING_FILES_SQL)}"""

_OBSERVATIONS = f"""
    SELECT *, {_json_string("entry -> 'date'")} AS day, {_json_string("entry -> 'value'")} AS written,
           {_is_date("day")} AND (written = '.' OR {_is_number("written")}) AS sound
    FROM (SELECT file_id, fetched_at, series_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
          FROM (SELECT *, {_array_elements("doc -> 'observations'")} AS entries FROM ({documents("macro_files")})))"""
MACRO_FILES_SQL = _with_well_formed_flag(
    documents("macro_files"),
    _is_null_or_type("doc -> 'observations'", "ARRAY"),
    _OBSERVATIONS,
)
FILE_OBSERVATIONS_SQL = f"""
    SELECT file_id, fetched_at, series_id, try_cast(day AS DATE) AS date, try_cast(written AS DOUBLE) AS value
    FROM ({_OBSERVATIONS}) WHERE written <> '.' AND {_file_filter(MACRO_FILES_SQL)}
    QUALIFY row_number() OVER (PARTITION BY file_id, day ORDER BY place) = 1"""

_ARTICLE_TEXTS = " AND ".join(
    _is_null_or_type(f"entry -> '{field}'", "VARCHAR")
    for field in ("title", "publishedAt", "url", "/source/name")
)
_ARTICLES = f"""
    SELECT *, json_type(entry) = 'OBJECT' AND {_is_null_or_type("entry -> 'source'", "OBJECT")} AND {_ARTICLE_TEXTS} AS sound
    FROM (SELECT file_id, fetched_at, symbol, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
          FROM (SELECT *, {_array_elements("doc -> 'articles'")} AS entries FROM ({documents("news_files")})))"""
NEWS_FILES_SQL = _with_well_formed_flag(
    documents("news_files"), _is_null_or_type("doc -> 'articles'", "ARRAY"), _ARTICLES
)
USABLE_ARTICLES_SQL = rf"""
    SELECT file_id, fetched_at, place, symbol, entry ->> 'url' AS url, entry ->> 'title' AS headline,
           entry ->> '/source/name' AS source, try_cast(left(entry ->> 'publishedAt', 10) AS DATE) AS date
    FROM ({_ARTICLES})
    WHERE url IS NOT NULL AND headline NOT IN ('', '[Removed]') AND {_file_filter(NEWS_FILES_SQL)}
      AND {_is_date("left(entry ->> 'publishedAt', 10)")}
      AND regexp_full_match(substr(entry ->> 'publishedAt', 11), 'T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z')"""

LAST_LINES_SQL = """
    SELECT * EXCLUDE (line_id, staged_at) FROM staging_stock_prices
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY staged_at DESC, line_id DESC) = 1"""
