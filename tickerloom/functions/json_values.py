"""SQL expressions for strict parsing of JSON values. Conversions return null unless the format matches exactly.

Spark's casts are lenient: they accept " 12", "1e3", "NaN" and "2021-4", and `from_json` coerces any JSON value into
a STRING field. Feed schemas therefore declare leaf fields as VARIANT, which preserves the JSON type, and convert them
with these helpers.
"""

from __future__ import annotations

# Formats that providers use for dates, timestamps and numbers inside JSON strings.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"
UTC_TIMESTAMP_PATTERN = f"{DATE_PATTERN}T{TIME_PATTERN}Z"
INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"
MAX_DECIMAL_LITERAL = f"{2**63}D"


def json_string(variant: str) -> str:
    """Extract a JSON string from a VARIANT. Relies on strings being the only JSON type that can be cast to binary."""
    return f"CAST(try_variant_get({variant}, '$', 'binary') AS string)"


def json_number(variant: str) -> str:
    """Extract a JSON number from a VARIANT as a double."""
    return f"IF(schema_of_variant({variant}) IN ('STRING', 'BOOLEAN'), NULL, try_variant_get({variant}, '$', 'double'))"


def is_absent(variant: str) -> str:
    """Check whether a VARIANT field is missing or a JSON null."""
    return f"({variant} IS NULL OR is_variant_null({variant}))"


def are_optional_strings(*variants: str) -> str:
    """Check whether every VARIANT field is missing, null or a JSON string."""
    return " AND ".join(
        f"({is_absent(variant)} OR schema_of_variant({variant}) = 'STRING')"
        for variant in variants
    )


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    return rf"{text} RLIKE r'\A{pattern}\z'"


def strict_date(text: str) -> str:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return f"CASE WHEN {matches(text, DATE_PATTERN)} THEN try_cast({text} AS date) END"


def strict_timestamp(text: str) -> str:
    """Parse a valid UTC timestamp in YYYY-MM-DDThh:mm:ss format.

    A space may replace the T. Fractional seconds and the Z suffix are optional.
    """
    return f"CASE WHEN {matches(text, f'{DATE_PATTERN}[T ]{TIME_PATTERN}Z?')} THEN try_cast({text} AS timestamp_ntz) END"


def strict_utc_date(text: str) -> str:
    """Extract the date from a valid UTC timestamp in YYYY-MM-DDThh:mm:ssZ format; fractional seconds are optional."""
    return f"CASE WHEN {matches(text, UTC_TIMESTAMP_PATTERN)} THEN try_cast(left({text}, 10) AS date) END"


def is_decimal(text: str) -> str:
    """Check whether the string is a plain decimal (optional minus sign and fraction) in the 64-bit integer range."""
    return f"({matches(text, DECIMAL_PATTERN)} AND abs(try_cast({text} AS double)) <= {MAX_DECIMAL_LITERAL})"
