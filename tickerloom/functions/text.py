"""Column expressions for text processing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(text: Column | str) -> Column:
    """Lower-case the text, then capitalise each letter that is not preceded by a letter or digit.

    Spark's `initcap` treats only spaces as word boundaries and would turn "OIL&GAS" into "Oil&gas".
    """
    tokens = F.regexp_extract_all(
        F.lower(text), F.lit(r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"), 0
    )

    def capitalise(token: Column) -> Column:
        capitalised = F.concat(
            F.upper(F.substring(token, 1, 1)), F.substr(token, F.lit(2))
        )
        return F.when(token.rlike(r"^\p{L}"), capitalised).otherwise(token)

    return F.array_join(F.transform(tokens, capitalise), "")


def ascii_words(text: Column | str) -> Column:
    """Tokenise the text into sequences of consecutive ASCII letters, preserving case."""
    return F.regexp_extract_all(text, F.lit("[A-Za-z]+"), 0)
