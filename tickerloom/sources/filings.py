"""Parser for the filings feed, which contains all of a company's reported facts, nested by concept and unit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.json_values import (
    is_absent,
    json_number,
    json_string,
    strict_date,
)
from tickerloom.operators.rows import first_row_per_key
from tickerloom.sources.documents import ACCEPTED, explode_entries, validate_entries
from tickerloom.sources.landing import get_latest_valid_files

# Tracked US-GAAP concepts mapped to warehouse metric names, followed by the annual and quarterly form types.
METRICS = {
    "Revenues": "revenue",
    "NetIncomeLoss": "net_income",
    "EarningsPerShareDiluted": "eps_diluted",
    "LongTermDebt": "long_term_debt",
    "Assets": "total_assets",
}
FORMS = ("10-K", "10-Q")

CONCEPT_TO_METRIC_SQL = (
    f"map_from_arrays(array{tuple(METRICS)}, array{tuple(METRICS.values())})[concept]"
)

# The schema lists only the tracked concepts, so the parser skips the hundreds of others. Facts stay VARIANT until
# their form type is known, because facts from other forms may have any structure.
_CONCEPT_SCHEMAS = ", ".join(
    f"{concept} struct<units map<string, array<variant>>>" for concept in METRICS
)
FILING_SCHEMA = f"facts struct<`us-gaap` struct<{_CONCEPT_SCHEMAS}>>"
FACT_SCHEMA = (
    "struct<start variant, end variant, val variant, form string, filed variant>"
)

_CONCEPTS = ", ".join(
    f"struct('{name}' AS name, document.facts.`us-gaap`.{name}.units AS units)"
    for name in METRICS
)
_REPORTED_FACTS = f"""
    flatten(transform(array({_CONCEPTS}), concept ->
        flatten(transform(coalesce(map_entries(concept.units), array()), unit ->
            transform(
                filter(coalesce(try_cast(unit.value AS array<{FACT_SCHEMA}>), array()), fact -> fact.form IN {FORMS}),
                fact -> struct(
                    concept.name AS concept,
                    unit.key AS unit,
                    fact.form AS form,
                    {json_string("fact.start")} AS start,
                    {json_string("fact.end")} AS end,
                    {json_string("fact.filed")} AS filed,
                    {json_number("fact.val")} AS value,
                    {is_absent("fact.start")} AS no_start,
                    {is_absent("fact.filed")} AS not_filed))))))"""
_FACTS = f"""
    transform({_REPORTED_FACTS}, fact ->
        CASE WHEN fact.value IS NOT NULL
              AND {strict_date("fact.end")} IS NOT NULL
              AND (fact.no_start OR fact.start IS NOT NULL)
              AND (fact.not_filed OR {strict_date("fact.filed")} IS NOT NULL)
        THEN struct(
            fact.concept AS concept,
            fact.unit AS unit,
            fact.start AS period_start,
            date(fact.end) AS period_end_date,
            fact.form AS form_type,
            fact.value AS value,
            date(fact.filed) AS filed_date)
        END)"""


def screen_filing_files(files: DataFrame) -> DataFrame:
    """Validate filing files, adding `status` and the tracked concepts' annual and quarterly facts as `entries`."""
    return validate_entries(files, FILING_SCHEMA, _FACTS)


def extract_facts(validated_files: DataFrame) -> DataFrame:
    """Return one row per fact in the accepted files."""
    return explode_entries(validated_files, "symbol").drop("position")


def extract_latest_valid_facts(files: DataFrame) -> DataFrame:
    """Return the facts from each symbol's latest accepted file."""
    return extract_facts(
        get_latest_valid_files(files, "symbol", screen_filing_files, ACCEPTED)
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Build fundamentals rows from the latest filed fact per symbol, period and metric, to account for restatements.

    Null filing dates sort last. Ties are broken by form (annual first), then unit ascending, then value descending.
    """
    fundamentals = facts.selectExpr(
        "symbol",
        "period_end_date",
        "form_type",
        f"{CONCEPT_TO_METRIC_SQL} AS metric",
        "value",
        "unit",
        "filed_date",
    )
    order_by = [F.desc_nulls_last("filed_date"), "form_type", "unit", F.desc("value")]
    return first_row_per_key(
        fundamentals, ["symbol", "period_end_date", "metric"], order_by
    )
