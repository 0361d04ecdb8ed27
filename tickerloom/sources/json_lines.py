"""Read and write JSON Lines files, the interchange format for bulk loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.functions.json_values import strict_date, strict_timestamp
from tickerloom.operators.rows import with_column_no_pushdown
from tickerloom.session import new_scratch_path
from tickerloom.sources.documents import parse_body

STRING_PARSERS = {"date": strict_date, "timestamp_ntz": strict_timestamp}
# Gzip files are not splittable, so write large inputs as multiple files to allow parallel reads.
LINES_PER_FILE = 25_000


def stage_json_lines(df: DataFrame) -> str:
    """Write `df` as gzipped JSON Lines to a new directory in shared storage and return its path."""
    staging_dir = new_scratch_path(df.sparkSession, "bulk")
    writer = df.write.options(compression="gzip", maxRecordsPerFile=LINES_PER_FILE)
    writer.options(
        dateFormat="yyyy-MM-dd", timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).json(staging_dir)
    return staging_dir


def read_json_lines(
    spark: SparkSession, path: str, schema: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read JSON Lines files by column name, failing the job on a malformed line or a missing `required` field.

    Each non-blank line must be exactly one object whose fields match `schema`. This is stricter than Spark's JSON
    reader, which ignores content after a line's first object and accepts "2021" or "2021-04-01 junk" as a date.
    """
    dtypes = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    raw_schema = ", ".join(
        f"{name} {'string' if dtype in STRING_PARSERS else dtype}"
        for name, dtype in dtypes.items()
    )
    casts = {
        name: STRING_PARSERS[dtype](f"line.{name}")
        for name, dtype in dtypes.items()
        if dtype in STRING_PARSERS
    }
    error_conditions = [
        "line IS NULL",
        *(
            f"line.{name} IS NOT NULL AND {expr} IS NULL"
            for name, expr in casts.items()
        ),
    ]

    raw_df = spark.read.text(path).toDF("body").where(r"body RLIKE r'\S'")
    parsed_df = with_column_no_pushdown(
        raw_df, "line", parse_body(raw_schema, "document")
    )
    typed_df = failing_if(
        parsed_df, " OR ".join(error_conditions), "A line is unreadable"
    ).selectExpr(*(f"{casts.get(name, f'line.{name}')} AS {name}" for name in dtypes))
    missing_required = " OR ".join(f"{name} IS NULL" for name in required) or "false"
    return failing_if(
        typed_df,
        missing_required,
        f"A line lacks one of the required fields {', '.join(required)}",
    )


def failing_if(df: DataFrame, condition: str, message: str) -> DataFrame:
    """Add a lazy assertion that fails the job with `message` if any row matches the SQL `condition`."""
    return df.where(f"IF({condition}, raise_error('{message}'), true)")


def truncate_strings(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Truncate string columns to their maximum length in code points, flagging affected rows in `was_cut`."""
    too_long = (
        " OR ".join(
            f"length({name}) > {max_length}" for name, max_length in max_lengths.items()
        )
        or "false"
    )
    truncated_columns = {
        name: F.substring(name, 1, max_length)
        for name, max_length in max_lengths.items()
    }
    return df.withColumn("was_cut", F.expr(f"coalesce({too_long}, false)")).withColumns(
        truncated_columns
    )
