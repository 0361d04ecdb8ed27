import duckdb

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tickerloom.llm.crosscheck import SHARED_LINES_SQL
from tickerloom.llm.line_dedup import drop_duplicate_lines
from tickerloom.llm.reports import shared_lines


def collect_dedup_results(df):
    return [
        (row["n_lines"], row["dropped"], row["kept"])
        for row in collect_sorted_records(df)
    ]


def test_dedup_matches_hand_computed_example(spark, many_tasks):
    rows = [
        (1, "ten chars!\nnine char\nten chars!\nÉcole du soir"),
        (2, " \tTEN Chars!\r\nnine char\n\nécole du soir\nten chars!"),
        (3, "ten chars!"),
        (4, "only here twice\nonly here twice\n\N{NO-BREAK SPACE}ten chars!\n"),
        (5, None),
        (6, ""),
    ]
    assert collect_dedup_results(drop_duplicate_lines(documents(spark, rows))) == [
        (4, [], rows[0][1]),
        (5, [0, 4], "nine char\n\nécole du soir"),
        (1, [0], ""),
        (4, [], rows[3][1]),
        (1, [], ""),
        (1, [], ""),
    ]


def test_min_documents_counts_distinct_documents_not_lines(spark):
    rows = [
        (1, "a shared line"),
        (2, "a shared line\na shared line"),
        (2, "a shared line\na shared line"),
    ]
    assert all(
        not row["dropped"]
        for row in collect_sorted_records(
            drop_duplicate_lines(documents(spark, rows), min_documents=3)
        )
    )


def test_null_and_duplicate_ids_with_conflicting_columns(spark):
    rows = [
        (1, "a shared line"),
        (1, "a shared line"),
        (2, "a shared line\nb"),
        (2, "c\na shared line"),
    ]
    result = collect_sorted_records(
        drop_duplicate_lines(
            with_conflicting_columns(
                documents(spark, [*rows, (None, "a shared line\nd")])
            )
        )
    )
    assert [row["kept"] for row in result] == [
        "a shared line",
        "a shared line",
        "b",
        "c",
        "d",
    ]
    assert_conflicting_columns_preserved(result, replaced=["kept"])


def test_document_with_many_lines(spark):
    lines = [f"line number {i}" for i in range(100_000)]
    result = collect_sorted_records(
        drop_duplicate_lines(
            documents(spark, [(1, "\n".join(lines[::2])), (2, "\n".join(lines))])
        )
    )
    assert result[1]["kept"] == "\n".join(lines[1::2])


def test_empty_input(spark):
    assert drop_duplicate_lines(documents(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(SHARED_LINES_SQL).to_arrow_table()
    actual = shared_lines(spark, small_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
