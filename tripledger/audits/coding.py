"""Audits for potentially miscoded projects and activities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import CARD, FeedLines
from tripledger.functions import coding
from tripledger.functions.aggregates import row_count
from tripledger.functions.text import folded, trimmed
from tripledger.journals.activity import explicit_travel_mode
from tripledger.operators.ordering import (
    LAST,
    LINE_ORDER,
    with_preceding_aggregates,
    with_row_number,
)
from tripledger.runtime import checkpoint_reliably
from tripledger.sources.tables import typed_lines

# Shorter values match too many project numbers to be repaired.
MIN_REPAIRABLE_LENGTH = 8


def compare_project_coding(tables: FeedLines) -> DataFrame:
    """Compare the formatting and account assignment of each project under card and hotel rules.

    ``split`` flags projects whose card and hotel costs are posted to different accounts.
    """
    project = F.col("project_no")
    return (
        typed_lines(tables, "feed", "project_no")
        .groupBy("project_no")
        .agg(
            F.expr(f"count_if(feed = '{CARD.name}') AS card_count"),
            F.expr(f"count_if(feed <> '{CARD.name}') AS hotel_count"),
        )
        .withColumn("card_project", coding.card_project(project))
        .withColumns(
            {
                "card_account": coding.expense_account(
                    F.col("card_project"), CARD.accounts
                ),
                "hotel_project": coding.hotel_project(project),
                "hotel_account": coding.hotel_account(project),
            }
        )
        .selectExpr(
            "*",
            "card_count > 0 AND hotel_count > 0 AND card_account <> hotel_account AS split",
        )
    )


def suggest_project_repairs(tables: FeedLines) -> DataFrame:
    """Suggest the most frequent matching complete project number for each incomplete one.

    Each complete number is expanded into about two dozen truncation and single-character deletion
    variants, so candidates are found with an equi-join instead of pairwise comparison.
    """
    valid_lengths = sorted(coding.PROJECT_SEPARATORS)
    project_counts_df = checkpoint_reliably(
        typed_lines(tables, "project_no")
        .groupBy("project_no")
        .agg(row_count("lines"))
        .groupBy(F.upper(trimmed("project_no")).alias("project_text"))
        .agg(F.expr("sum(lines) AS lines"))
    )
    variants_expr = f"""array_union(
        transform(sequence({MIN_REPAIRABLE_LENGTH}, {valid_lengths[0] - 1}), size -> left(number, size)),
        transform(sequence(1, length(number)), place -> overlay(number, '', place, 1)))"""
    candidates_df = (
        project_counts_df.filter(F.length("project_text").isin(valid_lengths))
        .withColumnRenamed("project_text", "number")
        .selectExpr("*", f"explode({variants_expr}) AS project_text")
        .groupBy("project_text")
        .agg(
            row_count("candidates"),
            F.expr("min(struct(-lines, number)).number AS proposal"),
        )
    )
    return (
        project_counts_df.filter(
            f"length(project_text) BETWEEN {MIN_REPAIRABLE_LENGTH} AND {valid_lengths[0] - 1}"
        )
        .join(candidates_df, "project_text", "left")
        .selectExpr(
            "project_text", "lines", "coalesce(candidates, 0) AS candidates", "proposal"
        )
    )


def find_inherited_activities(lines: DataFrame) -> DataFrame:
    """Return card lines that inherited their activity from another invoice or file.

    ``distance`` is the row offset from the source line to the inheriting line.
    """
    projected_df = lines.select(
        "line_id",
        "line_type",
        "file_id",
        "invoice_no",
        "traveller_name",
        explicit_travel_mode().alias("mode"),
    )
    numbered_df = checkpoint_reliably(
        with_row_number(projected_df, LINE_ORDER, "place")
    ).selectExpr(
        "*",
        """IF(mode IS NULL, NULL,
              struct(line_id, file_id, invoice_no, traveller_name, mode, place)) AS source""",
    )
    same_traveller = F.equal_null(
        folded("source_before.traveller_name"), folded("traveller_name")
    )
    return (
        with_preceding_aggregates(numbered_df, LINE_ORDER, source=LAST)
        .filter(coding.inherits_activity(F.col("line_type")))
        .filter("mode IS NULL AND source_before IS NOT NULL")
        .withColumn("other_traveller", ~same_traveller)
        .selectExpr(
            "line_id",
            "source_before.line_id AS source_line_id",
            "source_before.mode AS activity_code",
            "source_before.invoice_no IS DISTINCT FROM invoice_no AS other_invoice",
            "source_before.file_id <> file_id AS other_file",
            "other_traveller",
            "place - source_before.place AS distance",
        )
        .filter("other_invoice OR other_file")
    )
