"""Group transitively linked invoices, receipts, travellers and hotels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import HOTEL_EXPENSE, HOTEL_INVOICE, FeedLines
from tripledger.functions.aggregates import row_count, total
from tripledger.functions.text import folded, trim_to_null, pieces
from tripledger.journals.postings import aggregate_by_invoice
from tripledger.operators.graphs import find_linked_groups, trace_to_roots
from tripledger.operators.rows import lookup_join, union_by_name
from tripledger.runtime import checkpoint_reliably
from tripledger.sources.tables import typed_lines


def trace_rebill_chains(lines: DataFrame) -> DataFrame:
    """Trace each hotel invoice to its original invoice and add the rebill chain's gross total.

    Origin, depth and chain gross are null for invoices whose chain leads to a cycle.
    """
    fields = ("invoice_key", "line_id", "gross", "zero_invoice_no")
    invoice_lines = typed_lines({HOTEL_INVOICE: lines}, *fields)
    invoices = checkpoint_reliably(
        aggregate_by_invoice(invoice_lines, ["gross"], ["zero_invoice_no"])
    )
    parents = lookup_join(
        invoices.selectExpr(
            "invoice_key AS node", "zero_invoice_no AS parent"
        ).dropna(),
        invoices.selectExpr("invoice_key AS parent"),
        ["parent"],
        "left_semi",
    )
    replaced = parents.filter("node <> parent").selectExpr(
        "parent AS node", "true AS replaced"
    )
    lineage = checkpoint_reliably(
        invoices.withColumnRenamed("invoice_key", "node")
        .join(parents, "node", "left")
        .join(trace_to_roots(parents), "node", "left")
        .join(replaced.distinct(), "node", "left")
        .selectExpr(
            "node AS invoice_key",
            "parent",
            "IF(parent IS NULL, node, root) AS origin",
            "CAST(IF(parent IS NULL, 0, depth) AS int) AS depth",
            "coalesce(replaced, false) AS replaced",
            "gross",
        )
    )
    chain_totals = lineage.groupBy("origin").agg(total("gross").alias("chain_gross"))
    return lookup_join(lineage, chain_totals, ["origin"], "left").select(
        "invoice_key", "parent", "origin", "depth", "chain_gross", "replaced"
    )


def _with_group_metrics(
    nodes: DataFrame, memberships: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Add group metrics to each ``node``: ``members``, distinct ``links`` and any ``agg_exprs``."""
    # Each link belongs to one component, so assigning it to a single node avoids double counting.
    link_counts = (
        memberships.groupBy("link")
        .agg(F.expr("min(node) AS node"))
        .groupBy("node")
        .agg(row_count("own_links"))
    )
    node_components = checkpoint_reliably(
        nodes.join(find_linked_groups(memberships), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    group_metrics = (
        node_components.join(link_counts, "node", "left")
        .groupBy("component")
        .agg(
            row_count("members"),
            F.expr("coalesce(sum(own_links), 0) AS links"),
            *agg_exprs,
        )
    )
    return lookup_join(node_components, group_metrics, ["component"])


def group_receipts(lines: DataFrame) -> DataFrame:
    """Assign each hotel receipt to a group of receipts linked by shared or split payments."""
    receipt_payments = checkpoint_reliably(
        typed_lines({HOTEL_EXPENSE: lines}, "receipt_no", "payment_receipts", "gross")
        .filter("receipt_no IS NOT NULL")
        .groupBy(F.expr("receipt_no AS node"), "payment_receipts")
        .agg(total("gross").alias("gross"))
    )
    return _with_group_metrics(
        receipt_payments.groupBy("node").agg(total("gross").alias("gross")),
        receipt_payments.select(
            "node", F.explode(pieces("payment_receipts", ",")).alias("link")
        ),
        F.expr("min(node) AS group_receipt"),
        total("gross").alias("group_gross"),
    ).selectExpr(
        "node AS receipt_no",
        "group_receipt",
        "members AS receipts",
        "links AS payments",
        "group_gross",
    )


def group_travellers(tables: FeedLines) -> DataFrame:
    """Resolve each traveller name on hotel lines to a canonical name using shared personal IDs."""
    traveller_ids = checkpoint_reliably(
        typed_lines(tables, "traveller", "personal_id")
        .groupBy(F.expr("traveller AS node"), trim_to_null("personal_id").alias("link"))
        .agg(row_count("own_lines"))
    ).filter("node IS NOT NULL")
    return _with_group_metrics(
        traveller_ids.groupBy("node").agg(F.expr("sum(own_lines) AS own_lines")),
        traveller_ids.filter("link IS NOT NULL"),
        F.expr("min(struct(-own_lines, node)).node AS person"),
        F.expr("sum(own_lines) AS lines"),
    ).selectExpr(
        "node AS traveller",
        "person",
        "members AS names",
        "links AS personal_ids",
        "lines",
    )


def _digest(*exprs: str) -> str:
    """Build SQL for a compact hash key of normalised strings, which must not contain newlines."""
    return f"unhex(sha2(concat_ws(char(10), {', '.join(exprs)}), 224))"


def group_providers(tables: FeedLines) -> DataFrame:
    """Resolve each hotel listing to a canonical supplier, allowing for typos and name changes.

    Listings are linked if they share a tax number, or share a destination and have names within
    edit distance 1. Blocking keys are generated by substituting or inserting a wildcard at each
    position in the name. Names one edit apart share a key, which avoids pairwise comparison.
    """
    listing_keys = ["provider", "destination"]
    provider_totals = checkpoint_reliably(
        typed_lines(tables, *listing_keys, "provider_tax_no", "net")
        .groupBy(*listing_keys, "provider_tax_no")
        .agg(row_count("lines"), total("net").alias("net"))
        .withColumns({name: folded(name) for name in listing_keys})
        .withColumns(
            {
                "node": F.expr(_digest(*listing_keys)),
                "tax_no": trim_to_null("provider_tax_no"),
            }
        )
    ).dropna(subset=listing_keys)
    listings = provider_totals.groupBy("node", *listing_keys).agg(
        F.expr("sum(lines) AS lines"), total("net").alias("net")
    )
    blocking_key = _digest(
        "destination", "left(provider, kept)", "substr(provider, kept + 1 + skipped)"
    )
    name_links = (
        listings.selectExpr("*", "explode(array(0, 1)) AS skipped")
        .selectExpr("*", "explode(sequence(0, length(provider) - skipped)) AS kept")
        .selectExpr("node", f"{blocking_key} AS link")
    )
    tax_no_links = provider_totals.filter("tax_no IS NOT NULL").selectExpr(
        "node", "unhex(sha2(tax_no, 256)) AS link"
    )
    return _with_group_metrics(
        listings,
        union_by_name([name_links, tax_no_links]),
        F.expr("min(struct(-lines, provider, destination)) AS main"),
        total("net").alias("group_net"),
    ).selectExpr(
        *listing_keys,
        "main.provider AS main_provider",
        "main.destination AS main_destination",
        "members AS listings",
        "group_net",
    )
