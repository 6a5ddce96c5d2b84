"""Column expressions for posting descriptions and references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions.text import printed, trimmed

# Description suffixes for hotel payable and tax postings. The trailing space is intentional.
PAYABLE_WORDING = "Total"
TAX_WORDING = "Tax liability "

# Columns that form a hotel expense's posting reference, used instead of its invoice number.
RECEIPT_COLUMNS = ("receipt_no", "payment_receipts", "service_code")

# Maps each column in a hotel description to its prefix.
HOTEL_SEGMENTS = {
    "position_no": " POS ",
    "traveller_name": " ",
    "service_description": " ",
}


def header_description(invoice_no: Column | str, suffix: Column | str) -> Column:
    """Build a payable or tax posting's description from the invoice number and a suffix."""
    return F.concat_ws(" ", printed(invoice_no), printed(suffix))


def card_description(invoice_no: Column | str, routing: bool = True) -> Column:
    """Build a card line's description: invoice, item, traveller, travel date, optional routing."""
    trip_columns = ["traveller_name", "travel_date", *(["routing"] if routing else [])]
    item_label = F.concat(F.lit("POS"), printed("item_no"))
    return trimmed(
        F.concat_ws(
            " ",
            printed(invoice_no),
            item_label,
            *[printed(name, "") for name in trip_columns],
        )
    )


def receipt_reference() -> Column:
    """Build a hotel expense's reference: receipt number, payment receipts and service code."""
    return F.concat_ws(" ", *map(printed, RECEIPT_COLUMNS))


def hotel_description(
    invoice_no: Column | str, missing_columns: Column | str
) -> Column:
    """Build a hotel line's description: invoice, position, traveller and service.

    Columns listed in the ``missing_columns`` array are omitted along with their prefixes.
    """
    segments = [
        F.when(
            ~F.array_contains(missing_columns, name),
            F.concat(F.lit(prefix), printed(name)),
        )
        for name, prefix in HOTEL_SEGMENTS.items()
    ]
    return F.concat_ws("", printed(invoice_no), *segments)
