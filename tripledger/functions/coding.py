"""Business rules for assigning a line's account, project, activity and tax code."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions.reading import TOTAL_TYPE
from tripledger.functions.text import trim_to_null, trimmed

# Ledger accounts for an invoice's payable and tax postings.
PAYABLE_ACCOUNT = 1300
TAX_ACCOUNT = 1910

# Activity codes.
FLIGHT = 100
RAIL = 101
HOTEL = 110

# Card line types, and the keywords that identify a fee's travel mode.
FLIGHT_TYPE = "FL"
RAIL_TYPE = "DO"
FEE_TYPE = "SO"
FLIGHT_KEYWORD = "Flug"
RAIL_KEYWORD = "Bahn"

# Hotel service code for one room night.
LODGING = "LOG"

# Tax codes by VAT rate in percent, and the default code for all other rates.
TAX_CODES = {19: "SP", 7: "PL"}
OTHER_TAX_CODE = "ZE"

# Special markers in project numbers.
NO_PROJECT = "NO"
SPECIAL_PROJECT_SUFFIX = "650"
INCOMPLETE_PROJECT_NOTE = " PROJECT NUMBER INC"

# Maps the length of a complete project number to (separator, insertion offset).
PROJECT_SEPARATORS = {16: ("-0", 12), 17: ("-", 14)}


@dataclass(frozen=True)
class ExpenseAccounts:
    """Expense accounts by project number category."""

    special_project: int
    other_project: int
    no_project: int


# The card and hotel feeds post the same project to opposite accounts.
CARD_ACCOUNTS = ExpenseAccounts(
    special_project=4300, other_project=4301, no_project=4301
)
HOTEL_ACCOUNTS = ExpenseAccounts(
    special_project=4301, other_project=4300, no_project=6300
)


def compact_invoice_no(invoice_no: Column | str) -> Column:
    """Remove spaces from a card invoice number to get its printed form."""
    return F.replace(invoice_no, F.lit(" "))


def credit_amount(gross: Column | str, scale: int | None = None) -> Column:
    """Negate an invoice's gross amount to a credit, rounding half to even if ``scale`` is given."""
    return F.negative(gross if scale is None else F.bround(gross, scale)).cast(
        TOTAL_TYPE
    )


def format_project(project: Column) -> Column:
    """Insert the separator into a complete project number; leave other values unchanged."""
    length = F.length(project)
    format_cases = [
        F.when(
            length == valid_length, F.overlay(project, F.lit(separator), offset + 1, 0)
        )
        for valid_length, (separator, offset) in PROJECT_SEPARATORS.items()
    ]
    return F.coalesce(*format_cases, project)


def clear_no_project_marker(project: Column, exact: bool = True) -> Column:
    """Replace the ``NO`` marker with ``''``, ignoring case and padding if ``exact`` is false."""
    is_marker = (
        project == NO_PROJECT
        if exact
        else trimmed(project).rlike(rf"(?i)\A{NO_PROJECT}\z")
    )
    return F.when(is_marker, "").otherwise(project)


def flag_short_project(project: Column) -> Column:
    """Append a note to a project number that is too short to be complete."""
    is_short = (F.length(project) < min(PROJECT_SEPARATORS)) & (project != NO_PROJECT)
    return F.when(
        is_short, F.concat(project, F.lit(INCOMPLETE_PROJECT_NOTE))
    ).otherwise(project)


def card_project(project: Column) -> Column:
    """Return the project number to post for a card line, preserving nulls."""
    return _format_if_unchanged(project, clear_no_project_marker(project, exact=False))


def basic_card_project(project: Column) -> Column:
    """Format the project like `card_project`, but clear only an exact ``NO`` marker."""
    return format_project(clear_no_project_marker(project))


def review_project(project: Column) -> Column:
    """Return the project number for review: formatted if complete, flagged if too short."""
    return _format_if_unchanged(project, flag_short_project(project))


def hotel_project(project: Column) -> Column:
    """Return the project number to post for a hotel line, replacing null with ``''``."""
    return F.coalesce(basic_card_project(project), F.lit(""))


def _format_if_unchanged(project: Column, transformed: Column) -> Column:
    return F.coalesce(F.nullif(transformed, project), format_project(project))


def expense_account(project: Column, accounts: ExpenseAccounts) -> Column:
    """Map a project number to its expense account."""
    return (
        F.when(
            F.endswith(project, F.lit(SPECIAL_PROJECT_SUFFIX)), accounts.special_project
        )
        .when(F.isnull(trim_to_null(project)), accounts.no_project)
        .otherwise(accounts.other_project)
        .cast("bigint")
    )


def card_account(
    supplied_account: Column, project: Column, accounts: ExpenseAccounts = CARD_ACCOUNTS
) -> Column:
    """Return a card line's supplied account, falling back to its posted project's account."""
    return F.coalesce(supplied_account, expense_account(project, accounts))


def hotel_account(
    project: Column, accounts: ExpenseAccounts = HOTEL_ACCOUNTS
) -> Column:
    """Derive a hotel line's account from the raw project value, so ``NO`` counts as a project."""
    return expense_account(project, accounts)


def tax_code(rate: Column) -> Column:
    """Map a VAT rate to its tax code, using ``OTHER_TAX_CODE`` for null or unknown rates."""
    rate_cases = [F.when(rate == percent, code) for percent, code in TAX_CODES.items()]
    return F.coalesce(*rate_cases, F.lit(OTHER_TAX_CODE))


def is_ticket(line_type: Column) -> Column:
    """Return whether a card line is a flight or rail ticket."""
    return line_type.isin(FLIGHT_TYPE, RAIL_TYPE)


def travel_mode(line_type: Column, service_line: Column) -> Column:
    """Derive a card line's explicit activity code from its type or fee description keywords."""
    fee_mode = F.when(F.contains(service_line, F.lit(FLIGHT_KEYWORD)), FLIGHT).when(
        F.contains(service_line, F.lit(RAIL_KEYWORD)), RAIL
    )
    return (
        F.when(line_type == FLIGHT_TYPE, FLIGHT)
        .when(line_type == RAIL_TYPE, RAIL)
        .when(line_type == FEE_TYPE, fee_mode)
        .cast("bigint")
    )


def inherits_activity(line_type: Column) -> Column:
    """Return whether a card line with no travel mode inherits one from an earlier line."""
    return F.coalesce(line_type == FEE_TYPE, F.lit(True))
