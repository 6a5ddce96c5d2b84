"""DuckDB SQL builders for parsing raw cells, shared by all reference queries.

The reference queries run on a single node and favour clarity, using global windows and pairwise
joins. They share no code with the jobs they validate.
"""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def trimmed(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def trim_to_null(expr: str) -> str:
    """Return SQL that trims a string and converts blanks to null."""
    return f"nullif({trimmed(expr)}, '')"


def normalise_name(expr: str) -> str:
    """Return SQL that normalises a name for comparison: trim, collapse whitespace and lowercase."""
    return f"lower(regexp_replace({trim_to_null(expr)}, '{_WHITESPACE_PATTERN}+', ' ', 'g'))"


def nan(expr: str) -> str:
    """Return SQL that replaces null with ``'nan'``, as it appears in descriptions."""
    return f"coalesce({expr}, 'nan')"


def comma(cell: str) -> str:
    """Return SQL that parses a number with a decimal comma."""
    normalised = f"replace({cell}, ',', '.')"
    return f"if(regexp_full_match({normalised}, '{_NUMBER_PATTERN}'), try_cast({normalised} AS DECIMAL(18, 4)), NULL)"


def dotted(cell: str) -> str:
    """Return SQL that parses a number with a decimal comma and dots as thousands separators."""
    return comma(f"replace({cell}, '.', '')")


def day(cell: str) -> str:
    """Return SQL that parses a date in day.month.year format."""
    return rf"""if(regexp_full_match({cell}, '\d\d?\.\d\d?\.\d{{4}}') AND {cell} NOT LIKE '%0000',
                   try_strptime({cell}, '%d.%m.%Y')::DATE, NULL)"""


def account(cell: str) -> str:
    """Return SQL that parses an account code."""
    return rf"try_cast(regexp_extract({cell}, '^ *([+-]?\d{{1,14}})(\.0*)? *$', 1) AS BIGINT)"


def month(date: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"date_trunc('month', {date})::DATE"


def total(amount: str, condition: str = "true") -> str:
    """Return SQL that sums ``amount`` over rows matching ``condition``, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(28, 4)"


def first(value: str) -> str:
    """Return SQL for the first non-null value, ordered by ``line_id``."""
    return f"first({value} ORDER BY line_id) FILTER ({value} IS NOT NULL)"


def _currency_fallback_sql(amount: str) -> str:
    return f"coalesce({dotted(f'{amount}_bc')}, {dotted(f'{amount}_sc')})"


def currency(amount: str) -> str:
    """Return SQL for the currency code of a hotel line's ``vat`` or ``gross`` amount."""
    is_foreign = (
        f"{dotted(f'{amount}_bc')} IS NULL AND {dotted(f'{amount}_sc')} IS NOT NULL"
    )
    return f"IF({is_foreign}, upper({trim_to_null('sales_currency')}), 'EUR')"


_USED_CURRENCY_FALLBACK = " OR ".join(
    f"{dotted(f'{amount}_bc')} IS NULL AND {dotted(f'{amount}_sc')} IS NOT NULL"
    for amount in ("net", "vat", "gross")
)
_COMMON_COLUMNS = f"""invoice_no AS invoice_key, {day("travel_date")} AS travel_day,
    {normalise_name("traveller_name")} AS traveller"""


def build_typed_ctes(condition: str = "true") -> str:
    """Build the ``card``, ``invoice``, ``expense``, ``hotel`` and ``line`` CTEs.

    Each contains the raw cells and parsed values of the lines matching ``condition``.
    """
    return f"""
card AS (SELECT * FROM (
    SELECT *, 'card' AS feed, {_COMMON_COLUMNS}, item_no AS item, {normalise_name("merchant")} AS supplier_name,
           {day("invoice_date")} AS posting_date, {comma("net_amount_sc")} AS net,
           {comma("tax_sc")} AS vat, {comma("gross_amount")} AS gross,
           {comma("vat_rate")} AS rate, false AS fell_back
    FROM card_lines) l WHERE {condition}),
invoice AS (SELECT * FROM (
    SELECT *, 'hotel_invoice' AS feed, {_COMMON_COLUMNS}, position_no AS item,
           {normalise_name("provider")} AS supplier_name, {day("invoice_date")} AS posting_date,
           {comma("net_bc")} AS net, {comma("vat_bc")} AS vat, {comma("gross_bc")} AS gross,
           {comma("vat_rate")} AS rate, {comma("invoice_gross")} AS stated_gross, false AS fell_back
    FROM hotel_invoice_lines) l WHERE {condition}),
expense AS (SELECT * FROM (
    SELECT *, 'hotel_expense' AS feed, {_COMMON_COLUMNS}, position_no AS item,
           {normalise_name("provider")} AS supplier_name, {day("receipt_date")} AS posting_date,
           {_currency_fallback_sql("net")} AS net, {_currency_fallback_sql("vat")} AS vat, {_currency_fallback_sql("gross")} AS gross,
           {dotted("vat_rate")} AS rate, {dotted("invoice_gross")} AS stated_gross,
           {_USED_CURRENCY_FALLBACK} AS fell_back
    FROM hotel_expense_lines) l WHERE {condition}),
hotel AS (SELECT * FROM invoice UNION ALL BY NAME SELECT * FROM expense),
line AS (SELECT * FROM card UNION ALL BY NAME SELECT * FROM hotel),
upload AS (SELECT DISTINCT * FROM statement_uploads),
card_item AS (
    SELECT * FROM card WHERE invoice_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_key, item_no ORDER BY line_id) = 1)"""


LINES = build_typed_ctes()
