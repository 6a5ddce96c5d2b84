"""Header mappings for supplier statement files."""

from __future__ import annotations

# Maps card column names to source headers.
CARD_HEADERS = {
    "account_no": "Account No",
    "cardholder": "Cardholder",
    "invoice_no": "Invoice No",
    "invoice_date": "Invoice Date",
    "item_no": "Item No",
    "line_type": "Type",
    "traveller_name": "Name",
    "routing": "Routing",
    "merchant": "Merchant",
    "place": "Place",
    "sales_date": "Sales Date",
    "travel_date": "Travel Date",
    "service_line2": "Service line2",
    "gross_amount": "Gross Amount",
    "net_amount_sc": "Net Amount (SC)",
    "tax_sc": "Tax(SC)",
    "tax": "Tax",
    "gross_amount_bc": "Gross Amount (BC)",
    "vat_rate": "VAT Rate",
    "cost_centre": "Cost Centre",
    "accounting_unit": "Accounting Unit",
    "project_no": "Project No",
    "order_no": "Order No",
    "action_no": "Action No",
}

# The card columns that are loaded as numbers.
CARD_NUMERIC_COLUMNS = (
    "gross_amount",
    "net_amount_sc",
    "tax_sc",
    "gross_amount_bc",
    "vat_rate",
)

# Maps card headers to their accounting aliases. A file may use either name.
CARD_HEADER_SYNONYMS = {"Order No": "Activity Code", "Action No": "Account Code"}

# Maps the columns read by the hotel invoice feed to source headers.
HOTEL_INVOICE_HEADERS = {
    "invoice_no": "Rechnungsnummer",
    "invoice_date": "Rechnungsdatum",
    "invoice_gross": "Bruttobetrag",
    "position_no": "Positionsnummer",
    "traveller_name": "Name",
    "cost_centre": "Kostenstelle",
    "project_no": "Projektnummer",
    "service_description": "Leistungsbeschreibung1",
    "net_bc": "Netto(AbrW)",
    "vat_bc": "MwSt(AbrW)",
    "gross_bc": "Brutto(AW)",
    "vat_rate": "MwSt-Satz(%)",
}

# The hotel expense feed also reads the receipt fields and the sales-currency amounts.
HOTEL_EXPENSE_HEADERS = {
    **HOTEL_INVOICE_HEADERS,
    "receipt_no": "Beleg",
    "receipt_date": "Belegdatum",
    "payment_receipts": "Zahlbelege",
    "service_code": "Leistungscode",
    "net_sc": "Netto(VerkW)",
    "vat_sc": "MwSt(VerkW)",
    "gross_sc": "Brutto(VW)",
}

# Maps every German hotel statement header to its English name, in alphabetical order.
ENGLISH_NAMES = {
    "A.I.D.A Nummer": "A.I.D.A Number",
    "Abrechnungseinheit": "Billing Unit",
    "Abrechnungsmodell": "Billing Model",
    "Abrechnungsschritt": "Billing Step",
    "Abrechnungswährung": "Billing Currency",
    "Airline Code": "Airline Code",
    "AirlineCode": "Airline Code",
    "Aktionsnummer": "Action Number",
    "Auftragsnummer": "Order Number",
    "Bearbeitungsdatum": "Processing Date",
    "Beleg": "Receipt",
    "Belegdatum": "Receipt Date",
    "Bezahlart": "Payment Method",
    "Brutto(AW)": "Gross (Billing Currency)",
    "Brutto(VW)": "Gross (Sales Currency)",
    "Bruttobetrag": "Gross Amount",
    "Details": "Details",
    "Dienststelle": "Department",
    "Dokumentennummer": "Document Number",
    "DOM-Kennzeichen": "DOM Mark",
    "Fälligkeitstag": "Due Date",
    "Geb.-Zeichen": "Fee Mark",
    "Gebühren": "Fees",
    "Hotel-Land": "Hotel Country",
    "IATA-Nummer": "IATA Number",
    "Internes Konto": "Internal Account",
    "Karteninhaber-Name": "Cardholder Name",
    "Karteninhaber-Stadt": "Cardholder City",
    "Kartennummer": "Card Number",
    "Klasse": "Class",
    "Kostenstelle": "Cost Center",
    "Kundenreferenz": "Customer Reference",
    "Leistungsart": "Service Type",
    "Leistungsbeschreibung1": "Service Description 1",
    "Leistungsbeschreibung2": "Service Description 2",
    "Leistungsbeschreibung3": "Service Description 3",
    "Leistungscode": "Service Code",
    "Leistungserbringer": "Service Provider",
    "Leistungserbringer-Adresse": "Service Provider Address",
    "MwSt(AbrW)": "VAT (Billing Currency)",
    "MwSt(VerkW)": "VAT (Sales Currency)",
    "MwSt-Satz(%)": "VAT Rate (%)",
    "MwSt-Typ": "VAT Type",
    "Name": "Name",
    "Netto(AbrW)": "Net (Billing Currency)",
    "Netto(VerkW)": "Net (Sales Currency)",
    "Nullrechnungsnummer": "Zero Invoice Number",
    "Original-Hotel-Invoice-URLs": "Original Hotel Invoice URLs",
    "Personal-ID": "Personal ID",
    "Positionsnummer": "Position Number",
    "Projektnummer": "Project Number",
    "Rechnungsdatum": "Invoice Date",
    "Rechnungsnummer": "Invoice Number",
    "Reisedatum": "Travel Date",
    "Reiseziel": "Destination",
    "Routing": "Routing",
    "Steuerverfahren": "Tax Procedure",
    "Umsatzsteuernummer": "Sales Tax Number",
    "Verkaufsdatum": "Sale Date",
    "Verkaufswährung": "Sales Currency",
    "Zahlbelege": "Payment Receipts",
    "Zusatzversicherung": "Additional Insurance",
}
