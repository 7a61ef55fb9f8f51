"""Account vocabularies and the expressions that map raw names onto them.

Raw statement feeds name the same account in English or Spanish, in any case and with
stray blanks.  Names are matched after trimming and lower-casing through a literal map,
which Spark evaluates inline (no join, no UDF).
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlens.functions.arithmetic import as_col

# Canonical panel accounts: column name -> accepted raw names (English first, then Spanish).
CANONICAL_ACCOUNTS: dict[str, tuple[str, ...]] = {
    "total_assets": ("Total Assets", "Activo Total"),
    "current_assets": ("Current Assets", "Activo Corriente"),
    "cash_and_equivalents": ("Cash and Equivalents", "Efectivo y Equivalentes"),
    "inventory": ("Inventory", "Inventarios"),
    "accounts_receivable": ("Accounts Receivable", "Creditos por Ventas"),
    "current_liabilities": ("Current Liabilities", "Pasivo Corriente"),
    "total_liabilities": ("Total Liabilities", "Pasivo Total"),
    "financial_debt": ("Financial Debt", "Deudas Financieras"),
    "total_equity": ("Total Equity", "Patrimonio Neto"),
    "revenue": ("Revenue", "Ventas", "Ingresos"),
    "cost_of_sales": ("Cost of Sales", "Costo de Ventas"),
    "operating_income": ("Operating Income", "Resultado Operativo"),
    "ebit": ("EBIT",),
    "ebitda": ("EBITDA",),
    "interest_expense": ("Interest Expense", "Gastos Financieros"),
    "income_tax": ("Income Tax", "Impuesto a las Ganancias"),
    "net_income": ("Net Income", "Resultado Neto"),
    "operating_cash_flow": ("Operating Cash Flow", "Flujo de Efectivo Operativo"),
    "capital_expenditure": ("Capital Expenditure", "Inversiones en Bienes de Uso"),
    "dividends_paid": ("Dividends Paid", "Dividendos Pagados"),
}
PANEL_ACCOUNTS: list[str] = list(CANONICAL_ACCOUNTS)

# Accounts every company is expected to report at least once (statement validation).
REQUIRED_ACCOUNTS: list[str] = [
    "Total Assets",
    "Total Liabilities",
    "Total Equity",
    "Current Assets",
    "Current Liabilities",
    "Revenue",
    "Operating Income",
    "Net Income",
    "Cash and Equivalents",
    "Interest Expense",
]

# Market-data vendor field names -> standard names.
VENDOR_FIELDS: dict[str, str] = {
    "Total Assets": "total_assets",
    "Total Current Assets": "current_assets",
    "Cash And Cash Equivalents": "cash",
    "Inventory": "inventory",
    "Total Liabilities Net Minority Interest": "total_liabilities",
    "Total Current Liabilities": "current_liabilities",
    "Total Debt": "total_debt",
    "Interest Expense": "interest_expense",
    "Total Equity Gross Minority Interest": "total_equity",
    "Retained Earnings": "retained_earnings",
    "Total Revenue": "revenue",
    "Operating Income": "operating_income",
    "Net Income": "net_income",
    "EBIT": "ebit",
    "EBITDA": "ebitda",
}
VENDOR_COLUMNS: list[str] = list(VENDOR_FIELDS.values())

# Material-event types that count as distress evidence (compared trimmed, lower case).
DISTRESS_EVENT_TYPES: list[str] = [
    "restructuring",
    "suspension",
    "technical_default",
    "auditor_qualification",
    "going_concern_doubt",
]


def _literal_map(pairs: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs.items())])


def alias_to_canonical() -> dict[str, str]:
    """Lower-case raw name -> canonical column name."""
    return {alias.lower(): name for name, aliases in CANONICAL_ACCOUNTS.items() for alias in aliases}


def canonical_account(account: Column | str) -> Column:
    """Canonical column name of a raw account, NULL when it is not a panel account."""
    return F.element_at(_literal_map(alias_to_canonical()), F.lower(F.trim(as_col(account))))


def required_account(account: Column | str) -> Column:
    """English name of a required account matched by any alias, NULL otherwise."""
    english = {n: CANONICAL_ACCOUNTS[k][0] for k in CANONICAL_ACCOUNTS for n in CANONICAL_ACCOUNTS[k]}
    pairs = {alias.lower(): english[alias] for alias in english if english[alias] in REQUIRED_ACCOUNTS}
    return F.element_at(_literal_map(pairs), F.lower(F.trim(as_col(account))))


def vendor_standard_name(field: Column | str) -> Column:
    return F.element_at(_literal_map(VENDOR_FIELDS), as_col(field))


def clean_ticker(ticker: Column | str) -> Column:
    return F.upper(F.trim(as_col(ticker)))
