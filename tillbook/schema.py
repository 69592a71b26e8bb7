"""Column names and types for sales rows and derived results."""

from collections.abc import Iterable

# Column names as they appear in the sales file headers.
# ``tanggal`` is the sale date and ``ppn`` is VAT.
DATE_COLUMN = "tanggal"
KEYS = (
    "store_code",
    "store_desc",
    "directorate_code",
    "directorate_name",
    "div",
    "divdesc",
    "cat",
    "catdesc",
    "subcat",
    "subcatdesc",
    "system",
)
ARTICLE_COLUMNS = ("article_code", "article_desc")
MEASURES = ("netsales", "qty", "sales", "cogs", "ppn", "profit")
FIELDS = (DATE_COLUMN, *KEYS, *ARTICLE_COLUMNS, *MEASURES)

# Measures stored at month-end close, and measures shown in the summary reports.
CLOSE_MEASURES = ("qty", "netsales", "profit")
HEADLINE_MEASURES = ("netsales", "qty", "profit")

# Merchandise hierarchy levels from the top down, and the description column for each code.
MERCHANDISE_PATH = ("directorate_code", "div", "cat", "subcat")
CODES = ("store_code", *MERCHANDISE_PATH, "system")
DESCRIPTION_COLUMN_BY_CODE = {
    "store_code": "store_desc",
    "directorate_code": "directorate_name",
    "div": "divdesc",
    "cat": "catdesc",
    "subcat": "subcatdesc",
}

# Amounts are decimals so that sums do not depend on row order.
AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"

SIDES = ("cur", "prev")


def paired_column_names(
    measures: Iterable[str], sides: Iterable[str] = SIDES
) -> list[str]:
    """Return a column name for each measure and side: ``netsales_cur, netsales_prev, qty_cur, ...``."""
    return [f"{measure}_{side}" for measure in measures for side in sides]


def ddl(columns: Iterable[str], data_type: str) -> str:
    """Build a DDL schema fragment for columns of the same type."""
    return ", ".join(f"`{name}` {data_type}" for name in columns)


# A month-end close lists the previous year first; a snapshot lists the current year first.
CLOSE_COLUMNS = tuple(paired_column_names(CLOSE_MEASURES, ("prev", "cur")))

# Raw sales rows: all fields as strings, plus the source file and its arrival timestamp.
RAW_SALES_SCHEMA = (
    f"source_file string, landed_at timestamp_ntz, {ddl(FIELDS, 'string')}"
)
