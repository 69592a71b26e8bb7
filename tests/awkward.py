"""Small input tables covering edge cases. All names, amounts and malformed values are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.schema import FIELDS, KEYS, MEASURES

_RAW_SALES_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("landed_at", pa.timestamp("us")),
        *[(name, pa.string()) for name in FIELDS],
    ]
)
_ARCHIVE_MEASURES = [f"{name}{year}" for name in MEASURES for year in (20, 19)]
SCHEMAS = {
    "article_sales": _RAW_SALES_SCHEMA,
    "resent_sales": _RAW_SALES_SCHEMA,
    "csv_lines": pa.schema(
        [
            ("file_name", pa.string()),
            ("line_no", pa.int64()),
            ("line_text", pa.string()),
        ]
    ),
    "snapshot_archive": pa.schema(
        [
            *[(name, pa.string()) for name in ("file_name", *KEYS)],
            *[(name, pa.float64()) for name in _ARCHIVE_MEASURES],
        ]
    ),
    "report_requests": pa.schema(
        [("request_id", pa.int64()), ("store_code", pa.string()), ("kind", pa.string())]
        + [("from_date", pa.date32()), ("to_date", pa.date32())]
    ),
}

STORES = ["001", "001", "001", "002", "003", "004", "005", "001 ", "NA", "", None]
# The last two strings sort differently by UTF-8 bytes than by UTF-16 code units.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "a,b",
    'say "hi"',
    "back\\slash",
    "end\\",
    " lead",
    "trail ",
    "#x",
]
EDGE_CASE_STRINGS += ["café", "café", 'both \\" and ,', "Ａ", "\U0001f600"]
LINE_BREAKS = ["two\nlines", "carriage\rreturn", "both\r\nkinds"]
INVALID_DATES = [
    None,
    "",
    "NA",
    "0000-00-00",
    "2019-02-29",
    "2020-3-05",
    "2020-03-10 ",
    "2020-03-10 00:00:00",
]
INVALID_DATES += ["10/03/2020", "2020-13-01", "2020-03-1x"]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "NA",
    "NaN",
    "Inf",
    "-",
    "1,250",
    "(300)",
    "1e14",
    "1d",
    "\t5",
    "١٢",
]
EDGE_CASE_AMOUNTS += [
    "0",
    "-0",
    " 7 ",
    "1e+05",
    "2.5E-2",
    ".5",
    "5.",
    "+3",
    "0.00005",
    "-0.00005",
    "1.23456",
]
BOUNDARY_DATES = (
    [
        date.fromisoformat(f"{year}-{day}")
        for year in (2019, 2020, 2021)
        for day in (
            "01-01",
            "01-03",
            "02-28",
            "03-01",
            "03-10",
            "03-11",
            "03-31",
            "06-17",
            "06-18",
            "07-01",
        )
        + ("11-01", "11-15", "11-16", "12-30", "12-31")
    ]
    + [date(2020, 2, 29)] * 3
    + [date(2018, 12, 31), date(1920, 3, 10), date(2022, 1, 2)]
)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all five input tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_tables(
    seed: int = 7, num_sales: int = 4000
) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sales = _generate_article_sales(rng, num_sales)
    return {
        "article_sales": sales,
        "resent_sales": _generate_resent_sales(rng, sales),
        "csv_lines": _generate_csv_lines(rng),
        "snapshot_archive": _generate_snapshot_archive(rng),
        "report_requests": _generate_report_requests(rng),
    }


def _random_date(rng: random.Random) -> date:
    return (
        rng.choice(BOUNDARY_DATES)
        if rng.random() < 0.3
        else date(2019, 1, 1) + timedelta(rng.randrange(821))
    )


def _random_keys(rng: random.Random, article: int, edge_cases: list) -> dict:
    leaf = (article + (rng.random() < 0.05 and article % 4 > 0)) % 12
    store = rng.choice(STORES)
    codes = [
        store,
        f"{leaf // 6}",
        f"{leaf // 3:02d}",
        f"{leaf // 2:03d}",
        f"{leaf:04d}",
    ]
    values = [text for code in codes for text in (code, f"Name {code}")] + [
        rng.choice(["OWN", "COUNTER"])
    ]
    return {
        key: rng.choice(edge_cases) if rng.random() < 0.02 else value
        for key, value in zip(KEYS, values)
    }


def _random_sale(rng: random.Random, sale_date: date, edge_cases: list) -> dict:
    article = rng.randrange(30)
    net = rng.randrange(-2000, 20000)
    cost = rng.randrange(9000)
    cents = [
        net,
        rng.randrange(-100, 900),
        net + net // 10 + rng.choice([0, 0, 1, 2]),
        cost,
        net // 10,
        net - cost,
    ]
    return {
        "tanggal": (
            rng.choice(INVALID_DATES) if rng.random() < 0.04 else sale_date.isoformat()
        ),
        **_random_keys(rng, article, edge_cases),
        "article_code": (
            rng.choice(edge_cases) if rng.random() < 0.03 else f"{article:03d}"
        ),
        "article_desc": (
            rng.choice(edge_cases)
            if rng.random() < 0.1
            else f"Brand{article % 5} Thing{article % 12}"
        ),
        **{
            k: rng.choice(EDGE_CASE_AMOUNTS) if rng.random() < 0.1 else f"{v / 100:.2f}"
            for k, v in zip(MEASURES, cents)
        },
    }


def _add_delivery_metadata(rng: random.Random, sale: dict, sale_date: date) -> dict:
    landed_date = sale_date + timedelta(
        rng.choice([1, 1, 1, 1, 0, 4, 5, 6, 40, 400, -30])
    )
    base_name = f"sales_article_{landed_date:%y%m}.csv"
    variants = [
        base_name + ".bak",
        "old_" + base_name,
        base_name.upper(),
        "sales_article_2.csv",
        "sales_article_20.csv",
    ]
    file_name = (
        rng.choice([*variants, "sales_article_19 a+b%20=[c]:.csv"])
        if rng.random() < 0.06
        else base_name
    )
    return {
        "source_file": file_name,
        "landed_at": datetime.combine(landed_date, time(rng.choice([0, 23]))),
        **sale,
    }


def _generate_article_sales(rng: random.Random, num_sales: int) -> list[dict]:
    rows = []
    for _ in range(num_sales):
        sale_date = _random_date(rng)
        sale = _random_sale(rng, sale_date, EDGE_CASE_STRINGS + LINE_BREAKS)
        rows += [
            _add_delivery_metadata(rng, sale, sale_date)
            for _ in range(rng.choice([1] * 12 + [2, 3]))
        ]
    hot_key_row = next(row for row in rows if row["tanggal"] == "2020-03-10")
    rows += [hot_key_row] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_resent_sales(rng: random.Random, sales: list[dict]) -> list[dict]:
    rows = []
    for original in rng.sample(sales, 120) + [
        _random_sale(rng, _random_date(rng), EDGE_CASE_STRINGS) for _ in range(20)
    ]:
        for _ in range(rng.randint(1, 3)):
            delivery = {
                "source_file": rng.choice(
                    [
                        "resend_a.csv",
                        "resend_B.csv",
                        "resend_Ａ.csv",
                        "resend_\U0001f600.csv",
                    ]
                ),
                "landed_at": datetime(rng.choice([2018, 2021]), 4, 1),
                "store_code": original["store_code"],
                "tanggal": original["tanggal"],
            }
            rows += [
                {**_random_sale(rng, date.min, EDGE_CASE_STRINGS), **delivery}
                for _ in range(rng.randint(1, 3))
            ] * 2
    rng.shuffle(rows)
    return rows


def _format_csv_field(value: str | None, always_quote: bool) -> str:
    text = value or ""
    if always_quote or "," in text or '"' in text:
        return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
    return text


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    layouts = [
        list(FIELDS),
        list(reversed(FIELDS)),
        ["row_no", *FIELDS, "remark", "", "qty", "remark"],
        [name for name in FIELDS if name not in ("system", "ppn")],
        ["Netsales", " qty", "odd,name", *FIELDS],
    ]
    file_names = [
        f"sales_article_{year}0{month}.csv"
        for year in (19, 20)
        for month in range(2, 8)
    ]
    file_names += [
        "sales_article_20 é+%41={x}.csv",
        "sales_article_2003.csv.tmp",
        "sales_article_x.csv",
    ]
    rows = [
        {
            "file_name": "sales_article_21_bare.csv",
            "line_no": 1,
            "line_text": ",".join(FIELDS),
        }
    ]
    for n, text in enumerate(["", ",".join(FIELDS), "2020-03-10,001", "solo"]):
        rows.append(
            {
                "file_name": "sales_article_20_blank_header.csv",
                "line_no": n + 1,
                "line_text": text,
            }
        )
    for n, name in enumerate(file_names):
        layout, always_quote = layouts[n % len(layouts)], n % 3 == 0
        header = ",".join(_format_csv_field(column, always_quote) for column in layout)
        lines = [header]
        for _ in range(60):
            sale = _random_sale(
                rng,
                date(rng.choice([2019, 2020]), 2, 20) + timedelta(rng.randrange(130)),
                EDGE_CASE_STRINGS,
            )
            fields = [
                _format_csv_field(sale.pop(column, "9"), always_quote)
                for column in layout
            ]
            malformed_lines = [
                "",
                "   ",
                header,
                ",".join(fields[:15]),
                ",".join([*fields, ""]),
                ",",
                '""',
            ]
            lines.append(
                rng.choice(malformed_lines) if rng.random() < 0.2 else ",".join(fields)
            )
        step = rng.choice([1, 3, 40_000])
        rows += [
            {"file_name": name, "line_no": n + 1 + step * i, "line_text": text}
            for i, text in enumerate(lines)
        ]
    rng.shuffle(rows)
    return rows


def _generate_snapshot_archive(rng: random.Random) -> list[dict]:
    dates = [
        "2019-12-31",
        "2020-01-05",
        "2020-01-31",
        "2020-02-10",
        "2020-02-29",
        "2020-03-10",
        "2020-03-12",
    ]
    dates += [
        "2020-03-31",
        "2020-05-02",
        "2020-06-13",
        "2020-06-14",
        "2020-06-17",
        "2020-06-25",
        "2020-07-03",
    ]
    file_names = [f"sales-{kind}-{day}.RDS" for day in dates for kind in ("ytd", "mtd")]
    file_names += [
        "sales-ytd-2020-03-13.RDS",
        "sales-mtd-2020-03-20.RDS",
        "sales-ytd-2020-04-30.RDS",
    ]
    file_names += [
        "sales-mtd-2020-02-30.RDS",
        "sales-mtd-2020-04-09.RDS.tmp",
        "sales-mtd-2020-04-09.rds",
    ]
    file_names += [
        "sales-mtd-2020-4-009.RDS",
        "x-sales-mtd-2020-05-20.RDS",
        "sales-wtd-2020-05-20.RDS",
    ]
    rows = []
    for name in file_names:
        for _ in range(25):
            measures = {
                col: rng.choice([None, 0.0, 0.1, 0.2, -0.3, 1234.56, 5.0, 5.0])
                for col in _ARCHIVE_MEASURES
            }
            nulls = (
                {col: None for col in _ARCHIVE_MEASURES[rng.randrange(2) :: 2]}
                if rng.random() < 0.2
                else {}
            )
            row = {
                "file_name": name,
                **_random_keys(rng, rng.randrange(2), EDGE_CASE_STRINGS),
                **measures,
                **nulls,
            }
            rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return (
        rows
        + [next(row for row in rows if row["file_name"] == "sales-mtd-2020-03-31.RDS")]
        * 500
    )


def _generate_report_requests(rng: random.Random) -> list[dict]:
    rows = []
    for request_id in range(150):
        from_date = _random_date(rng)
        rows.append(
            {
                "request_id": request_id,
                "store_code": rng.choice([*STORES, "unknown"]),
                "kind": rng.choice(["ytd", "mtd"] * 5 + ["YTD", "wtd", None]),
                "from_date": rng.choice([from_date] * 15 + [None]),
                "to_date": rng.choice(
                    [from_date + timedelta(rng.choice([0, 0, 2, 4, 70, -1]))] * 15
                    + [None]
                ),
            }
        )
    return rows
