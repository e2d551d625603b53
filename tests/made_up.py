"""Raw tables made up for the tests. All ids, amounts and deliberately broken texts in here are invented."""

import datetime
import math
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.sources.tables import SCHEMAS, get_table_path

NAN = math.nan
MAX_INT64 = 2**63 - 1

# U+FF21 sorts after U+1F3EA in UTF-16 but before it in code point order.
STORES = ["S1", "S1", "S1", "S2", "s2", "S2 ", "Ａ", "\U0001f3ea", "nan", ""]
PRODUCTS = ["P1", "P1", "P1", "P2", "P3", "P4", "P5", "P6", "P7", "p_1", "local"]
# The last two are the same word in Unicode NFC and NFD forms.
CATEGORIES = ["Toys", "Toys", "Toys", "Toys ", "TOYS", "nan", "Café", "Café"]
HEADER = [
    "date",
    "store_id",
    "product_id",
    "category",
    "quantity_sold",
    "unit_price",
    "revenue",
    "cost",
]

DATE_TEXTS = [
    "2023-02-29",
    "2024-1-5",
    "05.01.2024",
    "2024-01-05 10:00",
    "2024-01-05\n",
    "0000-01-01",
    "",
    "20240105",
]
ID_TEXTS = [
    "1.0",
    "1e3",
    "1 2",
    "\t1",
    "١٢",
    "--1",
    "ST1",
    "",
    str(MAX_INT64 + 1),
    "1_000",
    "0x1F",
]
AMOUNT_TEXTS = [
    "NaN",
    "Infinity",
    "1e999",
    "1,5",
    "1d",
    "1.5f",
    ".",
    "e5",
    "$3",
    "",
    "-0.01",
    "1000000.01",
]


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=offset)


def make_sale(
    sale_id: int, date: datetime.date | None, received_on: int = 0, **overrides: object
) -> dict:
    """Build a sales row received on ``day(received_on)``, applying ``overrides`` to valid default values."""
    defaults = {
        "store_id": "S1",
        "product_id": "P1",
        "category": "Toys",
        "quantity_sold": 1,
        "unit_price": 10,
    }
    amounts = {"discount_percent": 0.0, "revenue": 10.0, "cost": 6.0, "profit": 4.0}
    received_at = datetime.datetime.combine(day(received_on), datetime.time(2))
    return {
        "sale_id": sale_id,
        "date": date,
        **defaults,
        **amounts,
        "file_id": 1,
        "received_at": received_at,
        **overrides,
    }


def to_arrow(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema of ``table_name``. Missing values become null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every raw table as Parquet and return the directory path. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow(table_name, tables.get(table_name, [])),
            get_table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, NaNs, duplicates, near-identical IDs, date gaps, late arrivals and extreme values."""
    rng = random.Random(seed)
    dates = [day(offset) for offset in range(-45, 25) if offset not in (-20, -19, 3)]

    def generate_rows(
        count: int, id_col: str | None, **choices: Sequence
    ) -> list[dict]:
        rows = [
            {
                name: None if rng.random() < 0.07 else rng.choice(values)
                for name, values in choices.items()
            }
            for _ in range(count)
        ]
        rows += rng.choices(rows, k=count // 10)
        row_ids = rng.sample(range(1, len(rows) + 1), len(rows))
        return (
            [row | {id_col: row_id} for row, row_id in zip(rows, row_ids, strict=True)]
            if id_col
            else rows
        )

    amounts = [round(rng.uniform(1, 90), 2) for _ in range(60)] + [
        0.0,
        -1.0,
        -25.5,
        NAN,
        NAN,
        4000.0,
    ]
    sales = generate_rows(
        1500,
        "sale_id",
        date=dates,
        store_id=STORES,
        product_id=PRODUCTS,
        category=CATEGORIES,
        quantity_sold=[1, 1, 2, 3, 5, 8, 0, -2, 400],
        unit_price=[5, 12, 12, 30],
        discount_percent=[0.0, 0.0, 0.0, 0.1, 0.25, NAN],
        revenue=amounts,
        cost=amounts,
        profit=amounts,
    )
    for row in sales:
        arrival_date = (row["date"] or day(0)) + datetime.timedelta(
            days=rng.choice([0] + [1] * 30 + [2, 40])
        )
        row |= {
            "file_id": rng.randrange(1, 300),
            "received_at": datetime.datetime(*arrival_date.timetuple()[:3], 23),
        }
        row |= (
            {"revenue": None}
            if row["date"] in (day(-30), day(-29), day(-28), day(5))
            else {}
        )
    sales += [sales[0]] * 40 + rng.choices(sales, k=30)

    headers = [
        HEADER,
        HEADER,
        HEADER[::-1],
        HEADER[:4],
        [*HEADER[:6], "Revenue", None],
        [*HEADER, "till"],
        [],
        None,
    ]
    files = [
        {
            "file_id": file_id,
            "file_path": f"in/{file_id % 90}",
            "received_at": sales[0]["received_at"],
        }
        | {"column_names": rng.choice(headers)}
        for file_id in range(10, 320)
    ]

    uploads = generate_rows(
        400,
        "row_id",
        date=["2024-01-05", " 2024-02-29  ", "1999-12-31"],
        store_id=["1", "+002", " -3 ", "0" * 30 + "4"],
        product_id=["10", str(MAX_INT64), str(-MAX_INT64 - 1)],
        sales=["0", "-0.0", "12.5", " +1E2", ".5", "7.", "1e-400"] * 5 + ["1000000"],
        quantity_sold=[1, 2, 3] * 9 + [90000],
        discount_percent=[0.0, 0.1, NAN] * 9 + [35.0],
        note=["", "two\nlines"],
    )
    invalid_values = {
        "date": DATE_TEXTS,
        "store_id": ID_TEXTS,
        "product_id": ID_TEXTS,
        "sales": AMOUNT_TEXTS,
    }
    invalid_overrides = [
        {name: text} for name, texts in invalid_values.items() for text in texts
    ]
    for index, row in enumerate(uploads):
        row |= {"upload_id": index % 70} | (
            invalid_overrides[index] if index < len(invalid_overrides) else {}
        )
        row |= {"sales": None} if row["upload_id"] == 69 else {}

    seasons = [
        "holiday",
        "summer",
        "winter",
        "spring",
        "fitness",
        "back_to_school",
        "Summer",
        None,
    ]
    prices = [10, 99, 0, -100, None, 5, 250, 7]
    margins = [0.2, NAN, 0.5, 0.1, 0.3, None, 0.05, 0.4]
    event_choices = {
        "event_type": ["closure", "Closure", "renovation"],
        "impact": [-1.0, -0.3, 0.35, -1.5, NAN],
    }
    return {
        "store_sales": sales,
        "sales_files": files,
        "sales_uploads": uploads,
        "stores": [
            {
                "store_id": "S1",
                "location": "North_End",
                "size": "large",
                "base_traffic": 1000,
            },
            {"store_id": "S2", "location": None, "size": "small", "base_traffic": None},
            {
                "store_id": "s2",
                "location": "Harbour",
                "size": "Large",
                "base_traffic": 350,
            },
            {"store_id": "nan", "location": "Hill", "size": None, "base_traffic": 420},
            {"store_id": "", "location": "Mill", "size": "medium", "base_traffic": 777},
        ],
        "products": [
            {
                "product_id": product_id,
                "category": "Home",
                "price": price,
                "margin": margin,
                "seasonality": season,
            }
            for product_id, price, margin, season in zip(
                PRODUCTS[2:10], prices, margins, seasons, strict=True
            )
        ],
        "store_traffic": generate_rows(
            600,
            None,
            date=[*dates, day(-365), day(-19)],
            store_id=STORES,
            customer_traffic=[*range(300, 3000, 37), -1, -4000, 90000],
            weather_impact=[0.2, 0.5, 0.93, 1.0, 1.07, 1.2, 1.9, NAN],
            is_holiday=[True, False, False],
        ),
        "inventory": generate_rows(
            400,
            None,
            date=[*dates, day(-365), day(370)],
            store_id=[*STORES, "depot"],
            product_id=[*PRODUCTS, "unsold"],
            inventory_level=[*range(-5, 200, 13)],
            reorder_point=[20, 35, 50],
        ),
        "promotions": generate_rows(
            250,
            "promotion_id",
            date=dates,
            product_id=PRODUCTS,
            promotion_type=["Flash", "Weekly"],
            discount_percent=[0.1, 0.15, 0.3, NAN],
        ),
        "store_events": generate_rows(
            200,
            "event_id",
            store_id=STORES,
            date=[*dates, day(-20), day(3)],
            **event_choices,
        ),
        "planned_events": generate_rows(
            60,
            "plan_id",
            store_id=STORES,
            start_date=[day(58), day(200), day(360), day(365), day(366)],
            duration_days=[1, 3, 21, 0, -1, MAX_INT64, -MAX_INT64],
            **event_choices,
        ),
        "promotion_rules": generate_rows(
            250,
            "rule_id",
            promotion_type=["Flash", "Weekly"],
            anchor=["fixed", "fixed", "fourth_thursday", "fourth_thursday", "Fixed"],
            start_month=[1, 2, 2, 11, 12, 12, 0, 13, MAX_INT64],
            start_day=[1, 15, 29, 31, 0, -1, MAX_INT64],
            offset_days=[0, 1, 9, 40, -30, -400, MAX_INT64],
            duration_days=[1, 2, 5, 13, 0, -3, MAX_INT64],
            discount_percent=[0.1, NAN],
            product_ids=[["P1"], ["P1", "P1", None, "p_1"], [], [None]],
        ),
        "issued_forecasts": [
            row
            | {
                "model_name": "new" if row["date"] == day(24) else rng.choice("ab"),
                "issued_on": day(-50),
            }
            for row in generate_rows(
                500, "forecast_id", store_id=STORES, date=dates, predicted_sales=amounts
            )
        ],
    }
