"""Builders for small test datasets. All names, addresses and malformed lines are synthetic."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.retail.tables import SALES_SCHEMA, SCHEMAS, SOURCE_TABLES, Sources

Tables = dict[str, list[tuple]]

NOON = datetime(2025, 3, 3, 12)
SALES_CSV_HEADER = ",".join(SALES_SCHEMA.names)
VALID_CSV_LINE = "V1,2026-01-05T10:00:00,L1,K1,C1,2,9.50,0.50,Cash,Counter"


def frame(
    spark: SparkSession, schema: str | StructType, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame through Arrow, so that it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet_file(path: Path, schema: StructType, rows: Sequence[tuple]) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write each input table as two Parquet part files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        for part in range(2):
            write_parquet_file(
                folder / f"{name}.parquet" / f"part-{part}.parquet",
                schema,
                tables.get(name, [])[part::2],
            )
    return str(folder)


def make_sale(
    sale_id="V1",
    at=NOON,
    store="L1",
    product="K1",
    customer="C1",
    quantity=1,
    price="10.00",
    discount="0.00",
) -> tuple:
    """Build a sales row with valid defaults."""
    return (
        sale_id,
        at,
        store,
        product,
        customer,
        quantity,
        _to_decimal(price),
        _to_decimal(discount),
        "Cash",
        "Counter",
    )


def customer(
    customer_id="C1",
    first="Ada",
    last="Brook",
    email=None,
    city="Eastwick",
    tier="Seed",
) -> tuple:
    """Build a customer row."""
    return (customer_id, first, last, email, city, "EW", tier, date(2024, 1, 1))


def make_sources(spark: SparkSession, **rows: Sequence[tuple]) -> Sources:
    """Build the five source DataFrames, each with one valid row unless overridden."""
    defaults = {
        "customers": [customer()],
        "products": [("K1", "Espresso", "Drinks", "Coffee", "House", Decimal("2.00"))],
        "stores": [
            ("L1", "Harbour", "Eastwick", "EW", "Coast", "Kiosk", date(2020, 1, 1))
        ],
        "sales": [make_sale()],
        "calendar": [(20250303, date(2025, 3, 3), 3, 3, "Março", 1, 2025, 0)],
    }
    source_rows = defaults | rows
    return Sources(
        **{
            source: frame(spark, SCHEMAS[table], source_rows[source])
            for source, table in SOURCE_TABLES.items()
        }
    )


def make_edge_case_tables(seed: int = 0) -> Tables:
    """Generate all input tables from small pools of edge-case values, covering combinations of nulls, ties and duplicates."""
    random = Random(seed)

    def pick_or_null(*values):
        return None if random.random() < 0.06 else random.choice(values)

    def pick_timestamp() -> datetime:
        # DST transitions in New York: 2:30 on 9 March 2025 does not exist, and 1:30 on 2 November is ambiguous.
        start = random.choice(
            [
                datetime(2024, 2, 29, 23, 30),
                datetime(2024, 12, 31, 23),
                datetime(2025, 2, 28, 12),
            ]
            + [
                datetime(2025, 3, 9, 1, 30),
                datetime(2025, 3, 9, 2, 30),
                datetime(2025, 11, 2, 0, 30),
            ]
        )
        return start + timedelta(
            days=random.choice([0, 0, 0, 1, 4, 7]),
            minutes=random.choice([0, 15, 30, 60, 90]),
            microseconds=random.choice([0, 0, 0, 1, -1]),
        )

    def pick_text(*typical: str) -> str | None:
        return pick_or_null(
            *typical,
            *typical,
            "",
            " ",
            "NA",
            "null",
            "007",
            'a,"b"\\',
            "two\r\nlines\t",
            "é",
            "e\u0301",
            "😀" * 41,
        )

    def pick_customer_id(extra_ids: int = 0) -> str | None:
        return pick_or_null(
            "C000000000",
            "C1",
            "C1",
            "",
            "c1",
            "C1 ",
            "C12345678901",
            "😀",
            "\uffee",
            *_make_codes("C", 24 + extra_ids),
        )

    def pick_product_id(extra_ids: int = 0) -> str | None:
        return pick_or_null(
            "K1", "K1", "K2", "", "k1", *_make_codes("K", 8 + extra_ids)
        )

    def pick_store_id(extra_ids: int = 0) -> str | None:
        return pick_or_null("L1", "L1", "L1", "", *_make_codes("L", 3 + extra_ids))

    def pick_date() -> date | None:
        return pick_or_null(
            date(2024, 2, 29), date(2025, 1, 1), date(2025, 3, 9), date(2025, 11, 30)
        )

    def make_order_lines() -> list[tuple]:
        order_datetime = pick_or_null(pick_timestamp())
        store_id = pick_store_id(extra_ids=1)
        customer_id = random.choice(["C1", pick_customer_id(extra_ids=6)])
        return [
            (
                pick_or_null("", "V1", "V1", *_make_codes("V", 300)),
                *(order_datetime, store_id, pick_product_id(extra_ids=1), customer_id),
                pick_or_null(1, 1, 1, 2, 3, 0, -1, 100, 101, 2**31 - 1, -(2**31)),
                _to_decimal(
                    pick_or_null(
                        "4.00",
                        "4.00",
                        "2.00",
                        "8.00",
                        "8.01",
                        "1.99",
                        "0.00",
                        "-1.00",
                        "0.50",
                        "99999999.99",
                    )
                ),
                _to_decimal(
                    pick_or_null(
                        "0.00", "0.00", "0.50", "-3.00", "-99999999.99", "99999999.99"
                    )
                ),
                pick_text("Cash", "Card"),
                pick_text("Counter", "App", "Kiosk"),
            )
            for _ in range(random.choice([1, 1, 2, 3, 8]))
        ]

    def make_customer_row(extra_ids: int = 0) -> tuple:
        names = pick_text("Ada", " ÁDA ", "Bo"), pick_or_null(
            "Brook", "BROOK ", "x" * 130, *_make_codes("Name", 30)
        )
        email = pick_or_null(
            "",
            "none",
            "@",
            "a@b@c",
            " A@X.example",
            "a@x.example",
            *_make_codes("box@x.example", 60),
        )
        return (
            pick_customer_id(extra_ids),
            *names,
            email,
            pick_text("Eastwick"),
            pick_text("EW", "ew"),
            pick_text("Seed", "Bloom"),
            pick_date(),
        )

    def make_product_row(extra_ids: int = 0) -> tuple:
        cost = _to_decimal(pick_or_null("8.99", "9.00", "1.00", "99999999.99"))
        return (
            pick_product_id(extra_ids),
            pick_text("Latte"),
            pick_text("Drinks"),
            pick_text("Hot"),
            pick_text("b" * 61),
            cost,
        )

    def make_store_row() -> tuple:
        return (
            pick_store_id(),
            pick_text("Harbour"),
            pick_text("Eastwick"),
            pick_text("EW"),
            pick_text("Coast"),
            pick_text("Kiosk"),
            pick_date(),
        )

    def make_change_feed(rows: list[tuple]) -> list[tuple]:
        sequence_numbers = random.sample(range(10_000), len(rows))
        return add_duplicates(
            [(seq, pick_timestamp(), *row) for seq, row in zip(sequence_numbers, rows)]
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + random.choices(rows, k=len(rows) // 8)

    return {
        "raw_sales": add_duplicates(
            [line for _ in range(200) for line in make_order_lines()]
        ),
        "raw_customers": add_duplicates([make_customer_row() for _ in range(40)]),
        "raw_products": add_duplicates([make_product_row() for _ in range(14)]),
        "raw_stores": add_duplicates([make_store_row() for _ in range(8)]),
        "ref_calendar": _make_edge_case_calendar(),
        "sales_feed": make_change_feed(
            [line for _ in range(80) for line in make_order_lines()]
        ),
        "customer_updates": make_change_feed(
            [make_customer_row(extra_ids=6) for _ in range(120)]
        ),
        "product_updates": make_change_feed(
            [make_product_row(extra_ids=1) for _ in range(60)]
        ),
        "sales_csv_lines": _make_edge_case_uploads(),
    }


def drop_invalid_rows(tables: Tables) -> Tables:
    """Drop rows that would fail the quality gate, including when empty strings are read as null."""
    master_tables = {
        name: list({row[0] or None: row for row in tables[name]}.values())
        for name in ("raw_customers", "raw_products", "raw_stores")
    }
    return (
        tables
        | master_tables
        | {"raw_sales": [row for row in tables["raw_sales"] if row[0] and row[1]]}
    )


def _make_edge_case_calendar() -> list[tuple]:
    return [
        (20240229, date(2024, 2, 29), 29, 2, "Fevereiro", 1, 2024, 0),
        (20240229, date(2024, 2, 29), 29, 2, "Fevereiro", 1, 2024, 0),
        (20250309, date(2025, 3, 9), 9, 3, "Março", 1, 2025, 1),
        (20250309, date(2024, 2, 29), 9, 3, "março", 1, 2025, 0),
        (20250309, None, 9, 3, "Março", 1, 2025, 1),
        (20250310, None, 10, 3, "Março", 1, 2025, None),
        (20250101, date(2025, 1, 1), 256, 1, "m" * 21, -1, 40000, 2),
        (20250230, date(2025, 3, 2), 2, 3, "Março", 1, 2025, 1),
        (20250601, date(2025, 6, 1), 1, 6, "Junho", 2, 2025, 1),
        (-5, date(2025, 6, 2), 2, 6, "Junho", 2, 2025, 0),
        (None, date(2025, 6, 3), 3, 6, "Junho", 2, 2025, 0),
        (None,) * 8,
    ]


def _make_edge_case_uploads() -> list[tuple]:
    def vary_field(index: int, *values: str) -> list[str]:
        fields = VALID_CSV_LINE.split(",")
        return [
            ",".join([*fields[:index], value, *fields[index + 1 :]]) for value in values
        ]

    lines = [
        *(
            VALID_CSV_LINE,
            VALID_CSV_LINE,
            "",
            None,
            " ",
            "," * 9,
            VALID_CSV_LINE + ",",
            "V1,cut",
            "\ufeff" + VALID_CSV_LINE,
        ),
        *vary_field(
            0,
            '""',
            '"a,""b"""',
            '"open',
            'in"side',
            '"closed"early',
            ' "padded"',
            "NA",
            '"' + 'x""' * 5000 + '"',
        ),
        *vary_field(
            1,
            "2025-03-09 02:30:00",
            "2026-02-30T10:00:00",
            "2026-01-05T24:00:00",
            "2026-01-05T23:59:60",
        ),
        *vary_field(
            1,
            "2026-01-05",
            "2026-1-5 10:00:00",
            "2026-01-05T10:00:00Z",
            "2026-01-05T10:00:00.5",
        ),
        *vary_field(
            5,
            "-0",
            "007",
            "+1",
            " 1",
            "1.0",
            "٣",
            "2147483647",
            "2147483648",
            "-2147483648",
            "0" * 30 + "1",
        ),
        *vary_field(
            6,
            "5",
            "-5.5",
            "5.",
            ".5",
            "5.555",
            '"5,50"',
            "1e2",
            "99999999.99",
            "100000000",
            "null",
        ),
    ]
    files = {
        "plain.csv": [SALES_CSV_HEADER, *lines],
        "marked & quoted+%41.csv": [
            '\ufeff"' + SALES_CSV_HEADER.replace(",", '","') + '"',
            VALID_CSV_LINE,
        ],
        "reversed.csv": [
            ",".join(reversed(text.split(",")))
            for text in (SALES_CSV_HEADER, VALID_CSV_LINE)
        ],
        "extras.csv": [
            SALES_CSV_HEADER + ',quantity,,"a,b",Zé',
            VALID_CSV_LINE + ",junk,NA,1234567890123456789,-1",
        ],
        "nameless extra.csv": [SALES_CSV_HEADER + ",", VALID_CSV_LINE + ","],
        "renamed.csv": [
            SALES_CSV_HEADER.replace("channel", " channel"),
            VALID_CSV_LINE,
        ],
        "misquoted.csv": ['"' + SALES_CSV_HEADER, VALID_CSV_LINE],
        "só cabeçalho.csv": [SALES_CSV_HEADER],
        "null header.csv": [None, VALID_CSV_LINE],
        "only a mark.csv": ["\ufeff", VALID_CSV_LINE],
        "": [""],
    }
    numbered_lines = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    return [
        *numbered_lines,
        ("headless.csv", 2, SALES_CSV_HEADER),
        ("headless.csv", 5, VALID_CSV_LINE),
    ]


def _make_codes(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{number}" for number in range(1, count + 1)]


def _to_decimal(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def _to_arrow_table(schema: StructType, rows: Sequence[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
