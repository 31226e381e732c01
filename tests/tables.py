"""Helpers for building test input tables. All names, numbers and malformed text are synthetic."""

import random
from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lookalike.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(14,2)": pa.decimal128(14, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "  x ",
        "\t",
        "NA",
        "nan",
        "null",
        "Not Available",
        "other_url_sites",
        "AF ",
        "af",
        "Y\n",
        "12\n",
    ),
    *(
        '"',
        'a"b,c',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "#1",
        "=1+1",
        "${x}",
        "`",
        "'",
        "%",
        "a/b=c",
    ),
    *(
        ".",
        ".0",
        "-",
        "--",
        "+",
        "-12",
        "+7",
        "0",
        "007",
        "0" * 10,
        "1" * 41,
        "１２３４５６７８９０",
    ),
    *("élan ÖL-ñu", "ЗОРВИК", "整備 🚗", "ⅣA ⓐb", "￮", "long " * 2000),
]
EDGE_CASE_VALUES = {
    "string": EDGE_CASE_TEXTS,
    "int": [
        0,
        -1,
        1,
        2**31 - 1,
        -(2**31),
        20190230,
        20160229,
        99991231,
        15000101,
        20180331,
        9991231,
    ],
    "bigint": [0, -1, 1207, 6559, 2**40, -(2**40)],
    "double": [0.0, -0.0, -1.5, 1e-7, 1e12, float("nan"), float("inf"), float("-inf")],
    "decimal(14,2)": [
        Decimal("0.00"),
        Decimal("-999999999999.99"),
        Decimal("999999999999.99"),
    ],
    "timestamp_ntz": [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2019, 1, 1),
        datetime(2019, 3, 10, 2, 30),
    ],
}
EDGE_CASE_LINES = [
    *(
        "",
        "\r",
        "\r\r",
        ",",
        '"",""',
        'a"b,1',
        '"a"b,1',
        ' "a",1',
        '"a,1',
        "AF,1\r\r",
        "AF,-0.0",
        "AF,1.00",
        "AF, 1",
    ),
    *(
        '"A""F",007',
        '"NA",1',
        "AF," + "9" * 18,
        "AF," + "9" * 19,
        "A\x85F,1",
        '"' + 'x""' * 3000 + '",5',
    ),
    *(
        ",,,,,,,",
        "A1,,,,,,,",
        "A1,é,×,007, ,1.0,1.25,0",
        "A1,a,b,c,d,1.5,1,1",
        "A1,a,b,c,d,1,1.,1",
        "a1,a,b,c,d,1,1,1",
    ),
]

UNIQUE_KEY_BY_TABLE = {
    name: next(iter(schema))
    for name, schema in TABLE_SCHEMAS.items()
    if name != "fact_sales"
}
NON_NULLABLE_COLUMNS = {
    "invoice_no",
    "line_no",
    "loaded_at",
    "change_type",
    "changed_at",
    "listed_at",
}

QUALIFYING_SALE = {
    "invoice_no": 1,
    "line_no": 1,
    "invoice_date_key": 20190115,
    "loaded_at": datetime(2019, 1, 16),
    "customer_key": 1,
    "customer_id": 1,
    "is_closed": 0,
    "is_national_account": "N",
    "mode_of_transport_code": "TRK",
    "warehouse_type": "Warehouse",
    "warehouse_key": 2,
    "product_sub_category": "PASSENGER CAR",
    "product_group": "BULK",
    "product_segmentation": "LUBES",
    "revenue": Decimal("10.00"),
}


def make_sale(**overrides) -> dict:
    """Return a sales line that qualifies for the cohort, then apply any column overrides."""
    return {**QUALIFYING_SALE, **overrides}


def make_change_record(
    change_seq: int, customer_key: int, change_type: str = "U", **values
) -> dict:
    """Return a CDC record for the customer dimension."""
    return {
        "change_seq": change_seq,
        "customer_key": customer_key,
        "change_type": change_type,
        **values,
    }


def make_file_lines(name: str, lines: list, row_offset: int = 0) -> list[dict]:
    """Return one row per line of a raw input file. The contents, including malformed lines, are synthetic."""
    return [
        {
            "row_ord": row_offset + line_no,
            "file_name": name,
            "line_no": line_no,
            "raw_line": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the input table's declared schema. Missing columns are null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[name].items()
            }
        ),
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def add_columns(data_dir: str, name: str, **rules: Callable[[int], object]) -> None:
    """Append columns to an existing Parquet table, deriving their values from ``row_ord``."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    for column, rule in rules.items():
        table = table.append_column(
            column, pa.array(map(rule, table["row_ord"].to_pylist()))
        )
    pq.write_table(table, f"{data_dir}/{name}.parquet")


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }


def with_edge_case_rows(
    tables: dict[str, list[dict]], seed: int = 1, share: float = 0.01
) -> dict[str, list[dict]]:
    """Return copies of the tables in random row order, with duplicates, nulls and edge-case values injected."""
    rng, result = random.Random(seed), {}
    for name, original_rows in tables.items():
        rows = [
            dict(row)
            for row in original_rows
            + rng.choices(
                original_rows, k=len(original_rows) // 10 + len(EDGE_CASE_LINES)
            )
        ]
        for i, row in enumerate(rows[len(original_rows) :]):
            if name in UNIQUE_KEY_BY_TABLE:
                row[UNIQUE_KEY_BY_TABLE[name]] = 10**9 + i
            if "raw_line" in row:
                line = EDGE_CASE_LINES[i % len(EDGE_CASE_LINES)]
                row["line_no"] = 10**6 + i
                row["raw_line"] = (
                    line.encode("latin-1")
                    if isinstance(row["raw_line"], bytes)
                    else line
                )
        if "raw_line" not in TABLE_SCHEMAS[name]:
            _inject_edge_case_values(name, rows, rng, share)
        result[name] = rng.sample(rows, len(rows))
    # Redelivered CDC records (same change_seq) must have identical payloads.
    change_feed = result.get("customer_updates", [])
    changes_by_seq = {row["change_seq"]: row for row in change_feed}
    return {
        **result,
        "customer_updates": [changes_by_seq[row["change_seq"]] for row in change_feed],
    }


def _inject_edge_case_values(
    name: str, rows: list[dict], rng: random.Random, share: float
) -> None:
    for column, dtype in TABLE_SCHEMAS[name].items():
        if column != UNIQUE_KEY_BY_TABLE.get(name):
            non_nullable = column in NON_NULLABLE_COLUMNS or (name, column) == (
                "customer_updates",
                "customer_key",
            )
            for row in rng.sample(rows, int(share * len(rows))):
                row[column] = (
                    rng.choice(EDGE_CASE_VALUES[dtype])
                    if non_nullable or rng.random() < 0.7
                    else None
                )
