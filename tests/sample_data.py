"""Small test datasets. All names, sales and malformed lines are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelforge.sources import schemas

SCHEMAS = {**schemas.SCHEMAS_BY_TABLE, "daily_sales": schemas.DATED_SALES}

HOT_ITEM_ID = 41207
# The last two are different integers that round to the same double.
ITEM_IDS = (-4, 0, 1, 2, 3, 5, 8, 2973, HOT_ITEM_ID, 2**40, 2**53, 2**53 + 1)
SHOP_IDS = (-7, 0, 1, 2, 3, 4, 10, 11, 32, 57, 99)


def write_rows(path: Path, rows: Sequence[tuple], schema: StructType) -> None:
    """Write tuples to a single Parquet file."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_data_folder(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write one Parquet file per input table. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def make_sales_row(
    month: int, shop: int, item: int, price, units, days_late: int = 0
) -> tuple:
    """Build a raw sales row dated the 15th of the given month."""
    sale_date = date(2021 + month // 12, month % 12 + 1, 15)
    received_at = datetime(
        sale_date.year, sale_date.month, sale_date.day, 23, 30
    ) + timedelta(days=days_late)
    return month, shop, item, price, units, sale_date, received_at


def make_edge_case_sales() -> list[tuple]:
    """Build sales with gaps, empty and out-of-range months, skew, returns and invalid numbers."""
    rng, rows = random.Random(7), []
    prices = [
        10.0,
        25.5,
        25.5,
        100.25,
        2690.0,
        2690.5,
        0.0,
        -1.0,
        None,
        math.nan,
        math.inf,
    ]
    counts = [
        1.0,
        2.0,
        10.0,
        10.0,
        0.5,
        -1.0,
        -3.0,
        0.0,
        11.0,
        None,
        math.nan,
        math.inf,
    ]
    for month in [-9, -1, *range(20), *range(21, 35), 40]:
        shops = rng.sample(SHOP_IDS, 8)
        items = [*rng.sample(ITEM_IDS, 8), *[HOT_ITEM_ID] * 4]
        for _ in range(70):
            item = rng.choice(items)
            price = {1: 0.0, 2: 19.9}.get(item, rng.choice(prices))
            if item == 3:
                price = (50.0, 50.0, 50.0, 40.0, 60.0)[month % 5]
            days_late = rng.choice([0, 0, 0, 0, 1, 40, 900])
            rows.append(
                make_sales_row(
                    month, rng.choice(shops), item, price, rng.choice(counts), days_late
                )
            )
    rows += [
        make_sales_row(4, 32, 2973, price, 1.0) for price in (-1.0, 1249.0, 2499.0)
    ]
    rows += [
        make_sales_row(month, 5, 8, 12.5, units)
        for month, units in ((30, 2.0), (31, -2.0), (32, 0.0))
    ]
    rows += [make_sales_row(33, 11, HOT_ITEM_ID, 6.0, 10.0)] * 300
    rows.append((14, 2, 5, 10.0, 1.0, None, datetime(2023, 10, 1)))
    return rows


def make_edge_case_tree_nodes() -> list[tuple]:
    """Build the node rows of a saved model with incomplete, malformed and unused trees."""
    trees = {
        1: [
            (1, "shop_id", 5.0, None, 60),
            (2, "type_code", -1.0, 9.0, 10),
            (3, "item_id", 41207.0, None, 50),
            *[(4, None, None, -3.0, 1), (5, None, None, 0.5, 9)],
            *[(6, None, None, 0.25, 30), (7, None, None, 25.0, 20)],
        ],
        2: [(1, None, None, 0.125, 60)],
        # Invalid splits (unknown feature, NaN threshold or missing child) and their descendants.
        3: [
            *[(1, "item_first_sale", 0.0, None, 6), (2, "city_code", 1.0, None, 3)],
            *[(3, "shop_id", 11.0, None, 3), (4, "Shop_ID", 1.0, 1.0, 1)],
            *[(5, "item_cnt_month", 1.0, 2.0, 2), (6, "shop_id", math.nan, 3.0, 3)],
            *[
                (7, "shop_id", 57.0, None, 4),
                (0, None, None, 7.0, 1),
                (-1, "shop_id", 0.0, 7.0, 1),
            ],
            *[(node_id, None, None, 100.0, 5) for node_id in range(8, 15)],
        ],
        # No training rows and a non-finite leaf value.
        4: [
            (1, "item_id", 1.0, None, 0),
            (2, None, None, math.inf, 0),
            (3, None, None, 0.5, 0),
        ],
        # A single branch with the maximum depth that 64-bit node IDs allow.
        2
        ** 40: [
            *[(2**n - 1, "item_id", float(n), 0.75, 1) for n in range(1, 64)],
            *[(2**n - 2, None, None, n / 100, n) for n in range(2, 64)],
        ],
    }
    used_nodes = [
        (tree_id, *node, ["shop_id"], 9.0, True)
        for tree_id in trees
        for node in trees[tree_id]
    ]
    unused_nodes = [
        (3, 15, None, None, 50.0, 1, [], 8.0),
        (0, 2, None, None, 50.0, 1, None, 0.5),
    ]
    return [*used_nodes, *[(*node, False) for node in unused_nodes]]


def _number_csv_lines(files: Mapping[str, Sequence[str | None]]) -> list[tuple]:
    lines = [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], start=1)
    ]
    return [*lines, ("headless.csv", 2, "1,2,3,4,5")]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build every input table with realistic data quality issues."""
    rng = random.Random(11)
    pairs = [
        (shop, item)
        for shop in (0, 2, 5, 10, 11, 57, 500)
        for item in (*ITEM_IDS[2:], 777)
    ]
    pairs += [(10, HOT_ITEM_ID)] * 60
    rng.shuffle(pairs)
    sales_header = "date_block_num,shop_id,item_id,item_price,item_cnt_day"
    item_names = ["b", "B", "b ", "", None, "b", "é", "\U0001f381", "Ａ", "b", '"x", y']
    category_ids = [0, 1, 1, 2, 3, 4, 5, None, 900, 6, 1]
    return {
        "daily_sales": make_edge_case_sales(),
        "score_pairs": [(index * 3 - 10, *pair) for index, pair in enumerate(pairs)],
        "model_nodes": make_edge_case_tree_nodes(),
        "shops": [
            (-7, ""),
            (0, "!Яврень старый"),
            (1, "Аврень"),
            (2, 'Верхний Луздень ТД "Ольмера"'),
            (3, None),
            (4, " Мирвадь"),
            (5, "мирвадь 2"),
            (11, "Яврень Центр"),
            (32, "Зарвень\u00a0Ярмарка дня"),
            (57, "Яврень"),
            (58, "!Яврень"),
        ],
        "catalog_items": list(zip(ITEM_IDS[1:], item_names, category_ids, strict=True)),
        "item_categories": [
            (0, "Games - PS4"),
            (1, "Film - Blu-Ray"),
            (2, "\u00a0Games\t-\u2003Blu "),
            (3, "Games -"),
            (4, None),
            (5, "Tickets – Cinema"),
            (6, ""),
            (7, "e-books"),
        ],
        "sales_csv_lines": _number_csv_lines(
            {
                "plain.csv": [
                    sales_header,
                    "1,2,3,4.5,-1",
                    '"1","-2",007,"",NA',
                    "1,2,9223372036854775807,NaN,1",
                    "1,2,9223372036854775808,1,1",
                    "2147483648,2,3,1,1",
                    "1, 2,3,1,1",
                    "1,2,3,1e3,1",
                    '1,2,3,"1,5",1',
                    "1,2,3,1.,1",
                    "1,2,٣,1,1",
                    "1,2,3,1,1\r",
                    ",2,3,1,1",
                    '1,2,3,1"1,1',
                    '1,2,3,"1"1,1',
                    '1,2,3,1,"1',
                    "1,2,3,1",
                    "1,2,3,1,1,",
                    "",
                    None,
                    sales_header,
                ],
                "reordered.csv": [
                    'item_cnt_day,"item_price",remark,item_id,shop_id,date_block_num',
                    '1,2.5,"' + 'a "", ' * 20_000 + '",3,4,5',
                    "1,,,3,4,6",
                ],
                "recent.csv": [
                    sales_header,
                    *[
                        f"{30 + n % 4},{n % 3},{n % 5},{n}.5,{n % 7}"
                        for n in [*range(40), 1]
                    ],
                ],
                "named_twice.csv": [sales_header + ",shop_id", "1,2,3,4,5,2"],
                "misquoted.csv": ['"' + sales_header, "1,2,3,4,5"],
                "unreadable.csv": [None, "1,2,3,4,5"],
                "blank.csv": ["", "1"],
                "header_only.csv": [sales_header],
            }
        ),
        "item_csv_lines": _number_csv_lines(
            {
                "goods.csv": [
                    "item_name,item_id,item_category_id",
                    '"Набор ""Ёлка"", 7""",1,2',
                    " NA ,2,",
                    "NA,2,NA",
                    "NaN,3,4",
                    '"",4,""',
                    '"""",5,6',
                    'Набор 7",6,7',
                    "x,,1",
                ],
                "misspelt.csv": ["item_name,Item_ID,item_category_id", "x,1,2"],
            }
        ),
        "pair_csv_lines": _number_csv_lines(
            {
                "1.csv": [
                    "id,shop_id,item_id",
                    "1,0,1",
                    "2,2,2",
                    "3,,1",
                    "4,2,9",
                    "4,2,3",
                ],
                "2.csv": [
                    "item_id,remark,id,shop_id",
                    "4,revised,02,1",
                    "NA,unreadable,1,2",
                ],
            }
        ),
        "shop_csv_lines": _number_csv_lines(
            {
                "Z.csv": ["shop_id,shop_name", "2,Аврень 1", "57,Яврень", "58,Мирвадь"],
                "a.csv": [
                    "shop_name,shop_id",
                    '"Зарвень, 2",2',
                    ",58",
                    "Яврень,57,surplus",
                ],
            }
        ),
        "category_csv_lines": _number_csv_lines(
            {
                "1.csv": [
                    "item_category_id,item_category_name",
                    "2,Games",
                    "4,Film",
                    "2,Toys - Big",
                ]
            }
        ),
        "orders": [
            *[(1, datetime(2020, 1, 5))] * 30,
            *[
                (rng.randrange(2, 9), datetime(rng.choice([2020, 2021]), month, 1))
                for month in rng.choices([1, 2, 3, 5, 6, 9, 12], k=40)
            ],
            (2, datetime(2999, 1, 1)),
            (None, datetime(2020, 4, 1)),
            (9, None),
        ],
    }
