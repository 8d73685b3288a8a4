"""The sales cube against totals worked out cell by cell."""

from __future__ import annotations

import contextlib
import io
import random
from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import product

from marketlake.plans.sales_cube import sales_cube

SOLD = ("order_id string, buyer string, period date, customer_state string, "
        "product_category_name_english string, revenue decimal(28,2), items long, is_late boolean")


def test_orders_and_buyers_count_once_in_each_cell(spark):
    rng = random.Random(4)
    rows = [(f"o{rng.randint(0, 60)}", rng.choice(["b1", "b2", "b3", "o1", None]), date(2018, rng.randint(1, 3), 1),
             rng.choice(["SP", "RJ"]), rng.choice(["toys", "books", "unknown"]), Decimal(rng.randint(1, 900)) / 100,
             rng.randint(1, 3), rng.choice([True, False, None])) for _ in range(300)]
    cells = defaultdict(list)
    for row in rows:
        for chosen in product([True, False], repeat=3):
            cells[tuple(value if keep else None for value, keep in zip(row[2:5], chosen))].append(row)
    expected = {
        (*cell, sum(row[5] for row in own), sum(row[6] for row in own), len({row[0] for row in own}),
         len({row[0] for row in own if row[7]}), len({row[1] for row in own} - {None}))
        for cell, own in cells.items()}
    cube = sales_cube(spark.createDataFrame(rows, SOLD))
    found = [tuple(row) for row in cube.collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_sales_are_shuffled_once_before_cells_are_totalled(spark):
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        sales_cube(spark.createDataFrame([], SOLD).repartition(2)).explain()
    exchanges = [line for line in printed.getvalue().splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
