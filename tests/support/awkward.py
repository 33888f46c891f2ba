"""Generate a small synthetic star schema dataset full of edge cases that the schema allows.

Values come from short lists, so ties, duplicates, zero sums and boundary values are common. IDs are
sparse, some are negative or exceed double precision, and many foreign keys are orphaned.
"""

import random
from datetime import datetime, timedelta
from itertools import product

from salesloom.sources import schema
from salesloom.sources.schema import Table

DAYS = (
    *(
        "2021-12-31",
        "2022-01-01",
        "2024-02-29",
        "2024-03-31",
        "2024-04-01",
        "2025-07-01",
    ),
    *(
        "2025-09-30",
        "2026-01-01",
        "2026-01-02",
        "2026-07-01",
        "2026-07-02",
        "2026-07-16",
    ),
    *("2026-10-01", "2026-11-30", "2026-12-31", "2027-01-01"),
)
PERIOD_DAYS = (*DAYS, "1500-01-01", "9999-12-31")
NAMES = ("Pro", "pro", "Pro ", "Ｐｒｏ", "Surplus", "Maxi", "Ärmel", "😀", "�", "")
STATUSES = (
    *(
        "Pending",
        "Pending",
        "Partially Delivered",
        "Closed",
        " closed ",
        "PENDING",
        "Pending\t",
    ),
    *("İnvoiced", "Cloſed", "", None),
)
PRICES = (10, 10, 7, "0.05", "200.01", 2200, 1000, 0, -15, "99999999.99")
QUANTITIES = (1, 1, 1, 2, 5, 0, -1, 2_000_000_000)
DISCOUNTS = (0, 0, 0, "0.1", "0.5", 1, "1.2", "-0.05", None, None)
ENTRY_TIMESTAMPS = (
    "2026-03-29 01:59:59",
    "2026-03-29 02:30:00",
    "2026-10-25 02:30:00",
    "2026-12-01",
)

# Valid and deliberately invalid raw values for each manually entered field in the feed.
RAW_VALUE_VARIANTS = {
    "order_date": (
        ["2026-12-31", " 2022-01-01 "],
        [
            "2026-11-31",
            "03.12.2026",
            "2026-1-5",
            "2027-01-01",
            "2026-12-01\n",
            "",
            None,
        ],
    ),
    "shipping_date": (
        [None, "  ", "2024-02-29", "0206-11-24"],
        ["asap", "2023-02-29", "0000-01-01", "2026-12-01T00"],
    ),
    "status": ([*STATUSES, "😀" * 50 + " "], ["x" * 51]),
    "quantity": (
        ["1", "007", "999999999"],
        ["0", "1e2", "+3", "１２", "1234567890", "1.0", None],
    ),
    "unit_price": (
        ["10", "10.00", "99999999.99"],
        ["0.00", "19,90", "NaN", ".5", "5.", "1.234"],
    ),
    "discount": (
        ["0", "", None, "1.00", "0.1"],
        ["1.01", "5%", "-0.1", "99999999", "\t0"],
    ),
}

ROW_COUNTS = {
    schema.REGIONS: 8,
    schema.CATEGORIES: 14,
    schema.REPS: 12,
    schema.CUSTOMERS: 60,
    schema.PRODUCTS: 40,
    schema.ORDERS: 300,
    schema.LINES: 500,
    schema.RETURNS: 200,
    schema.QUOTAS: 60,
    schema.ASSIGNMENTS: 70,
    schema.PROMOTIONS: 40,
    schema.ENTRIES: 600,
}
CHOICES = {
    "country": ("Germany", "Germany", "germany", "Österreich"),
    "region_name": ("North", "north", "Ｎorth", "😀"),
    "territory": ("Coast", "Hills"),
    "credit_limit": (-1, 0, 50_000, "50000.01", 90_000),
    "tier": ("Gold", "Gold", "Gold", "Silver", "Bronze", "gold", "Gold ", ""),
    "unit_cost": (7, 7, "6.99", "0.03", 0, -3, 1500),
    "list_price": PRICES,
    "unit_price": PRICES,
    "is_active": (True, True, False, None),
    "status": STATUSES,
    "order_total": (None, None, 10),
    "quantity": QUANTITIES,
    "discount": DISCOUNTS,
    "return_amount": (None, 5, "-0.01", "9999999999.99"),
    "reason": (None, "", "Damaged", "damaged ", "x" * 101),
    "quota_amount": (0, 1, 1875, 1875, -10, "9999999999.99"),
    "discount_rate": (0, 1, "0.2", 12),
    **dict.fromkeys(("period_start", "period_end", "start_date"), PERIOD_DAYS),
}


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate rows for all twelve source tables."""
    rng = random.Random(seed)
    ids = {table.name: _generate_ids(rng, size) for table, size in ROW_COUNTS.items()}

    def pick_foreign_key(parent: str) -> int:
        """Pick a skewed, occasionally orphaned key, so some parents have many children and some none."""
        if rng.random() < 0.06:
            return rng.randrange(3)
        return ids[parent][int(0.9 * len(ids[parent]) * rng.random() ** 2)]

    def generate_value(table: Table, field: schema.Field):
        if field.name in CHOICES:
            return rng.choice(CHOICES[field.name])
        if field.name in table.business_key:
            return f"{rng.choice('Kk')}-{rng.randrange(3 * ROW_COUNTS[table])}"
        if not field.required and rng.random() < 0.25:
            return None
        if field.parent in ids:
            return pick_foreign_key(field.parent)
        return rng.choice(NAMES if field.type == "string" else DAYS)

    tables = {
        table: [
            {
                table.key: key,
                **{
                    field.name: generate_value(table, field)
                    for field in table.fields[1:]
                },
            }
            for key in ids[table.name]
        ]
        for table in schema.STAR_TABLES.values()
    }
    _add_duplicate_orders(tables[schema.ORDERS], tables[schema.LINES])
    entries = [
        _generate_entry(rng, key, pick_foreign_key) for key in ids[schema.ENTRIES.name]
    ]
    tables[schema.ENTRIES] = entries + rng.choices(entries, k=100)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_ids(rng: random.Random, count: int) -> list[int]:
    base_ids = rng.sample(range(10, 10 * count), count)
    return [
        base_id + rng.choice((0, 0, -(10**6), 2**33, 2**62)) for base_id in base_ids
    ]


def _add_duplicate_orders(orders: list[dict], lines: list[dict]) -> None:
    for order, id_offset in product(orders[20:32], (10**5, 2 * 10**5)):
        duplicate_id = order["order_id"] + id_offset
        orders.append({**order, "order_id": duplicate_id})
        lines += [
            {
                **line,
                "order_id": duplicate_id,
                "line_item_id": line["line_item_id"] + id_offset,
            }
            for line in lines
            if line["order_id"] == order["order_id"]
        ]


def _generate_entry(rng: random.Random, key: int, pick_foreign_key) -> dict:
    entered_at = datetime.fromisoformat(rng.choice(ENTRY_TIMESTAMPS))
    delay = timedelta(seconds=rng.choice((-60, 5, 86_399, 86_400, 86_401)))
    entry = {
        "entry_id": key,
        "entered_at": entered_at,
        "received_at": entered_at + delay,
    }
    for table in (
        schema.ORDERS,
        schema.LINES,
        schema.CUSTOMERS,
        schema.REPS,
        schema.PRODUCTS,
    ):
        entry[table.key] = None if rng.random() < 0.02 else pick_foreign_key(table.name)
    for name, (valid_values, invalid_values) in RAW_VALUE_VARIANTS.items():
        entry[name] = rng.choice(
            invalid_values if rng.random() < 0.08 else valid_values
        )
    return entry
