"""Star schema definitions shared by the readers, the warehouse load and the audits.

Parquet does not enforce these constraints, so the input may violate any of them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from salesloom.functions.status import DEFAULT_STATUS, MAX_STATUS_LENGTH

CALENDAR_TABLE = "dim_date"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``check`` is a SQL predicate that every value should satisfy. ``parent`` names the table that
    the column references as a foreign key. ``default`` replaces nulls at load time.
    """

    name: str
    type: str
    required: bool = True
    default: str | int | bool | None = None
    check: str | None = None
    parent: str | None = None
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key; ``business_key`` is also unique.

    The warehouse sorts rows by the ``stored_with`` columns, then by the primary key.
    """

    name: str
    fields: tuple[Field, ...]
    business_key: tuple[str, ...] = ()
    stored_with: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def type_of(self, column: str) -> str:
        return self.fields[self.columns.index(column)].type

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns of ``df``, filling missing columns with null."""
        null_cols = {
            column: lit(None) for column in self.columns if column not in df.columns
        }
        cast_cols = (col(field.name).cast(field.type) for field in self.fields)
        return df.withColumns(null_cols).select(*cast_cols)


REGIONS = Table(
    "dim_regions",
    (
        Field("region_id", "bigint"),
        Field("country", "string", max_length=50),
        Field("region_name", "string", max_length=50),
        Field("territory", "string", max_length=50),
    ),
    business_key=("country", "region_name", "territory"),
)

CATEGORIES = Table(
    "dim_categories",
    (
        Field("category_id", "bigint"),
        Field("category_name", "string", max_length=100),
        Field("parent_category_id", "bigint", required=False, parent="dim_categories"),
    ),
)

REPS = Table(
    "dim_sales_reps",
    (
        Field("sales_rep_id", "bigint"),
        Field("employee_code", "string", max_length=20),
        Field("full_name", "string", max_length=100),
        Field("region_id", "bigint", parent=REGIONS.name),
        Field("hire_date", "date"),
        Field("created_at", "timestamp_ntz", required=False),
    ),
    business_key=("employee_code",),
)

CUSTOMERS = Table(
    "dim_customers",
    (
        Field("customer_id", "bigint"),
        Field("customer_code", "string", max_length=20),
        Field("customer_name", "string", max_length=100),
        Field("region_id", "bigint", parent=REGIONS.name),
        Field("credit_limit", "decimal(12,2)", check="credit_limit >= 0"),
        Field(
            "tier",
            "string",
            check="tier in ('Gold', 'Silver', 'Bronze')",
            max_length=10,
        ),
        Field("created_at", "timestamp_ntz", required=False),
    ),
    business_key=("customer_code",),
)

PRODUCTS = Table(
    "dim_products",
    (
        Field("product_id", "bigint"),
        Field("sku", "string", max_length=50),
        Field("product_name", "string", max_length=100),
        Field("category_id", "bigint", parent=CATEGORIES.name),
        Field("unit_cost", "decimal(10,2)", check="unit_cost > 0"),
        Field("list_price", "decimal(10,2)", check="list_price > 0"),
        Field("is_active", "boolean", required=False, default=True),
        Field("created_at", "timestamp_ntz", required=False),
    ),
    business_key=("sku",),
)

ORDERS = Table(
    "fact_sales_orders",
    (
        Field("order_id", "bigint"),
        Field("customer_id", "bigint", parent=CUSTOMERS.name),
        Field("sales_rep_id", "bigint", parent=REPS.name),
        Field("order_date", "date"),
        Field("order_date_id", "date", parent=CALENDAR_TABLE),
        Field("shipping_date", "date", required=False),
        Field(
            "status",
            "string",
            required=False,
            default=DEFAULT_STATUS,
            max_length=MAX_STATUS_LENGTH,
        ),
        Field("order_total", "decimal(14,2)", required=False),
    ),
)

LINES = Table(
    "fact_order_line_items",
    (
        Field("line_item_id", "bigint"),
        Field("order_id", "bigint", parent=ORDERS.name),
        Field("product_id", "bigint", parent=PRODUCTS.name),
        Field("quantity", "int", check="quantity > 0"),
        Field("unit_price", "decimal(10,2)", check="unit_price > 0"),
        Field(
            "discount",
            "decimal(5,2)",
            required=False,
            default=0,
            check="discount between 0 and 1",
        ),
    ),
    stored_with=("order_id",),
)

RETURNS = Table(
    "fact_returns",
    (
        Field("return_id", "bigint"),
        Field("line_item_id", "bigint", parent=LINES.name),
        Field("return_date", "date"),
        Field("return_date_id", "date", parent=CALENDAR_TABLE),
        Field("quantity", "int", check="quantity > 0"),
        Field("return_amount", "decimal(12,2)", required=False),
        Field("reason", "string", required=False, max_length=100),
    ),
    stored_with=("line_item_id",),
)

QUOTAS = Table(
    "fact_quotas",
    (
        Field("quota_id", "bigint"),
        Field("sales_rep_id", "bigint", parent=REPS.name),
        Field("period_start", "date"),
        Field("period_end", "date"),
        Field("period_start_id", "date", required=False, parent=CALENDAR_TABLE),
        Field("period_end_id", "date", required=False, parent=CALENDAR_TABLE),
        Field("quota_amount", "decimal(12,2)"),
    ),
)

ASSIGNMENTS = Table(
    "rep_customer_assignments",
    (
        Field("assignment_id", "bigint"),
        Field("sales_rep_id", "bigint", parent=REPS.name),
        Field("customer_id", "bigint", parent=CUSTOMERS.name),
        Field("start_date", "date"),
        Field("end_date", "date", required=False),
    ),
)

PROMOTIONS = Table(
    "product_promotions",
    (
        Field("promotion_id", "bigint"),
        Field("product_id", "bigint", parent=PRODUCTS.name),
        Field("promotion_name", "string", max_length=100),
        Field("discount_rate", "decimal(5,2)", check="discount_rate between 0 and 1"),
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("start_date_id", "date", required=False, parent=CALENDAR_TABLE),
        Field("end_date_id", "date", required=False, parent=CALENDAR_TABLE),
    ),
)

# Raw order entry feed: one row per line item each time an order is saved, with dates and numbers
# as unparsed strings. A replayed entry is an exact duplicate of the original row.
ENTRIES = Table(
    "stg_order_entries",
    (
        Field("entry_id", "bigint"),
        Field("entered_at", "timestamp_ntz"),
        Field("received_at", "timestamp_ntz"),
        Field("order_id", "bigint", required=False),
        Field("line_item_id", "bigint", required=False),
        Field("customer_id", "bigint", required=False),
        Field("sales_rep_id", "bigint", required=False),
        Field("product_id", "bigint", required=False),
        Field("order_date", "string", required=False),
        Field("shipping_date", "string", required=False),
        Field("status", "string", required=False),
        Field("quantity", "string", required=False),
        Field("unit_price", "string", required=False),
        Field("discount", "string", required=False),
    ),
)

# The eleven star schema tables by name, in dependency order (parents before children).
STAR_TABLES = {
    table.name: table
    for table in (
        REGIONS,
        CATEGORIES,
        REPS,
        CUSTOMERS,
        PRODUCTS,
        ORDERS,
        LINES,
        RETURNS,
        QUOTAS,
        ASSIGNMENTS,
        PROMOTIONS,
    )
}
SOURCE_TABLES = {**STAR_TABLES, ENTRIES.name: ENTRIES}
