"""Write small source tables from rows that specify only the columns relevant to a test."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from salesloom.sources.schema import SOURCE_TABLES, Field, Table

# Schema type -> (Arrow type, value parser, default for an omitted required field).
_TYPES = {
    "bigint": (pa.int64(), int, 1),
    "int": (pa.int32(), int, 1),
    "string": (pa.string(), str, "Gold"),
    "boolean": (pa.bool_(), bool, True),
    "date": (pa.date32(), lambda day: date.fromisoformat(str(day)), "2024-01-01"),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda ts: datetime.fromisoformat(str(ts)),
        "2024-01-01",
    ),
}


def _build_column(field: Field, rows: Sequence[dict]) -> pa.Array:
    if field.type.startswith("decimal"):
        precision, scale = map(
            int, field.type.removeprefix("decimal").strip("()").split(",")
        )
        arrow_type, parse, default = (
            pa.decimal128(precision, scale),
            lambda n: Decimal(str(n)),
            1,
        )
    else:
        arrow_type, parse, default = _TYPES[field.type]
    values = (row.get(field.name, default if field.required else None) for row in rows)
    return pa.array(
        [None if value is None else parse(value) for value in values], arrow_type
    )


def add_file(folder: Path | str, table: Table, rows: Sequence[dict]) -> None:
    """Add one Parquet file to a table in ``folder``."""
    assert {name for row in rows for name in row} <= set(table.columns)
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.table(
        {field.name: _build_column(field, rows) for field in table.fields}
    )
    name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write then rename so a running stream never reads a partial file. Spark skips "_"-prefixed files.
    pq.write_table(arrow_table, table_dir / f"_{name}")
    (table_dir / f"_{name}").rename(table_dir / name)


def write_star(folder: Path, tables: Mapping[Table, Sequence[dict]]) -> str:
    """Write all source tables, leaving unspecified ones empty, and return the folder path."""
    for table in SOURCE_TABLES.values():
        add_file(folder, table, tables.get(table, []))
    return str(folder)
