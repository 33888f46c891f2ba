"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta vé wi xo zü".split()

# Column names that collide with the operators' own columns or require quoting.
CLASHING_NAMES = (
    "row document size bucket tile count matches items spans kept score label weight found copies "
    "fingerprint lane start record lines text_hash host site column_0 a.b"
).split()


def create_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, coalesced to at most two partitions."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(2)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CLASHING_NAMES``, using the name as its value."""
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def assert_columns_preserved(result: DataFrame) -> None:
    """Assert that the columns added by ``with_clashing_columns`` are unchanged in every row."""
    rows = result.select(*(f"`{name}`" for name in CLASHING_NAMES)).distinct().collect()
    assert [list(row) for row in rows] == [CLASHING_NAMES]


def words(chance: random.Random, count: int) -> list[str]:
    """Generate random words of one to three syllables, so some are common and most are rare."""
    return [
        "".join(chance.choices(SYLLABLES, k=chance.randint(1, 3))) for _ in range(count)
    ]


def generate_prose(chance: random.Random, lines: int = 3, sentences: int = 3) -> str:
    """Generate lines of random capitalised sentences."""

    def generate_sentence() -> str:
        return " ".join(words(chance, chance.randint(6, 14))).capitalize() + "."

    return "\n".join(
        " ".join(generate_sentence() for _ in range(sentences)) for _ in range(lines)
    )


def replace_random_words(
    chance: random.Random, text: str, num_replacements: int
) -> str:
    """Return ``text`` with randomly selected words replaced."""
    tokens = text.split(" ")
    for _ in range(num_replacements):
        tokens[chance.randrange(len(tokens))] = words(chance, 1)[0]
    return " ".join(tokens)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_documents(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return null, blank, very long and duplicate texts, a duplicate row and null/duplicate IDs."""
    rng = random.Random(first_id)
    duplicate_text = generate_prose(rng)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c\n",
        "Word",
        "ÉCOLE École ÿ\x00nul 😀 İ x\x1c\x85y",
        "x" * 100_000,
        generate_prose(rng, lines=700, sentences=30),
        duplicate_text,
        duplicate_text,
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (None, generate_prose(rng)),
        (first_id + 3, generate_prose(rng)),
    ]
