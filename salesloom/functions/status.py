"""Order lifecycle statuses."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from salesloom.functions.text import trim_to_null

DEFAULT_STATUS = "Pending"
OPEN_STATUSES = ("Pending", "Partially Delivered")
STATUSES = (
    "Pending",
    "In Transit",
    "Partially Delivered",
    "Invoiced",
    "Closed",
    "Cancelled",
)
MAX_STATUS_LENGTH = 50


def status_or_default(status: Column | str) -> Column:
    """Return the trimmed status with case preserved, or the default if it is null or blank."""
    return coalesce(trim_to_null(status), lit(DEFAULT_STATUS))


def is_open(status: Column) -> Column:
    """Check whether the order is awaiting fulfillment. The status must match exactly."""
    return status.isin(*OPEN_STATUSES)
