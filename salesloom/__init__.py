"""Sales analytics for a wholesale star schema, written as Spark DataFrame jobs."""

from salesloom.session import build_session
from salesloom.sources.scratch import release_scratch
from salesloom.sources.star import Star
from salesloom.sources.store import TableStore

__all__ = ["Star", "TableStore", "build_session", "release_scratch"]
