"""Reading the raw sources and publishing results."""

from cohortscope.sources.raw import (
    APPLICANTS_SCHEMA,
    EVENTS_SCHEMA,
    MORTGAGES_SCHEMA,
    RAW_SCHEMAS,
    STATE_CHANGES_SCHEMA,
    Sources,
    check_columns,
    load_seed_csv,
    read_sources,
    read_state_changes,
    read_table,
)
from cohortscope.sources.publish import publish_model, read_published

__all__ = [
    "APPLICANTS_SCHEMA",
    "EVENTS_SCHEMA",
    "MORTGAGES_SCHEMA",
    "RAW_SCHEMAS",
    "STATE_CHANGES_SCHEMA",
    "Sources",
    "check_columns",
    "load_seed_csv",
    "publish_model",
    "read_published",
    "read_sources",
    "read_state_changes",
    "read_table",
]
