"""Readers, writers and the declared schemas of the logs."""

from clickscope.sources.logs import (
    IMPRESSION_COLUMNS,
    IMPRESSION_SCHEMA,
    REQUIRED_COLUMNS,
    SCORE_SCHEMA,
    SHARED_COLUMNS,
    TEST_SCHEMA,
    read_impressions,
    read_impressions_test,
    read_score_runs,
    read_tsv_log,
    table_path,
    write_submission,
)

__all__ = [
    "IMPRESSION_COLUMNS", "IMPRESSION_SCHEMA", "REQUIRED_COLUMNS", "SCORE_SCHEMA",
    "SHARED_COLUMNS", "TEST_SCHEMA", "read_impressions", "read_impressions_test",
    "read_score_runs", "read_tsv_log", "table_path", "write_submission",
]
