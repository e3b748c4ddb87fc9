"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

_REVIEW_SCHEMA = {
    "review_id": "bigint",
    "user_id": "string",
    "parent_asin": "string",
    "rating": "double",
    "text": "string",
    "reviewed_at": "timestamp_ntz",
}
_LINES_SCHEMA = {"line_id": "bigint", "file_name": "string", "line": "string"}

# The columns that jobs can select. Tables may have additional columns, which are never read.
TABLE_SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "reviews": _REVIEW_SCHEMA,
    "new_reviews": {**_REVIEW_SCHEMA, "received_at": "timestamp_ntz"},
    "product_meta": {
        "parent_asin": "string",
        "title": "string",
        "main_category": "string",
        "store": "string",
    },
    "review_lines": _LINES_SCHEMA,
    "meta_lines": _LINES_SCHEMA,
    "rec_requests": {
        "request_id": "bigint",
        "user_id": "string",
        "num_recommendations": "int",
        "requested_at": "timestamp_ntz",
    },
    "candidate_pairs": {
        "user_id": "string",
        "parent_asin": "string",
        "placement": "string",
    },
    "stop_words": {"word": "string"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str], source: str
) -> None:
    """Raise SchemaError listing every expected column that is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = []
    for name, expected_type in expected_types.items():
        if name not in actual_types:
            errors.append(f"column '{name}' ({expected_type}) is missing")
        elif actual_types[name] != expected_type:
            errors.append(
                f"column '{name}' is {actual_types[name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
