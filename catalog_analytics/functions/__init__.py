"""Column expressions shared by every job: instants, payload JSON and text helpers."""

from catalog_analytics.functions.instants import (
    ACCEPTED_INSTANT_PATTERN,
    accepted_instant,
    epoch_seconds,
    is_accepted_instant,
    rejection_reason,
    utc_day,
    whole_seconds_between,
)
from catalog_analytics.functions.payload import (
    PAYLOAD_FIELDS,
    PAYLOAD_SCHEMA,
    decode_payload,
    is_json_object,
    json_text_array,
    payload_json,
)
from catalog_analytics.functions.text import query_argument, spelling_norm, split_tokens

__all__ = [
    "ACCEPTED_INSTANT_PATTERN",
    "PAYLOAD_FIELDS",
    "PAYLOAD_SCHEMA",
    "accepted_instant",
    "decode_payload",
    "epoch_seconds",
    "is_accepted_instant",
    "is_json_object",
    "json_text_array",
    "payload_json",
    "query_argument",
    "rejection_reason",
    "spelling_norm",
    "split_tokens",
    "utc_day",
    "whole_seconds_between",
]
