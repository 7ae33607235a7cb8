"""Column expressions: strict JSON decoding, instants and text helpers."""

from topicflow.functions.json import decode_parsed, is_object, to_json_omit_nulls, with_parsed_payload
from topicflow.functions.time import parse_instant, time_bucket, whole_days_between

__all__ = [
    "decode_parsed",
    "is_object",
    "parse_instant",
    "time_bucket",
    "to_json_omit_nulls",
    "whole_days_between",
    "with_parsed_payload",
]
