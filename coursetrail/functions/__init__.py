"""Scalar column functions shared by the extract, integrity and report code."""

from coursetrail.functions.numeric import grade_value, strict_greatest, to_grade
from coursetrail.functions.records import json_record
from coursetrail.functions.text import contains_pattern, fold, fold_text, full_name, name_matches
from coursetrail.functions.time import access_time, epoch_to_timestamp, ntz_literal

__all__ = [
    "access_time", "contains_pattern", "epoch_to_timestamp", "fold",
    "fold_text", "full_name", "grade_value", "json_record", "name_matches", "ntz_literal",
    "strict_greatest", "to_grade",
]
