"""Column expressions shared by every operator.

Everything here is a built-in Spark ``Column`` expression: it stays in the
JVM, inside whole-stage code generation, and works the same on batch and
streaming DataFrames.
"""

from kestrel.functions.json_fields import (
    decimal_text_to_long,
    is_json_object,
    iso_utc_instant,
    parse_json_fields,
)
from kestrel.functions.numeric import ratio_text, safe_ratio
from kestrel.functions.time import (
    bucket_start,
    epoch_millis,
    format_iso_micros,
    format_time_of_day,
    parse_emission_time,
)
from kestrel.functions.labels import (
    affinity_feature_name,
    feature_entity_type,
    feature_family,
)

__all__ = [
    "affinity_feature_name",
    "bucket_start",
    "decimal_text_to_long",
    "epoch_millis",
    "feature_entity_type",
    "feature_family",
    "format_iso_micros",
    "format_time_of_day",
    "is_json_object",
    "iso_utc_instant",
    "parse_emission_time",
    "parse_json_fields",
    "ratio_text",
    "safe_ratio",
]
