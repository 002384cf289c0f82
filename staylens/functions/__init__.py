"""Column functions shared by batch and streaming plans; all are native Spark expressions."""

from staylens.functions.dates import DATE_TEXT_PATTERN, stay_duration, strict_date, utc_date
from staylens.functions.labels import (
    LABEL_RULES,
    argmax_label,
    batch_time,
    bucket_timestamp,
    legacy_label,
    most_popular,
)
from staylens.functions.stays import (
    COUNTER_OF_CLASS,
    ERRONEOUS_CLASS,
    STAY_CLASSES,
    erroneous_reason,
    has_children,
    stay_class,
)

__all__ = [
    "COUNTER_OF_CLASS", "DATE_TEXT_PATTERN", "ERRONEOUS_CLASS", "LABEL_RULES", "STAY_CLASSES",
    "argmax_label", "batch_time", "bucket_timestamp", "erroneous_reason", "has_children",
    "legacy_label", "most_popular", "stay_class", "stay_duration", "strict_date", "utc_date",
]
