"""Stay classification: which length class a stay falls in and whether it includes children."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.dates import _col

# Length classes by nights, bounds inclusive: (counter column, class label, first night, last night).
STAY_CLASSES = [
    ("shortStay", "short_stay", 1, 1),
    ("standartStay", "standart_stay", 2, 6),
    ("standartExtendedStay", "standart_extended_stay", 7, 13),
    ("longStay", "long_stay", 14, 30),
]
# Any other length, NULL included, is counted here.
ERRONEOUS_COUNTER = "erroneousData"
ERRONEOUS_CLASS = "erroneous"

# Counter column of every class label, erroneous included.
COUNTER_OF_CLASS = {label: counter for counter, label, _, _ in STAY_CLASSES}
COUNTER_OF_CLASS[ERRONEOUS_CLASS] = ERRONEOUS_COUNTER


def stay_class(duration: Column | str) -> Column:
    """Class label of a stay length; ``'erroneous'`` for 0 or less, 31 or more, or NULL."""
    duration = _col(duration)
    expr = None
    for _, label, low, high in STAY_CLASSES:
        cond = duration.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(ERRONEOUS_CLASS))


def has_children(children: Column | str) -> Column:
    """True when a booking searched for at least one child; NULL counts as none."""
    return F.coalesce(_col(children) > 0, F.lit(False))


def erroneous_reason(duration: Column | str) -> Column:
    """Why a stay length is erroneous: 'unparseable', 'non_positive' or 'too_long'; NULL if valid."""
    duration = _col(duration)
    return (
        F.when(duration.isNull(), F.lit("unparseable"))
        .when(duration <= 0, F.lit("non_positive"))
        .when(duration >= 31, F.lit("too_long"))
    )
