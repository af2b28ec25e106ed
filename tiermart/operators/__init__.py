"""DataFrame operators that know no table names.

Warehouse models in :mod:`tiermart.plans` compose these: deduplication,
validity history, dense surrogate keys, dimension joins, quality checks and
grouped measures.
"""

from tiermart.operators.aggregates import count_distinct_by, deal_out, measure_by, rank_within, top_k
from tiermart.operators.checks import (
    check_amount,
    check_date_order,
    check_date_range,
    check_int_date,
    check_non_negative,
    check_not_null,
    check_primary_key,
    check_relationship,
    check_trimmed,
    check_unique,
    value_domains,
)
from tiermart.operators.cleansing import (
    conform_columns,
    current_versions,
    drop_null_keys,
    split_composite_key,
    stamp_load_time,
    trim_columns,
)
from tiermart.operators.history import derive_validity, latest_per_key
from tiermart.operators.joins import (
    enrich,
    find_orphans,
    lookup,
    resolve_keys,
    star_join,
)
from tiermart.operators.keys import assign_surrogate_key, materialize

__all__ = [
    "conform_columns",
    "current_versions",
    "drop_null_keys",
    "split_composite_key",
    "stamp_load_time",
    "trim_columns",
    "assign_surrogate_key",
    "check_amount",
    "check_date_order",
    "check_date_range",
    "check_int_date",
    "check_non_negative",
    "check_not_null",
    "check_primary_key",
    "check_relationship",
    "check_trimmed",
    "check_unique",
    "count_distinct_by",
    "deal_out",
    "derive_validity",
    "enrich",
    "find_orphans",
    "latest_per_key",
    "lookup",
    "materialize",
    "measure_by",
    "rank_within",
    "resolve_keys",
    "star_join",
    "top_k",
    "value_domains",
]
