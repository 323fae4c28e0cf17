"""DataFrame operators (``DataFrame -> DataFrame``) with no domain names in them."""

from starmart.operators.aggregates import group_stats
from starmart.operators.columns import (
    MissingColumnsError,
    cast_columns,
    clean_cells,
    drop_columns,
    fill_nulls,
    rename_columns,
    replace_values,
    require_columns,
    select_columns,
    trim_headers,
)
from starmart.operators.joins import fan_out, lookup_join, member_counts
from starmart.operators.keys import (
    add_unknown_member,
    conform_keys,
    distinct_rows,
    first_seen_ids,
    first_seen_members,
    latest_before,
    prefix_aggregate,
    prefix_offsets,
    serial_ids,
)

__all__ = [
    "MissingColumnsError",
    "add_unknown_member",
    "cast_columns",
    "clean_cells",
    "conform_keys",
    "distinct_rows",
    "drop_columns",
    "fan_out",
    "fill_nulls",
    "first_seen_ids",
    "first_seen_members",
    "group_stats",
    "latest_before",
    "lookup_join",
    "member_counts",
    "prefix_aggregate",
    "prefix_offsets",
    "rename_columns",
    "replace_values",
    "require_columns",
    "select_columns",
    "serial_ids",
]
