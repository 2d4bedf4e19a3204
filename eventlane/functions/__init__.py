"""Column expressions shared by the jobs; all JVM-side, no Python UDFs."""

from eventlane.functions.text import (
    company_from_email,
    content_id,
    month_index,
    month_start,
    parse_timestamp,
    period_label,
    tag_list,
    utc_date,
)

__all__ = [
    "company_from_email",
    "content_id",
    "month_index",
    "month_start",
    "parse_timestamp",
    "period_label",
    "tag_list",
    "utc_date",
]
