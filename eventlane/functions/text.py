"""Scalar column expressions for event fields.

Each function takes and returns a ``Column`` so that it stays inside Spark's
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space, as the tag rules trim it.
_OUTER_SPACE = r"^\s+|\s+$"

# Timestamps are rendered with this layout wherever they become text.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_ISO_TIMESTAMP = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, strict: bool = True, layout: str | None = None) -> Column:
    """Text to a zone-less wall-clock timestamp: ISO 8601, or another ``layout`` in Spark's pattern letters.

    ISO text may be ``2024-03-05T14:22:01``, a space instead of ``T``, fractional
    seconds up to microseconds, and a trailing ``Z`` or ``+hh:mm`` offset, which
    is dropped rather than converted.  Null stays null.  With ``strict`` (the
    default) any other text fails the job, as a bad timestamp in a delivery is
    a broken file; ``strict=False`` turns it into null instead.  A given layout
    is the only one accepted, so day and month are never guessed.
    """
    c = _col(c)
    if layout:
        return F.to_timestamp_ntz(c, F.lit(layout)) if strict else F.try_to_timestamp(c, F.lit(layout)).cast("timestamp_ntz")
    # The cast alone also takes bare years, single digits and zone names; marked, such text fails it.
    c = F.when(c.rlike(_ISO_TIMESTAMP), c).otherwise(F.concat(F.lit("not ISO 8601: "), c))
    return c.cast("timestamp_ntz") if strict else c.try_cast("timestamp_ntz")


def company_from_email(email: Column | str) -> Column:
    """The text after the first ``@`` up to the next ``.`` or ``@``.

    Case is kept, so ``U@Example.COM`` gives ``Example``; ``user@mail.example.com``
    gives ``mail``; ``user@`` gives the empty string.  A null email or one
    without ``@`` gives ``NA``.
    """
    after_at = F.get(F.split(_col(email), "@", -1), 1)
    return F.coalesce(F.substring_index(after_at, ".", 1), F.lit("NA"))


def _trim_space(p: Column) -> Column:
    return F.regexp_replace(p, _OUTER_SPACE, "")


def _clean_tag(p: Column) -> Column:
    p = _trim_space(p)
    p = F.regexp_replace(p, r"""(?s)^(['"])(.*)\1$""", "$2")
    return _trim_space(p)


def tag_list(tags: Column | str) -> Column:
    """The distinct tags of one event's tag field, whatever its encoding.

    Handles ``a,b``, ``a, b``, ``["a", "b"]`` and ``['a', 'b']``: trim the
    field, remove one enclosing ``[`` ... ``]``, split on commas, trim each
    piece, remove one pair of matching enclosing quotes, trim again and drop
    empty pieces.  A tag appears once even if the field repeats it.  Case and
    Unicode are kept.  A null field gives an empty list.
    """
    field = _trim_space(_col(tags))
    bracketed = field.startswith("[") & field.endswith("]") & (F.length(field) >= 2)
    inner = F.when(bracketed, field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)
    pieces = F.split(F.coalesce(inner, F.lit("")), ",", -1)
    cleaned = F.transform(pieces, _clean_tag)
    return F.array_distinct(F.filter(cleaned, lambda p: F.length(p) > 0))


def _render(c: Column, is_timestamp: bool) -> Column:
    text = c.cast("string")
    if is_timestamp:
        # Written out from the zone-less text: date_format would go through the session's zone.
        text = F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    encoded = F.concat(F.length(text).cast("string"), F.lit(":"), text)
    return F.when(c.isNull(), F.lit("~")).otherwise(encoded)


def content_id(columns: list[str], timestamp_columns: tuple[str, ...] = ("timestamp",)) -> Column:
    """A deterministic id derived from a row's content.

    Each named column is rendered as text (timestamps as
    ``yyyy-MM-dd HH:mm:ss.SSSSSS``) and encoded as ``<length>:<text>``, or ``~``
    for null, so that two different rows never render to the same string.  The
    concatenation is hashed with MD5 and written as a lower-case 8-4-4-4-12
    UUID-shaped string.  Equal content always gives the same id, which makes
    reruns idempotent where a random UUID would add a copy per run.
    """
    digest = F.md5(F.concat(*[_render(F.col(c), c in timestamp_columns) for c in columns]))
    return F.concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        digest.substr(13, 4),
        digest.substr(17, 4),
        digest.substr(21, 12),
    )


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def period_label(year: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` text of a (year, month) pair."""
    return F.format_string("%04d-%02d", _col(year).cast("int"), _col(month).cast("int"))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so that month arithmetic is integer subtraction."""
    return _col(year).cast("int") * 12 + _col(month).cast("int") - 1


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
