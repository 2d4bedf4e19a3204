"""Make staged rows fit the target's rules instead of rejecting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.functions import content_id
from eventlane.schema import KEY, MAX_TEXT_LENGTH, STAGED_COLUMNS


def repair_rows(staged: DataFrame, max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Staged rows that all pass the column rules; none is left out.

    A null or over-long id becomes the row's content id.  Other missing text
    becomes empty, and over-long text keeps its first ``max_length`` characters.
    Timestamps stay as they are.
    """
    usable = F.length(KEY) <= max_length
    fixed = {KEY: F.when(usable, F.col(KEY)).otherwise(content_id(STAGED_COLUMNS))}
    for name in STAGED_COLUMNS:
        if name not in (KEY, "timestamp"):
            fixed[name] = F.substring(F.coalesce(name, F.lit("")), 1, max_length)
    return staged.withColumns(fixed)
