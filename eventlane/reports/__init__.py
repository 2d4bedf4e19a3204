"""Analytics over the target table (one row per event, keyed by id).

Every report takes the table's rows as a DataFrame and returns a DataFrame.
Counting reports rely on Spark's partial (map-side) aggregation, so a hot key
such as a monitoring account costs one partial row per task, not one task.
Where a report has an exact definition in SQL, the SQL sits beside it as a
module constant and the tests compare the two on small tables.
"""
