"""Readers and writers: project tables, the landing area, staged batches, JDBC."""
