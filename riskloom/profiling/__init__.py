"""Profiling reports on data quality, predictive signal for default, and columns to drop.

Most reports are derived from a shared summary (``summarize_columns``, ``count_categories`` or
``compute_pairwise_correlations``) instead of scanning the table. The size of the column and pairwise
summaries depends only on the number of columns, so they are safe to rank globally and broadcast.
"""
