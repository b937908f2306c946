"""Row-by-row reference implementations of the queries, for tables that fit in memory.

Nothing here uses Spark or postlens: pages are parsed with Python's HTML and JSON parsers, and jobs
process campaigns, runs or records sequentially.
"""
