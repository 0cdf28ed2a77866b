"""Reports and jobs over the booking and retail tables.

Each report is a pure function of DataFrames.  Where a report's result can be
stated in plain SQL, a DuckDB statement of it sits beside the code as a
top-level constant ending in ``_SQL``; the tests compare the two.
"""
