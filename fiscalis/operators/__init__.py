"""DataFrame operators: each takes ledger-shaped DataFrames and returns a DataFrame.

Operators that summarise take ``by``, the scope columns, so the same code
answers one scope or every scope in one job.
"""
