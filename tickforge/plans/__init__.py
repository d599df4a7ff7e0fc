"""Jobs over a folder of input tables: each takes (spark, root) and returns a DataFrame.

Jobs that must persist results (clean bars, feature tables, model stores, the order table,
signal and decision tables, run logs) write under the session's work folder and return what
they wrote, read back.
"""
