"""DataFrame operators: cleaning, cell selection, series windows, summaries, joins and rankings.

Every operator takes and returns DataFrames built from native expressions, keyed
by the columns that identify a series so one call handles many series at once.
"""
