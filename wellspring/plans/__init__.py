"""Named jobs over the landing zone: ingestion, analyses, reports, audits, checks and refreshes.

Each job takes a session and the folder holding the landed tables and returns a
DataFrame; jobs that publish also take or resolve their layer folders.
"""
