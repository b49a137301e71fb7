"""Jobs: the raw, cleaned and report layers and the analyses built on them.

Every module exposes pure DataFrame functions plus `run_*` jobs that take a
Spark session and the folder holding the raw tables.
"""
