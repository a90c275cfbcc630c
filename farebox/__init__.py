"""farebox: trip-record analytics on Spark.

Ingests monthly trip files, API pages and ride messages; cleans, deduplicates and
enriches trips into a star schema; produces revenue and payment reports; runs
data-quality checks; maintains tables incrementally; and aggregates ride streams in
event-time windows.  Every step is a DataFrame function, so Catalyst plans whole
chains as one job.
"""

__version__ = "0.1.0"
