"""Model compositions: staging, the trip star schema, interval staging and reports,
and incremental loads.  Each plan is a function of DataFrames to a DataFrame."""
