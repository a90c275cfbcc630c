"""Runnable jobs.  Each takes a session and the folder holding the raw tables
(``yellow_trips.parquet``, ``taxi_zones.parquet``, ...) and returns a DataFrame;
jobs that maintain tables write them under the session's shared work folder and
return the table read back."""
