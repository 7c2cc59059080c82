"""caudal: analytics for the service tickets of a water and sewer utility, on Spark.

The library is a set of lazy ``DataFrame -> DataFrame`` functions grouped by concern:

* ``caudal.sources``   reading tables, loading spreadsheet exports, parsing webhook payloads, writing results
* ``caudal.functions`` column expressions and keyword lexicons shared by the jobs
* ``caudal.operators`` reports, recurrence windows, incidents, text tagging, triage rules, features, models
* ``caudal.plans``     composite jobs: demand triage, briefs, model training and scoring
* ``caudal.streaming`` the incident detector and the demand triage as Structured Streaming queries
* ``caudal.jobs``      one function per named job, taking a session and a folder of Parquet tables

All times are UTC. Thresholds, lexicons and the reference clock (``as_of``) are parameters.
"""

__version__ = "0.1.0"
