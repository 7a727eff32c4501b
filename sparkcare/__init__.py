"""sparkcare: HIV-care and maternal/child-health reporting on Spark.

Turns electronic medical record tables (people, encounters, coded
observations, an HIV care timeline, packed lab results and frozen monthly
snapshots) into per-patient and per-visit extracts, period snapshots,
facility indicators and per-site export dockets, and keeps the extracts
current by rebuilding only the patients whose records changed.

Every job is a function from DataFrames to a DataFrame built from Spark's
built-in operators, so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
