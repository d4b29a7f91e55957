"""The business jobs, each a DataFrame-to-DataFrame function plus a ``*_job(spark, base)`` entry."""
