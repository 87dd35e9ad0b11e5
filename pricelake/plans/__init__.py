"""Runnable jobs.

Each job takes ``(spark, root)``, where ``root`` is the folder of landed
tables, plus keyword parameters with the product's defaults, and returns a
DataFrame.  The daily stages (``plans.daily``) also write their snapshots
to the lake.  Where a job's result can be stated in SQL, the SQL sits next
to it as a constant named ``<JOB>_SQL``, written for DuckDB over views named
like the landed tables; tests compare the two.
"""
