"""The marketplace model: cleaned tables, facts, audits, metrics and reports.

Every ``run_<name>(spark, root)`` function reads the raw tables under ``root``
and returns the lazily planned result of one job.
"""
