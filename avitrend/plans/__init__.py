"""Whole jobs over a folder of delivered tables.

:mod:`avitrend.plans.jobs` has one function per report or table, each taking
a session and the folder holding the Parquet tables.
:mod:`avitrend.plans.publication` runs the restartable file-to-file
publication and writes the panel table.
"""
