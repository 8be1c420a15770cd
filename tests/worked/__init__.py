"""Tests that run jobs on small synthetic tables and compare the output with manually calculated results.

Each module defines its input ``TABLES`` and ``EXPECTED_RESULTS``, which maps each job to the columns
to compare and the full set of expected rows.
"""
