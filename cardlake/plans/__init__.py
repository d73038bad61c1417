"""Batch jobs, with one package per domain.

Modules contain DataFrame transformations and jobs that publish their results to a ``Lake``.
Each package's ``queries`` module runs them on a directory of input tables, and its ``.sql`` files
provide independent reference implementations for the tests.
"""
