"""Operators that prepare text collections for training language models.

Each module holds one operator, a function from ``DataFrame`` to ``DataFrame`` that keeps its own
options, and beside it the job that applies the operator to a folder of tables.  ``texts`` holds
what they share.
"""
