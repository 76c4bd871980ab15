"""Reusable DataFrame transformations.

Operators share four column names: ``id`` (stock), ``eom`` (month end), ``y`` (target) and ``x``
(the features, as one ``array<double>``). Most take ``by``, a list of grouping columns, and process
all groups in a single Spark plan, so fitting twenty windows takes no more jobs than fitting one.
"""
