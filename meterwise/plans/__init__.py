"""Billing questions and reports, each a declarative DataFrame plan.

Every job comes in two layers: a function over DataFrames (the plan) and a
function of ``(spark, base)`` that reads the tables from the folder ``base``
and applies the plan with its report defaults.
"""
