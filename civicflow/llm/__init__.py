"""Operators for preparing text corpora: language, toxicity, copies, leaks, licences, tokens.

Each module holds one operator that takes DataFrames and returns a DataFrame, and below it the
job that applies the operator to the landed tables with production parameters.
"""
