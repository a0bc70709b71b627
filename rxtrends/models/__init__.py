"""Forecasting, regression, clustering and classification models.

Input prescription DataFrames use the stored column names, as in :mod:`rxtrends.analytics`.
"""
