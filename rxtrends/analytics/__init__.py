"""Descriptive analyses of trends, seasonality, spending, practices and the drug catalogue.

Input prescribing data is at practice level and always uses the stored column names. Analyses that
only sum by drug and month return the same result on the much smaller monthly rollup.
"""
