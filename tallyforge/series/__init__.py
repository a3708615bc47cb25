"""Distributed analysis and forecasting of multiple time series.

A series DataFrame has key columns identifying each series, a 1-based period index `t` and a value
column. Each function processes all series in a single query plan partitioned by key. Series length
is bounded by the time range rather than the input size.
"""
