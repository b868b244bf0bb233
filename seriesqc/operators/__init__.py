"""DataFrame operators: every function takes and returns DataFrames.

Observation tables use the canonical column names produced by
:func:`seriesqc.operators.observations.observations`: ``station_name``,
``parameter``, ``year``, ``month``, ``day``, ``value`` and the derived
``obs_date`` (null when the parts are not a real day).  A series is one
``(station_name, parameter)`` pair; a null station name is one station.
"""
