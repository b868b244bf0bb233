"""seriesqc: completeness and gap analysis of daily station time series on Spark.

The library measures how much of a daily series (one station and one measured
element, such as rainfall) is missing, where the outages are and how good each
series is.  Every operator is a ``DataFrame -> DataFrame`` transformation that
handles all series of a table in one Spark plan; selection is a separate filter.

Sub-packages:

* ``functions`` - ``Column`` helpers: dates, exact half-even rounding, labels.
* ``sources``   - readers and writers: the database export, uploaded files,
  the station register, report requests, CSV sinks and JDBC.
* ``operators`` - the completeness, gap, profile, reshaping, selection and
  request operators.
* ``plans``     - named jobs that read the tables from a folder, run operators
  and, where the job's purpose is a file, write it.
* ``streaming`` - Structured Streaming versions of the normalisation and of the
  monthly missing table.
"""

SERIES_KEY = ("station_name", "parameter")
