"""Gap operators: calendar gaps, null runs and holes in a series' own span.

Three notions of "missing" are kept apart:

* calendar-year gaps count every day of the year that has no valid value
  (a value and a real date), whether or not a row exists for it;
* null runs count consecutive null-valued *rows* in date order, so absent days
  neither break nor lengthen a run;
* holes are dates with no row at all between a series' first and last date.

Calendar logic never shuffles one row per day.  Each series-year's days are
folded into a 366-bit bitmap (six ``bit_or`` aggregates over 64-bit words):
the buffers are fixed-width, combine map-side and ignore repeated rows, so a
station holding a large share of all rows never lands whole in one task.  The
small per-series-year bitmaps are then decoded into runs of unset days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesqc import SERIES_KEY
from seriesqc.functions import days_in_year, gap_alert, year_end, year_start
from seriesqc.functions.bitmaps import WORDS, runs_as_rows, year_runs, year_summary


def day_bitmap_aggs(condition: F.Column, prefix: str) -> list[F.Column]:
    """Aggregates OR-ing bit ``day-of-year`` of each dated row meeting ``condition`` into six longs."""
    doy = F.datediff(F.col("obs_date"), year_start("year"))
    hit = condition & F.col("obs_date").isNotNull()
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (doy % 64).cast("int"))
    return [
        F.coalesce(F.bit_or(F.when(hit & (F.floor(doy / 64) == w), bit)), F.lit(0).cast("long")).alias(f"{prefix}{w}")
        for w in range(WORDS)
    ]


def year_bitmaps(obs: DataFrame, keys: Sequence[str] = SERIES_KEY, valid_only: bool = True) -> DataFrame:
    """Per series-year with any row: bitmap words ``w0..w5`` of its valid (or dated) days.

    Rows with a null value or an impossible date still make the series-year
    present; only qualifying rows set a day's bit.
    """
    cond = F.col("value").isNotNull() if valid_only else F.lit(True)
    return obs.groupBy(*keys, "year").agg(*day_bitmap_aggs(cond, "w"))


def month_day_mask() -> F.Column:
    """Aggregate: a 31-bit mask of the days of a month holding a valid value (bit ``day - 1``)."""
    valid = F.col("value").isNotNull() & F.col("obs_date").isNotNull()
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("day") - 1).cast("int"))
    return F.coalesce(F.bit_or(F.when(valid, bit)), F.lit(0).cast("long"))


def year_words_from_months(mask: str = "valid_mask") -> list[F.Column]:
    """Aggregates over one series-year's monthly rows: the six day-of-year words from month masks.

    A month starting at day-of-year offset ``o`` puts its 31 bits at
    ``o .. o + 30``; each word takes the part that falls inside it.  Months
    outside 1-12 hold no valid day and contribute nothing.
    """
    m = F.col("month")
    real_month = m.between(1, 12)
    offset = F.datediff(F.make_date(F.col("year"), F.when(real_month, m).otherwise(F.lit(1)), F.lit(1)), year_start("year"))
    words = []
    for w in range(WORDS):
        lo = 64 * w
        inside = (offset >= lo) & (offset < lo + 64)
        straddles = (offset < lo) & (offset + 31 > lo)
        part = (
            F.when(inside, F.call_function("shiftleft", F.col(mask), (offset - lo).cast("int")))
            .when(straddles, F.call_function("shiftrightunsigned", F.col(mask), (F.lit(lo) - offset).cast("int")))
        )
        words.append(F.coalesce(F.bit_or(F.when(real_month, part)), F.lit(0).cast("long")).alias(f"w{w}"))
    return words


def _words() -> list[F.Column]:
    return [F.col(f"w{i}") for i in range(WORDS)]


def set_days() -> F.Column:
    total = F.bit_count(F.col("w0"))
    for i in range(1, WORDS):
        total = total + F.bit_count(F.col(f"w{i}"))
    return total


def _days_after(day: F.Column, words: Sequence[F.Column]) -> F.Column:
    """How many bits of a year's ``words`` are set after ``day``, a day of the year from 0."""
    total = F.lit(0)
    for i, word in enumerate(words):
        upto = day + 1 - 64 * i
        left = F.call_function("shiftrightunsigned", word, F.greatest(upto, F.lit(0)).cast("int"))
        total = total + F.when(upto < 64, F.bit_count(left)).otherwise(0)
    return total


def calendar_completeness(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per series-year: share of the 365 or 366 calendar days without a valid value."""
    n = days_in_year("year")
    return year_bitmaps(obs, keys).select(*keys, "year", ((n - set_days()) / n).cast("double").alias("missing_rate"))


def annual_continuity(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per series-year with rows: calendar missing rate and the longest gap.

    ``max_gap`` is the longest run of days without a valid value inside the
    year (leading and trailing runs count), with its first and last day,
    earliest on ties.  A year without any valid day gives the whole year; a
    year without a gap gives ``(0, null, null)``.  A year with no rows at all
    gives no row.
    """
    n = days_in_year("year")
    s = F.col("_s")
    start = F.when(s["max_gap"] > 0, F.date_add(year_start("year"), s["gap_offset"]))
    return (
        year_bitmaps(obs, keys)
        .withColumn("_s", year_summary(F.col("year"), _words()))
        .select(
            *keys,
            "year",
            ((n - s["set_days"]) / n).cast("double").alias("missing_rate"),
            s["max_gap"].alias("max_gap"),
            start.alias("gap_start"),
            F.date_add(start, s["max_gap"] - 1).alias("gap_end"),
        )
    )


def calendar_gaps(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """One row per run of days of a series-year with no valid value, cut at year ends."""
    runs = year_bitmaps(obs, keys).select(*keys, "year", F.inline(runs_as_rows(year_runs(F.col("year"), _words()))))
    start = F.date_add(year_start("year"), F.col("offset"))
    return runs.select(
        *keys,
        "year",
        start.alias("gap_start"),
        F.date_add(start, F.col("length") - 1).alias("gap_end"),
        F.col("length").alias("gap_days"),
    )


def year_calendar(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Every day of each series-year that has rows, leap days included."""
    years = obs.select(*keys, "year").distinct()
    return years.select(
        *keys, "year", F.explode(F.sequence(year_start("year"), year_end("year"))).alias("day_date")
    )


def series_day_grid(obs: DataFrame, first_year: int, last_year: int, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Every day from January 1 of ``first_year`` to December 31 of ``last_year`` for each series present.

    The complete grid a series should fill, built per series by expanding a
    date sequence (no cross product of separate station and element lists).
    """
    series = obs.select(*keys).distinct()
    days = F.sequence(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), F.make_date(F.lit(last_year), F.lit(12), F.lit(31)))
    return series.select(*keys, F.explode(days).alias("day_date"))


def missing_calendar_days(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Every day of each series-year with rows that has no valid value."""
    gaps = calendar_gaps(obs, keys)
    return gaps.select(*keys, "year", F.explode(F.sequence("gap_start", "gap_end")).alias("day_date"))


def _year_holes(obs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series-year with rows: ``_holes``, the runs of days without any row inside the series' own span.

    Runs within a year come from its bitmap.  The run that ends at the year's
    first dated row is found from the last dated row before the year, so a run
    of any length, whole empty years included, is one entry and needs no
    memory of its own.
    """
    begin, finish = year_start("year"), year_end("year")
    years = year_bitmaps(obs, keys, valid_only=False).withColumn("_days", set_days())
    runs = years.withColumn("_runs", runs_as_rows(year_runs(F.col("year"), _words()))).select(
        *keys,
        "year",
        F.when(F.col("_days") > 0, F.transform("_runs", lambda r: F.struct(
            F.date_add(begin, r["offset"]).alias("gap_start"), r["length"].alias("gap_days")
        ))).alias("_runs"),
    )
    ends = lambda r: F.date_add(r["gap_start"], r["gap_days"] - 1)
    lead = F.get(F.filter("_runs", lambda r: r["gap_start"] == begin), F.lit(0))["gap_days"]
    trail = F.get(F.filter("_runs", lambda r: ends(r) == finish), F.lit(0))["gap_days"]
    dated = F.col("_runs").isNotNull()
    bounded = runs.select(
        *keys,
        "year",
        F.filter("_runs", lambda r: (r["gap_start"] > begin) & (ends(r) < finish)).alias("_inner"),
        F.when(dated, F.date_add(begin, F.coalesce(lead, F.lit(0)))).alias("_first"),
        F.when(dated, F.date_sub(finish, F.coalesce(trail, F.lit(0)))).alias("_last"),
    )
    before = Window.partitionBy(*keys).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    joined = bounded.withColumn("_before", F.last("_last", ignorenulls=True).over(before))
    between = F.datediff("_first", "_before") - 1
    across = F.when(between > 0, F.array(F.struct(F.date_add("_before", 1).alias("gap_start"), between.alias("gap_days"))))
    none = F.filter("_inner", lambda r: F.lit(False))
    return joined.select(*keys, F.concat("_inner", F.coalesce(across, none)).alias("_holes"))


def missing_dates(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Dates with no row strictly between a series' first and last dated row."""
    holes = _year_holes(obs, keys).select(*keys, F.inline("_holes"))
    last = F.date_add("gap_start", F.col("gap_days") - 1)
    return holes.select(*keys, F.explode(F.sequence("gap_start", last)).alias("absent_date"))


def max_date_gap(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Longest run of absent dates inside each series' span; 0 when there is none."""
    longest = F.max(F.array_max(F.transform("_holes", lambda r: r["gap_days"])))
    return _year_holes(obs, keys).groupBy(*keys).agg(F.coalesce(longest, F.lit(0)).cast("int").alias("max_gap"))


def longest_interior_gap(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Longest hole of each series with its first and last day; (0, null, null) if none."""
    ranked = F.transform("_holes", lambda r: F.struct((-r["gap_days"]).alias("neg"), r["gap_start"].alias("start")))
    best = _year_holes(obs, keys).groupBy(*keys).agg(F.min(F.array_min(ranked)).alias("_best"))
    days, start = -F.col("_best.neg"), F.col("_best.start")
    return best.select(
        *keys,
        F.coalesce(days, F.lit(0)).cast("int").alias("gap_days"),
        start.alias("gap_start"),
        F.date_add(start, days - 1).alias("gap_end"),
    )


#: Least number of parts that all series are dealt into before their days are put in order.
SERIES_PARTS = 64


def _with_series_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_h``, a 64-bit hash of the series key, used as the leading window and group key.

    The key columns stay in every partitioning and grouping, so results never
    depend on the hash; leading with a long lets the sort compare most rows by
    their 8-byte prefix instead of by station-name text.
    """
    return df.withColumn("_h", F.xxhash64(*keys))


def _dealt_by_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whole series in ``spark.sql.shuffle.partitions`` tasks, which Spark doesn't put together again.

    Spark merges small partitions by their compressed size.  Rows that compress
    well then take many times that size in the task that orders them.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, SERIES_PARTS), "_h", *keys)


def _numbered_nulls(obs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null rows per series and date (``n_null``), with ``_run``, the number of dates up to then that hold a value.

    Dates with a value are bits in one row per series-year, and only dates with
    null rows have a row of their own.  So what is kept in memory and ordered
    grows with the nulls and the series-years, not with all days.  The rows of
    the years stay in the result, without a run, and keep every series present.
    """
    null_day = F.when(F.col("value").isNull(), F.col("obs_date"))
    dated = obs.where(F.col("obs_date").isNotNull()).withColumn("_null_day", null_day)
    days = dated.groupBy(*keys, "year", "_null_day").agg(
        *day_bitmap_aggs(F.col("value").isNotNull(), "w"), F.count_if(F.col("value").isNull()).alias("n_null")
    )
    # A null day has no bitmap, so its row is short.
    valid_year = F.when(F.col("_null_day").isNull(), F.struct("year", *_words()))
    valid_days = F.when(F.col("_null_day").isNull(), set_days())
    days = _with_series_hash(days, keys).select(
        "_h", *keys, "year", "_null_day", "n_null", valid_days.alias("_days"), valid_year.alias("_valid_year")
    )
    # The row of a year's valid days comes before the year's null days.
    w = Window.partitionBy("_h", *keys).orderBy("year", "_null_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = _dealt_by_series(days, keys).select(
        "_h",
        *keys,
        "year",
        "_null_day",
        "n_null",
        F.sum("_days").over(w).alias("_valid"),
        F.last("_valid_year", ignorenulls=True).over(w).alias("_year"),
    )
    later = _days_after(F.datediff("_null_day", year_start("year")), [F.col(f"_year.w{i}") for i in range(WORDS)])
    run = F.coalesce("_valid", F.lit(0)) - F.when(F.col("_year.year") == F.col("year"), later).otherwise(0)
    return placed.select("_h", *keys, "_null_day", "n_null", F.when(F.col("_null_day").isNotNull(), run).alias("_run"))


def _null_runs(obs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every null run, and one row with ``n_rows`` 0 for each series that has a value."""
    return _numbered_nulls(obs, keys).groupBy("_h", *keys, "_run").agg(
        F.min("_null_day").alias("run_start"), F.max("_null_day").alias("run_end"), F.sum("n_null").cast("long").alias("n_rows")
    )


def null_runs(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Every run of consecutive null-valued rows per series, in date order.

    On one date, rows with a value come before null ones.  So a date with any
    value ends the current run and its own null rows open a new one, while a
    date holding only null rows extends the current run.  Numbering dates by
    the running count of dates that hold a value gives each run one id.  The
    grouping by run reuses the window's partitioning (no further shuffle).
    """
    return _null_runs(obs, keys).where(F.col("n_rows") > 0).select(*keys, "run_start", "run_end", "n_rows")


def longest_null_run(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Longest null run per series with a dated row; ``(0, null, null)`` when none.

    Ties go to the earliest run.
    """
    run = F.struct((-F.col("n_rows")).alias("neg"), F.col("run_start").alias("s"), F.col("run_end").alias("e"))
    best = _null_runs(obs, keys).groupBy("_h", *keys).agg(F.min(F.when(F.col("n_rows") > 0, run)).alias("b"))
    return best.select(
        *keys,
        F.coalesce(-F.col("b.neg"), F.lit(0)).cast("long").alias("run_length"),
        F.col("b.s").alias("run_start"),
        F.col("b.e").alias("run_end"),
    )


def gap_alerts(
    obs: DataFrame, run_threshold: int = 7, gap_threshold: int = 10, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Outage alerts of two kinds.

    ``null_run``: a series whose longest null run is longer than
    ``run_threshold`` rows (year is null).  ``calendar_gap``: a series-year
    whose longest calendar gap is longer than ``gap_threshold`` days.  A length
    equal to its threshold raises nothing.
    """
    runs = longest_null_run(obs, keys).where(gap_alert("run_length", run_threshold))
    run_rows = runs.select(
        F.lit("null_run").alias("kind"),
        *keys,
        F.lit(None).cast("int").alias("year"),
        F.col("run_length").cast("long").alias("length"),
        F.col("run_start").alias("start"),
        F.col("run_end").alias("end"),
    )
    cont = annual_continuity(obs, keys).where(gap_alert("max_gap", gap_threshold))
    gap_rows = cont.select(
        F.lit("calendar_gap").alias("kind"),
        *keys,
        "year",
        F.col("max_gap").cast("long").alias("length"),
        F.col("gap_start").alias("start"),
        F.col("gap_end").alias("end"),
    )
    return run_rows.unionByName(gap_rows)
