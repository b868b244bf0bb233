"""Column helpers shared by the operators."""

from seriesqc.functions.dates import (
    build_date,
    days_in_month,
    days_in_year,
    format_date_dmy,
    is_leap_year,
    is_real_day,
    year_end,
    year_start,
)
from seriesqc.functions.numeric import (
    half_even_ratio,
    pct_from_counts,
    rate_from_counts,
    tenths_of,
)
from seriesqc.functions.labels import (
    cell_text,
    days_text,
    display_count,
    display_or_dash,
    percent_text,
    two_digits,
    gap_alert,
    month_label_en,
    month_label_fr,
    month_name_lower,
    missing_rate_bin,
    quality_band,
    quality_colour,
    quality_grade,
    series_label,
    severity_level,
    station_type_from_id,
)

__all__ = [
    "build_date",
    "cell_text",
    "days_text",
    "display_count",
    "display_or_dash",
    "percent_text",
    "two_digits",
    "days_in_month",
    "days_in_year",
    "format_date_dmy",
    "gap_alert",
    "half_even_ratio",
    "is_leap_year",
    "is_real_day",
    "missing_rate_bin",
    "month_label_en",
    "month_label_fr",
    "month_name_lower",
    "pct_from_counts",
    "quality_band",
    "quality_colour",
    "quality_grade",
    "rate_from_counts",
    "series_label",
    "severity_level",
    "station_type_from_id",
    "tenths_of",
    "year_end",
    "year_start",
]
