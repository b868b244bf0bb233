"""Labels, grades and display helpers as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Station type by the last character of a station code (case-sensitive).
STATION_TYPE_BY_SUFFIX = {
    "S": "Synoptique",
    "P": "Pluviometrique",
    "A": "Agrometeorologique",
    "C": "Climatologique",
    "W": "Automatique",
}
UNKNOWN_STATION_TYPE = "Inconnue"

# Quality grade of a missing percentage: upper bounds (exclusive) and labels;
# exactly 0 is "Complet", 50 and above (and null) is "Critique".
GRADE_COMPLETE = "Complet"
GRADE_BOUNDS = [(5, "Excellent"), (10, "Bon"), (20, "Acceptable"), (30, "Dégradé"), (50, "Mauvais")]
GRADE_CRITICAL = "Critique"

# Colour of each quality band 0..6 (same thresholds as the grade), light to dark.
BAND_COLOURS = ["#d1fae5", "#a7f3d0", "#fef08a", "#fdba74", "#f97316", "#ef4444", "#991b1b"]

# Short French month names, January to December.
MONTH_LABELS_FR = ["Jan", "Fév", "Mar", "Avr", "Mai", "Jun", "Jul", "Aoû", "Sep", "Oct", "Nov", "Déc"]

# Full English month names, January to December.
MONTH_NAMES_EN = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def station_type_from_id(gh_id) -> Column:
    """Station type from the code's last character; anything else is 'Inconnue'."""
    last = F.substring(_col(gh_id), -1, 1)
    expr = None
    for suffix, label in STATION_TYPE_BY_SUFFIX.items():
        expr = (F.when if expr is None else expr.when)(last == suffix, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_STATION_TYPE))


def quality_grade(pct) -> Column:
    """Grade of a missing percentage; a null percentage is 'Critique'."""
    p = _col(pct)
    expr = F.when(p == 0, F.lit(GRADE_COMPLETE))
    for bound, label in GRADE_BOUNDS:
        expr = expr.when(p < bound, F.lit(label))
    return expr.otherwise(F.lit(GRADE_CRITICAL))


def quality_band(pct) -> Column:
    """Band index 0..6 on the grade thresholds; null percentages fall in band 6."""
    p = _col(pct)
    expr = F.when(p == 0, F.lit(0))
    for i, (bound, _) in enumerate(GRADE_BOUNDS, start=1):
        expr = expr.when(p < bound, F.lit(i))
    return expr.otherwise(F.lit(len(GRADE_BOUNDS) + 1))


def quality_colour(band) -> Column:
    return F.get(F.array(*[F.lit(c) for c in BAND_COLOURS]), _col(band))


def severity_level(pct) -> Column:
    """Alert level of a series' missing percentage: success, warn or danger."""
    p = _col(pct)
    return F.when(p < 10, F.lit("success")).when(p < 20, F.lit("warn")).otherwise(F.lit("danger"))


def gap_alert(length, threshold: int) -> Column:
    """True when an outage is longer than the threshold (equal raises nothing)."""
    return _col(length) > F.lit(threshold)


def missing_rate_bin(rate) -> Column:
    """Colour bin of a 0-1 missing rate: [0, 0.01), [0.01, 0.1), [0.1, 1]."""
    r = _col(rate)
    return F.when(r < 0.01, F.lit(0)).when(r < 0.1, F.lit(1)).when(r.isNotNull(), F.lit(2))


def _month_lookup(month, labels) -> Column:
    # get() is null outside the array, so months outside 1-12 give null.
    return F.get(F.array(*[F.lit(x) for x in labels]), _col(month) - 1)


def month_label_fr(month) -> Column:
    return _month_lookup(month, MONTH_LABELS_FR)


def month_label_en(month) -> Column:
    return _month_lookup(month, MONTH_NAMES_EN)


def month_name_lower(month_number: int) -> str:
    """Lower-case English month name used as a column name (1 -> 'january')."""
    return MONTH_NAMES_EN[month_number - 1].lower()


def series_label(station_name, parameter) -> Column:
    """'station · parameter'; null when either part is null."""
    return F.concat(_col(station_name), F.lit(" · "), _col(parameter))


def cell_text(pct) -> Column:
    """Percentage in shortest decimal form plus '%': 12.5 -> '12.5%', 10.0 -> '10%'."""
    p = _col(pct)
    whole = p == F.floor(p)
    text = F.when(whole, F.floor(p).cast("long").cast("string")).otherwise(
        p.cast("decimal(20,1)").cast("string")
    )
    return F.concat(text, F.lit("%"))


# Text shown for a missing figure.
MISSING_TEXT = "-"


def display_count(n) -> Column:
    """Whole number with thousands grouped by spaces: 338688 -> '338 688'."""
    return F.translate(F.format_number(_col(n).cast("long"), 0), ",", " ")


def display_or_dash(text) -> Column:
    """The text, or a dash when it is null."""
    return F.coalesce(_col(text), F.lit(MISSING_TEXT))


def days_text(n) -> Column:
    """Number of days with the French unit: '1 jour', '3 jours'."""
    c = _col(n)
    return F.concat(c.cast("string"), F.when(c > 1, F.lit(" jours")).otherwise(F.lit(" jour")))


def percent_text(pct) -> Column:
    """One-decimal percentage with a percent sign: 6.2 -> '6.2%'."""
    return F.concat(F.format_string("%.1f", _col(pct)), F.lit("%"))


def two_digits(n) -> Column:
    """Zero-padded two-digit number, for month and day keys: 5 -> '05'."""
    return F.format_string("%02d", _col(n))
