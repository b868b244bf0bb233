"""Column names of month matrices."""

from seriesqc.functions.labels import MONTH_NAMES_EN

# Lower-case English month names, January to December, used as column names.
MONTH_COLUMNS = [m.lower() for m in MONTH_NAMES_EN]
