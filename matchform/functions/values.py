"""SQL value expressions shared by all jobs. Unparseable input yields null and never raises."""

_NUMBER_PATTERN = r"^\s*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]{1,3})?\s*$"
_PLAIN_COUNT_PATTERN = r"^[0-9]++(\.0)?\z"
_DIGITS_PATTERN = r"^\s*+\+?0*([1-9][0-9]*+|0)(\.0*+)?\s*$"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MINUTES_SECONDS_PATTERN = r"^[0-9]{1,3}:[0-5][0-9]\z"

# Means of equal values can differ due to floating-point rounding. A standard deviation this small,
# relative to the mean, is treated as rounding error.
ROUNDING_TOLERANCE = 1e-12


def is_finite(value: str) -> str:
    """Check whether a value is finite; false for null, NaN and infinities."""
    return f"coalesce(abs(double({value})) < double('inf'), false)"


def finite_or_null(value: str) -> str:
    """Return the value as a double if it is finite, otherwise null."""
    return f"if({is_finite(value)}, double({value}), NULL)"


def null_to_zero(value: str) -> str:
    """Replace null with 0."""
    return f"coalesce({value}, 0)"


def total(value: str) -> str:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return null_to_zero(f"sum({value})")


def stddev_or_null(value: str) -> str:
    """Compute a column's population standard deviation, or null if the column is constant."""
    tolerance = f"{ROUNDING_TOLERANCE} * greatest(abs(avg({value})), 1)"
    return f"if(stddev_pop({value}) > {tolerance}, stddev_pop({value}), NULL)"


def real_number(text: str) -> str:
    """Parse decimal or scientific notation as a double. ``NaN`` and ``--`` yield null."""
    return f"if({text} RLIKE r'{_NUMBER_PATTERN}', try_cast({text} AS double), NULL)"


def whole_number(text: str) -> str:
    """Parse an integer: ``3`` and ``3.0`` yield 3, and ``2.5`` yields null."""
    as_decimal = f"try_cast({text} AS decimal(38, 18))"
    return f"""CASE
        WHEN {text} RLIKE r'{_PLAIN_COUNT_PATTERN}' THEN try_cast(substring_index({text}, '.', 1) AS bigint)
        WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND {as_decimal} % 1 = 0 THEN try_cast({as_decimal} AS bigint)
    END"""


def normalized_id(text: str) -> str:
    """Normalise an id of any length to a digit string: ``103.0`` becomes ``103``."""
    digits = f"nullif(regexp_extract({text}, r'{_DIGITS_PATTERN}', 1), '')"
    return f"coalesce({digits}, string({whole_number(text)}))"


def iso_date(text: str) -> str:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return f"if({text} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({text} AS date), NULL)"


def clock_seconds(text: str) -> str:
    """Convert a duration in ``m:ss`` format to seconds."""
    minutes = f"bigint(substring_index({text}, ':', 1))"
    seconds = f"bigint(substring_index({text}, ':', -1))"
    return f"if({text} RLIKE r'{_MINUTES_SECONDS_PATTERN}', 60 * {minutes} + {seconds}, NULL)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def season_label(season: str) -> str:
    """Format a season as a short label: ``20242025`` becomes ``2024_25``."""
    return f"concat(left({season}, 4), '_', right({season}, 2))"


def home_win(home_goals: str, away_goals: str) -> str:
    """Return the outcome label: 1 for a home win; 0 for losses, ties and null scores."""
    return f"if({home_goals} > {away_goals}, 1, 0)"


def dot_product(left: str, right: str) -> str:
    """Compute the dot product of two arrays of doubles."""
    products = f"zip_with({left}, {right}, (a, b) -> a * b)"
    return f"aggregate({products}, 0D, (so_far, product) -> so_far + product)"


def logistic(log_odds: str) -> str:
    """Convert log odds to a probability."""
    return f"1D / (1D + exp(-({log_odds})))"


def predicted_class(probability: str) -> str:
    """Return 1 if the probability exceeds 0.5, otherwise 0; null if the probability is null."""
    return f"int({probability} > 0.5D)"
