"""Column expressions over listing fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM. None of them raises under ANSI mode:
conversions use try_cast / try_to_date / try_divide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HANOI = "HaNoi"
HOCHIMINH = "HoChiMinh"
CITY_CODES = (HANOI, HOCHIMINH)

# City rule: (substring of the lower-cased, trimmed city name, city code),
# tried in this order. No Unicode normalisation is applied, so decomposed or
# unaccented spellings do not match.
CITY_PATTERNS = (
    ("hồ chí minh", HOCHIMINH),
    ("hà nội", HANOI),
)

# Unit words removed anywhere in a lower-cased district name.
DISTRICT_UNIT_PATTERN = "quận|quan|district|huyen|huyện"

NEGOTIABLE = "Thỏa thuận"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def city_norm(thanh_pho, patterns=CITY_PATTERNS) -> Column:
    """City code of a raw city name, or null when no pattern matches."""
    name = F.lower(F.trim(_col(thanh_pho)))
    expr = None
    for needle, code in patterns:
        cond = name.contains(needle)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(None).cast("string"))


def decimal_number(c, kind: str = "double") -> Column:
    """A text or number column as a finite decimal number, else null.

    A cast also reads NaN, Infinity and numbers with a type letter such as 5d;
    of all letters only the exponent's may stand in a decimal number. The test of
    the text falls away at planning for columns that are numbers.
    """
    c = _col(c)
    lettered = (F.typeof(c) == "string") & c.cast("string").rlike("[a-df-zA-DF-Z]")
    number = c.try_cast(kind)
    return F.when(~lettered & ~F.isnan(number) & (F.abs(number) != float("inf")), number)


def as_double(c) -> Column:
    """A text or number column read as a double; null when it is not a decimal number."""
    return decimal_number(c)


def as_float(c) -> Column:
    """A text or number column read in single precision; null when it is not a decimal number."""
    return decimal_number(c, "float")


def price_per_m2(price, area) -> Column:
    """Million VND per m2 from a price in billions and an area in m2.

    The product is taken in single precision (as the published views always
    did), widened to double, and divided by the area taken as single then
    double precision. A zero area gives null.
    """
    product = (as_float(price) * F.lit(1000).cast("float")).cast("double")
    return F.try_divide(product, as_float(area).cast("double"))


def clean_district(quan_huyen, pattern: str = DISTRICT_UNIT_PATTERN) -> Column:
    """District name lower-cased and trimmed, with the unit words removed."""
    return F.trim(F.regexp_replace(F.trim(F.lower(_col(quan_huyen))), pattern, ""))


def parse_post_date(ngay_dang) -> Column:
    """Posting date written exactly yyyy-MM-dd and valid in the calendar, else null."""
    c = _col(ngay_dang)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd")
    )


def month_label(d) -> Column:
    """Zero-padded month label yyyy-MM of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def unpadded_month_label(d) -> Column:
    """Month label year-month without padding (2025-5), as the analysis outputs use."""
    c = _col(d)
    return F.concat(F.year(c).cast("string"), F.lit("-"), F.month(c).cast("string"))


def month_from_label(label) -> Column:
    """First day of the month of a label yyyy-MM or yyyy-M (spaces around ignored), or null."""
    parts = r"^([0-9]{4})-([0-9]{1,2})$"
    text = F.trim(_col(label))
    year = F.regexp_extract(text, parts, 1)
    month = F.regexp_extract(text, parts, 2)
    return F.when(
        text.rlike(parts),
        F.try_to_date(F.concat(year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-01")), "yyyy-MM-dd"),
    )


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(86400000000)).cast("int")
    )


def not_blank(c) -> Column:
    """Present and not empty after trimming."""
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def pct_change(change, base) -> Column:
    """change / base * 100 when base > 0, else 0."""
    return F.when(_col(base) > 0, _col(change) / _col(base) * 100).otherwise(F.lit(0.0))
