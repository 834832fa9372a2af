"""Column expressions that read the text fields of crawled listing cards.

Each parser is a composition of regexp_extract / replace / try_cast, so a
card that cannot be read yields nulls in its fields instead of failing the
page or the job, and everything runs inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landlens.functions.listing import NEGOTIABLE, decimal_number, utc_date

# Unit words removed from address parts, in the order they are removed.
DISTRICT_UNIT_WORDS = ("Quận ", "Huyện ", "Thị xã ", "Thành phố ")
WARD_UNIT_WORDS = ("Phường ", "Xã ", "Thị trấn ")
STREET_UNIT_WORDS = ("Đường ", "Phố ")

TODAY_WORDS = "hôm nay"
YESTERDAY_WORDS = "hôm qua"
NEGOTIABLE_WORDS = "thỏa thuận"
BILLION_WORD = "tỷ"
MILLION_WORD = "triệu"

MISSING_MARK = "---"

_DMY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_DM = r"^([0-9]{1,2})/([0-9]{1,2})$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _remove_all(c: Column, words) -> Column:
    for w in words:
        c = F.replace(c, F.lit(w), F.lit(""))
    return c


def _ymd(year, month, day) -> Column:
    text = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def crawl_day(crawled_at) -> Column:
    """The UTC calendar day on which a card was read."""
    return utc_date(crawled_at)


def date_text_parse(date_text, ref_date) -> Column:
    """Posting date from relative words, d/m/yyyy or d/m; null when none applies.

    A d/m date takes the year of ref_date; 29/2 is never accepted in that form
    (it is not a day of every year).
    """
    t = F.lower(F.trim(_c(date_text)))
    ref = _c(ref_date)
    dmy = _ymd(F.regexp_extract(t, _DMY, 3), F.regexp_extract(t, _DMY, 2), F.regexp_extract(t, _DMY, 1))
    dm_day = F.regexp_extract(t, _DM, 1)
    dm_month = F.regexp_extract(t, _DM, 2)
    # Validate d/m in a common (non-leap) year, then move it to ref's year.
    dm_valid = _ymd(F.lit("2001"), dm_month, dm_day).isNotNull()
    dm = F.when(dm_valid, _ymd(F.year(ref).cast("string"), dm_month, dm_day))
    return (
        F.when(t.contains(TODAY_WORDS), ref)
        .when(t.contains(YESTERDAY_WORDS), F.date_sub(ref, 1))
        .when(t.rlike(_DMY), dmy)
        .when(t.rlike(_DM), dm)
    )


def post_date(date_text, ref_date) -> Column:
    """Posting date of a card; the day it was read when the text cannot be read."""
    return F.coalesce(date_text_parse(date_text, ref_date), _c(ref_date))


def address_parts(address_text) -> Column:
    """Comma-separated address parts, each trimmed (empty parts kept)."""
    return F.transform(F.split(_c(address_text), ",", -1), lambda p: F.trim(p))


def address_city(parts: Column) -> Column:
    return F.try_element_at(parts, F.lit(-1))


def address_district(parts: Column) -> Column:
    return F.when(F.size(parts) >= 2, _remove_all(F.try_element_at(parts, F.lit(-2)), DISTRICT_UNIT_WORDS))


def address_ward(parts: Column) -> Column:
    return F.when(F.size(parts) >= 3, _remove_all(F.try_element_at(parts, F.lit(-3)), WARD_UNIT_WORDS))


def address_street(parts: Column) -> Column:
    n = F.size(parts)
    head = F.slice(parts, F.lit(1), n - 3)
    return F.when(n >= 4, _remove_all(F.array_join(head, ", "), STREET_UNIT_WORDS))


def _decimal(text: Column) -> Column:
    """A number written with a decimal comma or point; null when unreadable."""
    return decimal_number(F.replace(text, F.lit(","), F.lit(".")))


def area_m2(area_text) -> Column:
    """First number (digits, dots, commas) followed by 'm'; '1.200 m²' reads 1.2."""
    run = F.regexp_extract(_c(area_text), r"([0-9.,]+)\s*m", 1)
    return F.when(run != "", _decimal(run))


def _size_body(size_text) -> Column:
    return F.trim(F.replace(F.replace(_c(size_text), F.lit("KT:"), F.lit("")), F.lit("m"), F.lit("")))


def size_given(size_text) -> Column:
    """The card states a size: more than the site's marks for a missing one ('KT: ---', 'KT: ...')."""
    return F.coalesce(~_size_body(size_text).isin("", "...", MISSING_MARK), F.lit(False))


def size_parts(size_text) -> Column:
    """Width and length parts of a 'KT: w x l m' text (empty parts dropped)."""
    parts = F.filter(F.transform(F.split(_size_body(size_text), "x", -1), lambda p: F.trim(p)), lambda p: p != "")
    return F.when(size_given(size_text), parts)


def size_number(parts: Column, i: int) -> Column:
    return _decimal(F.try_element_at(parts, F.lit(i)))


def size_text_part(parts: Column, i: int) -> Column:
    part = F.try_element_at(parts, F.lit(i))
    return F.when(_decimal(part).isNull(), part)


def road_width(road_text) -> Column:
    t = F.trim(F.replace(_c(road_text), F.lit("m"), F.lit("")))
    return F.when((t != "") & (t != MISSING_MARK), _decimal(t))


def first_int(text) -> Column:
    """First run of digits as an integer, else null."""
    run = F.regexp_extract(_c(text), r"([0-9]+)", 1)
    return F.when(run != "", run.try_cast("int"))


def parking_text(has_parking) -> Column:
    return F.when(_c(has_parking), F.lit("Có")).otherwise(F.lit("Không"))


def is_negotiable(price_text) -> Column:
    return F.coalesce(F.lower(_c(price_text)).contains(NEGOTIABLE_WORDS), F.lit(False))


def price_billions(price_text) -> Column:
    """Price in billions: 'x tỷ', else 'y triệu' / 1000; null if negotiable or unreadable."""
    t = F.replace(_c(price_text), F.lit("."), F.lit(""))
    billions = F.regexp_extract(t, r"([0-9,]+)\s*" + BILLION_WORD, 1)
    millions = F.regexp_extract(t, r"([0-9,]+)\s*" + MILLION_WORD, 1)
    value = F.when(billions != "", _decimal(billions)).when(
        millions != "", _decimal(millions) / 1000
    )
    return F.when(~is_negotiable(price_text), value)


def number_text(x) -> Column:
    """Plain decimal text of a double, with at least one digit after the point (5.0, 0.95, 12000000.0)."""
    text = _c(x).cast("string")
    # Very large and very small numbers are cast with an exponent; beyond 38 digits they keep it.
    plain = F.regexp_replace(text.try_cast("decimal(38,12)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    exact = plain.try_cast("double") == _c(x)
    return F.when(text.contains("E") & exact, plain).otherwise(text)


def price_text_out(price_text) -> Column:
    """Listing price field: the negotiable marker, the billions number as text, or null."""
    return F.when(is_negotiable(price_text), F.lit(NEGOTIABLE)).otherwise(
        number_text(price_billions(price_text))
    )
