"""Column-to-column expressions, all Spark built-ins so they stay inside whole-stage codegen.

Several of these exist because the obvious Spark expression gives a different answer: a comparison
with a missing time is null rather than false, ``datediff`` counts midnights rather than elapsed
days, and ``initcap`` does not restart capitals after a hyphen or an apostrophe.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def readable_date(c) -> Column:
    """The date written in a text, any time of day dropped; null if it can't be read."""
    return _c(c).try_cast("timestamp_ntz").try_cast("date")


def readable_money(c) -> Column:
    """The amount written in a text, halves of a cent to the even one; null if it can't be read."""
    return F.bround(_c(c).try_cast("decimal(38,10)"), 2).try_cast("decimal(18,2)")


def readable_int(c, to: str = "int") -> Column:
    """The whole part of the number written in a text (``3.0`` and ``3.9`` give 3).

    Null if it can't be read, is not a finite number or doesn't fit ``to``.
    """
    return _c(c).try_cast("decimal(38,10)").try_cast(to)


def readable_flag(c) -> Column:
    """The truth value written in a text, such as ``True`` or ``no``; null if it can't be read."""
    return _c(c).try_cast("boolean")


def present_flag(c) -> Column:
    """True when a value exists (an order counts as delivered once it has a delivery time)."""
    return _c(c).isNotNull()


def late_flag(actual, due) -> Column:
    """Strictly after the due time; false, never null, when either time is missing."""
    return F.coalesce(_c(actual) > _c(due), F.lit(False))


def floor_day_diff(start, end) -> Column:
    """Signed elapsed days from ``start`` to ``end`` rounded down, as an int.

    An hour early is -1 and nine hours late is 0. Null when either side is null.
    """
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def elapsed_days(start, end) -> Column:
    """Fractional elapsed days from ``start`` to ``end`` (seconds / 86400)."""
    return F.timestamp_diff("SECOND", _c(start), _c(end)) / F.lit(86400.0)


def elapsed_hours(start, end) -> Column:
    """Fractional elapsed hours from ``start`` to ``end`` (seconds / 3600)."""
    return F.timestamp_diff("SECOND", _c(start), _c(end)) / F.lit(3600.0)


def month_abbrev(c) -> Column:
    """Three-letter English month name (Jan..Dec) of a date or timestamp."""
    return F.date_format(F.to_date(_c(c)), "MMM")


def weekday_name(c) -> Column:
    """Full English weekday name (Monday..Sunday).

    Formats the date rather than the timestamp, so a time inside a daylight-saving gap of the
    session time zone cannot shift it.
    """
    return F.date_format(F.to_date(_c(c)), "EEEE")


def month_year_name(c) -> Column:
    """Full month name and year of a date, such as ``July 2022``."""
    return F.date_format(_c(c), "MMMM yyyy")


def weekend_flag(c) -> Column:
    """Saturday or Sunday (``weekday`` numbers Monday as 0)."""
    return F.weekday(_c(c)) >= 5


def weekday_number(c) -> Column:
    """ISO weekday number, 1 for Monday to 7 for Sunday."""
    return F.weekday(_c(c)) + 1


def month_start(year, month) -> Column:
    """First day of the month given by year and month numbers."""
    return F.make_date(_c(year), _c(month), F.lit(1))


def item_total(price, freight) -> Column:
    """Price plus freight as money; null if either is null."""
    return (_c(price) + _c(freight)).cast("decimal(18,2)")


def percentage(part, whole) -> Column:
    """100 * part / whole as a double; null when the whole is 0 or null."""
    return F.try_divide(_c(part).cast("double"), _c(whole).cast("double")) * F.lit(100.0)


def ratio(part, whole) -> Column:
    """part / whole as a double; null when the whole is 0 or null."""
    return F.try_divide(_c(part).cast("double"), _c(whole).cast("double"))


def clip_upper(c, cap) -> Column:
    """Caps a value at ``cap``; null stays null (``least`` would turn null into the cap)."""
    col = _c(c)
    return F.when(col > F.lit(cap), F.lit(cap)).otherwise(col)


def title_case(c) -> Column:
    """Capitalise each run of letters and lower-case the rest of it.

    ``porto-alto`` gives ``Porto-Alto`` and ``vila d'oeste`` gives ``Vila D'Oeste``: the text is
    split after every non-letter and each piece is capitalised.
    """
    pieces = F.split(_c(c), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def place_label(city, state) -> Column:
    """Display label of a place: title-cased city, a line break, the state in parentheses."""
    return F.concat(title_case(city), F.lit("\n("), _c(state), F.lit(")"))


def rounded_quotient(part, whole, places: int = 0) -> Column:
    """``part / whole`` as a decimal with ``places`` digits, exact halves to the even digit.

    Worked out in whole numbers, so a half is never missed by a binary fraction. Neither may be
    negative; null if the whole is 0.
    """
    part = _c(part).cast("decimal(30,2)") * F.lit(10**places)
    whole = F.nullif(_c(whole).cast("decimal(20,0)"), F.lit(0))
    quotient = F.call_function("div", part, whole)
    twice_rest = part % whole * 2
    up = (twice_rest > whole) | ((twice_rest == whole) & (quotient % 2 == 1))
    return (quotient + up.cast("int")).cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places))


def grouped(number) -> Column:
    """A whole number with commas between its thousands."""
    return F.format_number(_c(number), 0)


def score_sentiment(score) -> Column:
    """Sentiment label from a review score: 4 or more positive, exactly 3 neutral, anything else
    (a missing score included) negative. The review text is not used."""
    s = _c(score)
    return (
        F.when(s >= 4, F.lit("positive"))
        .when(s == 3, F.lit("neutral"))
        .otherwise(F.lit("negative"))
    )
