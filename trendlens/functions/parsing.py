"""Typing of landed snapshot text.

Every parser is a built-in Column expression, so typing stays inside whole-stage
code generation.  Text that does not have the exact expected shape becomes NULL
instead of raising, which matters under ANSI mode where a plain cast fails the
whole job on one bad value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions use \z (end of input) rather than $, which would also
# accept a trailing line break.
_INTEGER = r"^[+-]?[0-9]+\z"
_TRENDING_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"
_PUBLISH_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"

# Flag spellings accepted as true and as false (compared after lower-casing and
# trimming spaces).
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c) -> Column:
    """Counter text to bigint: an optional sign and digits, spaces around allowed.

    Anything else (``12.0``, ``n/a``, ``12x``, blank, out of range) is NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def parse_flag(c) -> Column:
    """Flag text to boolean, accepting the usual spellings in any case."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t.isin(TRUE_WORDS), F.lit(True)).when(t.isin(FALSE_WORDS), F.lit(False))


def parse_trending_date(c) -> Column:
    """``yy.dd.MM`` (day before month) to a date in 20yy; must be a real day."""
    t = _col(c)
    return F.when(t.rlike(_TRENDING_DATE), F.try_to_date(t, "yy.dd.MM"))


def parse_publish_time(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` to a timestamp, read as UTC."""
    t = _col(c)
    return F.when(
        t.rlike(_PUBLISH_TIME),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
    )
