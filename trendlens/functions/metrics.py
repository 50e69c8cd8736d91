"""Engagement metrics as Column expressions.

``mode="documented"`` computes every ratio in double precision.  ``mode="as_coded"``
is the legacy reading, whose ratio numerators pass through a 32-bit float
before the division and so lose digits above 2**24.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MODES = ("documented", "as_coded")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


def round_to_float(x: Column) -> Column:
    """Round a number to the nearest 32-bit float, as a double.

    A plain ``cast(cast(x as float) as double)`` is folded by the optimizer into
    one widening cast, which skips the rounding; ``nanvl`` keeps the float step
    (a cast from an integer is never NaN, so it returns its first argument).
    """
    return F.nanvl(x.cast("float"), F.lit(0.0).cast("float")).cast("double")


def _numerator(x: Column, mode: str) -> Column:
    _check_mode(mode)
    if mode == "as_coded":
        return round_to_float(x)
    return x.cast("double")


def user_interaction(views="views", likes="likes", dislikes="dislikes", comments="comment_count") -> Column:
    """views + likes + dislikes + comments; NULL if any part is NULL or the sum overflows."""
    return F.try_add(F.try_add(F.try_add(_col(views), _col(likes)), _col(dislikes)), _col(comments))


def like_dislike_ratio(likes="likes", dislikes="dislikes", mode: str = "documented") -> Column:
    """(likes - dislikes) / (likes + dislikes) in [-1, 1]; 0 when the sum is not positive or NULL."""
    total = F.try_add(_col(likes), _col(dislikes))
    net = F.try_subtract(_col(likes), _col(dislikes))
    return F.when(total > 0, _numerator(net, mode) / total.cast("double")).otherwise(F.lit(0.0))


def age_days(trending_date="trending_date", publish_time="publish_time") -> Column:
    """Calendar days from the UTC date of publication to the trending date.

    The UTC day is taken from epoch seconds so the result does not depend on the
    session time zone.
    """
    pub_day = F.date_from_unix_date(F.floor(F.unix_seconds(_col(publish_time)) / F.lit(86400)).cast("int"))
    return F.datediff(_col(trending_date), pub_day)


def avg_daily_views(views="views", age=None) -> Column:
    """views / age_days; NULL when the age is 0 or NULL, negative for a negative age."""
    age = age_days() if age is None else _col(age)
    return F.try_divide(_col(views).cast("double"), age.cast("double"))


def comment_view_ratio(comments="comment_count", views="views", mode: str = "documented") -> Column:
    """comment_count / views; NULL when views is 0 or NULL."""
    return F.try_divide(_numerator(_col(comments), mode), _col(views).cast("double"))


def like_view_ratio(likes="likes", views="views", mode: str = "documented") -> Column:
    """likes / views; NULL when views is 0 or NULL."""
    return F.try_divide(_numerator(_col(likes), mode), _col(views).cast("double"))


def with_metrics(df, mode: str = "documented"):
    """Add the engagement measures to rows with the typed counters and dates."""
    return df.withColumns(
        {
            "user_interaction": user_interaction(),
            "like_dislike_ratio": like_dislike_ratio(mode=mode),
            "age_days": age_days(),
            "avg_daily_views": avg_daily_views(),
            "comment_view_ratio": comment_view_ratio(mode=mode),
            "like_view_ratio": like_view_ratio(mode=mode),
        }
    )
