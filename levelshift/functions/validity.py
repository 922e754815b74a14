"""Column predicates that decide which measurement rows a detection can use."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DS_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def finite(col: str | Column) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def well_formed_day(col: str | Column) -> Column:
    """True when the text is 'YYYY-MM-DD' and names a real calendar date (NULL is false)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(DS_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
                      F.lit(False))


def day_of(ts: str | Column) -> Column:
    """The wall-clock calendar date of a timestamp as 'YYYY-MM-DD'."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd")


def valid_point(user: str = "user_id", ts: str = "ts", value: str = "value", ds: str = "ds") -> Column:
    """A row a series can use: key, time and day present and a finite value."""
    return (F.col(user).isNotNull() & F.col(ts).isNotNull() & F.col(ds).isNotNull()
            & finite(value))


def is_valid_day_string(ds: str) -> bool:
    """Driver-side check of a day parameter, before any data is read."""
    import datetime
    import re

    if not isinstance(ds, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", ds):
        return False
    try:
        datetime.date.fromisoformat(ds)
    except ValueError:
        return False
    return True


def require_day(ds: str) -> str:
    if not is_valid_day_string(ds):
        raise ValueError(f"ds must be 'YYYY-MM-DD' naming a real date, got {ds!r}")
    return ds
