"""Scalar column expressions.

Each function returns a ``Column`` built from Spark's own functions, so the work stays
inside whole-stage code generation. They are safe under ANSI mode: bad text and zero
divisors give NULL instead of raising.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# ISO-8601 date or date-time: "2019-03-02", "2019-03-02 10:11:12", "2019-03-02T10:11:12.250Z".
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_name(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A string literal for a SQL expression."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Helpers given a column name build one SQL expression, which Spark parses in a single
# call; given a Column they compose Column objects instead. Both give the same plan.


def clean_text(c: ColumnOrName) -> Column:
    """Strip outer U+0020 spaces; the empty string and exactly ``nan`` become NULL."""
    if isinstance(c, str):
        t = f"trim({sql_name(c)})"
        return F.expr(f"CASE WHEN {t} IN ('', 'nan') THEN NULL ELSE {t} END")
    trimmed = F.trim(c)
    return F.when(~trimmed.isin("", "nan"), trimmed)


def recode(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Exact, case-sensitive replacement in one pass; unmapped values pass through."""
    if isinstance(c, str):
        if not mapping:
            return F.col(c)
        arms = " ".join(f"WHEN {sql_text(old)} THEN {sql_text(new)}" for old, new in mapping.items())
        return F.expr(f"CASE {sql_name(c)} {arms} ELSE {sql_name(c)} END")
    out = None
    for old, new in mapping.items():
        out = F.when(c == old, F.lit(new)) if out is None else out.when(c == old, F.lit(new))
    return c if out is None else out.otherwise(c)


def within(c: ColumnOrName, low: float, high: float) -> Column:
    """The value when it lies in the inclusive range, else NULL (NaN is out of range)."""
    if isinstance(c, str):
        q = sql_name(c)
        return F.expr(f"CASE WHEN {q} BETWEEN {low} AND {high} AND NOT isnan(CAST({q} AS DOUBLE)) THEN {q} END")
    return F.when(c.between(F.lit(low), F.lit(high)) & ~F.isnan(c.cast("double")), c)


def iso_utc_timestamp(c: ColumnOrName, allow_date: bool = True) -> Column:
    """Read ISO-8601 text as a UTC instant, independent of the session time zone.

    Accepts a date (when ``allow_date``) or a date-time with a space or ``T``, an optional
    fraction and an optional trailing ``Z``; anything else, including impossible dates
    such as month 13 or 31 February, gives NULL.
    """
    if isinstance(c, str):
        return F.expr(iso_utc_timestamp_sql(sql_name(c), allow_date))
    is_date = c.rlike(_ISO_DATE)
    is_date_time = c.rlike(_ISO_DATE_TIME)
    readable = (is_date | is_date_time) if allow_date else is_date_time
    utc_text = F.concat(
        F.regexp_replace(c, "Z$", ""),
        F.when(is_date, F.lit("T00:00:00")).otherwise(F.lit("")),
        F.lit("Z"),
    )
    return F.when(readable, utc_text.try_cast("timestamp"))


def iso_utc_timestamp_sql(text: str, allow_date: bool = True) -> str:
    """``iso_utc_timestamp`` as SQL over the SQL expression ``text``."""
    is_date = f"{text} RLIKE {sql_text(_ISO_DATE)}"
    is_date_time = f"{text} RLIKE {sql_text(_ISO_DATE_TIME)}"
    readable = f"({is_date} OR {is_date_time})" if allow_date else is_date_time
    utc_text = f"concat(regexp_replace({text}, 'Z$', ''), CASE WHEN {is_date} THEN 'T00:00:00' ELSE '' END, 'Z')"
    return f"CASE WHEN {readable} THEN try_cast({utc_text} AS TIMESTAMP) END"


def count_where(predicate: Column | str) -> Column:
    """Rows meeting a condition (a Column or a SQL predicate); 0 for an empty group."""
    if isinstance(predicate, str):
        return F.expr(f"count_if(coalesce({predicate}, false))")
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def exact_ratio(num: str, den: str, digits: int, scale: int = 1, half_even: bool = False) -> Column:
    """``num * scale / den`` rounded on the exact decimal ratio; NULL when ``den`` is 0 or NULL.

    ``num`` and ``den`` are SQL expressions over integer columns (a column name is one).
    They are divided as decimals, so a tie such as 23/40 = 0.575 rounds to 0.58 exactly
    as the rational number would, not as its nearest double. Counts are held as
    DECIMAL(20,0) so that the quotient keeps at least 14 fractional digits: a ratio of
    counts in the billions still rounds on its exact value.
    """
    n = f"CAST(({num}) AS DECIMAL(20,0))"
    d = f"CAST(({den}) AS DECIMAL(20,0))"
    rounding = "bround" if half_even else "round"
    return F.expr(f"CASE WHEN {d} != 0 THEN CAST({rounding}(try_divide({n} * {scale}, {d}), {digits}) AS DOUBLE) END")


def bmi(weight: ColumnOrName, height_cm: ColumnOrName) -> Column:
    """Body-mass index, kg / m², unrounded; NULL when the height is 0 or NULL."""
    h = _col(height_cm) / F.lit(100.0)
    return F.try_divide(_col(weight), h * h)


def classify(c: str, rules: Sequence[tuple[float, str]], default: str) -> Column:
    """First rule whose threshold the column reaches (``>=``) gives the label."""
    arms = " ".join(f"WHEN {sql_name(c)} >= {t} THEN {sql_text(label)}" for t, label in rules)
    return F.expr(f"CASE {arms} ELSE {sql_text(default)} END") if rules else F.lit(default)


def all_not_null(columns: Iterable[str]) -> Column:
    """True when every listed column is non-NULL."""
    names = list(columns)
    return F.expr(" AND ".join(f"{sql_name(c)} IS NOT NULL" for c in names)) if names else F.lit(True)


def nulls_last(*names: str) -> Column:
    """A struct of the columns that sorts by them in turn, ascending with NULL after all values."""
    return F.struct(*[part for name in names for part in (F.col(name).isNull().alias(f"{name}_missing"), F.col(name))])
