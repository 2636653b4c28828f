"""Column expressions over registry fields.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where Catalyst allows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizreg.layout import (
    ACTIVE_STATUS,
    BYTES_PER_MIB,
    CHECK_WEIGHTS_FIRST,
    CHECK_WEIGHTS_SECOND,
    COMPACT_DATE_FORMAT,
    DAYS_PER_YEAR,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_id(*parts: str | Column) -> Column:
    """Joins the non-NULL parts with no separator (a NULL part shortens the id)."""
    return F.concat_ws("", *[_col(p) for p in parts])


def full_identifier() -> Column:
    """CNPJ_COMPLETO: base, order and check digits joined."""
    return composite_id("CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV")


def parse_compact_date(c: str | Column, strict: bool = False) -> Column:
    """Reads yyyyMMdd text as a date.

    Lenient (the default): a value that is not exactly eight digits forming a
    real calendar date gives NULL. Strict: such a value fails the query, as an
    unguarded ``to_date`` does under ANSI mode.
    """
    c = _col(c)
    if strict:
        return F.to_date(c, COMPACT_DATE_FORMAT)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, COMPACT_DATE_FORMAT))


def as_of_date(as_of: _dt.date | str | None) -> Column:
    """A date literal, or the current date when no reference date is given."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def days_since(d: str | Column, as_of: _dt.date | str | None = None) -> Column:
    return F.datediff(as_of_date(as_of), _col(d))


def age_years(d: str | Column, as_of: _dt.date | str | None = None) -> Column:
    """Whole 365-day years from a date to the reference date; negative if later."""
    return F.floor(days_since(d, as_of) / F.lit(DAYS_PER_YEAR)).cast("bigint")


def status_flag(c: str | Column = "SITUACAO_CADASTRAL", code: str = ACTIVE_STATUS) -> Column:
    """True for exactly the active code, false otherwise, NULL for a NULL status."""
    return _col(c) == F.lit(code)


def opening_year(d: str | Column) -> Column:
    return F.year(_col(d))


def to_mib(c: str | Column) -> Column:
    return _col(c) / F.lit(float(BYTES_PER_MIB))


def iso_timestamp(ts: str | Column) -> Column:
    """ISO-8601 text to the microsecond, as Python's isoformat prints it."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def iso_from_epoch_seconds(seconds: str | Column) -> Column:
    """ISO-8601 text of a time given as (possibly fractional) epoch seconds; NULL stays NULL."""
    return iso_timestamp(F.timestamp_seconds(_col(seconds)))


def normalized_email(c: str | Column = "CORREIO_ELETRONICO") -> Column:
    """Trimmed, lower-cased email when it is valid, else NULL.

    Valid: exactly one '@', text on both sides and no blank inside.
    """
    e = F.lower(F.trim(_col(c)))
    valid = e.rlike(r"^[^@\s]+@[^@\s]+$")
    return F.when(valid, e)


def email_domain(c: str | Column = "CORREIO_ELETRONICO") -> Column:
    return F.substring_index(normalized_email(c), "@", -1)


def phone_number(ddd: str = "DDD_1", number: str = "TELEFONE_1") -> Column:
    """Area code followed by number when both are all digits, else NULL."""
    a, n = F.col(ddd), F.col(number)
    ok = a.rlike(r"^[0-9]+$") & n.rlike(r"^[0-9]+$")
    return F.when(ok, F.concat(a, n))


def normalized_text(c: str | Column) -> Column:
    """Trimmed, inner blank runs collapsed to one space and upper-cased; NULL if empty."""
    t = F.upper(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
    return F.when(F.length(t) > 0, t)


def capital_value(c: str | Column = "CAPITAL_SOCIAL") -> Column:
    """Declared capital as a double: ',' is the decimal mark when present, else '.'."""
    s = F.trim(_col(c))
    text = F.when(F.instr(s, ",") > 0, F.regexp_replace(F.regexp_replace(s, r"\.", ""), ",", ".")).otherwise(s)
    ok = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(ok, text.try_cast("double"))


def postcode_class(c: str | Column = "CEP") -> Column:
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(c.rlike(r"^[0-9]{8}$"), F.lit("valid"))
        .when(c.rlike(r"^[0-9]{1,7}$"), F.lit("short"))
        .otherwise(F.lit("other"))
    )


def _weighted_sum(digits: list[Column], weights: tuple[int, ...]) -> Column:
    total = None
    for d, w in zip(digits, weights):
        term = d * F.lit(w)
        total = term if total is None else total + term
    return total


def _mod11(s: Column) -> Column:
    """0 when s mod 11 is below 2, else 11 minus it; written so ``s`` appears once."""
    return F.pmod(F.lit(11) - F.pmod(s, F.lit(11)), F.lit(11)) % F.lit(10)


def expected_check_digits(base: str = "CNPJ_BASICO", order: str = "CNPJ_ORDEM") -> Column:
    """The two modulo-11 check digits of an 8-digit base and 4-digit order, as text.

    NULL unless base and order are exactly 8 and 4 ASCII digits. Digits are read
    straight from the two columns and each sum appears once in the expression,
    so the whole computation stays small generated arithmetic.
    """
    b, o = F.col(base), F.col(order)
    ok = b.rlike(r"^[0-9]{8}$") & o.rlike(r"^[0-9]{4}$")
    # A digit's value is its character code minus that of '0'.
    digits = [F.ascii(F.substring(b, i + 1, 1)) - F.lit(48) for i in range(8)]
    digits += [F.ascii(F.substring(o, i + 1, 1)) - F.lit(48) for i in range(4)]
    first = _mod11(_weighted_sum(digits, CHECK_WEIGHTS_FIRST))
    second = _mod11(_weighted_sum(digits + [first], CHECK_WEIGHTS_SECOND))
    # concat is NULL when any part is NULL: the guard rides along as a last, empty part, so the
    # digit arithmetic is not nested in a conditional branch and shared terms are computed once.
    return F.concat(first.cast("string"), second.cast("string"), F.when(ok, F.lit("")))


def with_expected_check_digits(df, base: str = "CNPJ_BASICO", order: str = "CNPJ_ORDEM",
                               name: str = "expected_dv"):
    return df.withColumn(name, expected_check_digits(base, order))
