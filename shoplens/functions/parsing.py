"""Column builders that turn raw order text into typed values.

Each rule is written twice: once as a Spark ``Column`` (what the jobs run) and
once as a DuckDB SQL fragment (``*_sql``), which the reference SQL of the
queries uses to state the same rule in another engine. Both forms guard every
branch with a regular expression so that neither engine's lenient casts decide
what parses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 4)

# Every Unicode white-space character (Java's White_Space property), spelled
# out so that Spark and DuckDB remove exactly the same characters.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_OUTER_WS = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
# The same characters as a plain set, for trimming without a regular expression.
WHITESPACE_CHARS = ("\t\n\x0b\f\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")

# A signed decimal number without exponent: 12, -3.5, 0.25, .5, 7.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Characters removed from money text before parsing: yen sign, comma, yuan.
MONEY_NOISE = r"[¥,元]"
# Characters removed by the lenient number rule of uploaded lines: yen signs
# (half and full width), dollar, euro, pound, comma, yuan, "days".
LENIENT_NOISE = r"[¥￥$€£,元天]"

# Dates: year first with '-' or '/', optional 'H:mm' or 'H:mm:ss'.
_TIME = r"( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?"
DATE_DASH = rf"^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}{_TIME}$"
DATE_SLASH = rf"^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}{_TIME}$"
DATE_SHAPE = rf"^[0-9]{{4}}(-[0-9]{{1,2}}-[0-9]{{1,2}}|/[0-9]{{1,2}}/[0-9]{{1,2}}){_TIME}$"
_DATE_PARTS = r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
SERIAL_LOW, SERIAL_HIGH = 40000, 60000
SERIAL_EPOCH = "1899-12-30"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_outer(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_c(col), F.lit(WHITESPACE_CHARS))


def blank_to_null(col: Column | str) -> Column:
    """Strip outer white space; an empty result becomes null."""
    s = strip_outer(col)
    return F.when(s != "", s)


def _decimal_text(s: Column) -> Column:
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(MONEY))


def plain_decimal(col: Column | str) -> Column:
    """Strict number rule: outer white space is ignored, nothing else is removed."""
    return _decimal_text(strip_outer(col))


def money(col: Column | str) -> Column:
    """Money rule: drop yen signs, commas and yuan, then read a signed decimal."""
    return _decimal_text(strip_outer(F.regexp_replace(_c(col), MONEY_NOISE, "")))


def lenient_number(col: Column | str) -> Column:
    """Lenient rule of uploaded lines: drop currency signs, separators, unit words and all white space."""
    s = F.regexp_replace(F.regexp_replace(_c(col), LENIENT_NOISE, ""), WHITESPACE_CLASS, "")
    return _decimal_text(s)


def whole_number(col: Column | str) -> Column:
    """Counts: digits only (with optional sign and outer white space) read as a long, else null."""
    s = strip_outer(col)
    return F.when(s.rlike(r"^[+-]?[0-9]{1,18}$"), s.try_cast("long"))


def parse_timestamp(col: Column | str, stripped: bool = False) -> Column:
    """Parse an order-time text into ``timestamp_ntz``.

    A whole number strictly between 40000 and 60000 is a spreadsheet day
    serial (days after 1899-12-30); eight digits are ``yyyyMMdd``; otherwise
    ``yyyy-M-d`` or ``yyyy/M/d`` with an optional ``H:mm`` or ``H:mm:ss``.
    Impossible dates and any other text are null. Pass ``stripped=True`` when
    the outer white space was already removed in an earlier projection.
    """
    s = _c(col) if stripped else strip_outer(col)
    serial = F.when(s.rlike(r"^[0-9]{1,9}$"), s.try_cast("int"))
    serial_ts = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial).cast("timestamp_ntz")
    parts = F.split(s, "[-/ :]")

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).try_cast("int")

    zero = F.lit(0)
    seconds = F.coalesce(part(6), zero)
    ymd = F.try_make_timestamp_ntz(
        part(1), part(2), part(3), F.coalesce(part(4), zero), F.coalesce(part(5), zero), seconds)
    eight = F.try_make_timestamp_ntz(
        F.substring(s, 1, 4).try_cast("int"), F.substring(s, 5, 2).try_cast("int"),
        F.substring(s, 7, 2).try_cast("int"), zero, zero, zero,
    )
    return (
        F.when((serial > SERIAL_LOW) & (serial < SERIAL_HIGH), serial_ts)
        .when(s.rlike(r"^[0-9]{8}$"), eight)
        .when(s.rlike(DATE_SHAPE) & (seconds < 60), ymd)
    )


def product_key(col: Column | str) -> Column:
    """Name key that ignores case and every kind of white space."""
    return F.lower(F.regexp_replace(_c(col), WHITESPACE_CLASS, ""))


def fill_unknown(col: Column | str, label: str) -> Column:
    return F.coalesce(_c(col), F.lit(label))


# --- DuckDB forms of the same rules -------------------------------------------------

def _re(pattern: str) -> str:
    """A Java pattern as a DuckDB (RE2) literal; anchors become full matches."""
    return pattern.replace("'", "''")


def strip_outer_sql(expr: str) -> str:
    return f"trim({expr}, '{WHITESPACE_CHARS}')"


def blank_to_null_sql(expr: str) -> str:
    return f"nullif({strip_outer_sql(expr)}, '')"


def _decimal_text_sql(s: str) -> str:
    return f"(CASE WHEN regexp_matches({s}, '{_re(DECIMAL_PATTERN)}') THEN TRY_CAST({s} AS DECIMAL(18,4)) END)"


def plain_decimal_sql(expr: str) -> str:
    return _decimal_text_sql(strip_outer_sql(expr))


def money_sql(expr: str) -> str:
    return _decimal_text_sql(strip_outer_sql(f"regexp_replace({expr}, '{MONEY_NOISE}', '', 'g')"))


def lenient_number_sql(expr: str) -> str:
    inner = f"regexp_replace(regexp_replace({expr}, '{_re(LENIENT_NOISE)}', '', 'g'), '{_re(WHITESPACE_CLASS)}', '', 'g')"
    return _decimal_text_sql(inner)


def whole_number_sql(expr: str) -> str:
    s = strip_outer_sql(expr)
    return f"(CASE WHEN regexp_matches({s}, '^[+-]?[0-9]{{1,18}}$') THEN TRY_CAST({s} AS BIGINT) END)"


def parse_timestamp_sql(expr: str) -> str:
    s = strip_outer_sql(expr)
    serial = f"(CASE WHEN regexp_matches({s}, '^[0-9]{{1,9}}$') THEN TRY_CAST({s} AS INTEGER) END)"

    def part(i: int) -> str:
        return f"TRY_CAST(nullif(regexp_extract({s}, '{_re(_DATE_PARTS)}', {i}), '') AS INTEGER)"

    canonical = (
        f"printf('%04d-%02d-%02d %02d:%02d:%02d', {part(1)}, {part(2)}, {part(3)}, "
        f"coalesce({part(4)}, 0), coalesce({part(5)}, 0), coalesce({part(6)}, 0))"
    )
    return (
        f"(CASE WHEN {serial} > {SERIAL_LOW} AND {serial} < {SERIAL_HIGH} "
        f"THEN CAST(DATE '{SERIAL_EPOCH}' + {serial} AS TIMESTAMP) "
        f"WHEN regexp_matches({s}, '^[0-9]{{8}}$') THEN try_strptime({s}, '%Y%m%d') "
        f"WHEN regexp_matches({s}, '{_re(DATE_DASH)}') OR regexp_matches({s}, '{_re(DATE_SLASH)}') "
        f"THEN try_strptime({canonical}, '%Y-%m-%d %H:%M:%S') END)"
    )


def product_key_sql(expr: str) -> str:
    return f"lower(regexp_replace({expr}, '{_re(WHITESPACE_CLASS)}', '', 'g'))"
