"""Scalar column functions.

These keep the work inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a dataframe CSV reader treats as missing; the loader turns them into ''.
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Date shapes accepted by staging. Month-first slash dates are the default reading of
# a slash date; day-first feeds pass day_first=True.
ISO_DATE = "yyyy-M-d"
MONTH_FIRST_DATE = "M/d/yyyy"
DAY_FIRST_DATE = "d/M/yyyy"
MONTH_NAME_DATE = "d-MMM-yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Shapes a date text must have before a pattern is tried: four-digit years, one- or two-digit
# days and months, English month abbreviations. Checking the shape first keeps the parser from
# failing (and throwing) on texts that cannot match.
ISO_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}$"
SLASH_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}$"
MONTH_NAME_SHAPE = r"^\d{1,2}-[A-Za-z]{3}-\d{4}$"


def parse_match_date(text, day_first: bool = False) -> Column:
    """Tolerant date parse: ISO yyyy-M-d, slash M/d/yyyy (d/M/yyyy when ``day_first``) or
    d-MMM-yyyy. Anything else, including two-digit years or a trailing time, gives NULL, as does
    an impossible date such as 30 February."""
    c = _col(text)
    slash = DAY_FIRST_DATE if day_first else MONTH_FIRST_DATE
    return (
        F.when(c.rlike(ISO_SHAPE), F.try_to_date(c, ISO_DATE))
        .when(c.rlike(SLASH_SHAPE), F.try_to_date(c, slash))
        .when(c.rlike(MONTH_NAME_SHAPE), F.try_to_date(c, MONTH_NAME_DATE))
    )


def parse_goals(text) -> Column:
    """Text to a whole number, rounding half away from zero; NULL when it is not a number."""
    return _col(text).try_cast("decimal(38,0)").try_cast("bigint")


def match_points(goals_for, goals_against) -> Column:
    """League points of one side: 3 for a win, 1 for a draw, else 0 (also when a score is NULL)."""
    gf, ga = _col(goals_for), _col(goals_against)
    return F.when(gf > ga, F.lit(3)).when(gf == ga, F.lit(1)).otherwise(F.lit(0)).cast("int")


def safe_ratio(numerator, denominator) -> Column:
    """Fractional division as a double; NULL for a zero or NULL divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def half_up_ratio(numerator, denominator, scale: int = 3) -> Column:
    """numerator / denominator rounded half up to ``scale`` places, exactly, as a double.

    Integer arithmetic on longs: floor((2 * 10^scale * n + d) / (2 * d)) is the rounded value in
    units of 10^-scale, with no intermediate rounding however large the counts grow. Both inputs are
    non-negative counts here.
    """
    n, d = _col(numerator).cast("bigint"), _col(denominator).cast("bigint")
    unit = 10 ** scale
    scaled = n * F.lit(2 * unit) + d
    quotient = (scaled - scaled % (d * 2)) / (d * 2)
    return F.when(d > 0, quotient / F.lit(float(unit)))


# The characters that Unicode calls white space.
WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def trimmed(text) -> Column:
    """A text without surrounding white space. Only its ends are looked at, unlike with a pattern."""
    return F.trim(_col(text), F.lit(WHITE_SPACE))


def name_key(name) -> Column:
    """A name without surrounding white space, in lower case: equal for spellings of one name."""
    return F.lower(trimmed(name))


def is_json_object(text) -> Column:
    """Whether a text is one JSON object and nothing else (never NULL).

    JSON functions ignore what follows the first value. Put into an array and into an object, the text
    must be a single value of both, which no trailing text survives. What survives the array has to close
    it, so the object is only tried for texts with a closing bracket.
    """
    c = _col(text)
    alone = (F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1) & (
        ~F.contains(c, F.lit("]")) | (F.size(F.json_object_keys(F.concat(F.lit('{"":'), c, F.lit("}")))) == 1))
    return F.coalesce(c.rlike(r"^\s*\{") & alone, F.lit(False))


def month_start(date) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(_col(date), "month")


def escape_html(text) -> Column:
    """HTML-escape & < > " ' (in that order, & first) as &amp; &lt; &gt; &quot; &#x27;."""
    c = _col(text)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def ppg_text(value) -> Column:
    """A ratio written with exactly two decimals, correctly rounded, no grouping separators."""
    return F.regexp_replace(F.format_number(_col(value), 2), ",", "")


def lowercase_columns(df):
    """Every column name lower-cased."""
    return df.toDF(*[c.lower() for c in df.columns])


def coerce_dates(df, column: str):
    """Cast a column to DATE, dropping rows where it does not convert."""
    return df.withColumn(column, F.col(column).try_cast("date")).dropna(subset=[column])
