"""Parse strings into typed values. Malformed input becomes null and never fails the job."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from levyline.schema import MONEY_TYPE

# Placeholders that source systems use for missing values.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_MANTISSA_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = _MANTISSA_PATTERN + r" *\z"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?\d++)? *\z"
# An int has fewer than twelve significant digits. Within that limit, a double can reliably detect a fractional part.
_SHORT_NUMBER_PATTERN = r"\A(?![ +\-0.]*+[\d.]{12,}[1-9])" + _NUMBER_PATTERN
_NONZERO_PATTERN = r"\A[ +\-0.]*+[1-9]"
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def array_sql(values: Sequence[str]) -> str:
    """Build a SQL array of escaped string literals."""
    return f"array({', '.join(map(_quote_sql_string, values))})"


def is_null_token_sql(text: str, null_words: Sequence[str] = NULL_TOKENS) -> str:
    """Build a SQL predicate that checks whether ``text`` is a null token."""
    return f"array_contains({array_sql(null_words)}, {text})"


def parse_text(text: str, null_words: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace null tokens with null, leaving other values unchanged."""
    return F.expr(f"if({is_null_token_sql(text, null_words)}, NULL, {text})")


def parse_code(text: str, null_words: Sequence[str] = NULL_TOKENS) -> Column:
    """Like ``parse_text``, but also trim Unicode whitespace. Whitespace-only values become empty strings."""
    return F.expr(
        f"if({is_null_token_sql(text, null_words)}, NULL, btrim({text}, '{WHITESPACE}'))"
    )


def parse_money(text: str) -> Column:
    """Parse an amount in plain or scientific notation, rounding to cents with ties away from zero.

    Near-zero values are detected as doubles and replaced with 0, because rescaling ``1e-999999999`` as a
    decimal would build a billion-digit number.
    """
    return F.expr(f"""
        try_cast(
            if({text} RLIKE r'{_PLAIN_NUMBER_PATTERN}', {text},
               if({text} RLIKE r'{_NUMBER_PATTERN}',
                  if(abs(try_cast({text} AS double)) < 1e-3, '0', {text}), NULL))
            AS {MONEY_TYPE})""")


def parse_whole_number(text: str) -> Column:
    """Parse a whole number in any notation, such as ``2023.0``, as an int. Values like ``1.5`` become null."""
    value = f"try_cast({text} AS double)"
    return F.expr(f"""
        if({text} RLIKE r'{_SHORT_NUMBER_PATTERN}' AND {value} % 1 = 0
               AND ({value} != 0 OR {text} NOT RLIKE r'{_NONZERO_PATTERN}'),
           try_cast({value} AS int), NULL)""")


def parse_date(text: str, other_formats: Sequence[str] = ()) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, falling back to the given Spark datetime patterns."""
    parse_exprs = [
        rf"try_cast(if({text} RLIKE r'\A{ISO_DATE_PATTERN}\z', {text}, NULL) AS date)",
        *(
            f"try_to_date({text}, {_quote_sql_string(pattern)})"
            for pattern in other_formats
        ),
    ]
    return F.expr(f"coalesce({', '.join(parse_exprs)})")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
