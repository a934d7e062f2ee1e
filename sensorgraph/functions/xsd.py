"""XSD lexical forms as Spark column expressions: a form that is not valid gives NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorgraph.vocab import XSD_DECIMAL, XSD_DOUBLE, XSD_FLOAT, XSD_INTEGER

XML_SPACE = " \t\r\n"

# Lexical forms of the XSD types we read, anchored; white space is trimmed first.
DOUBLE_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DOUBLE_SPECIAL = r"^([+-]?INF|NaN)$"
DECIMAL_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_FORM = r"^[+-]?[0-9]+$"
BOOLEAN_FORM = r"^(true|false|1|0)$"
DATETIME_FORM = (
    r"^(-?[0-9]{4,})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2}(\.[0-9]+)?)"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def xml_trim(c) -> Column:
    """Strip XML white space (space, tab, CR, LF) from both ends."""
    return F.btrim(col_of(c), F.lit(XML_SPACE))


def xsd_double(lex) -> Column:
    """Finite xsd:double value of a lexical form, else NULL (INF and NaN included)."""
    t = xml_trim(lex)
    x = F.when(t.rlike(DOUBLE_FORM), t.try_cast("double"))
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def xsd_decimal(lex) -> Column:
    """xsd:decimal value as decimal(38,18), else NULL."""
    t = xml_trim(lex)
    return F.when(t.rlike(DECIMAL_FORM), t.try_cast("decimal(38,18)"))


def xsd_integer(lex) -> Column:
    """xsd:integer value as a long, else NULL ('01' is 1)."""
    t = xml_trim(lex)
    return F.when(t.rlike(INTEGER_FORM), t.try_cast("long"))


def xsd_datetime(lex) -> Column:
    """Instant of an xsd:dateTime in UTC; a form without offset is read as UTC."""
    t = xml_trim(lex)
    return F.when(t.rlike(DATETIME_FORM), t.try_cast("timestamp"))


def xsd_boolean(lex) -> Column:
    t = xml_trim(lex)
    return F.when(t.rlike(BOOLEAN_FORM), t.isin("true", "1"))


def valid_for_datatype(lex, dt) -> Column:
    """True when a literal's lexical form is valid for its numeric datatype."""
    t = xml_trim(lex)
    dt = col_of(dt)
    return (
        F.when(dt == XSD_INTEGER, t.rlike(INTEGER_FORM))
        .when(dt == XSD_DECIMAL, t.rlike(DECIMAL_FORM))
        .when(dt.isin(XSD_DOUBLE, XSD_FLOAT), t.rlike(DOUBLE_FORM) | t.rlike(DOUBLE_SPECIAL))
        .otherwise(F.lit(False))
    )
