"""Unicode-aware handling of names, addresses and labels."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    substr,
    translate,
    trim,
    when,
)

from tallyhouse.functions import ColumnOrName, to_column

_WORD_PATTERN = r"\P{IsWhite_Space}+"


def lower(text: ColumnOrName) -> Column:
    """Convert to lowercase. Unicode collation makes this independent of the JVM locale (e.g. Turkish)."""
    return F.lower(collate(text, "UNICODE")).cast("string")


def upper(text: ColumnOrName) -> Column:
    """Convert to uppercase using Unicode rules, regardless of the JVM locale."""
    return F.upper(collate(text, "UNICODE")).cast("string")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def capitalize(word: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(left(word, lit(1))), lower(substr(word, lit(2))))


def words(text: ColumnOrName) -> Column:
    """Split text into words on Unicode whitespace, including non-breaking spaces."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def first_word(text: ColumnOrName) -> Column:
    """Return the first word, or null if there is none."""
    return nullif(regexp_extract(text, _WORD_PATTERN, 0), lit(""))


def normalize_match_key(text: ColumnOrName) -> Column:
    """Trim and lowercase text for account matching, returning null if the result is empty."""
    return when(trim(text) != "", lower(trim(text)))


def build_email_address(
    first_name: ColumnOrName, last_name: ColumnOrName, domain: ColumnOrName
) -> Column:
    """Build ``first.last@domain`` with lowercase names, or ``first@domain`` if ``last_name`` is null."""
    last_name_suffix = coalesce(concat(lit("."), lower(last_name)), lit(""))
    return concat(lower(first_name), last_name_suffix, lit("@"), to_column(domain))


def build_product_label(word: ColumnOrName, category: ColumnOrName) -> Column:
    """Build a label from the capitalized word and the first word of the category, e.g. ``Ring Home``."""
    return concat(capitalize(word), lit(" "), first_word(category))
