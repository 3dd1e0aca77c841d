"""Column expressions for normalising raw text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    initcap,
    lit,
    regexp_replace,
    split,
    substring,
    when,
)

# Missing-value markers written by CSV tools. A marker must match the entire field.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_missing(text: Column) -> Column:
    """Check whether the unstripped text is null or a missing-value token."""
    tokens = split(lit(",".join(MISSING_TOKENS)), ",")
    return coalesce(array_contains(tokens, text), lit(True))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Fast path: trimming by character set is slow, and most values start and end in visible ASCII.
    is_trimmed = substring(text, 1, 1).between("!", "~") & substring(
        text, -1, 1
    ).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def clean_text(text: Column) -> Column:
    """Return the stripped text, or null if it is missing."""
    return when(~is_missing(text), strip(text))


def title_case(text: Column) -> Column:
    """Capitalise every run of letters, so ``o'fallon`` becomes ``O'Fallon``.

    ``initcap`` only splits words on spaces, so a temporary space is added after other separators.
    """
    spaced = regexp_replace(text, r"[^\p{L} ]", "$0 ")
    return regexp_replace(initcap(spaced), r"([^\p{L} ]) ", "$1")
