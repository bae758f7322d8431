"""Column expressions for normalizing and matching inconsistently formatted text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Uppercase Spanish letters with diacritics, and their ASCII equivalents.
ACCENTED_LETTERS = "ÁÉÍÓÚÜÑ"
UNACCENTED_LETTERS = "AEIOUUN"

# Characters allowed in numbers, ids and dates.
NUMERIC_CHARACTERS = "0-9.-"

MIN_PHONE_DIGITS = 7


def normalize_text(column: Column | str) -> Column:
    """Uppercase, strip accents, collapse spaces and trim; return null if the result is empty."""
    unaccented = F.translate(F.upper(column), ACCENTED_LETTERS, UNACCENTED_LETTERS)
    single_spaced = F.regexp_replace(
        F.regexp_replace(unaccented, r"\p{M}", ""), " {2,}", " "
    )
    return F.nullif(F.trim(single_spaced), F.lit(""))


def normalize_without_spaces(column: Column | str) -> Column:
    """Apply :func:`normalize_text` and remove all spaces, for names with inconsistent spacing."""
    return F.replace(normalize_text(column), F.lit(" "))


def normalize_phone(column: Column | str) -> Column:
    """Extract a phone number's digits; return null for placeholders (too short or all zeros)."""
    digits = F.regexp_replace(column, "[^0-9]+", "")
    return F.regexp_substr(digits, F.lit(f"^(?!0+$)[0-9]{{{MIN_PHONE_DIGITS},}}"))


def extract_first_non_numeric(column: Column | str) -> Column:
    """Extract the first run of characters other than digits, dots and hyphens; empty if none."""
    return F.regexp_extract(column, f"[^{NUMERIC_CHARACTERS}]+", 0)


def has_non_numeric_character(column: Column) -> Column:
    """Check whether :func:`extract_first_non_numeric` would match, at a fraction of its cost."""
    return ~column.rlike(rf"\A[{NUMERIC_CHARACTERS}]*+\z")


def format_mask(column: Column) -> Column:
    """Return a value's format mask: ``9`` per run of digits and ``a`` per run of letters.

    Digit-only values are by far the most common, so a fast path skips both replacements.
    """
    mask = F.regexp_replace(F.regexp_replace(column, "[0-9]+", "9"), r"\p{L}+", "a")
    return F.when(column.rlike(r"\A[0-9]++\z"), "9").otherwise(mask)


def one_edit_keys(text: Column) -> Column:
    """Generate join keys that two distinct strings share if and only if their edit distance is 1.

    Each key is the string with a wildcard that either replaces a character or is inserted between
    characters. Strings that differ by a substitution share a replacement key. For an insertion, a
    replacement key of the longer string matches an insertion key of the shorter one. Keys are
    hashed to keep them short for long strings.
    """

    def build_wildcard_keys(width: int) -> Column:
        def build_key(position: Column) -> Column:
            remaining_text = F.overlay(text, F.lit(""), position, F.lit(width))
            return F.unhex(F.sha1(F.concat_ws(":", position, remaining_text)))

        return F.transform(
            F.sequence(F.lit(1), F.length(text) + (1 - width)), build_key
        )

    return F.concat(build_wildcard_keys(1), build_wildcard_keys(0))
