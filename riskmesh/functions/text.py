"""Clean free-text fields and normalise names into join keys."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    str_to_map,
    substring,
    transform,
    translate,
    trim,
    upper,
    when,
)

UNKNOWN = "DESCONHECIDO"
NOT_PROVIDED = "NAO INFORMADO"

# Characters with the Unicode White_Space property, and a pattern matching zero or more of them.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}*+"

# Uppercase Portuguese accented letters and their ASCII equivalents, matched by position.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUC"

# Abbreviated city names, ordered longest first so that expansion never duplicates a suffix.
CITY_ALIASES = {
    "S BERNARDO DO CAMPO": "SAO BERNARDO DO CAMPO",
    "S CAETANO DO SUL": "SAO CAETANO DO SUL",
    "S BERNARDO": "SAO BERNARDO DO CAMPO",
    "S CAETANO": "SAO CAETANO DO SUL",
    "S PAULO": "SAO PAULO",
    "S ANDRE": "SANTO ANDRE",
}

# Abbreviations found in street names.
STREET_ABBREVIATIONS = {
    "JD": "JARDIM",
    "VL": "VILA",
    "STA": "SANTA",
    "STO": "SANTO",
    "PC": "PRACA",
    "TV": "TRAVESSA",
    "AV": "AVENIDA",
    "R": "RUA",
}

# Street types, which are often wrong or missing in reports.
STREET_TYPES = (
    "RUA|AVENIDA|TRAVESSA|PRACA|ALAMEDA|ESTRADA|RODOVIA|LADEIRA|VIADUTO|MARGINAL"
)

# Placeholders for withheld or unknown street names.
WITHHELD_STREETS = "VEDACAO|VIA PUBLICA|NAO INFORMADO"

# Placeholders that official sources use for missing names.
MISSING_LABELS = ("NULL", "NAN", "NONE", NOT_PROVIDED)

STREET_PREFIX_LENGTH = 10

# These expect uppercase text. Java matches named classes several times faster than ranges.
_NOISE_PATTERN = r"[^\w/:.-]+"
_SEPARATOR_PATTERN = r"\P{Alnum}"
_PLACEHOLDER_PATTERN = f"{WHITE_SPACE_PATTERN}(?:NULL|NAN|0|NAO{_NOISE_PATTERN}INFORMADO){WHITE_SPACE_PATTERN}"


def trim_white_space(text: Column | str) -> Column:
    """Trim all Unicode whitespace, including the tabs and no-break spaces that `trim` ignores."""
    return btrim(text, lit(WHITE_SPACE))


def _is_ascii(text: Column | str) -> Column:
    """Check for ASCII-only text, a fast path that lets most values skip accent handling."""
    return F.length(text) == octet_length(text)


def fold(text: Column | str) -> Column:
    """Convert text to uppercase and remove Portuguese accents."""
    uppercase = upper(text)
    folded = translate(uppercase, ACCENTED, UNACCENTED)
    return when(_is_ascii(uppercase), uppercase).otherwise(folded)


def clean_text(text: Column | str) -> Column:
    """Trim and `fold` text, replacing each run of characters outside `A-Z0-9_/:.-` with a space.

    Null becomes `NAO INFORMADO`.
    """
    cleaned = regexp_replace(fold(trim_white_space(text)), _NOISE_PATTERN, " ")
    return coalesce(cleaned, lit(NOT_PROVIDED))


def strip_punctuation(cleaned: Column | str) -> Column:
    """Replace punctuation in `clean_text` output with single spaces, keeping underscores."""
    return trim(regexp_replace(cleaned, "[ /:.-]+", " "))


def is_unknown(text: Column | str) -> Column:
    """Check whether `place_key` would return UNKNOWN, without the cost of building the key."""
    unknown_pattern = rf"^(?:{_PLACEHOLDER_PATTERN}|{_SEPARATOR_PATTERN}*+(?:{UNKNOWN})?{_SEPARATOR_PATTERN}*+)\z"
    return isnull(text) | fold(text).rlike(unknown_pattern)


def _replace_words(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace whole words and phrases in single-spaced text.

    Each word is first padded with its own leading and trailing space, so a plain `replace`
    matches only whole words, even when matches are adjacent.
    """
    space, double_space = lit(" "), lit("  ")
    padded = concat(space, replace(text, space, double_space), space)
    for pair in replacements.items():
        search, replacement = (lit(f" {phrase.replace(' ', '  ')} ") for phrase in pair)
        padded = replace(padded, search, replacement)
    return replace(trim(padded), double_space, space)


def _build_join_key(
    text: Column, is_missing: Column, aliases: Mapping[str, str]
) -> Column:
    alias_prefixes = "|".join(sorted({alias.split()[0] for alias in aliases}))
    return (
        when(is_missing | isnull(text), UNKNOWN)
        .when(
            text.rlike(f"(?:^| )(?:{alias_prefixes})(?: |$)"),
            _replace_words(text, aliases),
        )
        .otherwise(text)
    )


def place_key(text: Column | str, aliases: Mapping[str, str] = CITY_ALIASES) -> Column:
    """Build a city or neighbourhood join key; missing names map to `DESCONHECIDO`."""
    normalised = trim(regexp_replace(fold(text), f"{_SEPARATOR_PATTERN}+", " "))
    return _build_join_key(normalised, is_unknown(text), aliases)


def label_key(label: str, aliases: Mapping[str, str] = CITY_ALIASES) -> Column:
    """Build the `place_key` for a column already processed by `normalise_label`."""
    return _build_join_key(
        col(label), col(label).rlike(f"^{_PLACEHOLDER_PATTERN}$"), aliases
    )


def street_key(place: Column) -> Column:
    """Expand abbreviations in a street's `place_key` and drop the leading street type."""
    abbreviation_map = str_to_map(
        lit(",".join(map(":".join, STREET_ABBREVIATIONS.items())))
    )
    words = transform(
        split(place, " "), lambda word: coalesce(abbreviation_map[word], word)
    )
    name = regexp_replace(array_join(words, " "), f"^(?:{STREET_TYPES}) ", "")
    return when(place.rlike(WITHHELD_STREETS), UNKNOWN).otherwise(name)


def street_prefix(street: Column, length: int = STREET_PREFIX_LENGTH) -> Column:
    """Build a prefix join key from a `street_key` to tolerate trailing typos and house numbers."""
    return when(street != UNKNOWN, substring(replace(street, lit(" ")), 1, length))


@cache
def _build_transliteration_map() -> str:
    """Build `character:replacement` pairs where the NFKD form has an ASCII letter or digit."""
    pairs = []
    for character in map(chr, range(0x80, 0x20000)):
        decomposed = unicodedata.normalize("NFKD", character)
        if decomposed.upper() == character:
            continue
        base_chars = "".join(
            part for part in decomposed if unicodedata.category(part)[0] != "M"
        )
        replacement = re.sub("[^A-Z0-9]", " ", base_chars.upper())
        if replacement.strip():
            pairs.append(f"{character}:{replacement}")
    return ",".join(pairs)


def normalise_label(text: Column | str) -> Column:
    """Normalise an official name for display as single-spaced uppercase ASCII letters and digits.

    Spark has no Unicode normalisation, so non-ASCII characters are transliterated with a lookup
    table derived from their NFKD decomposition: `º` becomes `O`, and ligatures are expanded.
    """
    transliteration_map = str_to_map(lit(_build_transliteration_map()))
    without_marks = regexp_replace(text, r"\p{M}", "")
    tokens = transform(
        regexp_extract_all(without_marks, lit(r"(?s)(\p{ASCII}+|.)")),
        lambda token: when(F.ascii(token) < 0x80, token).otherwise(
            transliteration_map[token]
        ),
    )
    transliterated = coalesce(when(~_is_ascii(text), array_join(tokens, "", " ")), text)
    normalised = regexp_replace(upper(transliterated), f"{_SEPARATOR_PATTERN}+", " ")
    label = when(~upper(text).isin(*MISSING_LABELS), trim(normalised))
    return regexp_replace(coalesce(label, lit("")), "^$", UNKNOWN)


def first_non_blank(*columns: str) -> Column:
    """Return the first non-blank column value, or `DESCONHECIDO` if there is none."""
    non_blank_values = [
        when(trim_white_space(name) != "", col(name)) for name in columns
    ]
    return coalesce(*non_blank_values, lit(UNKNOWN))


def parse_sector_code(text: Column | str) -> Column:
    """Extract the first 15 digits of a census sector code, ignoring a spreadsheet `.0` suffix."""
    return substring(regexp_replace(text, r"\.0\z|[^0-9]", ""), 1, 15)
