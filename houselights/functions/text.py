"""Text matching and normalization."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Higher Unicode planes contain no combining marks or decomposable characters.
_CODE_POINTS = range(0x30000)
# Hangul syllables are ordered by leading consonant, then vowel, then final consonant.
_SYLLABLES = range(0xAC00, 0xD7A4)
_JAMO = (range(0x1100, 0x1113), range(0x1161, 0x1176), range(0x11A7, 0x11C3))
# Placeholder for the dotless i, which would collide with i when uppercased.
# Unicode never assigns this code point.
_DOTLESS_I_PLACEHOLDER = "\ufdd0"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def fold_case(text: str | Column) -> Column:
    """Build a case-insensitive comparison key, so that `Straße` matches `STRASSE`."""
    return F.upper(F.replace(F.lower(text), F.lit("ı"), F.lit(_DOTLESS_I_PLACEHOLDER)))


def fold_name(text: str | Column) -> Column:
    """Build a case- and accent-insensitive key for names, whether precomposed or decomposed.

    Whitespace is significant. The key is a plain string rather than a collated one, so Spark can
    use hash aggregation and hash joins on it.
    """
    case_folded, (marks_pattern, base_letters, expansions) = (
        fold_case(text),
        _build_decomposition_tables(),
    )
    unaccented = F.translate(
        case_folded, "".join(base_letters), "".join(base_letters.values())
    )
    unaccented = F.regexp_replace(unaccented, marks_pattern, "")
    expansion_pattern = (
        f"[{''.join(expansions)}{chr(_SYLLABLES[0])}-{chr(_SYLLABLES[-1])}]"
    )
    decomposed = F.array_join(
        F.transform(F.split(unaccented, ""), _decompose_character), ""
    )
    return (
        F.when(F.octet_length(text) == F.length(text), case_folded)
        .when(F.rlike(text, F.lit(expansion_pattern)), decomposed)
        .otherwise(unaccented)
    )


def _decompose_character(character: Column) -> Column:
    """Decompose a multi-letter character, such as a Hangul syllable, into its letters."""
    _, _, expansions = _build_decomposition_tables()
    leads, vowels, finals = ("".join(map(chr, codes)) for codes in _JAMO)
    suffixes = [vowel + final for vowel in vowels for final in ["", *finals[1:]]]
    syllable_index = F.ascii(character) - _SYLLABLES[0]
    jamo = F.concat(
        F.substring(F.lit(leads), (syllable_index / len(suffixes)).cast("int") + 1, 1),
        F.get(F.split(F.lit(" ".join(suffixes)), " "), syllable_index % len(suffixes)),
    )
    expansion_map = F.str_to_map(F.lit(",".join(map(":".join, expansions.items()))))
    is_syllable = syllable_index.between(0, len(_SYLLABLES) - 1)
    return F.coalesce(F.when(is_syllable, jamo), expansion_map[character], character)


@cache
def _build_decomposition_tables() -> tuple[str, dict[str, str], dict[str, str]]:
    """Return a combining-mark regex and the single- and multi-letter NFD maps, without accents."""
    marks, base_letters, expansions = [], {}, {}
    for character in map(chr, _CODE_POINTS):
        if unicodedata.combining(character) or unicodedata.decomposition(character):
            decomposed = unicodedata.normalize("NFD", character)
            letters = "".join(
                part for part in decomposed if not unicodedata.combining(part)
            )
            if not letters:
                marks.append(character)
            elif letters != character and ord(character) not in _SYLLABLES:
                (base_letters if len(letters) == 1 else expansions)[
                    character
                ] = letters.upper()
    return rf"(?=\p{{M}})[{''.join(marks)}]", base_letters, expansions
