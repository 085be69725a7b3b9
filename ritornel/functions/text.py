"""Case- and accent-insensitive matching of names and titles."""

import unicodedata
from functools import cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, lit, regexp_extract_all, translate

# No character beyond the first three Unicode planes has a case mapping or a decomposition.
_FOLDABLE_CODE_POINTS = range(0x30000)

# Unicode composes each Hangul syllable arithmetically from a leading consonant, a vowel and an
# optional trailing consonant.
_FIRST_SYLLABLE, _LAST_SYLLABLE = 0xAC00, 0xD7A3
_HANGUL_LEADING_CONSONANTS = "".join(map(chr, range(0x1100, 0x1113)))
_HANGUL_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_HANGUL_TRAILING_CONSONANTS = "".join(map(chr, range(0x11A8, 0x11C3)))


def fold_text(text: str) -> str:
    """Normalize ``text`` to NFD, strip combining marks and lowercase it, matching ``fold``."""
    decomposed = unicodedata.normalize("NFD", text)
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char)[0] != "M"
    )
    return unaccented.lower().replace("ς", "σ")


@cache
def _build_translation_table() -> tuple[str, str]:
    """Build ``translate`` arguments for every character that folds to another single character."""
    char_map = {
        char: folded
        for char in map(chr, _FOLDABLE_CODE_POINTS)
        if unicodedata.decomposition(char) or char != char.casefold() or char.isupper()
        if len(folded := fold_text(char)) == 1 and folded != char
    }
    return "".join(char_map), "".join(char_map.values())


def _decompose_hangul_sql(expr: str) -> str:
    index = f"(ascii(_letter) - {_FIRST_SYLLABLE})"
    trailing_count = len(_HANGUL_TRAILING_CONSONANTS) + 1
    jamo = f"""concat(
        substr('{_HANGUL_LEADING_CONSONANTS}', int({index} div {trailing_count} div {len(_HANGUL_VOWELS)}) + 1, 1),
        substr('{_HANGUL_VOWELS}', int({index} div {trailing_count} % {len(_HANGUL_VOWELS)}) + 1, 1),
        substr('{_HANGUL_TRAILING_CONSONANTS}', pmod({index} - 1, {trailing_count}) + 1, 1))"""
    is_syllable = f"ascii(_letter) BETWEEN {_FIRST_SYLLABLE} AND {_LAST_SYLLABLE}"
    decomposed = (
        f"transform(split({expr}, ''), _letter -> if({is_syllable}, {jamo}, _letter))"
    )
    has_syllable = f"{expr} RLIKE '[{chr(_FIRST_SYLLABLE)}-{chr(_LAST_SYLLABLE)}]'"
    return f"if({has_syllable}, array_join({decomposed}, ''), {expr})"


def fold_sql(expr: str) -> str:
    """Build Spark SQL that applies case and accent folding to the SQL expression ``expr``.

    Spark has no Unicode normalization, so characters are mapped through a translation table derived
    from the Unicode database. ASCII-only text takes a fast path that skips the table.
    """
    source_chars, folded_chars = _build_translation_table()
    without_marks = rf"regexp_replace({_decompose_hangul_sql(expr)}, r'\p{{M}}', '')"
    return f"""if(
        octet_length({expr}) = length({expr}),
        translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}'),
        translate({without_marks}, '{source_chars}', '{folded_chars}'))"""


def fold(column: str) -> Column:
    """Return a match key for names that ignores case and accents but preserves everything else.

    The key is a plain string, so it can be hashed, used as a join key and stored.
    """
    return F.expr(fold_sql(f"`{column}`"))


def matches_name(column: str, *names: str) -> Column:
    """Check whether the column equals any of ``names``, ignoring case and accents."""
    return fold(column).isin([fold_text(name) for name in names])


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether ``text`` contains ``substring``, ignoring case but not accents."""
    search_term = substring.lower()
    case_map = {char.upper(): char for char in search_term if len(char.upper()) == 1}
    return translate(text, "".join(case_map), "".join(case_map.values())).contains(
        search_term
    )


def words(column: str) -> Column:
    """Tokenize the folded text into distinct runs of letters or decimal digits."""
    return array_distinct(regexp_extract_all(fold(column), lit(r"[\p{L}\p{Nd}]+"), 0))
