"""Pre-tokenize text with letter and digit classes pinned to Unicode 16.

The ``\\p{L}`` and ``\\p{N}`` classes grow with every Unicode version, which would change a text's
token ids. The tiktoken library follows Unicode 16, so letters and digits added to ``regex`` since
then are split like any other symbol.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Code points of the letters and digits added after Unicode 16, as of regex 2026.9.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CLASS = "[{}]".format(
    "".join(
        "-".join(chr(int(bound, 16)) for bound in hex_range.split("-"))
        for hex_range in _NEWER_UNICODE_RANGES.split()
    )
)
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def split_texts(pattern: regex.Pattern, texts: pa.Array) -> Iterator[list[str]]:
    """Yield the matches of ``pattern`` in each UTF-8 text. Invalid bytes decode to U+FFFD."""
    has_newer_chars = pc.match_substring_regex(
        texts.cast(pa.large_string(), safe=False), _NEWER_UNICODE_CLASS
    )
    for raw_text, needs_mask in zip(texts, has_newer_chars.to_pylist()):
        text = raw_text.as_py().decode(errors="replace")
        if needs_mask:
            matches = pattern.finditer(
                regex.sub(_NEWER_UNICODE_CLASS, _REPLACEMENT_CHAR, text)
            )
            yield [text[match.start() : match.end()] for match in matches]
        else:
            yield pattern.findall(text, concurrent=False)
