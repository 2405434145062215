"""Text normalization for lexicon matching, including homoglyph and leetspeak deobfuscation."""

import re
import string
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc

# Lowercase Cyrillic and Greek letters whose lowercase or uppercase form resembles a Latin letter.
_HOMOGLYPHS = {
    **str.maketrans("авекмнорстухѕіјһӏԁԛԝ", "abekmhopctyxsijhldqw"),
    **str.maketrans("αβεζηικμνορτυχ", "abezhikmnoptux"),
    **str.maketrans("ıłøɡ", "ilog"),
}

# Digits and symbols used in place of letters. "1" can also mean "l".
_LEET_SUBSTITUTIONS = str.maketrans("01345789@$!", "oieastbgasi")

_OBFUSCATED_CHAR = re.compile(
    f"[0-9{''.join(map(chr, [*_HOMOGLYPHS, *_LEET_SUBSTITUTIONS]))}]"
)
_LETTER = re.compile(r"[^\W\d_]")
_LAST_LATIN_CHAR = "\u024f"
_ACCENTS = re.compile("[\u0300-\u036f]")

# Plain words need no deobfuscation: Western European letters, surrounded only by separators.
_PLAIN_WORD = "^[A-Za-zÀ-ÖÙ-öù-ÿ]+$"
_STRIP_CHARS = string.whitespace + string.punctuation.translate(
    dict.fromkeys(_LEET_SUBSTITUTIONS)
)


class _SeparatorTable(dict):
    """A ``str.translate`` table that maps punctuation to spaces and drops invisible characters."""

    def __missing__(self, code_point: int) -> int | None:
        category = unicodedata.category(chr(code_point))
        is_word_char = category[0] in "LMN" or code_point in _LEET_SUBSTITUTIONS
        self[code_point] = (
            code_point if is_word_char else None if category == "Cf" else ord(" ")
        )
        return self[code_point]


_SEPARATOR_TABLE = _SeparatorTable()


def fold(text: str, loosely: bool = False) -> str:
    """Normalize text to deobfuscated lowercase words, each preceded by one space.

    With ``loosely``, "1" maps to "l" instead of "i", a leading or trailing symbol is a letter rather
    than punctuation, an inner symbol may split a word, and accents are stripped. Neither variant is
    always correct, so texts are matched in both.
    """
    text = unicodedata.normalize("NFKC", text).casefold()
    if loosely and not text.isascii():
        text = unicodedata.normalize(
            "NFC", _ACCENTS.sub("", unicodedata.normalize("NFD", text))
        )
    words = text.translate(_SEPARATOR_TABLE).split()
    if _OBFUSCATED_CHAR.search(text):
        words = " ".join(_deobfuscate(word, loosely) for word in words).split()
    return " ".join(["", *words])


def fold_words(words: pa.Array) -> list[pa.Array]:
    """Return the strict and loose ``fold`` of every word. Plain words take a vectorized path."""
    trimmed = pc.ascii_trim(words, _STRIP_CHARS)
    casefolded = pc.replace_substring(pc.utf8_lower(trimmed), "ß", "ss")
    prefixed = pc.binary_replace_slice(casefolded, 0, 0, " ")
    unaccented = pc.replace_substring_regex(
        pc.utf8_normalize(prefixed, "NFD"), _ACCENTS.pattern, ""
    )

    needs_fallback = pc.invert(pc.match_substring_regex(trimmed, _PLAIN_WORD))
    fallback_words = words.filter(needs_fallback).to_pylist()
    strict = [fold(word) for word in fallback_words]
    loose = [
        fold(word, loosely=True) if _is_ambiguous(word) else folded
        for word, folded in zip(fallback_words, strict)
    ]
    return [
        pc.replace_with_mask(
            vectorized, needs_fallback, pa.array(fallback, vectorized.type)
        )
        for vectorized, fallback in ((prefixed, strict), (unaccented, loose))
    ]


def _is_ambiguous(text: str) -> bool:
    """Return whether the strict and loose variants of the text can differ."""
    return not text.isascii() or bool(_OBFUSCATED_CHAR.search(text))


def _deobfuscate(word: str, loosely: bool) -> str:
    """Decode leetspeak, except in numbers, and replace homoglyphs if the result is all Latin."""
    if not _LETTER.search(word):
        return word.strip("@$!")
    word = word.replace("1", "l").replace("!", " ") if loosely else word.strip("@$!")
    word = word.translate(_LEET_SUBSTITUTIONS)
    latin = word.translate(_HOMOGLYPHS)
    return latin if max(latin) <= _LAST_LATIN_CHAR else word
