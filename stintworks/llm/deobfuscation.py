"""Normalise common obfuscations of addresses and numbers while tracking source offsets.

Each transducer rewrites the matches of a pattern and records every edit that changes the length.
Replaying the edits in reverse maps a span of the normalised text back to the source characters
that produced it.
"""

import html
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

# Cyrillic and Greek letters, dashes and full stops, followed by their ASCII lookalikes.
_HOMOGLYPHS = (
    "асԁеһіјорԛѕԝхуАВСЕНІЈКМОРЅТХУαικορυνχΑΒΕΗΙΚΜΝΟΡΤΧΥΖıɡ‐‑‒–−。",
    "acdehijopqswxyABCEHIJKMOPSTXYaikopuvxABEHIKMNOPTXYZig-----.",
)
# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Spelled-out symbols used in addresses and numbers, in the same languages.
_SYMBOL_NAMES = {
    "@": "at ät arobase arroba",
    ".": "dot punkt point punto",
    "-": "dash hyphen",
}
# Words after which "at" is a preposition, as in "look at example dot com".
_WORDS_BEFORE_LITERAL_AT = frozenset(
    """are available be found her here him hosted is it live located look looked looking me more
    online out page published site them us was website work works""".split()
)

_DIGITS_BY_NAME = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}
_DIGITS_BY_NAME["oh"] = "0"
_SYMBOLS_BY_NAME = {
    name: symbol
    for symbol, names in _SYMBOL_NAMES.items()
    for name in [symbol, *names.split()]
}


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of `pattern` with the result of `rewrite`, which may be unchanged.

    `cues` is an optional prefilter: text with no cue is skipped, so every match must contain one.
    """

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]
    cues: tuple[str, ...] = ()

    def apply(self, source: str) -> tuple[str, list[_Edit]]:
        edits: list[_Edit] = []
        if self.cues and not any(cue in source for cue in self.cues):
            return source, edits

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, source), edits


class NormalisedText:
    """Deobfuscated `text` with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: tuple[Transducer, ...] | None = None):
        self.text, self._steps = source, []
        for transducer in transducers or TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._steps.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the shortest source span that produced the non-empty `text[start:end]`."""
        for edits in reversed(self._steps):
            if n_before := bisect_right(edits, start, key=attrgetter("start")):
                edit = edits[n_before - 1]
                offset = start - edit.end
                start = edit.source_start if offset < 0 else edit.source_end + offset
            if n_before := bisect_left(edits, end, key=attrgetter("start")):
                edit = edits[n_before - 1]
                end = edit.source_end + max(end - edit.end, 0)
        return start, end


def _build_ascii_map() -> dict[str, str]:
    """Map digits and full-width, styled or circled characters to ASCII, and drop invisible ones."""
    ascii_map = {}
    for character in map(chr, range(0x80, 0x20000)):
        category = unicodedata.category(character)
        if category == "Cf":
            ascii_map[character] = ""
        elif category == "Nd":
            ascii_map[character] = str(unicodedata.digit(character))
        elif unicodedata.decomposition(character):
            normalised = unicodedata.normalize("NFKC", character)
            if normalised.isascii() and (len(normalised) == 1 or category == "Ll"):
                ascii_map[character] = normalised
    return ascii_map | dict(zip(*_HOMOGLYPHS, strict=True))


_ASCII_MAP = _build_ascii_map()
_NAMED_DIGIT = rf"(?:{'|'.join(_DIGITS_BY_NAME)})\b"
_DIGIT_SEPARATOR = r"(?:, ?| ?- ?| )"
_CONTEXT_SEPARATOR = r"(?:[ ,().-]{1,3}| (?:dot|point|dash|hyphen) )"
_DIGIT_BEFORE = re.compile(
    rf"(?i)(?:(?:[0-9]|\bplus|\b({_NAMED_DIGIT})){_CONTEXT_SEPARATOR}|\+ ?)\Z"
)
_DIGIT_AFTER = re.compile(rf"(?i){_CONTEXT_SEPARATOR}(?:[0-9]|({_NAMED_DIGIT}))")
_LOCAL_PART_BEFORE = re.compile(r"[A-Za-z0-9._%+-]*[A-Za-z0-9]\Z")
_SPELLED_DOMAIN = re.compile(r"(?i)[a-z0-9.-]{1,253}+(?: +dot +| \. )[a-z0-9]")
_LITERAL_DOMAIN = re.compile(
    r"(?i)(?:[a-z0-9-]{1,63}+\.){1,8}[a-z]{2,24}+(?![\w@]|\.\w)"
)
_LOOKBEHIND_CHARS = 64
_HTML_ENTITY = re.compile(r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus);")
_BRACKETED_SYMBOL = re.compile(
    rf"(?i) ?[\[({{<] ?({'|'.join(map(re.escape, _SYMBOLS_BY_NAME))}) ?[\])}}>] ?"
)
_SPACED_ADDRESS = re.compile(
    r"(?<!\S)(?:[\w.+-] ){2,64}@(?: [\w.-](?!\w)){4,253}(?<=\w)"
)
# "point" is also a common word, so only treat it as a symbol in a fully spelled-out address.
_FOREIGN_AT = (" ät ", " arobase ", " arroba ")
_FOREIGN_NAME = r"[\w+-]{1,64}+(?:(?:\.| punkt | point | punto )[\w+-]{1,64}+){0,8}"
_FOREIGN_ADDRESS = re.compile(
    rf"\b{_FOREIGN_NAME}(?:{'|'.join(_FOREIGN_AT)}){_FOREIGN_NAME}"
)


def _search_before(pattern: re.Pattern, match: re.Match) -> re.Match | None:
    return pattern.search(
        match.string, max(match.start() - _LOOKBEHIND_CHARS, 0), match.start()
    )


def _replace_digit_name(match: re.Match) -> str:
    """Convert a digit word only if it is next to another digit word or between two digits."""
    before = _search_before(_DIGIT_BEFORE, match)
    after = _DIGIT_AFTER.match(match.string, match.end(1))
    if (before and after) or (before and before[1]) or (after and after[1]):
        return _DIGITS_BY_NAME.get(match[1].lower(), match[0])
    return match[0]


def _replace_bare_at(match: re.Match) -> str:
    """Replace "at" with "@" before a spelled-out domain or after an unambiguous local part."""
    spelled_domain = _SPELLED_DOMAIN.match(match.string, match.end())
    if not (spelled_domain or _LITERAL_DOMAIN.match(match.string, match.end())):
        return match[0]
    local_part = (
        local_match[0]
        if (local_match := _search_before(_LOCAL_PART_BEFORE, match))
        else ""
    )
    is_emphasised = "AT" in match[0] and local_part.islower()
    is_wordlike = local_part.isalpha() or not re.search("[A-Za-z]", local_part)
    is_symbol = (
        is_emphasised
        or not is_wordlike
        or (spelled_domain and local_part.lower() not in _WORDS_BEFORE_LITERAL_AT)
    )
    return "@" if is_symbol else match[0]


def _replace_symbol(match: re.Match) -> str:
    return _SYMBOLS_BY_NAME.get(match[1].lower(), match[0])


def _replace_all_symbols(match: re.Match) -> str:
    return re.sub(r" (\w+) ", _replace_symbol, match[0])


def _expand_repeated_digit(match: re.Match) -> str:
    return " ".join([match[2]] * (2 if match[1] == "double" else 3))


TRANSDUCERS = (
    # name&#64;example&period;org, and name%40example.org
    Transducer(_HTML_ENTITY, lambda match: html.unescape(match[0])),
    Transducer(re.compile(r"%40(?=[A-Za-z])"), lambda _: "@"),
    # Homoglyphs. Accented Latin letters are legitimate characters, so they are preserved.
    Transducer(
        re.compile(r"[^\x00-\x7f\xc0-\xff]"), lambda m: _ASCII_MAP.get(m[0], m[0])
    ),
    # name [at] example (dot) org, and name_at_example_dot_org
    Transducer(_BRACKETED_SYMBOL, _replace_symbol, cues=tuple("[({<")),
    Transducer(
        re.compile(r"(?i)[_-](dot|at(?=[_-][\w-]{1,63}[_-]dot[_-]))[_-]"),
        _replace_symbol,
    ),
    # n a m e @ e x a m p l e . o r g, and nombre arroba ejemplo punto org
    Transducer(_SPACED_ADDRESS, lambda match: match[0].replace(" ", ""), cues=(" @ ",)),
    Transducer(_FOREIGN_ADDRESS, _replace_all_symbols, cues=_FOREIGN_AT),
    # double five, and five five five; separators between digit words are removed
    Transducer(
        re.compile(rf"\b(double|triple)[ -]({_NAMED_DIGIT})"),
        _expand_repeated_digit,
        ("double", "triple"),
    ),
    Transducer(
        re.compile(rf"(?i)\b({_NAMED_DIGIT})(?:{_DIGIT_SEPARATOR}(?={_NAMED_DIGIT}))?"),
        _replace_digit_name,
    ),
    Transducer(re.compile(r"(?i)(?:\bplus|\+) (?=[0-9])"), lambda _: "+"),
    Transducer(
        re.compile(r"(?i) (?<=[0-9] )(point|dash|hyphen) (?=[0-9])"), _replace_symbol
    ),
    # name at example dot org, and name @ example . org
    Transducer(
        re.compile(r"(?i) (?<=[a-z0-9] ) {0,2}at {1,3}(?=[a-z0-9])"), _replace_bare_at
    ),
    Transducer(
        re.compile(r"(?i) (?<=[a-z0-9] ) {0,2}(dot|@|\.) {1,3}(?=[a-z0-9])"),
        _replace_symbol,
    ),
)
