"""Validation rules for tagged spans: checksums and keywords that a small tagger cannot learn.

The tagger relies on character patterns, so it cannot distinguish a key from a commit hash or a person's name
from a place name. Keywords in and before the span disambiguate them.
"""

import ipaddress
import re
from collections.abc import Iterator, Sequence

from hoodreach.llm.pii_patterns import Span, extract_digits, is_card, is_dotted_quad

# Titles and labels that precede a person's name, and common given names, in English, German, French and Spanish.
TITLES = "Mr Mrs Ms Dr Prof Miss Professor Herr Herrn Frau Mme Madame Monsieur Sr Sra Señor Señora".split()
NAME_LABELS = (
    "Name:",
    "name is",
    "Dear",
    "Regards,",
    "regards,",
    "Sincerely,",
    "Signed,",
    "signed by",
    "Patient:",
    "Attn:",
    "Author:",
    "Contact:",
    "Name ist",
    "heiße",
    "Nom :",
    "m'appelle",
    "Nombre:",
    "me llamo",
)
GIVEN_NAMES = frozenset(
    """Adam Ahmed Alan Alex Alexander Ali Alice Amy Ana Andrea Andreas Andrew Angela Ann Anna Anne Anthony Antonio
    Barbara Ben Brian Camille Carlos Carmen Carol Catherine Charles Chris Christine Claire Claudia Daniel David
    Diego Edward Elena Elizabeth Emily Emma Eric Eva Fatima Francisco François Frank George Hannah Hans Helen Henry
    Isabel Isabelle Jack Jacques James Jan Jane Javier Jean Jennifer Jessica John Jorge José Joseph Juan Julia Julie
    Jürgen Karen Karl Kevin Klaus Laura Linda Lisa Louis Lucía Luis Lukas Manuel Margaret Maria María Marie Mark
    Marta Martin Mary Matthew Michael Michel Michelle Miguel Mohammed Monika Nancy Nathalie Nicolas Nicole Oliver
    Olivia Omar Pablo Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Rachel Rebecca Richard Robert Rosa
    Sabine Samuel Sandra Sara Sarah Simon Sofia Sophie Stefan Stephen Steven Susan Thomas Tom Ursula William""".split()
)

# Street types, grouped by whether they follow the street name, form a compound with it or precede it.
STREET_SUFFIXES = "Street St Road Rd Avenue Ave Lane Drive Boulevard Blvd Way Court Place Terrace Square Crescent".split()
COMPOUND_STREET_SUFFIXES = "straße strasse str. weg platz allee gasse ring damm".split()
STREET_PREFIXES = (
    "rue avenue boulevard place chemin quai calle avenida plaza paseo camino".split()
)

_CONTEXT_CHARS = 40


def _regex_alternation(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


_TITLE_PATTERN = re.compile(rf"{_regex_alternation(TITLES)}\.? (?=\w)")
_NAME_CONTEXT_PATTERN = re.compile(
    rf"\b(?:{_regex_alternation(TITLES)}\.?|(?i:{_regex_alternation(NAME_LABELS)}))\s+$"
)
_STREET_PATTERN = re.compile(
    rf"(?:\b{_regex_alternation(STREET_SUFFIXES + STREET_PREFIXES)}|{_regex_alternation(COMPOUND_STREET_SUFFIXES)})(?!\w)",
    re.IGNORECASE,
)
_SECRET_CONTEXT_PATTERN = re.compile(
    r"(?i)key|token|secret|pass|pwd|contraseña|clave|schlüssel|bearer|auth|credential"
)
_PHONE_CONTEXT_PATTERN = re.compile(
    r"call|\bt[eé]l|phone|fax|m[oó][bv]il|\bcell|handy|\bruf|\bappel|\bllam",
    re.IGNORECASE,
)
_PREFIXED_KEY_PATTERN = re.compile(
    r"(?:[a-z]{2,8}[_-]){1,2}(?=.*[a-z])(?=.*[A-Z])[\w-]{20,}"
)
_BARE_SPACE_PATTERN = re.compile(
    r"(?i)(?<![@)\]}])(?<! at)(?<! dot) (?![@(\[{]|at |dot )"
)
_SYMBOL_AT_PATTERN = re.compile(
    r"\w ?(?:@|[(\[{]at[)\]}]) ?\w.*(?:\.|dot\W*)[a-z]{2,6}$", re.IGNORECASE
)
_SPELT_AT_PATTERN = re.compile(
    r"\w at [\w.-]+\W+dot\W+\w|\w[._]\w+ at [\w-]+\.[a-z]", re.IGNORECASE
)


def snap_to_word_boundaries(spans: Sequence[Span], text: str) -> Iterator[Span]:
    """Expand spans, given in ascending order, to word boundaries, skipping any that overlap an earlier span.

    Titles are stripped from names, and email spans are split at each space that is not next to an "at" or a "dot".
    """
    prev_end = 0
    for kind, start, end in spans:
        if start < prev_end:
            continue
        while start > prev_end and text[start - 1 : start + 1].isalnum():
            start -= 1
        while end < len(text) and text[end - 1 : end + 1].isalnum():
            end += 1
        prev_end = end
        if kind == "name" and (title := _TITLE_PATTERN.match(text, start, end)):
            start = title.end()
        for space in (
            _BARE_SPACE_PATTERN.finditer(text, start, end) if kind == "email" else ()
        ):
            yield Span(kind, start, space.start())
            start = space.end()
        yield Span(kind, start, end)


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def is_plausible(span: Span, text: str) -> bool:
    """Return whether a tagged value, in any format, passes the rules for its kind. Kinds without rules always pass."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    n_digits = len(extract_digits(value))
    match span.kind:
        case "card":
            n_masked = sum(map(value.count, "*xX"))
            return is_card(value) or (
                min(n_masked, n_digits) >= 4 and 13 <= n_digits + n_masked <= 19
            )
        case "ip":
            return _is_ipv6(value) or (value.count(".") == 3 and is_dotted_quad(value))
        case "phone":
            return 9 <= n_digits <= 15 and (
                not value.isdigit() or bool(_PHONE_CONTEXT_PATTERN.search(left_context))
            )
        case "email":
            return len(value) <= 320 and bool(
                _SYMBOL_AT_PATTERN.search(value) or _SPELT_AT_PATTERN.search(value)
            )
        case "secret":
            is_complex = len(value) >= 16 or (len(value) >= 6 and not value.isalpha())
            is_non_word = not (
                value.isalpha() and value[1:] in (value[1:].lower(), value[1:].upper())
            )
            return (
                is_complex
                and is_non_word
                and bool(
                    _SECRET_CONTEXT_PATTERN.search(left_context)
                    or _PREFIXED_KEY_PATTERN.fullmatch(value)
                )
            )
        case "name":
            return re.split(r"\W", value)[0] in GIVEN_NAMES or bool(
                value[0].isupper() and _NAME_CONTEXT_PATTERN.search(left_context)
            )
        case "address":
            return n_digits > 0 and bool(_STREET_PATTERN.search(value))
    return True
