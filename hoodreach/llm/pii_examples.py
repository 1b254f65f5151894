"""Generate labelled training examples for the PII tagger from an unlabelled corpus.

Corpus snippets provide the context, and the regex patterns label any PII they already contain.
Random values are then inserted into the context: PII in formats the patterns miss, and hard
negatives such as dates, prices and version numbers. All inserted values are synthetic.
"""

import re
from collections.abc import Sequence
from itertools import product
from random import Random
from string import (
    ascii_letters,
    ascii_lowercase,
    ascii_uppercase,
    digits,
    hexdigits,
    punctuation,
)

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodreach.llm.corpus import text_or_empty
from hoodreach.llm.pii_patterns import Span, pattern_spans
from hoodreach.llm.pii_rules import (
    GIVEN_NAMES,
    NAME_LABELS,
    STREET_SUFFIXES,
    STREET_PREFIXES,
    COMPOUND_STREET_SUFFIXES,
    TITLES,
)
from hoodreach.llm.tagger import Example

SAMPLE_DOCUMENTS = 2000
N_EXAMPLES = 40_000

_SNIPPET_CHARS = 240
_EXAMPLE_CHARS = 72
_BRACKETS = ((" (", ") "), (" <", "> "), (' "', '" '), (" '", "' "))

# Template syntax: 9 is a digit, O a number up to 255, X a hex digit, W a word, N a capitalised word,
# T a top-level domain, U an uppercase letter, A a letter or digit and P a punctuation mark. H, K and B are long
# hex, alphanumeric and base64 tokens. <one|other> picks one alternative. Everything else is a literal.
_TEMPLATE_CHARSETS = {
    "9": digits,
    "X": hexdigits[:16],
    "U": ascii_uppercase,
    "A": ascii_letters + digits,
    "P": punctuation,
}
_LONG_TOKEN_CHARSETS = {
    "H": (hexdigits[:16], hexdigits[:16], hexdigits[:16].upper()),
    "K": (
        ascii_letters + digits,
        ascii_letters + digits,
        ascii_uppercase + digits,
        ascii_lowercase + digits,
    ),
    "B": (ascii_letters + digits + "+/", ascii_letters + digits + "-_"),
}
_TOP_LEVEL_DOMAINS = (
    "com",
    "com",
    "org",
    "org",
    "net",
    "edu",
    "gov",
    "de",
    "fr",
    "es",
    "ca",
    "uk",
    "io",
    "info",
)

# Letters weighted by approximate frequency, for generating pronounceable words, plus some real short words.
_CONSONANTS = "bccddffgghhjkllllmmmnnnnppqrrrrssssttttvwxzß"
_VOWELS = "aaaaeeeeeiiiooouuyé"
_SHORT_WORDS = "a an and as at at at by de der for from in is it la me of on or the to und was we with".split()


def _choice_template(words: Sequence[str]) -> str:
    return f"<{'|'.join(words)}>"


def _combine_templates(*parts: Sequence[str]) -> list[str]:
    return list(map("".join, product(*parts)))


_MAILBOX_TEMPLATES = (
    "W",
    "W",
    "W.W",
    "W.W",
    "W.99",
    "W_W9",
    "N.N",
    "W+W",
    "W-W",
    "W9999",
)
_AT = "< [at] |[at]| (at) |(at)| {at} | at | at | AT | @ >"
_DOT = "< [dot] |[dot]| (dot) |(dot)| dot | dot | DOT >"
_NUMBERS, _FLAT = (
    "9",
    "99",
    "999",
    "9999",
    "99U",
), "<, |, | ><Apt |Apt. |Suite |Unit |Flat |#>O"
_FULL_NAME_TEMPLATES = (
    "N N",
    "N N",
    "N N",
    "N N N",
    "N U. N",
    "N N-N",
    "N-N N",
    "N <de|van|von|del> N",
    "N <O'|Mc>N",
)
_KEY_TEMPLATES = (
    "H",
    "H",
    "K",
    "B",
    "B<=|==>",
    "W<_|->K",
    "W<_|->W<_|->K",
    "XXXXXXXX-XXXX-XXXX-XXXX-XXXXXXXXXXXX",
)
_ASSIGNMENT_TEMPLATE = """< = "| = '|="|: "|": "|=|: | = |: | is >"""
_PASSWORD_LABEL_TEMPLATE = "<password|password|Password|PASSWORD|passwd|pwd|Passwort|mot de passe|contraseña|secret>"

# Each entry is (PII kind, prefix templates, value templates). With no prefixes, the value may follow any text.
_PII_TEMPLATES = (
    (
        "email",
        (),
        _combine_templates(_MAILBOX_TEMPLATES, ("@W.T", "@W9.W.T", "@W-W.T", "@W.W.T")),
    ),
    (
        "email",
        (),
        _combine_templates(
            (*_MAILBOX_TEMPLATES, f"W{_DOT}W"),
            (_AT,),
            (f"W{_DOT}T", f"W{_DOT}T", f"W{_DOT}W{_DOT}T", "W.T"),
        ),
    ),
    (
        "email",
        (),
        _combine_templates(
            _MAILBOX_TEMPLATES,
            (" at W dot T", " at W dot T", " @ W.T", "< [at] |(at)>W.T"),
        ),
    ),
    ("ip", (), ("O.O.O.O", "O.O.O.O", "O[.]O[.]O[.]O", "O.O.O[.]O", "O(.)O(.)O(.)O")),
    (
        "ip",
        (),
        _combine_templates(
            ("2XXX:XXX", "XXXX:XXXX:X", "fe80"),
            ("::X", "::XXXX:XX", ":XXXX" * 6, ":0:XX" * 3),
        ),
    ),
    (
        "card",
        (),
        (
            "9" * 16,
            "9" * 15,
            *(separator.join(["9999"] * 4) for separator in " -."),
            "9999 999999 99999",
        ),
    ),
    (
        "card",
        (),
        _combine_templates(
            ("9999", "9999", "****"),
            (" **** **** 9999", "-****-****-9999", " xxxx xxxx 9999"),
        ),
    ),
    (
        "phone",
        (),
        _combine_templates(
            ("", "", "+9 ", "9-"),
            ("(999) 999< |->9999", "999-999-9999", "999.999.9999", "999 999 9999"),
        ),
    ),
    (
        "phone",
        (),
        _combine_templates(
            ("0", "0", "+99 "),
            ("9 99 99 99 99", "99 9999 9999", "999</| |->9999999", "9.99.99.99.99"),
        ),
    ),
    (
        "phone",
        (),
        (
            "9" * 10,
            "<+|>" + "9" * 11,
            "999 99 99 99",
            "999 999 999",
            "(099) 9999 9999",
            "09999 999999",
        ),
    ),
    ("secret", (), _KEY_TEMPLATES),
    (
        "secret",
        (
            *_combine_templates(
                ("<token|key|Key|secret>", "W_W", "UUUUU_UUUU", "W<Key|Token>"),
                (_ASSIGNMENT_TEMPLATE,),
            ),
            "<Bearer >",
        ),
        _KEY_TEMPLATES,
    ),
    (
        "secret",
        (_PASSWORD_LABEL_TEMPLATE + _ASSIGNMENT_TEMPLATE,),
        ("W99", "N9999P", "W9W9", "NP9N", "AAAAAAAA9", "AAAPAAA9AP", "W-W-99", "W_N9"),
    ),
    ("name", (), _FULL_NAME_TEMPLATES),
    ("name", (), (f"{_choice_template(sorted(GIVEN_NAMES))} N",)),
    ("name", (f"{_choice_template(TITLES)}<. | >",), ("N",) * 6 + _FULL_NAME_TEMPLATES),
    (
        "name",
        (
            f"{_choice_template(TITLES[:5])}<. | >",
            f"{_choice_template(NAME_LABELS)}< | |\n>",
        ),
        ("N",) * 3 + _FULL_NAME_TEMPLATES,
    ),
    (
        "address",
        (),
        _combine_templates(
            _NUMBERS,
            (" N ", " N ", " N N ", " 9th "),
            (_choice_template(STREET_SUFFIXES),),
            ("", "", "", _FLAT),
        ),
    ),
    (
        "address",
        (),
        _combine_templates(
            ("N", "N", "N-N", "Ner "),
            (_choice_template(COMPOUND_STREET_SUFFIXES),),
            (" 9", " 99", " O", " 99<a|b>"),
        ),
    ),
    (
        "address",
        (),
        _combine_templates(
            ("O<, | | >",),
            (_choice_template(STREET_PREFIXES[:6]),),
            (" <de la|du|des|de> N", " N", " N< |->N"),
        ),
    ),
    (
        "address",
        (),
        _combine_templates(
            (_choice_template(STREET_PREFIXES[6:]).title(),),
            (" N", " <de|del|de la> N", " N N"),
            ("<, | >O",),
        ),
    ),
)
_NON_PII_TEMPLATES = (
    "O",
    "9.",
    "9999",
    "99999",
    "9999999",
    "9.9.",
    "9.99",
    "v9.9.99",
    "O.O",
    "9.999999",
    "99%",
    "$99.99",
    "9,999,999",
    "9999-99-99",
    "99/99/9999",
    "99.99.9999",
    "99:99",
    "99:99:99",
    "9999-9999",
    "O-O",
    "(9999)",
    "[O]",
    "O, O, O",
    "O + O = O",
    "O O",
    "@W",
    "#W",
    "W.T",
    "www.W.T",
    "https://W.T/W/9999",
    "W.W",
    "W (W) W",
    "W [W] W",
    "W: W",
    "W_W",
    "UU-9999",
    "UU UU-UU 9.9",
    "W9",
    "WWW",
    "NWW",
    'W = "W"',
    "W=O",
    "W at W",
    "W at 99:99",
    "N",
    "N, N",
    "N. N",
    "N: N W",
    "O W",
    "O W W N",
    "N O",
    "WPPP WPPP",
    "W P W P W",
    "WP",
    "UUUU!! UUUUUU!!",
    "W*** W### W%%%",
    "W$$$ W&&&",
)
_NON_PII_FRACTION = 0.25


def sample_snippets(
    documents: DataFrame, sample_size: int = SAMPLE_DOCUMENTS
) -> list[str]:
    """Return one snippet from each of at most ``sample_size`` documents, sampled deterministically by text hash."""
    text_hash = F.xxhash64(text_or_empty())
    start = (
        F.pmod(
            F.shiftright(text_hash, 32),
            F.greatest(F.length(text_or_empty()) - _SNIPPET_CHARS // 2, F.lit(1)),
        )
        + 1
    )
    sampled = documents.filter(
        F.pmod(text_hash, max(documents.count(), 1)) < sample_size
    )
    snippets = sampled.select(
        text_hash.alias("luck"),
        F.substring(text_or_empty(), start, _SNIPPET_CHARS).alias("snippet"),
    )
    return [
        row.snippet
        for row in snippets.distinct()
        .orderBy("luck", "snippet")
        .limit(sample_size)
        .collect()
    ]


def _word(rng: Random) -> str:
    syllables = "".join(
        rng.choices(
            ("cv", "cv", "cvc", "cvc", "vc", "cvvc", "ccvc"), k=rng.choice((1, 2, 2, 3))
        )
    )
    return "".join(
        rng.choice(_VOWELS if letter_type == "v" else _CONSONANTS)
        for letter_type in syllables
    )


def _filled(template: str, rng: Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        match symbol := placeholder[0]:
            case "W":
                return _word(rng)
            case "N":
                return rng.choice(ascii_uppercase) + _word(rng)[1:]
            case "O":
                return str(rng.randint(0, rng.choice((9, 99, 255, 255))))
            case "T":
                return rng.choice(_TOP_LEVEL_DOMAINS)
            case "H" | "K" | "B":
                return "".join(
                    rng.choices(
                        rng.choice(_LONG_TOKEN_CHARSETS[symbol]), k=rng.randint(16, 48)
                    )
                )
        return rng.choice(_TEMPLATE_CHARSETS.get(symbol) or symbol[1:-1].split("|"))

    return re.sub("<[^>]*>|[9OXWNTUAPHKB]", expand_placeholder, template)


def _generate_example(context: str, rng: Random) -> Example:
    kind, prefix_templates, value_templates = (
        (None, (), _NON_PII_TEMPLATES)
        if rng.random() < _NON_PII_FRACTION
        else rng.choice(_PII_TEMPLATES)
    )
    value = _filled(rng.choice(value_templates), rng)
    prefix = rng.choice((" ", " ", " ", " ", "\n", ": ", ", "))
    suffix = rng.choice((" ", " ", " ", " ", "\n", ", ", ". ", ".\n", "; "))
    if prefix_templates:
        prefix += _filled(rng.choice(prefix_templates), rng)
        suffix = prefix[-1] + suffix if prefix[-1] in "'\"" else suffix
    elif rng.random() < 0.2:
        prefix, suffix = rng.choice(_BRACKETS)
    insert_pos = rng.choice(
        [0, *(space.start() for space in re.finditer(r"(?<=[a-z]) (?=[a-z])", context))]
    )
    remaining_chars = max(_EXAMPLE_CHARS - len(prefix + value), 0)
    before = (
        context[max(insert_pos - rng.randint(0, remaining_chars), 0) : insert_pos]
        + prefix
    )
    before = before if rng.random() < 0.93 else prefix.lstrip(":, \n")
    n_after = (
        max(_EXAMPLE_CHARS - len(before + value), 1)
        if rng.random() < 0.9
        else rng.randint(0, 1)
    )
    after = (suffix + context[insert_pos:].lstrip())[:n_after]
    return Example(
        before + value + after,
        [Span(kind, len(before), len(before) + len(value))] if kind else [],
    )


def _generate_filler_text(rng: Random) -> str:
    def build_sentence_template() -> str:
        weights = {
            "W": 20,
            _choice_template(_SHORT_WORDS): 16,
            "W,": 2,
            "W N W": 2,
            "W-W": 1,
        }
        templates = rng.choices(
            list(weights), list(weights.values()), k=rng.randint(3, 9)
        )
        return (
            f"{rng.choice(['N'] * 9 + ['N-W'])} {' '.join(templates)} W<. |. |.\n|? >"
        )

    return _filled("".join(build_sentence_template() for _ in range(4)), rng)


def build_labelled_examples(
    snippets: Sequence[str], n_examples: int = N_EXAMPLES, seed: int = 0
) -> list[Example]:
    """Return the regex-labelled snippets plus ``n_examples`` short texts that each contain one synthetic value."""
    rng = Random(seed)
    corpus_examples = [Example(snippet, pattern_spans(snippet)) for snippet in snippets]
    contexts = [text for text, spans in corpus_examples if text and not spans]
    # Add neutral filler text so the model does not overfit to one corpus's language and can be trained without a corpus.
    contexts += [_generate_filler_text(rng) for _ in range(len(contexts) // 2 + 1000)]
    return corpus_examples + [
        _generate_example(rng.choice(contexts), rng) for _ in range(n_examples)
    ]
