"""Synthetic training examples of loosely formatted personal data, for use when no labelled data is available."""

import random
import re
import string

from strayfinder.llm.personal_data.crf import Example
from strayfinder.llm.personal_data.patterns import Span
from strayfinder.llm.personal_data.segments import TITLES

# Template syntax: # is a random digit, <...> is a placeholder, and text before | is context outside the entity span.
_ENTITY_TEMPLATES = {
    "account": [
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
        "<country>####################",
        "<country>## #### #### #### #### ##",
        "<account><is>|##########",
    ],
    "host": [
        "<quad>:<quad>:<quad>:<quad>:<quad>:<quad>:<quad>:<quad>",
        "2001:<quad>::<quad>:<quad>",
        "fe80::<quad>",
    ],
    "mailbox": [
        "<user> at <word> dot <domain>",
        "<user> AT <word> DOT <domain>",
        "<user> [at] <word> [dot] <domain>",
        "<user>(at)<word>(dot)<domain>",
        "<user> @ <word>.<domain>",
    ],
    "person": [
        "<title> <name>",
        "<title>. <name>",
        "<title> <name> <name>",
        "<title>. <name> <name>",
    ],
    "secret": ["<secret><is>|<key>", "<secret><is>|<hex>", "Bearer |<key>", "<key_id>"],
    "ssn": [
        "###-##-####",
        "<ssn><is>|###-##-####",
        "<ssn><is>|#########",
        "<ssn><is>|### ## ####",
    ],
    "telephone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "+# (###) ###-####",
        "<call> |(###) ###-####",
        "<call> |###-####",
        "<call> |0## #### ####",
        "<call> |0### #######",
        "<call> |##########",
    ],
}
_NEGATIVE_TEMPLATES = [
    *(
        "#",
        "##",
        "###",
        "####",
        "######",
        "##########",
        "#.#",
        "#.#.#",
        "#.##.###",
        "##%",
        "$#,###.##",
        "#,###,###",
    ),
    *(
        "19##",
        "(20##)",
        "19##-20##",
        "20##-0#-1#",
        "##/##/####",
        "##:##",
        "##:##:##",
        "pages ###-###",
        "# ## ### #",
    ),
    *(
        "version #",
        "Version #.#",
        "<name> #.#",
        "<name> ##",
        "v#.#",
        "ISBN 978-#-###-#####-#",
        "order #########",
    ),
    *(
        "<word>#",
        "###x###",
        "commit <hex>",
        "sha256<is><hex>",
        "<hex>",
        "<word><is><key>",
        "@<word>",
        "the dot <word>",
    ),
    *(
        "<secret> ##",
        "<secret><is><word>",
        "<call> ## <word>",
        "at ## <word>",
        "#x <word>",
    ),
    # The regex patterns already handle these addresses, so the model should ignore them.
    *(
        "<user>@<word>.<domain>",
        "<word>.##@<word>#.<word>.<domain>",
        "1##.##.1##.#",
        "##.1##.##.2##",
    ),
]
_WORDS = {
    "account": ["account", "Account no.", "account number", "IBAN", "Konto"],
    "call": [
        "call",
        "Call",
        "phone",
        "Phone:",
        "tel.",
        "Tel:",
        "mobile",
        "fax",
        "Telefon",
    ],
    "country": ["DE", "FR", "ES", "GB", "NL"],
    "domain": ["com", "org", "net", "edu", "de", "fr", "es", "io"],
    "is": [" ", ": ", "=", " = ", ' = "', '="', ': "', " = '", '": "'],
    "secret": [
        "token",
        "TOKEN",
        "api_key",
        "apikey",
        "secret",
        "password",
        "Password",
        "passwd",
        "access_token",
    ],
    "ssn": ["SSN", "ssn", "social security"],
    "title": TITLES,
}
_COMMON_WORDS = "the of and to in is at for on with my me it was please contact der die und la le de el en que".split()
_CAPITALS_AND_DIGITS = string.ascii_uppercase + string.digits
_FILLER_WORD_COUNTS = [0, 1, 1, 2, 2, 3, 7]
_SEPARATORS = [" "] * 24 + [
    ", ",
    ". ",
    "; ",
    ": ",
    " | ",
    " - ",
    "! ",
    "!! ",
    "? ",
    '" ',
    ' "',
    " (",
    ") ",
    "** ",
    "' ",
]


def generate_synthetic_examples(count: int = 6000, seed: int = 0) -> list[Example]:
    """Generate labelled lines, each with one or two entities or hard negatives among common and random filler words."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> Example:
    line = _generate_filler(rng, rng.choice(_FILLER_WORD_COUNTS))
    spans = []
    for remaining in reversed(range(rng.choice([1, 1, 2]))):
        kind = rng.choice(list(_ENTITY_TEMPLATES)) if rng.random() < 0.6 else None
        prefix, _, template = rng.choice(
            _ENTITY_TEMPLATES.get(kind, _NEGATIVE_TEMPLATES)
        ).rpartition("|")
        line += _fill_template(prefix, rng)
        start = len(line)
        line = line + _fill_template(template, rng)
        if kind:
            spans.append(Span(kind, start, len(line)))
        line += rng.choice(_SEPARATORS) + _generate_filler(
            rng, remaining + rng.choice(_FILLER_WORD_COUNTS)
        )
    return line, spans


def _generate_filler(rng: random.Random, num_words: int) -> str:
    templates = [
        rng.choices([rng.choice(_COMMON_WORDS), "<word>", "<name>"], [2, 2, 1])[0]
        for _ in range(num_words)
    ]
    return "".join(
        _fill_template(template, rng) + rng.choice(_SEPARATORS)
        for template in templates
    )


def _fill_template(template: str, rng: random.Random) -> str:
    return re.sub(
        r"#|<(\w+)>",
        lambda slot: (
            _generate_slot_value(slot[1], rng) if slot[1] else rng.choice(string.digits)
        ),
        template,
    )


def _generate_slot_value(slot_name: str, rng: random.Random) -> str:
    match slot_name:
        case "word":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        case "name":
            return _generate_slot_value("word", rng).title()
        case "user":
            return _fill_template(
                rng.choice(["<word>", "<word>.<word>", "<word>##", "<word>_<word>"]),
                rng,
            )
        case "quad":
            return f"{rng.getrandbits(16):x}"
        case "hex":
            return rng.randbytes(rng.choice([16, 20, 32])).hex()
        case "key_id":
            return "".join(
                rng.choices(string.ascii_uppercase, k=4)
                + rng.choices(_CAPITALS_AND_DIGITS, k=16)
            )
        case "key":
            return "".join(
                rng.choices(string.ascii_letters + string.digits, k=rng.randint(7, 40))
            ) + _fill_template("#", rng)
    return rng.choice(_WORDS[slot_name])
