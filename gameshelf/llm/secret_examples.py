"""Generate training data for the secret tagger. Real credentials must not be collected, so all examples are synthetic.

Secrets are embedded in config, code and prose, alongside hard negatives that look similar but are not sensitive:
checksums, ids, placeholders, benign mentions, and the identifiers, escapes and format strings of ordinary code.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from random import Random
from string import ascii_letters, ascii_uppercase, digits

from gameshelf.llm.secret_features import FILE_KINDS


@dataclass(frozen=True)
class Example:
    """A training text with its secret spans, as (start, end) code point offsets, and an optional file path."""

    text: str
    spans: tuple[tuple[int, int], ...] = ()
    path: str | None = None


_SECRET_NAMES = (
    "password",
    "db password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "secret",
    "client secret",
    "secret key",
    "token",
    "access token",
    "auth token",
    "api key",
    "apikey",
    "private key",
    "access key",
    "credentials",
    "auth",
)
_NON_SECRET_NAMES = (
    "commit",
    "revision",
    "sha1",
    "sha256",
    "md5",
    "checksum",
    "digest",
    "hash",
    "etag",
    "request id",
    "uuid",
    "trace",
    "build",
    "version",
    "name",
    "host",
    "user",
    "region",
    "color",
    "image",
    "file",
    "title",
    "port",
    "timeout",
)
_ASSIGNMENT_TEMPLATES = (
    '{} = "\0"',
    "{} = '\0'",
    "{}=\0",
    "{} = \0",
    "{}: \0",
    '"{}": "\0",',
    'export {}="\0"',
    'const {} = "\0";',
    "--{}=\0",
    "connect({}='\0')",
    "https://example.com/v1?{}=\0&page=2",
    "'{}' => '\0',",
)
_LEAK_TEMPLATES = (
    "Authorization: Bearer \0",
    "Authorization: Basic \0",
    "postgres://admin:\0@db.example.com/main",
    "the password is \0",
    "use the key \0 to sign in",
    "my token is \0",
    "log in with password \0",
)
_PLACEHOLDERS = (
    "${SECRET}",
    "$TOKEN",
    "<your key>",
    "None",
    "null",
    "true",
    "",
    "********",
    "env.get(name)",
    "required",
)
_BENIGN_MENTIONS = (
    "the password is too short",
    "a token is a unit of text",
    "the key to success",
    "keep it secret from everyone",
    "enter your password below",
    "the bearer of news",
    "fixed in commit \0",
    "the checksum is \0",
    "see request \0",
)
# Code templates. Each null character is a placeholder for an identifier or a literal.
_STATEMENT_TEMPLATES = (
    "\0 = \0",
    "\0 = \0(\0, \0)",
    "\0.\0(\0)",
    "return \0 % (\0, \0)",
    "if \0 == \0:",
    "def \0(self, \0=\0):",
    "class \0(\0):",
    "from \0 import \0",
    "raise \0(\0)",
    "for key, token in \0:",
    "\0[\0] += \0*\0",
    "[\0, \0, \0]",
    "\0: \0,",
    "\0,",
    "\0",
    "\0  # \0",
    "@\0",
    "# see \0 and \0",
    "call it with \0",
    "key = \0",
)
_STRING_PARTS = (
    "%s",
    "%r",
    "%02d",
    "%04X",
    "%5.2f",
    "%Y-%m-%dT%H",
    "{0!r}",
    "{:08b}",
    "\\n",
    "\\r\\n",
    "\\033",
    "\\d+",
    "\\s*",
    "[A-Za-z0-9_]",
    "(?P<a>.*)",
    "utf-8",
    "ISO-8859-1",
    "float64",
    "-",
    ":",
    ".",
    "/",
    " ",
)
# Token prefixes used by well-known services.
_VENDOR_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "sk-proj-",
    "xoxb-",
    "xoxp-",
    "AIza",
    "npm_",
    "pypi-",
)
_COMMON_WORDS = "the of and to in is that it for with as was on be by this are from der die und le la de les el que y"
_ASCII_SYLLABLES = "an ber ca de el fi go ha in jo ka li mo ne or pa qua ri st th un ve wa ex ing tion ment".split()
_SYLLABLES = [*_ASCII_SYLLABLES, *"éüñç"]

_HEX = "0123456789abcdef"
_ALPHANUMERIC = ascii_letters + digits


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield ``count`` short examples across all file types. Output is deterministic for a given seed."""
    draw = Random(seed)
    for _ in range(count):
        extensions = draw.choice([*FILE_KINDS, None, None, None])
        text, spans = "", []
        for _ in range(draw.randint(1, 3)):
            if extensions is None or draw.random() < 0.2:
                text += _random_sentence(draw) + draw.choice(" \n")
            if extensions == FILE_KINDS[1] or draw.random() < 0.2:
                text += "".join(
                    _random_statement(draw) + "\n" for _ in range(draw.randint(1, 3))
                )
            is_secret = draw.random() < (0.25 if extensions == FILE_KINDS[-1] else 0.5)
            template, value = (
                _random_positive_example(draw)
                if is_secret
                else _random_negative_example(draw)
            )
            if is_secret:
                start = len(text) + template.index("\0")
                spans.append((start, start + len(value)))
            text += template.replace("\0", value) + (
                "\n" if extensions else draw.choice(["\n", " ", " ", ". ", ", "])
            )
        text += (
            _random_sentence(draw) if extensions is None and draw.random() < 0.7 else ""
        )
        path = (
            f"file{draw.choice(extensions)}"
            if extensions and draw.random() < 0.7
            else None
        )
        yield Example(
            text.rstrip() if draw.random() < 0.5 else text, tuple(spans), path
        )


def _random_positive_example(draw: Random) -> tuple[str, str]:
    """Return a (template, secret) pair. A null character marks the secret's position in the template."""
    roll = draw.random()
    if roll < 0.04:
        body = "\n".join(
            _random_string(draw, _ALPHANUMERIC + "+/", 64, 64)
            for _ in range(draw.randint(1, 5))
        )
        return "-----BEGIN PRIVATE KEY-----\n\0\n-----END PRIVATE KEY-----", body
    if roll < 0.22:
        return "\0", _random_vendor_token(draw)
    value = draw.choice(
        [
            _random_vendor_token,
            _random_key,
            _random_key,
            _random_password,
            _random_password,
        ]
    )(draw)
    return (
        draw.choice(_LEAK_TEMPLATES)
        if roll < 0.42
        else _random_assignment(draw, _SECRET_NAMES)
    ), value


def _random_negative_example(draw: Random) -> tuple[str, str]:
    roll = draw.random()
    if roll < 0.45:
        return _random_assignment(draw, _NON_SECRET_NAMES), draw.choice(
            [_random_key, _random_key, _random_non_secret_value, _random_word]
        )(draw)
    if roll < 0.6:
        return _random_assignment(draw, _SECRET_NAMES), draw.choice(_PLACEHOLDERS)
    if roll < 0.66:
        return (
            f"{draw.choice(_SECRET_NAMES).replace(' ', '_')} = \0",
            _random_identifier(draw) + draw.choice(["()", "[0]"]),
        )
    if roll < 0.82:
        return draw.choice(_BENIGN_MENTIONS), _random_string(draw, _HEX, 7, 64)
    return "\0", _random_non_secret_value(draw)


def _random_assignment(draw: Random, names: tuple[str, ...]) -> str:
    first, *rest = words = draw.choice(names).split()
    case_variants = [
        "_".join(words),
        "_".join(words).upper(),
        "-".join(words),
        first + "".join(map(str.title, rest)),
    ]
    return draw.choice(_ASSIGNMENT_TEMPLATES).format(draw.choice(case_variants))


def _random_statement(draw: Random) -> str:
    first, *rest = draw.choice(_STATEMENT_TEMPLATES).split("\0")
    return first + "".join(
        draw.choice([_random_identifier, _random_identifier, _random_literal])(draw)
        + part
        for part in rest
    )


def _random_identifier(draw: Random) -> str:
    """Generate an identifier in a common case style, occasionally as a dotted name."""
    words = [
        "".join(draw.choices(_ASCII_SYLLABLES, k=draw.randint(1, 3)))
        for _ in range(draw.randint(1, 4))
    ]
    words[draw.randrange(len(words))] += draw.choice([*[""] * 12, "1", "2", "32", "64"])
    snake = "_".join(words)
    camel = "".join(map(str.title, words))
    name = draw.choice([snake, snake.upper(), camel, camel[0].lower() + camel[1:]])
    return f"{_random_identifier(draw)}.{name}" if draw.random() < 0.25 else name


def _random_literal(draw: Random) -> str:
    """Generate a number, or a string literal of escapes, format specifiers, regex parts, an identifier or a URL."""
    roll = draw.random()
    quote = draw.choice("'\"")
    hex_digits = draw.choice([_HEX, _HEX.upper()])
    if roll < 0.25:
        return draw.choice(
            [
                "0x" + _random_string(draw, hex_digits, 2, 8),
                str(draw.randrange(9999)),
                f"{draw.random():.3e}",
            ]
        )
    if roll < 0.55:
        escapes = draw.choices(
            [("\\x", 2), ("\\u", 4), ("\\U000", 5)], k=draw.randint(1, 3)
        )
        return (
            quote
            + "".join(
                prefix + _random_string(draw, hex_digits, n_digits, n_digits)
                for prefix, n_digits in escapes
            )
            + quote
        )
    if roll < 0.8:
        return (
            quote + "".join(draw.choices(_STRING_PARTS, k=draw.randint(1, 4))) + quote
        )
    return (
        quote
        + draw.choice(["", "", "https://example.org/docs/"])
        + _random_identifier(draw)
        + quote
    )


def _random_string(
    draw: Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(draw.choices(alphabet, k=draw.randint(min_length, max_length)))


def _random_key(draw: Random) -> str:
    alphabet = draw.choice(
        [
            _HEX,
            _HEX,
            _HEX.upper(),
            _ALPHANUMERIC,
            _ALPHANUMERIC + "-_",
            _ALPHANUMERIC + "+/",
        ]
    )
    return _random_string(draw, alphabet, 16, 64) + (
        "=" * draw.randint(0, 2) if "+" in alphabet else ""
    )


def _random_vendor_token(draw: Random) -> str:
    roll = draw.random()
    if roll < 0.2:
        return draw.choice(["AKIA", "ASIA"]) + _random_string(
            draw, ascii_uppercase + "234567", 16, 16
        )
    if roll < 0.35:
        return ".".join(
            prefix + _random_string(draw, _ALPHANUMERIC + "-_", 20, 60)
            for prefix in ("eyJh", "eyJz", "")
        )
    return draw.choice(_VENDOR_PREFIXES) + _random_string(draw, _ALPHANUMERIC, 20, 44)


def _random_password(draw: Random) -> str:
    def generate_part() -> str:
        word = _random_word(draw)
        leetspeak = word.title().translate(str.maketrans("aeio", "4310")) + draw.choice(
            digits
        )
        return draw.choice(
            [
                leetspeak,
                word + _random_string(draw, digits, 1, 4),
                _random_string(draw, _ALPHANUMERIC, 6, 14),
            ]
        )

    return generate_part() + "".join(
        draw.choice("!#$%*@") + generate_part()
        for _ in range(draw.choice([0, 0, 1, 2]))
    )


def _random_non_secret_value(draw: Random) -> str:
    """Generate a non-secret with digits: a number, IP address, date, version, phone number, time, UUID or email."""
    template = draw.choice(
        [
            "9" * draw.randint(1, 19),
            "199.99.9.199",
            "2099-09-19",
            "v9.99.9",
            "+9 (999) 999-9999",
            "19:59",
            "########-####-####-####-############",
            f"{_random_word(draw)}.99@{_random_word(draw)}9.example.com",
        ]
    )
    return "".join(
        draw.choice({"9": digits, "#": _HEX}.get(char, char)) for char in template
    )


def _random_word(draw: Random) -> str:
    return "".join(
        draw.choices(_SYLLABLES, k=draw.choice([1, 2, 2, 3, 3, 4, 5, 7, 10]))
    )


def _random_sentence(draw: Random) -> str:
    """Generate a sentence of common and synthetic words, occasionally in upper case or with extra punctuation."""
    common_words = _COMMON_WORDS.split()
    words = [
        draw.choice(common_words) if draw.random() < 0.4 else _random_word(draw)
        for _ in range(draw.randint(2, 16))
    ]
    if draw.random() < 0.2:
        words = [
            word
            + draw.choice(["", " "])
            + draw.choice("!?#$%&*|:") * draw.randint(0, 3)
            for word in words
        ]
    sentence = " ".join(
        word + draw.choice([",", *[""] * 8]) for word in words
    ) + draw.choice([".", ""])
    return sentence.upper() if draw.random() < 0.1 else sentence.capitalize()
