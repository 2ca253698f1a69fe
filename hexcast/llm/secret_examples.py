"""Synthetic training examples for the secret tagger, generated by rule because real credentials are never labelled."""

import random
import string
from collections.abc import Iterator, Sequence

_ALNUM = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# Publicly documented access token prefixes.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "npm_",
    "hf_",
)
# Config key names for credentials and for non-secret settings.
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "client_secret",
    "secret_key",
    "token",
    "auth_token",
    "access_key",
    "api_key",
    "apikey",
    "private_key",
    "db_pass",
    "credentials",
)
_NON_SECRET_NAMES = (
    "name",
    "user",
    "host",
    "path",
    "version",
    "title",
    "email",
    "url",
    "id",
    "date",
    "mode",
    "class",
)
_ASSIGNMENT_TEMPLATES = (
    "{}=\0",
    "{} = \0",
    "{}: \0",
    '{}="\0"',
    '{} = "\0"',
    "{} = '\0'",
    '"{}": "\0",',
    "--{} \0",
)
_CONTEXT_TEMPLATES = (
    "Authorization: Bearer \0",
    "Authorization: Basic \0",
    "postgres://{}:\0@db.example.com/main",
    "the password is \0",
)
_FILLER_TEXTS = (
    "the password and the token of a user are kept secret",
    "Please change your password regularly, and never share a key with anyone.",
    "This program is distributed under the GNU GPL (version 2.1) or CC BY-SA 3.0.",
    "internationalization Donaudampfschifffahrt WARNING!! README && configuration ### documentation",
)
# Starting code points of scripts that may be missing from the corpus sample: Greek, Cyrillic, Arabic and Han.
_OTHER_ALPHABETS = (0x3B1, 0x430, 0x627, 0x4E00)

Example = tuple[str, list[tuple[int, int]]]


class ExampleGenerator:
    """Generates short texts that embed credentials and non-secret lookalikes (hard negatives) in background text."""

    def __init__(self, background_texts: Sequence[str], seed: int):
        self._lines = [
            words
            for line in (*background_texts, *_FILLER_TEXTS)
            if (words := line.split())
        ]
        self._chance = random.Random(seed)
        self._alphabets = [
            "".join(map(chr, range(start, start + 20)))
            for start in (ord("a"), *_OTHER_ALPHABETS)
        ]

    def files(self, count: int) -> Iterator[Example]:
        """Yield `count` (text, secret spans) examples: prose, and config files with one value per line."""
        for _ in range(count):
            max_words = self._chance.choice((0, 6, 30))
            text, spans = "", []
            for _ in range(self._chance.randint(1, 4)):
                prefix, secret, suffix = self._insert()
                text += f"{self._words(max_words)} {prefix}".lstrip()
                if secret:
                    spans.append((len(text), len(text) + len(secret)))
                text += f"{secret}{suffix} {self._words(max_words)}\n"
            yield text, spans

    def _insert(self) -> tuple[str, str, str]:
        """Return a (prefix, secret, suffix) snippet. The secret is empty for negative examples."""
        choice = self._chance.choice
        rand_value = self._chance.random()
        apply_case = choice((str.lower, str.lower, str.upper, str.title))
        standalone_template = choice(("\0", "\0", "\0", "\0.", "\0,", "(\0)", '"\0"'))
        if rand_value < 0.25:
            template = choice(_ASSIGNMENT_TEMPLATES).format(
                apply_case(choice(_SECRET_NAMES))
            )
            secret = choice((self._token, self._password))()
        elif rand_value < 0.30:
            template = choice(_CONTEXT_TEMPLATES).format(self._word())
            secret = choice((self._token, self._password))()
        elif rand_value < 0.50:
            template = choice(
                (
                    standalone_template,
                    choice(_ASSIGNMENT_TEMPLATES).format(apply_case(self._word())),
                )
            )
            secret = self._token()
        else:
            name = choice((choice(_NON_SECRET_NAMES), self._word()))
            template = (
                choice(_ASSIGNMENT_TEMPLATES).format(apply_case(name))
                if rand_value < 0.65
                else standalone_template
            )
            return template.replace("\0", self._harmless()), "", ""
        prefix, suffix = template.split("\0")
        return prefix, secret, suffix

    def _token(self) -> str:
        choice = self._chance.choice
        random_string = self._random
        return choice(
            (
                lambda: choice(_TOKEN_PREFIXES) + random_string(_ALNUM, 20, 48),
                lambda: f"{choice(_TOKEN_PREFIXES)}{random_string(string.digits, 10, 13)}-{random_string(_ALNUM, 24, 32)}",
                lambda: choice(("AKIA", "ASIA"))
                + random_string(string.ascii_uppercase + "234567", 16, 16),
                lambda: random_string(choice((_HEX, _HEX.upper())), 32, 64),
                lambda: random_string(_ALNUM, 24, 64),
                lambda: random_string(_ALNUM + "+/", 32, 64) + choice(("", "=", "==")),
                lambda: "eyJ"
                + ".".join(random_string(_ALNUM + "-_", 20, 44) for _ in range(3)),
            )
        )()

    def _password(self) -> str:
        choice = self._chance.choice
        random_string = self._random
        return choice(
            (
                lambda: random_string(_ALNUM, 8, 20),
                lambda: random_string(_HEX, 12, 24),
                lambda: random_string(_ALNUM, 3, 8)
                + choice("!#$%&*_-")
                + random_string(_ALNUM, 4, 8),
                lambda: self._word().title()
                + self._word()
                + random_string(string.digits, 2, 4),
            )
        )()

    def _harmless(self) -> str:
        choice = self._chance.choice
        word = self._word
        randint = self._chance.randint
        return choice(
            (
                lambda: choice(_FILLER_TEXTS),
                lambda: choice((str.lower, str.upper, str.title))(
                    "".join(word() for _ in range(randint(1, 5)))
                ),
                lambda: word() + "".join(word().title() for _ in range(randint(1, 4))),
                lambda: word() + word().title() + str(randint(0, 64)) + word().title(),
                lambda: self._random(_ALNUM, 4, 12),
                lambda: choice("_-.").join(word() for _ in range(randint(2, 4))),
                lambda: f"{word()}.{randint(1, 99)}@{word()}{randint(0, 9)}.example.com",
                lambda: f"https://{word()}.example.org/{word()}/{randint(1, 99_999)}?page={randint(1, 9)}",
                lambda: f"/usr/{word()}/{word()}_{randint(1, 2030)}.txt",
                lambda: ".".join(str(randint(0, 255)) for _ in range(randint(2, 4))),
                lambda: f"+{randint(1, 49)} ({randint(200, 999)}) 555-{randint(1000, 9999)}",
                lambda: f"{randint(1990, 2030)}-{randint(1, 12):02}-{randint(1, 28):02}T{randint(0, 23):02}:00:00Z",
                lambda: "-".join(
                    self._random(_HEX, size, size) for size in (8, 4, 4, 4, 12)
                ),
                lambda: self._random(string.digits, 1, 19),
            )
        )()

    def _random(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._chance.choices(
                alphabet, k=self._chance.randint(min_length, max_length)
            )
        )

    def _word(self) -> str:
        word = self._chance.choice(self._chance.choice(self._lines))
        return "".join(filter(str.isalpha, word)).lower() or "item"

    def _words(self, max_words: int) -> str:
        """Return a corpus excerpt, or occasionally random words so the tagger does not learn to flag unknown words."""
        line = self._chance.choice(self._lines)
        if self._chance.random() < 0.25:
            alphabet = self._chance.choice(self._alphabets) + self._chance.choice(
                ("", string.ascii_lowercase * 4)
            )
            line = [
                self._random(alphabet, 1, 24)
                + self._chance.choice(["", "", "", "", ".", ","])
                for _ in range(20)
            ]
        start = self._chance.randrange(len(line))
        return " ".join(line[start : start + self._chance.randint(0, max_words)])
