"""Synthetic training data for the secret tagger. All credentials are randomly generated.

Corpora have no labelled secrets, so synthetic ones are injected into corpus excerpts and small
config files, along with hard negatives: harmless strings that resemble secrets.
"""

import string
from collections.abc import Iterator, Sequence
from random import Random

Span = tuple[int, int]

ALPHANUMERIC = string.ascii_letters + string.digits
HEX_DIGITS = "0123456789abcdef"

# Config field names typically used for keys, passwords and non-secret values.
KEY_NAMES = (
    "access_key",
    "access_token",
    "api_key",
    "apikey",
    "auth",
    "auth_token",
    "client_secret",
    "credential",
    "key",
    "private_key",
    "secret",
    "session_key",
    "signing_key",
    "token",
)
PASSWORD_NAMES = (
    "db_pass",
    "db_password",
    "pass",
    "passphrase",
    "passwd",
    "password",
    "pwd",
)
NON_SECRET_NAMES = (
    "author",
    "build",
    "class",
    "color",
    "contact",
    "created",
    "host",
    "id",
    "level",
    "mode",
    "name",
    "path",
    "port",
    "region",
    "request_id",
    "timeout",
    "url",
    "user",
    "version",
)

# In these templates, @@ is the placeholder for the value.
ASSIGNMENT_TEMPLATES = (
    "{name}=@@",
    "{name} = @@",
    "{name}: @@",
    '{name} = "@@"',
    '{name}="@@"',
    "{name}: '@@'",
    '"{name}": "@@",',
    "--{name} @@",
    "the {name} is @@",
    "my {name} is @@.",
    "<{name}>@@</{name}>",
)
BARE_KEY_TEMPLATES = (
    "@@",
    "@@",
    "@@.",
    "@@,",
    '"@@"',
    "(@@)",
    "Authorization: Bearer @@",
)
CONNECTION_STRING_TEMPLATES = (
    "postgres://{name}:@@@db.example.com/main",
    "https://{name}:@@@example.org",
)
NON_SECRET_TEMPLATES = (
    "{name}",
    "the {name} is required",
    "your {name} is not valid",
    "{name} = None",
    '{name} = ""',
    "{name}: ${{VALUE}}",
    "{name} = <hidden>",
    "{name} = read()",
    "{name}: ********",
)
FALLBACK_PROSE = (
    "The service reads its settings at start, and then it waits for the first request."
)


def generate_training_examples(
    excerpts: Sequence[str], count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` short texts, each with the spans of its injected secrets."""
    generator = _ExampleGenerator(seed)
    for i in range(count):
        if i % 5 == 0:
            yield _join_labelled_parts(
                [generator.insertion() for _ in range(generator.randint(1, 4))], "\n"
            )
            continue
        words = (excerpts[i % len(excerpts)] if excerpts else FALLBACK_PROSE).split(" ")
        parts = [(word, None) for word in words]
        parts.insert(generator.randint(0, len(parts)), generator.insertion())
        yield _join_labelled_parts(parts, " ")


def _join_labelled_parts(
    parts: Sequence[tuple[str, Span | None]], separator: str
) -> tuple[str, list[Span]]:
    spans, offset = [], 0
    for text, span in parts:
        if span:
            spans.append((offset + span[0], offset + span[1]))
        offset += len(text) + len(separator)
    return separator.join(text for text, _ in parts), spans


class _ExampleGenerator(Random):
    def insertion(self) -> tuple[str, Span | None]:
        """Return a random snippet and the span of its secret, or ``None`` if it has no secret."""
        templates, names, make_value, is_secret = self.choices(
            [
                (ASSIGNMENT_TEMPLATES, KEY_NAMES, self.key, True),
                (BARE_KEY_TEMPLATES, KEY_NAMES, self.key, True),
                (ASSIGNMENT_TEMPLATES, PASSWORD_NAMES, self.password, True),
                (CONNECTION_STRING_TEMPLATES, NON_SECRET_NAMES, self.password, True),
                (ASSIGNMENT_TEMPLATES, NON_SECRET_NAMES, self.look_alike, False),
                (BARE_KEY_TEMPLATES[:-1], NON_SECRET_NAMES, self.look_alike, False),
                (NON_SECRET_TEMPLATES, KEY_NAMES + PASSWORD_NAMES, str, False),
            ],
            weights=(4, 3, 3, 1, 4, 6, 2),
        )[0]
        name = self.choice((str.lower, str.lower, str.upper, str.title))(
            self.choice(names)
        )
        prefix, _, suffix = self.choice(templates).format(name=name).partition("@@")
        value = make_value()
        return prefix + value + suffix, (
            (len(prefix), len(prefix + value)) if is_secret else None
        )

    def key(self) -> str:
        prefix = self.letters(2, 4) + self.choice(("_", "-", "_live_", "_test_"))
        url_safe = ALPHANUMERIC + "-_"
        return self.choice(
            (
                self.drawn(ALPHANUMERIC, 20, 48),
                self.drawn(ALPHANUMERIC + "+/", 24, 64) + self.drawn("=", 0, 2),
                self.choice((str.lower, str.upper))(self.drawn(HEX_DIGITS, 32, 64)),
                self.letters(4, 4).upper()
                + self.drawn(string.ascii_uppercase + "234567", 16, 28),
                prefix + self.drawn(ALPHANUMERIC, 20, 48),
                prefix + self.digits(10, 12) + "-" + self.drawn(ALPHANUMERIC, 20, 28),
                "eyJ" + ".".join(self.drawn(url_safe, 18, 44) for _ in range(3)),
            )
        )

    def password(self) -> str:
        symbol = self.choice("!#$%&*")
        return self.choice(
            (
                self.drawn(ALPHANUMERIC, 7, 16) + self.digits(1, 1),
                self.choice((str.lower, str.title))(self.letters(5, 10))
                + self.digits(1, 4),
                self.drawn(ALPHANUMERIC, 4, 10)
                + symbol
                + self.drawn(ALPHANUMERIC, 1, 8),
            )
        )

    def look_alike(self) -> str:
        words = [self.letters(3, 9) for _ in range(self.randint(2, 5))]
        return self.choice(
            (
                words[0],
                self.digits(1, 10),
                self.digits(12, 19),
                self.drawn(HEX_DIGITS, 6, 10),
                self.choice((str.lower, str.upper, str.title))("".join(words)),
                self.choice((str.lower, str.upper))(self.choice("_-/.").join(words)),
                words[0] + "".join(map(str.title, words[1:])) + self.digits(0, 1),
                self.choice((str.lower, str.upper, str.title))(words[0])
                + self.digits(1, 4),
                ".".join(self.digits(1, 3) for _ in range(self.randint(3, 4))),
                "-".join(self.drawn(HEX_DIGITS, n, n) for n in (8, 4, 4, 4, 12)),
                f"+{self.digits(1, 2)} ({self.digits(3, 3)}) 555-{self.digits(4, 4)}",
                "20{}-{}-{}T{}:{}:{}Z".format(*(self.digits(2, 2) for _ in range(6))),
                f"{words[0]}.{self.digits(1, 3)}@{words[1]}{self.digits(0, 1)}.example.com",
                f"https://{words[0]}.example.org/{'/'.join(words[1:])}?page={self.digits(1, 4)}",
            )
        )

    def letters(self, min_length: int, max_length: int) -> str:
        return self.drawn(string.ascii_lowercase, min_length, max_length)

    def digits(self, min_length: int, max_length: int) -> str:
        return self.drawn(string.digits, min_length, max_length)

    def drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))
