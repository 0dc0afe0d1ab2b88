"""Synthetic labelled findings for bootstrapping the secret scanner until a team has its own reviewed findings.

Every value is randomly generated from a description of its format. None of them is, or ever was, a real credential.
"""

import random
import string
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm.secret_scan import (
    DICTIONARY,
    HARMLESS_WORDS,
    ISSUER_PREFIXES,
    LABELLED_FINDINGS_SCHEMA,
    PLACEHOLDER_WORDS,
    SECRET_WORDS,
)
from postpulse.operators.frames import literal_dataframe

EXAMPLES_PER_CASE = 150

HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits

SECRET_NAMES = "access_token api_key apiKey AUTH_TOKEN client_secret DB_PASSWORD passwd password secret token".split()
ASSIGNMENT_OPERATORS = ("=", " = ", '="', ' = "', " = '", ": ", '": "')
ORDINARY_PATHS = ("", "", "blog/post.html", "forum/thread", "src/main.py")
CONFIG_PATHS = (".env", "config/app.yaml", "deploy/settings.toml")
EXAMPLE_PATHS = (
    "README.md",
    "docs/setup.md",
    "examples/client.py",
    "tests/test_login.py",
)
PLACEHOLDERS = (
    "${{{upper}}}",
    "<{lower}>",
    "{upper}",
    "your_{lower}_here",
    "os.environ[",
    "args.{lower}",
    "changeme",
)


class _FindingGenerator(random.Random):
    """Generates random candidate values and their surrounding context."""

    def characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def word(self, min_syllables: int = 1, max_syllables: int = 4) -> str:
        syllables = range(self.randint(min_syllables, max_syllables))
        return "".join(
            self.characters("bcdfghlmnrstvz", 1, 2) + self.choice("aeiou")
            for _ in syllables
        )

    def prose(self) -> str:
        return "".join(f"{self.word()} " for _ in range(self.randint(0, 4)))

    def assignment(self, names: list[str]) -> str:
        return self.prose() + self.choice(names) + self.choice(ASSIGNMENT_OPERATORS)

    def issued_key(self) -> str:
        prefix = self.choice(ISSUER_PREFIXES)
        if prefix.isupper():
            return prefix + self.characters(
                string.ascii_uppercase + self.choice(("", "234567", string.digits)),
                16,
                16,
            )
        return prefix + self.characters(ALPHANUMERIC, 20, 48)

    def digest(self) -> str:
        if self.random() < 0.2:
            return str(uuid.UUID(int=self.getrandbits(128)))
        return self.characters(HEX, 16, 64)

    def noise(self) -> str:
        return self.characters(ALPHANUMERIC + self.choice(("", "+/", "-_")), 16, 64)

    def password(self) -> str:
        if self.random() < 0.5:
            return self.characters(ALPHANUMERIC + "!#%@", 8, 15)
        return (
            self.word(3, 4).capitalize()
            + self.characters(string.digits, 1, 4)
            + self.characters("!#%@", 0, 1)
        )

    def identifier(self) -> str:
        words = self.sample(DICTIONARY, self.randint(3, 6))
        joined = self.choice("_-/").join(words)
        camel_case = "".join(map(str.capitalize, words))
        return self.choice(
            (joined, joined.upper(), camel_case, f"{joined}{self.randrange(99)}")
        )

    def long_word(self) -> str:
        return self.choice(
            (self.word(7, 12).upper(), "-".join(self.word(2, 4) for _ in range(3)))
        )

    def placeholder(self) -> str:
        if self.random() < 0.25:
            return self.choice("x*X0") * self.randint(6, 32)
        name = self.choice(SECRET_NAMES)
        return self.choice(PLACEHOLDERS).format(upper=name.upper(), lower=name.lower())

    def cases(self) -> Iterator[tuple[str, str, str, str, bool]]:
        """Yield one labelled finding of each kind as ``(value, before, after, path, is_secret)``."""

        def make_row(
            value: str,
            before: str,
            is_secret: bool,
            paths: tuple[str, ...] = (),
            comment: str = "",
        ) -> tuple:
            path = self.choice(paths or ORDINARY_PATHS + CONFIG_PATHS + EXAMPLE_PATHS)
            return value, before, f"{comment} {self.prose()}", path, is_secret

        other_names = [
            word
            for word in DICTIONARY
            if not any(keyword in word for keyword in SECRET_WORDS)
        ]
        yield make_row(self.issued_key(), self.prose(), True)
        yield make_row(self.issued_key(), self.prose(), True)
        yield make_row(
            self.issued_key(), self.assignment(SECRET_NAMES + ["key_id", "value"]), True
        )
        yield make_row(self.digest(), self.assignment(SECRET_NAMES), True)
        yield make_row(self.noise(), self.assignment(SECRET_NAMES), True)
        yield make_row(
            self.choice((self.noise, self.digest))(),
            self.choice(("Bearer ", "my key is ", "token ")),
            True,
        )
        yield make_row(
            self.password(),
            self.assignment(SECRET_NAMES),
            True,
            ORDINARY_PATHS + CONFIG_PATHS,
        )
        yield make_row(self.noise(), self.assignment(other_names), True, CONFIG_PATHS)

        yield make_row(
            self.password(), self.assignment(SECRET_NAMES), False, EXAMPLE_PATHS
        )
        yield make_row(
            self.password(),
            self.assignment(SECRET_NAMES),
            False,
            comment=f" # {self.choice(PLACEHOLDER_WORDS)}",
        )
        yield make_row(self.placeholder(), self.assignment(SECRET_NAMES), False)
        yield make_row(
            self.identifier(),
            self.choice((self.prose(), self.assignment(SECRET_NAMES + other_names))),
            False,
        )
        placeholder_key = self.choice(ISSUER_PREFIXES) + self.choice(
            ("X" * 16, "x" * 24, "YOUR_KEY_HERE")
        )
        yield make_row(placeholder_key, self.prose(), False)
        yield make_row(
            self.choice((self.noise, self.digest))(),
            self.assignment(HARMLESS_WORDS),
            False,
        )
        yield make_row(
            self.digest(),
            self.prose() + self.choice(("", f"{self.choice(HARMLESS_WORDS)} ")),
            False,
        )
        yield make_row(self.characters(string.digits, 16, 24), self.prose(), False)
        yield make_row(self.long_word(), self.prose(), False)
        config_value = self.choice(
            (
                self.word(3, 5),
                self.word(3, 5).capitalize(),
                self.characters(string.digits, 6, 13),
            )
        )
        yield make_row(config_value, self.assignment(other_names), False)


def generate_starter_findings(
    spark: SparkSession, examples_per_case: int = EXAMPLES_PER_CASE, seed: int = 0
) -> DataFrame:
    """Generate synthetic credentials in common formats, plus hard negatives: digests, names, numbers, placeholders."""
    generator = _FindingGenerator(seed)
    return literal_dataframe(
        spark,
        LABELLED_FINDINGS_SCHEMA,
        [row for _ in range(examples_per_case) for row in generator.cases()],
    )
