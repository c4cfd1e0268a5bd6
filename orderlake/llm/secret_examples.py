"""Synthetic labelled findings to train on until a team has reviewed findings of its own.

Values are random strings in the formats of credentials and common false positives, each placed in
a typical context. None is or was a working credential.
"""

import random
import string
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.secret_features import DICTIONARY

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_ISSUER_PREFIXES = (
    "AKIA",
    "ghp_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "AIza",
    "npm_",
    "hf_",
    "eyJ",
)
_SECRET_NAMES = (
    "token api_key SECRET_KEY client_secret accessToken password pwd".split()
)
_HARMLESS_NAMES = (
    "commit",
    "sha256",
    "checksum",
    "request_id",
    "uuid",
    "etag",
    "version",
    "md5",
)
_OTHER_NAMES = (
    "name",
    "path",
    "class",
    "Note",
    "url",
    "order",
    "title",
    "contact",
    "file",
)
_ASSIGNMENT_TEMPLATES = (
    '{} = "|"',
    "{}=|",
    "{}: |",
    '"{}": "|",',
    "export {}='|'",
    "?{}=|&page=2",
)
_MENTION_TEMPLATES = ("{} |", "the {} | was")
_PROSE = (
    "",
    "and then",
    "see the",
    "for example",
    "in this version",
    "of the token",
    "we use",
)
_CONFIG_PATHS = (".env", "config/prod.yaml", "app/settings.py", "deploy/secrets.ini")
_EXAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "package-lock.json",
)
_OTHER_PATHS = ("", "", "src/client.py", "blog/2021/notes.html", "forum")
_ALL_PATHS = _CONFIG_PATHS + _EXAMPLE_PATHS + _OTHER_PATHS


def generate_synthetic_findings(
    spark: SparkSession, n_per_scenario: int = 300, seed: int = 0
) -> DataFrame:
    """Generate ``n_per_scenario`` findings for each typical scenario, using ``FINDING_SCHEMA``."""
    gen = _FindingGenerator(seed)
    general_contexts = (gen.as_secret, gen.as_harmless, gen.as_other, gen.in_prose)
    scenarios = [
        (True, [gen.issued, gen.issued, gen.private_key], general_contexts, _ALL_PATHS),
        (
            True,
            [gen.digest, gen.token, gen.token, gen.uuid],
            [gen.as_secret],
            _ALL_PATHS,
        ),
        (True, [gen.password], [gen.as_secret], _CONFIG_PATHS + _OTHER_PATHS),
        (True, [gen.password, gen.token], [gen.in_url], _CONFIG_PATHS + _OTHER_PATHS),
        (True, [gen.token], [gen.as_other], _CONFIG_PATHS),
        (
            False,
            [gen.token],
            [gen.as_other, gen.in_prose],
            _EXAMPLE_PATHS + _OTHER_PATHS,
        ),
        (False, [gen.digest, gen.token, gen.uuid], [gen.as_harmless], _ALL_PATHS),
        (
            False,
            [gen.digest, gen.uuid, gen.number, gen.password],
            general_contexts[1:],
            _ALL_PATHS,
        ),
        (
            False,
            [gen.placeholder, gen.identifier],
            [gen.as_secret, gen.in_url],
            _ALL_PATHS,
        ),
        (
            False,
            [gen.placeholder, gen.identifier, gen.word],
            general_contexts,
            _ALL_PATHS,
        ),
        (False, [gen.word, gen.identifier], [gen.as_secret], _ALL_PATHS),
    ]
    findings = [
        gen.finding(*scenario) for scenario in scenarios for _ in range(n_per_scenario)
    ]
    # Avoid a literal, which would inline the rows in every plan description that Spark retains.
    return spark.createDataFrame(
        pa.Table.from_pylist(findings) if findings else [], FINDING_SCHEMA
    )


class _FindingGenerator(random.Random):
    """Generates random values, and context templates where ``|`` is the value's placeholder."""

    def finding(
        self,
        is_secret: bool,
        value_generators: list[Callable],
        context_generators: Sequence[Callable],
        paths: tuple,
    ) -> dict:
        before, after = self.choice(context_generators)().split("|")
        return {
            "value": self.choice(value_generators)(),
            "before": f"{self.choice(_PROSE)} {before}",
            "after": f"{after} {self.choice(_PROSE)}",
            "path": self.choice(paths),
            "is_secret": is_secret,
        }

    def as_secret(self) -> str:
        templates = (*_ASSIGNMENT_TEMPLATES, "Authorization: Bearer |")
        return self.choice(templates).format(self.choice(_SECRET_NAMES))

    def as_harmless(self) -> str:
        return self.choice(_ASSIGNMENT_TEMPLATES + _MENTION_TEMPLATES).format(
            self.choice(_HARMLESS_NAMES)
        )

    def as_other(self) -> str:
        return self.choice(_ASSIGNMENT_TEMPLATES).format(self.choice(_OTHER_NAMES))

    def in_prose(self) -> str:
        return f"{self.word()} | {self.word()}"

    def in_url(self) -> str:
        return f"{self.choice(('postgres', 'https', 'amqp'))}://{self.word()}:|@{self.word()}.net"

    def digest(self) -> str:
        return self._drawn(_HEX, self.choice((32, 40, 64)))

    def uuid(self) -> str:
        return "-".join(self._drawn(_HEX, n) for n in (8, 4, 4, 4, 12))

    def token(self) -> str:
        return self._drawn(
            _ALPHANUMERIC + self.choice(("", "+/", "_-")), self.randint(16, 64)
        )

    def issued(self) -> str:
        prefix = self.choice(_ISSUER_PREFIXES)
        if prefix == "AKIA":
            return prefix + self._drawn(string.ascii_uppercase + "234567", 16)
        return prefix + ".".join(
            self.token() for _ in range(3 if prefix == "eyJ" else 1)
        )

    def private_key(self) -> str:
        lines = (
            self._drawn(_ALPHANUMERIC + "+/", 64) for _ in range(self.randint(1, 4))
        )
        return "\n".join(
            ("-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----")
        )

    def password(self) -> str:
        memorable = f"{self.word().title()}{self.randint(1, 9999)}{self.choice('!#%*')}"
        return self.choice(
            (memorable, self._drawn(_ALPHANUMERIC + "!#%*", self.randint(8, 20)))
        )

    def number(self) -> str:
        groups = (self._drawn(string.digits, self.randint(4, 6)) for _ in range(4))
        return self.choice(("", "", "-")).join(groups)

    def word(self) -> str:
        syllables = (
            self.choice("bcdfghlmnprstw") + self.choice("aeiou") for _ in range(8)
        )
        return self.choice((str.lower, str.title))(
            "".join(syllables)[: self.randint(5, 16)]
        )

    def identifier(self) -> str:
        separator, convert_case = self.choice(
            [("", str.title), ("_", str.upper), *((sep, str.lower) for sep in "_-./")]
        )
        name = separator.join(
            map(convert_case, self.choices(DICTIONARY, k=self.randint(2, 5)))
        )
        return self.choice(("{}", "{}", "{}2", "{}_v10", "${{{}}}")).format(name)

    def placeholder(self) -> str:
        filler = self.choice(
            ("x", "X", "*", "0", "1234567890", "abcdef", "EXAMPLE", "your_key_")
        )
        return (
            self.choice(("", self.choice(_ISSUER_PREFIXES)))
            + (filler * 40)[: self.randint(12, 40)]
        )

    def _drawn(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))
