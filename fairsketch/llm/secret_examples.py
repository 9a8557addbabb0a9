"""Synthetic labelled examples for the secret tagger. All secrets are fake and randomly generated.

Corpora do not come with labelled secrets, so synthetic secrets and harmless lookalikes (hard negatives)
are embedded in corpus text, using templates typical of configuration files, code and prose.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "digit": string.digits,
    "lower": string.ascii_lowercase,
    "small": string.ascii_lowercase + string.digits,
    "upper": string.ascii_uppercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url": string.ascii_letters + string.digits + "-_",
    "typed": string.ascii_letters + 2 * string.digits + "!#$%&*@",
}

# In these formats, <name low high> expands to low to high characters of the named alphabet, and <word> to a corpus word.
# Secrets that are recognisable without context.
KEY_FORMATS = (
    "<hex 32 64>",
    "<HEX 32 64>",
    "<mixed 24 48>",
    "<base64 40 40>",
    "<base64 30 60>==",
    "<url 32 48>",
    "AKIA<upper 16 16>",
    "<lower 2 4>_<mixed 30 40>",
    "<lower 2 2>-<mixed 32 48>",
    "<lower 2 2>_live_<mixed 24 32>",
    "<lower 4 4>-<digit 10 12>-<digit 10 13>-<mixed 24 24>",
    "eyJ<url 16 30>.eyJ<url 20 60>.<url 43 43>",
)
# Secrets that are recognisable only from their context.
PASSWORD_FORMATS = (
    "<typed 8 20>",
    "<mixed 8 20>",
    "<small 10 32>",
    "<upper 12 24>",
    "<word><digit 2 4>",
)
NON_SECRET_FORMATS = (
    "<hex 8 8>-<hex 4 4>-<hex 4 4>-<hex 4 4>-<hex 12 12>",
    "<digit 1 19>",
    "<digit 4 4>-<digit 4 4>-<digit 4 4>-<digit 4 4>",
    "<digit 1 3>.<digit 1 3>.<digit 1 3>.<digit 1 3>",
    "+<digit 1 2> (<digit 3 3>) <digit 3 3>-<digit 4 4>",
    "20<digit 2 2>-<digit 2 2>-<digit 2 2>T<digit 2 2>:<digit 2 2>:<digit 2 2>Z",
    "v<digit 1 2>.<digit 1 2>.<digit 1 2>",
    "#<hex 6 6>",
    "<hex 7 10>",
    "<upper 2 4>-<digit 3 6>",
    "<word><digit 1 2>",
    "<word>.<digit 1 3>@<word><digit 1 1>.example.com",
    "https://<word>.example.org/<word>/<word>-<word>?page=<digit 1 3>",
    "/<word>/<word>/<word>_<word>.<lower 2 3>",
    "./<Word>/_<word><digit 1 1>/<Word>_<WORD><digit 1 1>-<word>.<lower 1 3>",
    "<word>-<word>-<word>-<word>",
    "<word><word><word><word><word>",
    "<WORD><WORD><WORD><WORD>",
)
IDENTIFIER_FORMATS = (
    "<word>_<word>_<word>",
    "_<word>_<word>",
    "self._<word>_<word>",
    "<Word>.__<word>__",
    "get<Word><Word><Word>",
    "<WORD><Word><Word><Word>",
    "<Word><Word><Word><Word><Word><Word>",
    "<word>.<word><digit 1 2>.<Word><Word>.<word>_<word>",
    "<WORD>_<WORD><digit 1 3>_<WORD>",
)
PLACEHOLDERS = (
    "null",
    "None",
    "true",
    "****",
    "${<WORD>}",
    "{{ <word> }}",
    "[REDACTED]",
    "<digit 1 4>",
)

SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "secret",
    "token",
    "apikey",
    "api_key",
    "api-key",
    "apiKey",
    "access_key",
    "secret_key",
    "private_key",
    "auth",
    "auth_token",
    "client_secret",
    "credentials",
    "db_password",
)
NON_SECRET_NAMES = (
    "id",
    "name",
    "user",
    "host",
    "url",
    "path",
    "version",
    "date",
    "color",
    "uuid",
    "email",
    "<word>",
)

# Context templates for a value. The {name} and {value} fields are substituted for each example.
ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    "{name} = {value}",
    "{name}: {value}",
    '{name} = "{value}"',
    "{name}='{value}'",
    '"{name}": "{value}",',
    "export {name}={value}",
    "{name} => '{value}'",
    "--{name} {value}",
    "my {name} is {value}",
)
CREDENTIAL_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "<word>://<word>:{value}@<word>",
)
BARE_VALUE_TEMPLATES = (
    "{value}",
    "{value}",
    "{value}.",
    "{value},",
    '"{value}"',
    "({value})",
    "{value}!!",
)
CODE_TEMPLATES = (
    "<word> = {value}",
    "key = {value}",
    "{name}({value})",
    "{name}.{value}",
    "{name}_{value}",
)

FIELD_PATTERN = re.compile(r"<(\w+)(?: (\d+) (\d+))?>")
WORD_CASES = {"word": str.lower, "Word": str.capitalize, "WORD": str.upper}


class SyntheticExampleGenerator:
    """Generate short texts containing at most one secret, surrounded by words from ``passages``."""

    def __init__(self, passages: Sequence[str], seed: int):
        self.random = random.Random(seed)
        self.words = [
            word for passage in passages for word in passage.split(" ") if word
        ]
        # Add random words as a fallback for corpora with little or no prose.
        self.words += [self._fill("<lower 1 10>") for _ in range(200)]

    def _fill(self, template: str) -> str:
        def expand_field(match: re.Match) -> str:
            if match[1] in WORD_CASES:
                return WORD_CASES[match[1]](
                    re.sub("[^A-Za-z]", "", self.random.choice(self.words))[:12]
                    or "item"
                )
            length = self.random.randint(int(match[2]), int(match[3]))
            return "".join(self.random.choices(ALPHABETS[match[1]], k=length))

        return FIELD_PATTERN.sub(expand_field, template)

    def _prose(self, max_words: int) -> str:
        start = self.random.randrange(len(self.words))
        return " ".join(
            word[:40]
            for word in self.words[start : start + self.random.randint(0, max_words)]
        )

    def example(self) -> tuple[str, list[tuple[int, int]]]:
        """Return a text and a list containing the (start, end) span of its secret, if it has one."""
        is_secret, templates, names, value_formats = self.random.choice(
            [
                (
                    True,
                    ASSIGNMENT_TEMPLATES + CREDENTIAL_TEMPLATES,
                    SECRET_NAMES,
                    KEY_FORMATS,
                ),
                (
                    True,
                    ASSIGNMENT_TEMPLATES + CREDENTIAL_TEMPLATES,
                    SECRET_NAMES,
                    PASSWORD_FORMATS,
                ),
                (
                    True,
                    BARE_VALUE_TEMPLATES + ASSIGNMENT_TEMPLATES[:3],
                    NON_SECRET_NAMES,
                    KEY_FORMATS,
                ),
                (False, ASSIGNMENT_TEMPLATES, NON_SECRET_NAMES, NON_SECRET_FORMATS),
                (False, BARE_VALUE_TEMPLATES, NON_SECRET_NAMES, NON_SECRET_FORMATS),
                (False, ASSIGNMENT_TEMPLATES, SECRET_NAMES, PLACEHOLDERS),
                (
                    False,
                    BARE_VALUE_TEMPLATES + CODE_TEMPLATES,
                    SECRET_NAMES,
                    IDENTIFIER_FORMATS,
                ),
                (
                    False,
                    ("{name} {value}", "the {name} is {value}", "{name}, {value}"),
                    SECRET_NAMES,
                    ("<word>",),
                ),
                (
                    False,
                    BARE_VALUE_TEMPLATES,
                    NON_SECRET_NAMES,
                    ("<word>", "<Word>", "<WORD>"),
                ),
            ]
        )
        name = self.random.choice([str, str, str.upper, str.capitalize])(
            self._fill(self.random.choice(names))
        )
        prefix, suffix = (
            self._fill(self.random.choice(templates))
            .replace("{name}", name)
            .split("{value}")
        )
        value = self._fill(self.random.choice(value_formats))
        prefix = (self._prose(6) + self.random.choice(" \n") + prefix).lstrip()
        text = (
            prefix
            + value
            + (suffix + self.random.choice(" \n") + self._prose(6)).rstrip()
        )
        return text, [(len(prefix), len(prefix) + len(value))] * is_secret
