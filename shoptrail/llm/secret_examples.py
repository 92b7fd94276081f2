"""Synthetic training data for the secret tagger: real passages with random credentials and hard negatives inserted.

Real leaked keys should never be collected, so every credential here is randomly generated and grants no access.
"""

import random
import string
import uuid
from collections.abc import Iterator, Sequence
from itertools import cycle
from typing import NamedTuple

_ALNUM = string.ascii_letters + string.digits
_HEX = string.digits + "abcdef"
_BASE64, _URL_SAFE = _ALNUM + "+/", _ALNUM + "-_"

# Publicly documented key formats: prefix, alphabet, and the minimum and maximum length of the random part.
_KEY_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", 16, 16),
    ("AIza", _URL_SAFE, 35, 35),
    ("eyJ", _URL_SAFE + ".", 60, 140),
    ("ghp_", _ALNUM, 36, 36),
    ("glpat-", _URL_SAFE, 20, 20),
    ("hf_", string.ascii_letters, 34, 34),
    ("npm_", _ALNUM, 36, 36),
    ("sk-", _ALNUM, 32, 48),
    ("sk_live_", _ALNUM, 24, 32),
    ("xoxb-", _ALNUM + "--", 40, 50),
    ("", _BASE64, 32, 64),
    ("", _HEX, 32, 64),
    ("", _HEX.upper(), 32, 64),
)
_PASSWORD_ALPHABETS = (
    _ALNUM,
    _ALNUM + "!#%*@",
    _HEX,
    string.ascii_lowercase + string.digits,
)

# Config key names for secret and non-secret values.
_SECRET_NAMES = (
    "access_token",
    "api_key",
    "apiKey",
    "auth",
    "client_secret",
    "credential",
    "db_pass",
    "DB_PASSWORD",
    "passphrase",
    "passwd",
    "password",
    "private_key",
    "pwd",
    "secret",
    "SECRET_KEY",
    "token",
    "TOKEN",
)
_NON_SECRET_NAMES = (
    "build",
    "contact",
    "date",
    "host",
    "id",
    "name",
    "path",
    "port",
    "request_id",
    "url",
    "user",
    "version",
)

# Templates for assigning a value to a config key.
_ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    "{name} = {value}",
    '{name} = "{value}"',
    "{name}='{value}';",
    "{name}: {value}",
    '"{name}": "{value}",',
    "export {name}={value}",
    "--{name} {value}",
    "the {name} is {value}",
)

# Templates whose value is always a secret. Here and below, # expands to a digit, ~ to a hex digit and ^ to a letter.
_SECRET_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://^^^^^:{value}@^^.example.com/shop",
    "^^^^://^^^^:{value}@^^^^^^^^:####",
    "https://^^^^^^:{value}@^^^.example.org/team.git",
    "https://api.example.com/v1/orders?key={value}&page=2",
)

# Placeholders that documentation and code use instead of a real secret.
_PLACEHOLDERS = (
    "${API_KEY}",
    "<your key here>",
    "[SECRET]",
    "********",
    "None",
    "null",
    "getpass()",
    "os.environ[name]",
    "expired",
    "invalid",
    "missing",
    "required",
)

# Hard negatives: technical-looking values that are not secrets.
_NEGATIVE_PATTERNS = (
    "20##-0#-1#T1#:4#:0#Z",
    "v#.##.#",
    "+# (###) ###-####",
    "##.##.###.###",
    "################",
    "####",
    "~~~~~~~",
    "^^^^^.##@^^^^#.example.com",
    "https://www.example.org/^^^^^^/####/^^^^^-^^^^.html?page=#",
    "/usr/lib/x86_64-linux-gnu/lib^^^^#.so.#",
    "getUserAccountById",
    "XMLHttpRequest",
    "MAX_RETRY_COUNT",
    "sha256",
    "utf-8",
    "CC BY-SA #.0",
    "ISBN 978-#-####-####-#",
    "$##.##",
)


class LabeledExample(NamedTuple):
    """A text and the (start, end) code point offsets of each secret in it."""

    text: str
    spans: Sequence[tuple[int, int]]


def generate_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> Iterator[LabeledExample]:
    """Generate ``count`` examples by inserting one or more secrets or negatives into secret-free passages."""
    rng = random.Random(seed)
    for _, passage in zip(range(count), cycle(passages or [""])):
        insert_pos = passage.rfind(" ", 0, rng.randint(0, len(passage))) + 1
        num_insertions, separator = (
            (rng.randint(2, 5), "\n")
            if rng.random() < 0.2
            else (1, rng.choice("   \n"))
        )
        text, spans = passage[:insert_pos], []
        for _ in range(num_insertions):
            before, secret, after = (
                _generate_secret(rng)
                if rng.random() < 0.5
                else (_generate_negative(rng), "", "")
            )
            text += before + secret
            if secret:
                spans.append((len(text) - len(secret), len(text)))
            trailing = rng.choice(
                [
                    "",
                    "",
                    "",
                    "",
                    ".",
                    ",",
                    rng.choice(string.punctuation) * rng.randint(1, 3),
                ]
            )
            text += after + trailing + separator
        yield LabeledExample(text + passage[insert_pos:], spans)


def _generate_secret(rng: random.Random) -> tuple[str, str, str]:
    """Generate a random secret in context, as (text before, secret, text after)."""
    templates = [rng.choice(_ASSIGNMENT_TEMPLATES)] * 4 + [
        _expand_pattern(rng, rng.choice(_SECRET_TEMPLATES))
    ]
    random_value = rng.random()
    if random_value < 0.03:
        key_body = "\n".join(
            "".join(rng.choices(_BASE64, k=64)) for _ in range(rng.randint(2, 4))
        )
        return "-----BEGIN PRIVATE KEY-----\n", key_body, "\n-----END PRIVATE KEY-----"
    if random_value < 0.4:
        value = rng.choice(_ALNUM) + "".join(
            rng.choices(rng.choice(_PASSWORD_ALPHABETS), k=rng.randint(8, 22))
        )
    else:
        prefix, alphabet, min_length, max_length = rng.choice(_KEY_FORMATS)
        value = prefix + "".join(
            rng.choices(alphabet, k=rng.randint(min_length, max_length))
        )
        templates += ["{value}"] * 3
    before, _, after = (
        rng.choice(templates)
        .replace("{name}", rng.choice(_SECRET_NAMES))
        .partition("{value}")
    )
    return before, value, after


def _generate_negative(rng: random.Random) -> str:
    random_value = rng.random()
    if random_value < 0.2:
        return rng.choice(_ASSIGNMENT_TEMPLATES).format(
            name=rng.choice(_SECRET_NAMES), value=rng.choice(_PLACEHOLDERS)
        )
    if random_value < 0.3:
        return rng.choice(_SECRET_NAMES)
    value = _expand_pattern(
        rng, rng.choice([*_NEGATIVE_PATTERNS, str(uuid.UUID(int=rng.getrandbits(128)))])
    )
    return rng.choice(["{value}", rng.choice(_ASSIGNMENT_TEMPLATES)]).format(
        name=rng.choice(_NON_SECRET_NAMES), value=value
    )


def _expand_pattern(rng: random.Random, pattern: str) -> str:
    alphabets = {"#": string.digits, "~": _HEX, "^": string.ascii_lowercase}
    return "".join(
        rng.choice(alphabets.get(character, character)) for character in pattern
    )
