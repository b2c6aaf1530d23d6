"""Synthetic labelled findings for training the secret scanner until a team has triaged its own.

Values are generated randomly from templates of credentials and common false positives, and placed
in their typical contexts. None is or ever was a working credential.
"""

import json
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    pmod,
    split,
    transform,
    try_element_at,
)

from fragboard.llm.secret_features import DICTIONARY

# Each wildcard character in a template is replaced with a random entry from its list.
_WILDCARD_CHOICES = {
    "#": [*digits, *"abcdef"],
    "%": [*digits],
    "^": [*ascii_uppercase, *digits],
    "?": [*ascii_letters, *digits],
    "~": [*ascii_letters, *digits, *"+/"],
    "&": DICTIONARY,
    "|": [word.title() for word in DICTIONARY],
    "`": [word.upper() for word in DICTIONARY],
    "+": "an ble ch de en er ge in ka lo ment nd or que re sch st th tion ung".split(),
    "\\": "AN BLE CH DE EN ER GE IN KA LO MENT ND OR QUE RE SCH ST TH TION UNG".split(),
}

# Value templates.
_ISSUED_TOKEN_TEMPLATES = [
    "AKIA" + "^" * 16,
    "ghp_" + "?" * 36,
    "glpat-" + "?" * 20,
    f"xoxb-{'%' * 12}-{'%' * 12}-{'?' * 24}",
    "sk_live_" + "?" * 24,
    "sk-" + "?" * 48,
    "AIza" + "?" * 35,
    f"eyJ{'?' * 30}.eyJ{'?' * 70}.{'?' * 43}",
    f"-----BEGIN PRIVATE KEY-----\n{'~' * 64}\n{'~' * 64}\n-----END PRIVATE KEY-----",
    f"-----BEGIN RSA PRIVATE KEY-----\n{'~' * 24}\n-----END RSA PRIVATE KEY-----",
]
_HEX_TEMPLATES = ["#" * size for size in (20, 32, 40, 64)] + [
    "########-####-4###-a###-############"
]
_RANDOM_TOKEN_TEMPLATES = _HEX_TEMPLATES + [
    "?" * 16,
    "?" * 24,
    "?" * 40,
    "^" * 32,
    "~" * 40,
    "~" * 86 + "==",
]
_PASSWORD_TEMPLATES = [
    "?" * 9,
    "?" * 12,
    "????!???%??",
    "|%%%%!",
    "++%%??!",
    "\\+%+%++",
    "|+%%%?",
]
_PLACEHOLDER_TEMPLATES = [
    "your_&_here",
    "YOUR_`_`",
    "<&_&>",
    "${`_`}",
    "{{&.&}}",
    "changeme",
    "x" * 32,
    "*" * 12,
    "0" * 40,
    "example-&-%%%",
    "AKIA^^^^^^^^^EXAMPLE",
    "ghp_" + "x" * 36,
]
_IDENTIFIER_TEMPLATES = [
    "&|||",
    "||||%",
    "&_&_&",
    "`_`_`",
    "`_`_`_`",
    "&.&.&|",
    "&-&-&-v%",
    "/&/&/&%/&.py",
    "//&.&.com/&/%%%%",
    "++++",
    "++++++++++",
    "\\" * 10,
    "++++++++.%%",
    "%%%%-%%-%%T%%:%%:%%Z",
    "%" * 20,
    "%%.%%.%%%.%%",
]

# Templates for the text preceding a value.
_SECRET_PREFIXES = [
    'token = "',
    "api_key = '",
    '"secret": "',
    "`_SECRET_KEY=",
    "export `_TOKEN=",
    "&_secret: ",
    'apiKey: "',
    "Authorization: Bearer ",
    "access_token=",
    "the key is ",
]
_PASSWORD_PREFIXES = ['password = "', "`_PASSWORD=", "passwd: ", '"pwd": "']
_BENIGN_PREFIXES = [
    "commit ",
    "sha256: ",
    'checksum = "',
    '"integrity": "',
    "&_id=",
    '"id": "',
    "md5 ",
    'ETag: "',
    "uuid = '",
    'public_key = "',
    "data:image/png;base64,",
]
_NEUTRAL_PREFIXES = ['++ = "', "value: ", "\\\\="]
_PROSE_PREFIXES = ["", "++ ", "+++, "]

_SECRET_PATHS = [".env", "config/&.yml", "deploy/&.sh", "&/settings.py"]
_BENIGN_PATHS = ["tests/&.py", "docs/&.md", "package-lock.json", "vendor/&.js"]
_NEUTRAL_PATHS = ["", "src/++.py", "++%", "web"]
_ALL_PATHS = _SECRET_PATHS + _BENIGN_PATHS + 2 * _NEUTRAL_PATHS

_MIXED_PREFIXES = (
    _SECRET_PREFIXES + _PASSWORD_PREFIXES + _NEUTRAL_PREFIXES + 3 * _PROSE_PREFIXES
)
_URL_USER = ["&://&:"]
_URL_HOST = ["@++.com/&", "@&.example.org"]
_SUFFIXES = ['" ++ +++', "\n& = &", " +++ ++.", "", "',\n", " ++@example.com"]

# Each case lists its value, prefix, suffix and path templates, followed by its label.
_CASE_FIELDS = ("value", "before", "after", "path", "is_secret")
_CASES = [
    (_ISSUED_TOKEN_TEMPLATES, _MIXED_PREFIXES, _SUFFIXES, _ALL_PATHS, True),
    (_RANDOM_TOKEN_TEMPLATES, _SECRET_PREFIXES, _SUFFIXES, _ALL_PATHS, True),
    (_HEX_TEMPLATES, _SECRET_PREFIXES, _SUFFIXES, _ALL_PATHS, True),
    (_PASSWORD_TEMPLATES, _PASSWORD_PREFIXES, _SUFFIXES, _ALL_PATHS, True),
    (_PASSWORD_TEMPLATES, _URL_USER, _URL_HOST, _ALL_PATHS, True),
    (_RANDOM_TOKEN_TEMPLATES, _NEUTRAL_PREFIXES, _SUFFIXES, _SECRET_PATHS, True),
    (
        _RANDOM_TOKEN_TEMPLATES,
        _NEUTRAL_PREFIXES + _PROSE_PREFIXES,
        _SUFFIXES,
        _BENIGN_PATHS + _NEUTRAL_PATHS,
        False,
    ),
    (_RANDOM_TOKEN_TEMPLATES, _BENIGN_PREFIXES, _SUFFIXES, _ALL_PATHS, False),
    (_PLACEHOLDER_TEMPLATES, _MIXED_PREFIXES, _SUFFIXES, _ALL_PATHS, False),
    (
        _PLACEHOLDER_TEMPLATES + ["&", "password"],
        _URL_USER,
        _URL_HOST,
        _ALL_PATHS,
        False,
    ),
    (_IDENTIFIER_TEMPLATES, _MIXED_PREFIXES, _SUFFIXES, _ALL_PATHS, False),
    (
        _IDENTIFIER_TEMPLATES,
        _MIXED_PREFIXES + _BENIGN_PREFIXES,
        _SUFFIXES,
        _ALL_PATHS,
        False,
    ),
]


def generate_synthetic_findings(
    spark: SparkSession, num_findings: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    template_fields = ", ".join(f"{name}: array<string>" for name in _CASE_FIELDS[:-1])
    cases = json.dumps([dict(zip(_CASE_FIELDS, case)) for case in _CASES])
    cases = from_json(
        lit(cases), f"array<struct<{template_fields}, is_secret: boolean>>"
    )
    choices = from_json(
        lit(json.dumps(_WILDCARD_CHOICES)), "map<string, array<string>>"
    )

    def pick_random(options: Column, *salts: Column) -> Column:
        return get(options, pmod(F.hash(lit(seed), "id", *salts), F.size(options)))

    def render_template(template: Column, name: str) -> Column:
        def expand_wildcard(character: Column, i: Column) -> Column:
            options = try_element_at(choices, character)
            return coalesce(pick_random(options, lit(name), i), character)

        return concat_ws("", transform(split(template, ""), expand_wildcard)).alias(
            name
        )

    case = pick_random(cases)
    templates = {name: pick_random(case[name], lit(name)) for name in _CASE_FIELDS[:-1]}
    leading_text = pick_random(array(*map(lit, ("", "++ +++. ", "& &\n"))), lit("lead"))
    templates["before"] = concat(leading_text, templates["before"])
    columns = (render_template(template, name) for name, template in templates.items())
    return spark.range(num_findings).select(
        *columns, case["is_secret"].alias("is_secret")
    )
