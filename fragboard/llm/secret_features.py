"""Candidate features for the secret scanner's random forest, as Spark SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_replace,
)

# Common words in identifiers, paths and placeholder values.
DICTIONARY = (
    "access account admin api application array auth base buffer build cache change check class "
    "client code com config connection content context controller create current data default "
    "demo dev docs dummy element enter env error event example factory false field file format "
    "from function get group handler header here home host http image index info input insert "
    "internal item key lib list load local login mail main manager message model module name "
    "none null number object option org page pass password path placeholder private project "
    "provider public read replace request required resource response result sample secret server "
    "service session set settings source src static storage string system table test text the "
    "this time token true type update user util value version view with word write your"
).split()

# Credential prefixes used by well-known issuers.
_ISSUER_PREFIX_PATTERN = (
    r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}$|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza"
    r"|npm_|hf_|SG\.|eyJ[\w-]+\.eyJ|-----BEGIN)"
)
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your|redacted|xxxx|\*{4}|^[$<{%]"
)

# Context keywords and path fragments that make a secret more or less likely.
_SECRET_KEYWORD_PATTERN = (
    r"secret|token|passw|pwd|credential|bearer|basic|auth(?!or\b)|key"
)
_BENIGN_KEYWORD_PATTERN = (
    r"commit|sha[0-9]*\b|md5|hash|checksum|digest|etag|integrity|uuid|guid|(?:\b|_)id\b|version"
    r"|revision|public|fingerprint|base64"
)
_EXAMPLE_KEYWORD_PATTERN = r"example|sample|dummy|fake|placeholder"
_SECRET_PATH_PATTERN = r"(?i)\.env|secret|credential|config|settings|\.pem|deploy"
_BENIGN_PATH_PATTERN = r"(?i)test|spec|fixture|example|docs?/|readme|lock|\.sum|vendor"


def build_candidate_features(finding: Column) -> dict[str, Column]:
    """Build feature columns from a struct of ``value``, ``before``, ``after`` and ``path``."""
    value, path = finding["value"], finding["path"]
    before = lower(finding["before"])
    after = lower(finding["after"])
    length = greatest(F.length(value), lit(1))

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def preceding_word_matches(pattern: str) -> Column:
        return before.rlike(rf"(?:{pattern})\w*+[^\w\n]*+\z")

    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    features = {
        "length": length,
        "class_changes": match_rate(r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "letter_digit_changes": match_rate(r"[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        "case_rises": match_rate(r"[a-z](?=[A-Z])"),
        "vowels_after_consonants": match_rate(r"(?i)[^\W\d_aeiou](?=[aeiou])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "separators": match_rate("[-_./:]"),
        "dictionary_coverage": 1
        - F.length(regexp_replace(lower(value), dictionary_pattern, "")) / length,
        "issuer_prefix": value.rlike(_ISSUER_PREFIX_PATTERN),
        "placeholder": value.rlike(_PLACEHOLDER_PATTERN),
        "secret_path": path.rlike(_SECRET_PATH_PATTERN),
        "harmless_path": path.rlike(_BENIGN_PATH_PATTERN),
        "named_secret": preceding_word_matches(_SECRET_KEYWORD_PATTERN),
        "named_harmless": preceding_word_matches(_BENIGN_KEYWORD_PATTERN),
        "secret_word_before": before.rlike(_SECRET_KEYWORD_PATTERN),
        "sample_word_near": concat(before, after).rlike(_EXAMPLE_KEYWORD_PATTERN),
        "assigned": before.rlike(r"""[=:>]\s*["']?\z"""),
        "url_password": before.rlike(r"://[^\s/]*:\z") & after.startswith("@"),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
