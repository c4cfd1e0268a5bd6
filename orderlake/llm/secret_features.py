"""Patterns that match candidate secrets, and features to tell real ones from false positives."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.llm.expressions import split_characters, let

# Number of context characters to read on each side of a candidate.
CONTEXT_CHARS = 48

# Credential prefixes of well-known services and formats.
ISSUER_PREFIX_PATTERN = (
    r"A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|npm_|hf_|SG\.|eyJ"
    r"|-----BEGIN "
)
# Words that are common in placeholders and identifiers but rare in random strings.
DICTIONARY = """
abstract access account admin api application auth backup base bucket build cache change class
client code com config connection content context controller create current data database default
demo dev document dummy element enter env environ error event example factory fake false field file
format function get goes handler header here home host http image index input insert instance item
key lib list load local main manager message method model module name none null number object option
page param pass password path placeholder private process prod project provider public read real
redacted replace request required resource response sample secret server service session set
settings source src static storage string system table temp test text the this todo token true type
undefined update url user util valid value variable version view with your
""".split()
# Keywords that indicate a credential.
SECRET_KEYWORD_PATTERN = (
    r"secret|token|passw(?:or)?d|passphrase|pwd|credential|bearer|authorization"
    r"|(?:api|access|private|auth|signing|encryption)[ _-]?key"
)
# Keywords that indicate a harmless high-entropy value or an example.
HARMLESS_KEYWORD_PATTERN = (
    r"commit|sha\d*|md5|hash|checksum|digest|integrity|etag|revision|version|uuid|guid|id"
    r"|fingerprint|example|sample|dummy"
)
# Path fragments of example or generated files, and of live configuration files, respectively.
HARMLESS_PATH_PATTERN = (
    r"test|spec|fixture|example|sample|mock|docs?/|readme|[.-]lock|\.sum\z|changelog"
)
CONFIG_PATH_PATTERN = (
    r"\.env|config|settings|secret|credential|deploy|\.(?:ya?ml|ini|properties|pem)\z"
)

_PEM_LABEL_PATTERN = "[A-Z ]{0,24}PRIVATE KEY-----"
# Also stop at the next BEGIN line, so that an unterminated block does not consume what follows.
_PEM_BODY_PATTERN = rf"(?:[^-]++|-(?!----(?:BEGIN|END) {_PEM_LABEL_PATTERN}))*+"
_KEY_MATERIAL_PATTERN = (
    r"(?:(?:\s|\\[nr])++(?:[A-Za-z0-9+/=]{16,}+|(?:Proc-Type|DEK-Info): [\w,-]++))++"
)
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_CANDIDATE_ALTERNATIVES = (
    # A PEM private key block or, if the END line is missing, its header and encoded lines
    rf"-----BEGIN {_PEM_LABEL_PATTERN}(?:{_PEM_BODY_PATTERN}-----END {_PEM_LABEL_PATTERN}|{_KEY_MATERIAL_PATTERN})",
    # The password in a URL
    r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{4,}+(?=@)",
    # The value in an assignment, except for URLs, whose components are matched separately
    r"""(?<=[=:] ?["']?)(?!(?:[\w+]++:)?//)[^\s"'`,;&=()<>]{8,}+={0,2}""",
    # A long run of token characters that is not a plain word
    rf"(?<!{_TOKEN_CHAR_PATTERN})(?=[\w+/.-]{{16}})(?={ISSUER_PREFIX_PATTERN}|{_TOKEN_CHAR_PATTERN}*?(?:\d|[a-z][A-Z]))"
    rf"(?:SG\.)?{_TOKEN_CHAR_PATTERN}{{16,}}+(?:\.{_TOKEN_CHAR_PATTERN}{{16,}}+){{0,2}}={{0,2}}",
)
CANDIDATE_PATTERN = f"(?<![A-Za-z0-9])(?:{'|'.join(_CANDIDATE_ALTERNATIVES)})"

_CHAR_CLASS_RUN_PATTERN = "[0-9]++|[A-Z]++|[a-z]++|[^0-9A-Za-z]++"
_SEQUENTIAL_CHARS_PATTERN = "|".join(
    f"{re.escape(chr(n))}(?={re.escape(chr(n + 1))})" for n in range(0x20, 0x7E)
)


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build a candidate's feature vector from its value, surrounding text and file path."""
    before, after, path = (
        F.coalesce(text, F.lit("")) for text in (before, after, path)
    )
    context_chars = F.lit(CONTEXT_CHARS)
    left = F.lower(F.substring_index(F.right(before, context_chars), "\n", -1))
    right = F.lower(F.substring_index(F.left(after, context_chars), "\n", 1))
    return F.concat(
        _extract_transition_features(value),
        _extract_composition_features(value),
        let(left, lambda left_context: _context_features(left_context, right)),
        _to_double_array(
            F.lower(path).rlike(HARMLESS_PATH_PATTERN),
            F.lower(path).rlike(CONFIG_PATH_PATTERN),
        ),
    )


def _extract_transition_features(value: Column) -> Column:
    """Measure character class transitions, repeated or sequential characters, and alphabet size.

    A candidate can be an entire encoded file, so it is never split into an array of characters.
    """
    n_runs = F.length(F.regexp_replace(value, _CHAR_CLASS_RUN_PATTERN, "-"))
    distinct_chars = F.filter(
        split_characters(F.lit(string.printable)), lambda char: value.contains(char)
    )
    return _to_double_array(
        (n_runs - 1) / F.length(value),
        _share(value, rf"(?s)(.)(?=\1)|{_SEQUENTIAL_CHARS_PATTERN}"),
        F.size(distinct_chars),
    )


def _extract_composition_features(value: Column) -> Column:
    return _to_double_array(
        F.length(value),
        _share(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True))),
        *(
            _share(value, pattern)
            for pattern in ("[0-9]", "[A-Z]", "[0-9a-fA-F]", r"[\W_]")
        ),
        value.rlike(rf"\A(?:{ISSUER_PREFIX_PATTERN})"),
    )


def _share(text: Column, pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.length(text)


def _context_features(left: Column, right: Column) -> Column:
    """Flag keywords directly before or near the candidate, and whether it is a URL password."""
    harmless_pattern = f"(?<![a-z])(?:{HARMLESS_KEYWORD_PATTERN})(?![a-z])"
    context = F.concat_ws(" ", left, right)
    return _to_double_array(
        left.rlike(rf"(?:{SECRET_KEYWORD_PATTERN})(?:[ _-]?key)?\W{{1,6}}\z"),
        left.rlike(rf"{harmless_pattern}\W{{1,6}}\z"),
        context.rlike(SECRET_KEYWORD_PATTERN),
        context.rlike(harmless_pattern),
        left.rlike(r"://[^\s:/@]+:\z") & right.startswith("@"),
    )


def _to_double_array(*columns: Column) -> Column:
    return F.array(*(column.cast("double") for column in columns))
