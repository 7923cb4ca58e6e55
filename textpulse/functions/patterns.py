"""Regular expressions shared by the text operators.

All patterns are Java regular expressions evaluated inside the JVM by
``regexp_extract_all`` / ``rlike`` / ``split``, so no row leaves whole-stage
codegen for Python.
"""

# Word-count words: maximal runs of ASCII letters and apostrophes, case kept.
WORD = "[A-Za-z']+"

# Analysis tokens, tried in this order at each position: a link (http:// or
# https:// plus everything up to a character at or below U+0020), a maximal
# run of Unicode letters and digits, or any single character above U+0020.
TOKEN = r"https?://[^\x00-\x20]*|[\p{L}\p{N}]+|[^\x00-\x20]"

# Maximal run of Unicode letters and digits (entity and near-duplicate words).
LETTER_DIGIT_RUN = r"[\p{L}\p{N}]+"

# A blank line holds only characters U+0000 to U+0020 (what Java's trim() strips).
BLANK_LINE = r"\A[\x00-\x20]*\z"

# Leading and trailing characters at or below U+0020.
EDGE_CONTROL_OR_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+$"

# Hashtag: '#' plus a maximal run of letters, digits or underscores, not glued
# to a preceding letter, digit or underscore.
HASHTAG = r"(?<![\p{L}\p{N}_])#[\p{L}\p{N}_]+"

# Mention: '@' plus a maximal run of ASCII letters, digits or underscores.
MENTION = r"@([A-Za-z0-9_]+)"

# Emoji: one code point in U+1F300..U+1FAFF (a surrogate pair is one character).
EMOJI = r"[\x{1F300}-\x{1FAFF}]"

# Host part of a link token.
LINK_HOST = r"^https?://([^/?#]*)"

# Client name inside the payload's HTML source link.
SOURCE_CLIENT = r"(?s)>(.*?)</a>"

# A JSON document whose first non-white-space character opens an object.
JSON_OBJECT_START = r"^[ \t\n\r]*\{"

# Default pattern of the checked word count.
DEFAULT_FILTER = "Flourish|stomach"


def full_match(pattern: str) -> str:
    """Anchor a pattern so it must match a whole string (no trailing newline)."""
    return r"\A(?:" + pattern + r")\z"


def sql_string(value: str) -> str:
    """Quote a Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
