"""Regex matching that behaves consistently across JVM versions.

Rule authors expect ASCII word boundaries and a dot that stops only at a line feed. Java's ``\\b``
counts any Unicode letter as a word character before Java 19, and its dot also stops at CR and
other line separators. Both would let an attacker evade a signature with one unusual character.
Java also matches repeated groups recursively, so long input can overflow the stack and crash the
JVM.
"""

import re
import warnings
from collections.abc import Callable, Iterable
from contextlib import suppress

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from logmoat.functions.logic import any_of

try:
    from re import _parser as regex_syntax
except ImportError:
    regex_syntax = None

_MAX_REQUIRED_LITERALS = 40
# Up to this length, recursing once per character does not risk a stack overflow.
_STACK_SAFE_TEXT_BYTES = 200
_GROUP_REPEAT = re.compile(r"\)(?:[*+]|\{[\d,]+\})(?!\+)")
_COMMON_PUNCTUATION = " /.-_=&?:,%"
_TOKEN = re.compile(
    r"""
      (?P<word_start>   \\b (?= [A-Za-z0-9] (?![?*{]) ) )
    | (?P<boundary>     \\b )
    | (?P<no_boundary>  \\B )
    | (?P<escape>       \\[pPx]\{[^}]*\} | \\. )
    | (?P<char_class>   \[ \^? \]? (?: \\. | [^\]\\] )* \] )
    | (?P<named_group>  \(\?P<\w+> )
    | (?P<plain_brace>  \{ (?! \d+ (?:,\d*)? \} ) )
    """,
    re.VERBOSE | re.DOTALL,
)
_JAVA_TRANSLATIONS = {
    "word_start": r"(?<!\w)",
    "boundary": r"(?:(?<!\w)(?=\w)|(?<=\w)(?!\w))",
    "no_boundary": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
    "named_group": "(",
    "plain_brace": r"\{",
}
# Java treats these as set operators inside a character class.
_CLASS_OPERATOR = re.compile(r"(\\.)|([\[&])", re.DOTALL)


def to_java_pattern(pattern: str) -> str:
    """Translate a Perl-style pattern to Java syntax, preserving group numbers."""
    return "(?d)" + _TOKEN.sub(_translate_token, pattern)


def _translate_token(token: re.Match) -> str:
    if token.lastgroup == "char_class":
        return "[" + _CLASS_OPERATOR.sub(
            lambda match: match[1] or "\\" + match[2], token[0][1:]
        )
    return _JAVA_TRANSLATIONS.get(token.lastgroup, token[0])


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches anywhere in ``text``. Return null for null input.

    Java tries every alternative at every position, and most rows match none, so rows are first
    prefiltered with a substring search for the pattern's required literals. If the pattern has a
    repeated group, long candidate strings are searched outside the JVM in an Arrow UDF.
    """
    is_match = text.rlike(to_java_pattern(pattern))
    literals = extract_required_literals(pattern)
    lowered = F.lower(text)
    may_match = (
        any_of(lowered.contains(term) for term in literals) if literals else F.lit(True)
    )
    if has_repeated_group(pattern) and (search := _compile_stack_safe_search(pattern)):
        is_long = F.octet_length(text) > _STACK_SAFE_TEXT_BYTES
        udf_match = F.arrow_udf(search, "boolean")(F.when(is_long & may_match, text))
        is_match = F.when(is_long, udf_match).otherwise(is_match)
    return may_match & is_match


def has_repeated_group(pattern: str) -> bool:
    """Check for a repeated group, which can make Java's stack usage grow with input length."""
    return bool(_GROUP_REPEAT.search(_TOKEN.sub("_", pattern)))


def _compile_stack_safe_search(pattern: str) -> Callable[[pa.Array], pa.Array] | None:
    """Return a search function using ``re`` or else Arrow; None if both reject the pattern."""

    def search_with_python(texts: pa.Array) -> pa.Array:
        results = [
            None if text is None else bool(compiled.search(text))
            for text in texts.tolist()
        ]
        return pa.array(results, pa.bool_())

    def search_with_arrow(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, pattern)

    with suppress(re.error, ValueError), warnings.catch_warnings(action="ignore"):
        compiled = re.compile(pattern, re.ASCII)
        return search_with_python
    with suppress(pa.ArrowInvalid):
        search_with_arrow(pa.array([""]))
        return search_with_arrow
    return None


def extract_required_literals(pattern: str) -> list[str]:
    """Return lowercase literals such that every match contains at least one; empty if unknown."""
    if regex_syntax is None:
        return []
    try:
        with warnings.catch_warnings(action="ignore"):
            literals = _required_literals_in_sequence(regex_syntax.parse(pattern))
    except re.error:
        return []
    return sorted(literals) if len(literals) <= _MAX_REQUIRED_LITERALS else []


def _required_literals_in_sequence(sequence: Iterable[tuple]) -> set[str]:
    """Return the literals of the most selective part. One part suffices, since all must match."""
    candidates, literal = [], ""
    repeat_opcodes = (regex_syntax.MAX_REPEAT, regex_syntax.MIN_REPEAT)
    for opcode, operand in sequence:
        if opcode is regex_syntax.LITERAL and " " <= chr(operand) <= "~":
            literal += chr(operand).lower()
            candidates.append({literal})
            continue
        literal = ""
        if opcode is regex_syntax.BRANCH:
            branch_literals = [
                _required_literals_in_sequence(branch) for branch in operand[-1]
            ]
            candidates.append(
                set().union(*branch_literals) if all(branch_literals) else set()
            )
        elif opcode is regex_syntax.SUBPATTERN or (
            opcode in repeat_opcodes and operand[0] > 0
        ):
            candidates.append(_required_literals_in_sequence(operand[-1]))
    return max(
        filter(None, candidates),
        key=lambda literals: min(map(_estimate_selectivity, literals)),
        default=set(),
    )


def _estimate_selectivity(word: str) -> int:
    """Estimate a literal's rarity by length, weighting symbols such as quotes more heavily."""
    return sum(
        1 if char.isalnum() or char in _COMMON_PUNCTUATION else 4 for char in word
    )


def get_pattern_error(spark: SparkSession, pattern: str) -> str | None:
    """Return the JVM's compilation error for ``pattern``, or None if it compiles."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(to_java_pattern(pattern))
    except IllegalArgumentException as error:
        return str(error).splitlines()[0]
    return None
