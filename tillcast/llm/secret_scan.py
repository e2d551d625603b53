"""Scan text for credentials.

An Aho-Corasick automaton searches for the keywords of all rules at once. A rule's regex is evaluated only
where one of its keywords starts, and tokens with an embedded checksum are reported only if it is valid. The
scan is a single pass without a shuffle.
"""

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.documents import text_or_empty

# Keywords are matched against a normalized copy of the text with one byte per code point.
LOWERCASE_TABLE = bytes(range(256)).lower()
HEX_MASK_TABLE = bytes(
    ord("0" if chr(byte) in "0123456789abcdef" else " ") for byte in range(256)
)

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "".join(digit for digit in _BASE62 if digit not in "0IOl")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of ``keywords`` after both are normalized with ``folding``, and
    no keyword may contain another. Leftmost non-overlapping matches are selected, then filtered by ``is_valid``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool
    folding: bytes = LOWERCASE_TABLE


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _has_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(match["check"], _BASE62)


def _has_base58_check(match: re.Match) -> bool:
    decoded = _decode_base_n(match[0], _BASE58).to_bytes(82)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


# Generic heuristics for likely secrets from any provider.
GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    Rule("hex", ("0" * 32,), r"[0-9a-f]+", folding=HEX_MASK_TABLE),
)
# Documented token and key formats.
FORMAT_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})",
        _has_crc32,
    ),
    Rule(
        "npm",
        ("npm_",),
        r"npm_(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})",
        _has_crc32,
    ),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{_BASE58}]{{107}}",
        _has_base58_check,
    ),
    Rule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----[A-Za-z0-9+/=\s]{64,}-----END \1-----",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` column of spans with ``kind``, ``start`` and exclusive ``end``, as code point offsets.

    Spans are sorted by start, then by rule order; spans of different kinds may overlap. Null or empty text
    produces an empty list. Rows are scanned independently, so IDs and duplicates have no effect.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(rules)
        for texts in batches:
            yield pa.array([scanner.spans(text.as_py()) for text in texts], _SPANS_TYPE)

    return docs.withColumn("secrets", scan(text_or_empty()))


class _Scanner:
    """Match compiled rules against text, using one Aho-Corasick automaton per translation table."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = defaultdict(ahocorasick.Automaton)
        for rule_index, rule in enumerate(rules):
            automaton = self._automata[rule.folding]
            for keyword in (_fold(keyword, rule.folding) for keyword in rule.keywords):
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (rule_index, len(keyword))]
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        matches = []
        last_match_end = [0] * len(self._rules)
        for start, rule_index in self._keyword_hits(text):
            if start >= last_match_end[rule_index] and (
                match := self._patterns[rule_index].match(text, start)
            ):
                last_match_end[rule_index] = match.end()
                if self._rules[rule_index].is_valid(match):
                    matches.append((start, rule_index, match.end()))
        return [
            (self._rules[rule_index].kind, start, end)
            for start, rule_index, end in sorted(matches)
        ]

    def _keyword_hits(self, text: str) -> Iterator[tuple[int, int]]:
        for translation_table, automaton in self._automata.items():
            for end_index, hits in automaton.iter(_fold(text, translation_table)):
                for rule_index, length in hits:
                    yield end_index + 1 - length, rule_index


def _fold(text: str, translation_table: bytes) -> str:
    return (
        text.encode("latin-1", "replace").translate(translation_table).decode("latin-1")
    )
