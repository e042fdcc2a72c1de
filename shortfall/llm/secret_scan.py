"""Detect and redact credentials using a single automaton that combines all rules."""

from bisect import bisect
from collections.abc import Collection, Iterator, Sequence
from functools import cache, partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from shortfall.llm.automaton import SEPARATOR, Automaton, iter_set_bits
from shortfall.llm.batches import map_texts
from shortfall.llm.frames import with_text

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""

# An ASCII-armoured key may have header lines, and its newlines are escaped inside a JSON string.
_KEY_LABEL = r"[A-Z ]*PRIVATE KEY(?: BLOCK)?"
_KEY_BODY = r"(?:[A-Za-z0-9+/=\s\\:,.()]|-[A-Za-z0-9])+"


class Rule(NamedTuple):
    """Detection rule for a ``secret`` immediately preceded by ``context``. Both are regexes over UTF-8 bytes.

    Matching is leftmost-longest and non-overlapping. Matches whose secret is shorter than
    ``min_length`` bytes are discarded afterwards.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""


# Assignments to credential-like names, cloud access key IDs, long hexadecimal keys, and documented token formats.
RULES = (
    Rule("assign", r"[A-Za-z0-9+/_.=-]+", 6, context=_ASSIGNMENT),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+|github_pat_[A-Za-z0-9]+_[A-Za-z0-9]+", 40),
    Rule("gitlab", r"glpat-[\w-]+", 26),
    Rule("npm", r"npm_[A-Za-z0-9]+", 40),
    Rule("google", r"AIza[\w-]+", 39),
    Rule("slack", r"xox[abprs]-[\w-]+", 24),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 32),
    Rule("bearer", r"[A-Za-z0-9+/_.=-]+", 24, context=r"Bearer +"),
    Rule("url_login", r"[\w.%-]+:[^\s:@/]+@", context=r"://"),
    Rule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}-----{_KEY_BODY}-----END {_KEY_LABEL}-----",
    ),
)


class _Span(NamedTuple):
    start: int
    rule: int
    end: int


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, with_context: Collection[str] = ()
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Spans are sorted by start, then rule. Offsets are zero-based, end-exclusive and measured in code
    points. They exclude the rule's context, except for kinds in ``with_context``, whose spans cover
    the full match. Spans from different rules may overlap. Texts are never truncated, and null or
    empty text has no secrets. Rows are scanned independently and all other columns are preserved;
    an existing ``secrets`` column is overwritten.
    """
    scan_texts = partial(
        _get_scanner(tuple(rules)).find, with_context=frozenset(with_context)
    )
    secrets = map_texts(
        "text", scan_texts, "array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each span detected by ``find_secrets`` with ``marker``, merging overlaps. Null text stays null."""
    scanner = _get_scanner(tuple(rules))
    redacted = map_texts(
        "text", lambda texts: scanner.redact(texts, marker.encode()), "binary"
    )
    return with_text(docs, coalesce(redacted.cast("string"), "text"))


class _Scanner:
    """Scanner that finds the match starts for all rules in one reverse pass of the combined automaton.

    Per-rule automata then scan forward from those offsets only, to locate each secret.
    """

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        full_patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self._combined = Automaton.compile(full_patterns, backwards=True, anywhere=True)
        self._parts = [
            (Automaton.compile([rule.context]), Automaton.compile([rule.secret]))
            for rule in rules
        ]
        if any(secret.accepts[0] for _, secret in self._parts):
            raise ValueError("A rule must not take empty text for a secret")

    def find(
        self, texts: list[bytes], with_context: Collection[str]
    ) -> list[list[tuple[str, int, int]]]:
        """Return the secrets in each text, with offsets in code points."""
        findings = []
        for text, spans in zip(texts, self._spans(texts, with_context)):
            char_offsets, prev_offset = {0: 0}, 0
            for offset in sorted(
                {boundary for span in spans for boundary in (span.start, span.end)}
            ):
                n_chars = len(
                    text[prev_offset:offset].translate(None, _CONTINUATION_BYTES)
                )
                char_offsets[offset] = char_offsets[prev_offset] + n_chars
                prev_offset = offset
            findings.append(
                [
                    (self._rules[rule_idx].kind, char_offsets[start], char_offsets[end])
                    for start, rule_idx, end in spans
                ]
            )
        return findings

    def redact(self, texts: list[bytes], marker: bytes) -> list[bytes | None]:
        """Return each text with its secrets replaced by ``marker``, or None if it has no secrets."""
        return [
            marker.join(_iter_unmatched_segments(text, spans)) if spans else None
            for text, spans in zip(texts, self._spans(texts))
        ]

    def _spans(
        self, texts: list[bytes], with_context: Collection[str] = ()
    ) -> list[list[_Span]]:
        data = SEPARATOR.join(texts)
        text_offsets = [0, *accumulate(len(text) + 1 for text in texts)]
        reverse_offsets, rule_masks = self._combined.scan(data[::-1])
        spans = [[] for _ in texts]
        last_end = [0] * len(self._rules)
        for match_start, rule_mask in zip(
            (len(data) - 1 - reverse_offsets[::-1]).tolist(), rule_masks[::-1].tolist()
        ):
            for rule_idx in iter_set_bits(rule_mask):
                if match_start < last_end[rule_idx]:
                    continue
                secret_start, last_end[rule_idx] = self._secret_at(
                    data, match_start, rule_idx
                )
                if (
                    last_end[rule_idx] - secret_start
                    >= self._rules[rule_idx].min_length
                ):
                    text_idx = bisect(text_offsets, match_start) - 1
                    span_start = (
                        match_start
                        if self._rules[rule_idx].kind in with_context
                        else secret_start
                    )
                    spans[text_idx].append(
                        _Span(
                            span_start - text_offsets[text_idx],
                            rule_idx,
                            last_end[rule_idx] - text_offsets[text_idx],
                        )
                    )
        return [sorted(text_spans) for text_spans in spans]

    def _secret_at(
        self, data: bytes, match_start: int, rule_idx: int
    ) -> tuple[int, int]:
        """Return the span of the longest secret after the longest context that is followed by a secret."""
        context, secret = self._parts[rule_idx]
        starts = reversed(context.match_ends(data, match_start))
        return next(
            (start, ends[-1])
            for start in starts
            if (ends := secret.match_ends(data, start))
        )


@cache
def _get_scanner(rules: tuple[Rule, ...]) -> _Scanner:
    return _Scanner(rules)


def _iter_unmatched_segments(text: bytes, spans: list[_Span]) -> Iterator[bytes]:
    offset = 0
    for span in spans:
        if span.start >= offset:
            yield text[offset : span.start]
        offset = max(offset, span.end)
    yield text[offset:]
