"""Allow or block pages by URL pattern, using an inverted index to prune candidate rules.

Each rule is indexed by its literal token that occurs in the fewest URLs. For each URL, only the
regular expressions of rules indexed by its tokens are evaluated. Pages are scanned twice, once to
count tokens and once to apply the rules, and are not shuffled.
"""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.task_files import register_pickle_by_value

# Limit on the total length of all rule patterns, since the index is broadcast to every worker.
MAX_RULE_CHARACTERS = 20_000_000

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Index key for rules without a literal token, which are candidates for every URL.
_CATCH_ALL_TOKEN = ""

# Maps a token to its rules as (precedence, regex, pattern, verdict); lower precedence values win.
RuleIndex = dict[str, list[tuple[int, str, str, str]]]


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``.

    A ``*`` wildcard matches any characters within the host or path. Only paths are case-sensitive.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"{self.verdict!r} is neither 'allow' nor 'block'.")
        if (
            not self.host
            or re.search("[/A-Z]", self.host)
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"{self.pattern!r} needs a lower-case host and a path from '/'."
            )

    @property
    def pattern(self) -> str:
        """The host and path pattern, as reported in the output."""
        return self.host + self.path

    @property
    def expression(self) -> str:
        """The regular expression that the start of a URL's host and path must match."""
        host = "[^/]*".join(map(re.escape, self.host.split("*")))
        path = ".*".join(map(re.escape, self.path.split("*")))
        return rf"(?s)(?:[^/]*\.)?{host}(?![^/]){path}"

    @property
    def tokens(self) -> set[str]:
        """Complete tokens in every matching URL; excludes any next to ``*`` or ending the path."""
        candidates = re.findall(
            "[A-Za-z0-9*]+", self.pattern + ("*" if self.path else "")
        )
        return {token for token in candidates if "*" not in token}


def index_rules(rules: Sequence[Rule], url_counts: Mapping[str, int]) -> RuleIndex:
    """Index each rule by its token with the lowest URL count, breaking ties by rule count."""
    rule_counts = Counter(token for rule in rules for token in rule.tokens)

    def frequency_key(token: str) -> tuple:
        return url_counts.get(token, 0), rule_counts[token], token

    index = defaultdict(list)
    ranked = sorted(
        set(rules), key=lambda r: (-len(r.pattern), r.verdict != "block", r.pattern)
    )
    for precedence, rule in enumerate(ranked):
        token = min(rule.tokens, key=frequency_key, default=_CATCH_ALL_TOKEN)
        index[token].append((precedence, rule.expression, rule.pattern, rule.verdict))
    return dict(index)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], default: str = "allow"
) -> DataFrame:
    """Assign each ``page_id, url`` row the verdict of its longest matching rule, or ``default``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lowercased. The path
    follows, up to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Ties on
    rule length prefer block rules, then the pattern that sorts first. Each input row produces
    exactly one output row, even with a very long URL or a null or duplicate id; empty input
    produces empty output. Other columns are ignored.

    Returns:
        ``page_id``, ``host``, ``path``, the matched ``rule`` or null, and the ``verdict``.
    """
    if sum(len(rule.pattern) for rule in rules) > MAX_RULE_CHARACTERS:
        raise ValueError(f"The rules exceed {MAX_RULE_CHARACTERS} characters.")
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    index = index_rules(rules, _count_urls_with_tokens(parsed_urls, rules))
    broadcast_index = pages.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("rule string, verdict string")
    def match_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decision_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
        matcher = _RuleMatcher(broadcast_index.value)
        for targets in batches:
            matches = map(matcher.deciding_rule, targets.to_numpy(zero_copy_only=False))
            yield pa.array([rule or (None, default) for rule in matches], decision_type)

    classified = parsed_urls.withColumn(
        "decision", match_rules(F.concat("host", "path"))
    )
    return classified.select(*parsed_urls.columns, "decision.*")


def _count_urls_with_tokens(
    parsed_urls: DataFrame, rules: Sequence[Rule]
) -> dict[str, int]:
    """Count the URLs containing each rule token; the rule set bounds the collected result size."""
    tokens = pa.array({token for rule in rules for token in rule.tokens}, pa.string())
    rule_tokens = parsed_urls.sparkSession.createDataFrame(pa.table({"token": tokens}))
    token_expr = f"explode(array_distinct(regexp_extract_all(host || path, '{_TOKEN_PATTERN}', 0))) AS token"
    counts = (
        parsed_urls.selectExpr(token_expr)
        .join(F.broadcast(rule_tokens), "token")
        .groupBy("token")
        .count()
    )
    return dict(counts.collect())


class _RuleMatcher:
    """Matches a URL against the rules indexed by its tokens, compiling their regexes lazily."""

    def __init__(self, index: RuleIndex) -> None:
        self._index = index
        self._tokens = re.compile(_TOKEN_PATTERN).findall
        self._compiled = lru_cache(maxsize=50_000)(re.compile)

    def deciding_rule(self, target: str) -> tuple[str, str] | None:
        tokens = {_CATCH_ALL_TOKEN, *self._tokens(target)}
        candidates = sorted(
            rule for token in tokens for rule in self._index.get(token, ())
        )
        for _, regex, pattern, verdict in candidates:
            if self._compiled(regex).match(target):
                return pattern, verdict
        return None


register_pickle_by_value(__name__)
