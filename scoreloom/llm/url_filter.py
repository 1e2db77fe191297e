"""Allow or block URLs using pattern rules, without evaluating every rule against every URL.

Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. A URL's tokens
are joined to this inverted index, and only the resulting candidate rules have their regex run.

The rule set may be too large to broadcast. A bitmap prefilter keeps tokens with no rule out of the
shuffle, and skewed tokens such as ``com`` are joined to their few rules without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    char_length,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
    xxhash64,
)

from scoreloom.llm.frames import stage_lookup, ascii_lower, stage
from scoreloom.llm.skew import find_skewed_groups, prefilter_by_bitmap

_URL = r"://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# A token next to a wildcard, or at a rule's unanchored end, may match only part of a URL token.
_WHOLE_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL's tokens. Used as the index key for rules that have no whole token.
_CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Assign each row of ``pages`` (``page_id``, ``url``) the verdict of its best matching rule.

    ``rules`` has ``verdict`` (``allow`` or ``block``), ``host`` and ``path``. A rule matches URLs
    on its host or any subdomain whose path starts with the rule's path. ``*`` is a wildcard, and a
    null or empty host or path matches everything. The longest rule takes precedence; ties go to
    block rules, then to the first in lexicographic order. If no rule matches, ``rule`` is null and
    the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased;
    the path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    url = coalesce("url", lit(""))
    parsed_urls = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, _URL, 1)).alias("host"),
        regexp_extract(url, _URL, 2).alias("path"),
    )
    keyed_urls = parsed_urls.select(
        struct("*").alias("url"), _match_target("host", "path").alias("target")
    )
    url_tokens = keyed_urls.select(
        "*",
        explode(array_append(_extract_tokens(_TOKEN), _CATCH_ALL_TOKEN)).alias("token"),
    )

    precedence = struct(
        -char_length("rule"), col("verdict") != "block", "rule", "verdict"
    )
    best_matches = (
        join_candidate_rules(url_tokens, rules)
        .filter(regexp_like("target", "pattern"))
        .groupBy("url")
        .agg(F.min(precedence).alias("best"))
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return keyed_urls.join(best_matches, "url", "left").select(
        "url.*", "best.rule", verdict
    )


def join_candidate_rules(url_tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL ``token`` row to the rules indexed by that token."""
    token_hash = xxhash64("token")
    token_counts = stage(
        prefilter_by_bitmap(url_tokens, _candidate_index_tokens(rules), token_hash)
        .groupBy("token")
        .count()
    )
    rule_index = stage_lookup(index_rules(rules, token_counts))
    skewed_tokens = find_skewed_groups(token_counts, "count")
    prefiltered = prefilter_by_bitmap(url_tokens, rule_index, token_hash)
    if skewed_tokens is None:
        return prefiltered.join(rule_index, "token")
    skewed_matches = url_tokens.join(
        stage_lookup(rule_index.join(skewed_tokens, "token", "left_semi")), "token"
    )
    return (
        prefiltered.join(skewed_tokens, "token", "left_anti")
        .join(rule_index, "token")
        .unionByName(skewed_matches)
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict`` and ``pattern``, indexed by its rarest ``token``.

    ``token_counts`` holds the ``count`` of URLs per ``token``. An unknown verdict raises an error.
    """
    rarest_token = F.min(struct(coalesce("count", lit(0)), "token")).token.alias(
        "token"
    )
    candidates = _candidate_index_tokens(rules).join(token_counts, "token", "left")
    return candidates.groupBy("rule", "verdict", "pattern").agg(rarest_token)


def _candidate_index_tokens(rules: DataFrame) -> DataFrame:
    """Compile the rules and return one row per rule and candidate index ``token``."""
    host = ascii_lower(coalesce("host", lit("")))
    path = coalesce("path", lit(""))
    verdict = when(col("verdict").isin("allow", "block"), col("verdict")).otherwise(
        raise_error(concat(lit("A rule must allow or block: "), host, path))
    )
    host_pattern = _glob_to_regex(when(host == "", "*").otherwise(host), "[^#]*")
    pattern = concat(
        lit(r"(?s)^(?:[^#]*\.)?"),
        _match_target(host_pattern, _glob_to_regex(path, ".*")),
    )
    compiled_rules = rules.select(
        concat(host, path).alias("rule"),
        verdict.alias("verdict"),
        pattern.alias("pattern"),
        _match_target(host, path).alias("target"),
    )
    candidates = compiled_rules.withColumn(
        "token", explode_outer(_extract_tokens(_WHOLE_TOKEN))
    )
    return candidates.fillna({"token": _CATCH_ALL_TOKEN})


def _match_target(host: Column | str, path: Column | str) -> Column:
    """Concatenate host and path with a delimiter that cannot occur in either."""
    return concat(host, lit("#"), path)


def _extract_tokens(pattern: str) -> Column:
    return array_distinct(regexp_extract_all("target", lit(pattern), 0))


def _glob_to_regex(glob: Column, wildcard_regex: str) -> Column:
    """Convert a glob, in which only ``*`` is special, to a regular expression."""
    escaped = regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))
