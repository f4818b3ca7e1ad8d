"""Allow or block URLs against a rule table of any size, using only built-in Spark functions.

An inverted index keys each rule by whichever of its literal tokens appears in the fewest URLs. URL tokens are joined
to that index and only the candidate rules' regexes are evaluated, so per-URL cost barely depends on the rule count.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from wardlens.llm.joins import (
    broadcast_if_small,
    is_small,
    join_lookup,
    join_materialized_lookup,
)
from wardlens.staging import materialize

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = ("verdict", "host", "path", "pattern")

# Added to every URL's tokens. Rules with no literal token are indexed under it.
_CATCH_ALL_TOKEN = ""
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = r"[a-z0-9]+"
_NON_WILDCARD_TOKEN = r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"
_SEPARATOR = r"(?:\A|[^a-z0-9]|\z)"


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``. The path is case-sensitive."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PatternRule:
    """Matches anywhere in the URL, ignoring ASCII case. ``*`` is a wildcard; ``^`` matches a separator or either end.

    A separator is any character other than an ASCII letter or digit. A pattern with no token delimited by separators
    on both sides (``casino``, unlike ``^casino^``) cannot be indexed and is evaluated against every URL.
    """

    verdict: str
    pattern: str

    @property
    def name(self) -> str:
        return self.pattern


Rule = SiteRule | PatternRule

# Keywords that indicate gambling, pharmacy, adult, spam and tracking sites.
BLOCKLIST_PATTERNS = tuple(
    PatternRule(BLOCK, pattern)
    for pattern in "^casino^ ^poker^ ^bets^ ^pills^ ^viagra^ ^porn^ ^xxx^ ^adult^ ^spam^ ^ads^ ^adserver^".split()
)


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert rule objects to a DataFrame with ``RULE_COLUMNS``."""
    schema = pa.schema(dict.fromkeys(RULE_COLUMNS, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([vars(rule) for rule in rules], schema)
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame | Iterable[Rule],
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the winning site ``rule`` or ``pattern``, and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues
    to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Site rules take precedence over
    patterns, then longer rules over shorter ones, then block over allow. Unmatched URLs get ``default``.

    A ``rules`` DataFrame must have ``RULE_COLUMNS``. A row with a pattern is a ``PatternRule``, a row with only a host
    is a ``SiteRule`` (a null path is treated as empty), and a row with neither is ignored. Any verdict other than
    allow or block raises ``ValueError``.

    URLs are never truncated, duplicate rows are preserved, and empty input gives empty output. Other columns pass
    through unless they share a name with one of the five output columns, which overwrite them. Invalid UTF-8 bytes are
    treated as replacement characters. Pages are shuffled only if there are too many matched URLs to broadcast.
    """
    if default not in (ALLOW, BLOCK):
        raise _unknown_verdict_error(default)
    url = coalesce(make_valid_utf8(col(url_col).cast("string")), lit("")).alias("url")
    urls = pages.select(url)
    decisions = RuleIndex.build(rules, urls).decisions(urls)

    output_cols = {
        "host": _extract_host(),
        "path": _path(),
        "rule": when(~col("is_pattern"), col("name")),
        "pattern": when(col("is_pattern"), col("name")),
        "verdict": coalesce("verdict", lit(default)),
    }
    input_aliases = {f"given_{i}": name for i, name in enumerate(pages.columns)}
    keyed_pages = (
        pages.select("*", url)
        .toDF(*input_aliases, "url")
        .withColumn("digest", _hash_url())
    )
    joined = join_lookup(
        keyed_pages, decisions, "digest", spread_by=spark_partition_id()
    )
    passthrough_cols = (
        col(alias).alias(name)
        for alias, name in input_aliases.items()
        if name.lower() not in output_cols
    )
    return joined.select(
        *passthrough_cols, *(column.alias(name) for name, column in output_cols.items())
    )


@dataclass(frozen=True)
class RuleIndex:
    """A materialized inverted index (``filed``) with one ``token`` per rule. Input ``url`` columns must be non-null."""

    filed: DataFrame

    @classmethod
    def build(cls, rules: DataFrame | Iterable[Rule], urls: DataFrame) -> RuleIndex:
        """Index each rule by its least frequent token in ``urls``, breaking ties by frequency among rules.

        The index is correct for any URLs; ``urls`` only affects its selectivity.
        """
        rules_df = (
            rules
            if isinstance(rules, DataFrame)
            else create_rule_table(urls.sparkSession, rules)
        )
        rule_tokens = materialize(_index_rules_by_token(rules_df))
        if invalid_rule := rule_tokens.filter(
            isnull("verdict") | ~col("verdict").isin(ALLOW, BLOCK)
        ).first():
            raise _unknown_verdict_error(invalid_rule.verdict)

        url_tokens = urls.select(_explode_url_tokens())
        if is_small(rule_tokens):
            url_tokens = url_tokens.join(
                broadcast(rule_tokens.select("token")), "token", "left_semi"
            )
        occurrences = url_tokens.selectExpr("token", "1 AS urls", "0 AS rules").union(
            rule_tokens.selectExpr("token", "0", "1")
        )
        token_counts = occurrences.groupBy("token").agg(
            F.sum("urls").alias("urls"), F.sum("rules").alias("rules")
        )
        rules_with_counts = join_lookup(
            rule_tokens, token_counts.filter("rules > 0"), "token", spread_by="name"
        )
        rarest_token = F.min(struct("urls", "rules", "token"))["token"].alias("token")
        return cls(
            materialize(
                rules_with_counts.groupBy(
                    "is_pattern", "name", "verdict", "expression"
                ).agg(rarest_token)
            )
        )

    def candidates(self, urls: DataFrame) -> DataFrame:
        """Return one row per candidate (URL, rule) pair."""
        parsed_urls = urls.select(
            "url",
            concat_ws("#", _extract_host(), _path()).alias("site"),
            _ascii_lower(col("url")).alias("lowered"),
            _hash_url(),
        )
        if is_small(self.filed):
            return parsed_urls.select("*", _explode_url_tokens()).join(
                broadcast(self.filed), "token"
            )
        # Shuffle tokens with the URL's digest: a copy of the URL per token would be quadratic in URL length.
        parsed_urls = materialize(parsed_urls.dropDuplicates(["digest"]))
        joined = join_materialized_lookup(
            parsed_urls.select("digest", _explode_url_tokens()),
            self.filed,
            "token",
            spread_by="digest",
        )
        return joined.filter(isnotnull("name")).join(
            broadcast_if_small(parsed_urls), "digest"
        )

    def decisions(self, urls: DataFrame) -> DataFrame:
        """Return the winning rule's ``is_pattern``, ``name`` and ``verdict`` for each matched URL ``digest``."""
        match_target = when(col("is_pattern"), col("lowered")).otherwise(col("site"))
        matches = self.candidates(urls).filter(
            regexp_like(match_target, col("expression"))
        )
        precedence = struct(
            "is_pattern", -length("name"), col("verdict") == ALLOW, "name", "verdict"
        )
        best_matches = matches.groupBy("digest").agg(F.min(precedence).alias("first"))
        return best_matches.select(
            "digest", "first.is_pattern", "first.name", "first.verdict"
        )


def _index_rules_by_token(rules: DataFrame) -> DataFrame:
    """Build each rule's regex ``expression`` and explode to one row per ``token`` that a matching URL must contain."""
    verdict, host, path, pattern = (
        make_valid_utf8(col(name).cast("string")) for name in RULE_COLUMNS
    )
    path = coalesce(path, lit(""))
    is_pattern = pattern.isNotNull()
    regex = when(is_pattern, _build_pattern_regex(pattern)).otherwise(
        _build_site_regex(host, path)
    )
    # A pattern's first and last tokens, and a path's last token, may be only part of a longer URL token.
    wildcard_pattern = when(is_pattern, format_string("*%s*", pattern)).otherwise(
        format_string(".%s.%s*", host, path)
    )
    tokens = array_distinct(
        regexp_extract_all(_ascii_lower(wildcard_pattern), lit(_NON_WILDCARD_TOKEN), 0)
    )
    rule_tokens = rules.filter(is_pattern | host.isNotNull()).select(
        is_pattern.alias("is_pattern"),
        coalesce(pattern, concat(host, path)).alias("name"),
        verdict.alias("verdict"),
        regex.alias("expression"),
        explode_outer(tokens).alias("token"),
    )
    return rule_tokens.fillna({"token": _CATCH_ALL_TOKEN})


def _build_site_regex(host: Column, path: Column) -> Column:
    escaped_host, escaped_path = (
        regexp_replace(part, r"\p{Punct}", r"\\$0")
        for part in (_ascii_lower(host), path)
    )
    return format_string(r"\A(?:[^/?#]*\.)?%s#%s", escaped_host, escaped_path)


def _build_pattern_regex(pattern: Column) -> Column:
    escaped = regexp_replace(_ascii_lower(pattern), r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_separators = replace(escaped, lit("^"), lit(_SEPARATOR))
    # The earliest match of each segment between wildcards is sufficient, so use atomic groups to prevent backtracking.
    return format_string(
        r"(?s)\A(?>.*?%s)", replace(with_separators, lit("*"), lit(")(?>.*?"))
    )


def _explode_url_tokens() -> Column:
    tokens = regexp_extract_all(_ascii_lower(col("url")), lit(_TOKEN), 0)
    return explode(array_union(tokens, array(lit(_CATCH_ALL_TOKEN)))).alias("token")


def _extract_host() -> Column:
    return _ascii_lower(regexp_extract("url", _HOST_AND_PATH, 1))


def _path() -> Column:
    return regexp_extract("url", _HOST_AND_PATH, 2)


def _hash_url() -> Column:
    return unhex(substring(sha2("url", 256), 1, 32)).alias("digest")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _unknown_verdict_error(verdict: str | None) -> ValueError:
    return ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {verdict}")
