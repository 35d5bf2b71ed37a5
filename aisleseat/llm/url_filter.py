"""Filter URLs against allowlists and blocklists of any size using a range join.

With its labels reversed, as in ``org.example.www.``, a host is prefixed by the key of every domain
it belongs to. A first prefix match finds the rule hosts that match a URL's host, and a second finds
the rules for those hosts that match its path. Only built-in Spark expressions are used, and the
rules are never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    explode_outer,
    format_string,
    inline,
    length,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    split,
    struct,
    try_element_at,
    when,
)

from aisleseat.llm.columns import ascii_lower, text_or_empty
from aisleseat.llm.prefix_sweep import match_prefixes

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, between the host and any ``?`` or ``#``."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame from a short list of ``(verdict, host, path)`` tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


@dataclass(frozen=True)
class UrlFilter:
    """Filters URLs by ``rules``, a table of ``verdict`` (allow or block), ``host`` and ``path``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest matching rule takes precedence, with ties broken by the longer host. A rule listed with
    both verdicts blocks. If no rule matches, the verdict is ``default``.

    A rule without a host is ignored, one without a path matches every path, and any other verdict
    raises an error. A URL that is null or lacks ``://`` has an empty host and path, and matches no
    rule. Rows with the same id and URL are treated as one page.
    """

    rules: DataFrame
    default: str = ALLOW
    id_col: str = "page_id"
    url_col: str = "url"

    def __post_init__(self) -> None:
        if self.default not in (ALLOW, BLOCK):
            raise ValueError(
                f"default must be {ALLOW!r} or {BLOCK!r}, not {self.default!r}"
            )

    def verdicts(self, pages: DataFrame) -> DataFrame:
        """Return each page's id, ``host``, ``path``, best matching ``rule`` and ``verdict``."""
        return self._judge(pages).select(
            col("item.id").alias(self.id_col),
            url_host("item.url").alias("host"),
            url_path("item.url").alias("path"),
            "rule",
            "verdict",
        )

    def drop_blocked(self, pages: DataFrame) -> DataFrame:
        """Filter out blocked pages, preserving all input columns."""
        blocked = self._judge(pages).where(col("verdict") == BLOCK).select("item")
        keyed_pages = pages.select(self._item(), struct("*").alias("row"))
        return keyed_pages.join(blocked, "item", "left_anti").select("row.*")

    def _item(self) -> Column:
        page_key = struct(col(self.id_col).alias("id"), col(self.url_col).alias("url"))
        return page_key.alias("item")

    def _judge(self, pages: DataFrame) -> DataFrame:
        rules = self._distinct_rules()
        hosts = rules.select(_host_key(col("host")).alias("prefix")).distinct()
        host_matches = match_prefixes(
            pages.select(_host_key(url_host(self.url_col)).alias("key"), self._item()),
            hosts.withColumn("value", col("prefix")),
        )

        # Pages with no host match are kept with an empty host key, which matches no rule.
        candidates = host_matches.select("item", explode_outer("stack").alias("under"))
        key = _path_key(text_or_empty("under"), url_path("item.url"))
        rule_name = concat("host", "path")
        ranked_rule = struct(
            length(rule_name).alias("length"),
            length("host").alias("host_length"),
            rule_name.alias("rule"),
            "verdict",
        )
        prefix = _path_key(_host_key(col("host")), col("path"))
        path_matches = match_prefixes(
            candidates.select(key.alias("key"), "item"),
            rules.select(prefix.alias("prefix"), ranked_rule.alias("value")),
        )

        longest_match = try_element_at("stack", lit(-1))
        best_matches = path_matches.groupBy("item").agg(
            F.max(longest_match).alias("best")
        )
        verdict = coalesce("best.verdict", lit(self.default))
        return best_matches.select("item", "best.rule", verdict.alias("verdict"))

    def _distinct_rules(self) -> DataFrame:
        error_msg = format_string(
            "the rule for %s has the verdict %s", "host", "verdict"
        )
        verdict = col("verdict")
        validated = when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
            raise_error(error_msg)
        )
        normalized_rules = self.rules.where(col("host") != "").select(
            ascii_lower(col("host")).alias("host"),
            text_or_empty("path").alias("path"),
            (validated == BLOCK).alias("blocks"),
        )
        strictest_verdict = when(bool_or("blocks"), BLOCK).otherwise(ALLOW)
        return normalized_rules.groupBy("host", "path").agg(
            strictest_verdict.alias("verdict")
        )


def _host_key(host: Column) -> Column:
    """Reverse the host's labels. A trailing dot stops ``example.org`` matching ``examples.org``."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: Column, path: Column) -> Column:
    return concat(host_key, lit("/"), path)
