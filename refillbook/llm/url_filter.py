"""Match URLs against allow and block rules, using a trie of host labels and path segments."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.columns import ColumnOrName
from refillbook.llm.ragged import as_list
from refillbook.llm.tables import null_to_empty
from refillbook.llm.tasks import sanitize_text
from refillbook.operators.joins import skew_join
from refillbook.sources.scratch import stage_with_metrics
from refillbook.sources.shipping import ship_library

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_NODE_BYTES = 400


class Rule(NamedTuple):
    """A rule with its fields in precedence order: the greatest matching tuple wins."""

    length: int
    host_length: int
    verdict: str
    name: str


@dataclass(slots=True)
class _PathNode:
    """A trie node for a directory. Rules are keyed by the path suffix after the last slash."""

    segments: dict[str, "_PathNode"] = field(default_factory=dict)
    rules: dict[str, Rule] = field(default_factory=dict)
    longest_key: int = 0

    def fitting(self, segments: list[str]) -> Iterator[Rule]:
        node = self
        for segment in segments:
            for length in range(min(len(segment), node.longest_key) + 1):
                if rule := node.rules.get(segment[:length]):
                    yield rule
            if not (node := node.segments.get(segment)):
                return


@dataclass(slots=True)
class RuleTrie:
    """A trie of rules, keyed by host label from right to left and then by path segment."""

    labels: dict[str, "RuleTrie"] = field(default_factory=dict)
    paths: _PathNode | None = None

    def add(self, host: str, path: str, rule: Rule) -> None:
        """Insert a rule for ``host`` and its subdomains, matching paths with prefix ``path``."""
        host_node = self
        for label in reversed(host.split(".")):
            host_node = host_node.labels.setdefault(label, RuleTrie())
        path_node = host_node.paths = host_node.paths or _PathNode()
        *segments, last_segment = path.split("/")
        for segment in segments:
            path_node = path_node.segments.setdefault(segment, _PathNode())
        path_node.rules[last_segment] = max(
            rule, path_node.rules.get(last_segment, rule)
        )
        path_node.longest_key = max(path_node.longest_key, len(last_segment))

    def fitting(self, host: str, path: str) -> Iterator[Rule]:
        """Yield all matching rules. Lookup time is independent of the total number of rules."""
        host_node, segments = self, path.split("/")
        for label in reversed(host.split(".")):
            if not (host_node := host_node.labels.get(label)):
                return
            if host_node.paths:
                yield from host_node.paths.fitting(segments)


def _lower_ascii(text: ColumnOrName) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of rules from (verdict, host, path) tuples."""
    fields = pa.struct({name: pa.string() for name in ("verdict", "host", "path")})
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(rules), fields))
    )


def _match_rules_by_trie(urls: DataFrame, rules: DataFrame) -> DataFrame:
    trie = RuleTrie()
    for host, path, rule in rules.collect():
        trie.add(host, path, Rule(*rule))
    ship_library(urls.sparkSession)
    broadcast_trie = urls.sparkSession.sparkContext.broadcast(trie)

    @F.arrow_udf("verdict string, name string")
    def find_best_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(broadcast_trie.value.fitting, as_list(hosts), as_list(paths))
        best_rules = (max(rules, default=None) for rules in matches)
        fields = pa.struct({"verdict": pa.string(), "name": pa.string()})
        return pa.array(
            [rule and (rule.verdict, rule.name) for rule in best_rules], fields
        )

    return urls.withColumn("rule", find_best_rule("host", "path"))


def _match_rules_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules too large to broadcast by joining on each host suffix and directory prefix."""
    labels = F.split("host", r"\.")
    segments = F.split("path", "/")
    domains = F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")
    )
    folders = F.transform(segments, lambda _, i: F.slice(segments, 1, i))
    nodes = rules.select(
        F.col("host").alias("domain"),
        F.element_at(folders, -1).alias("folder"),
        F.col("path").alias("start"),
        "rule",
    )
    url_domains = (
        urls.select("host", "path").distinct().withColumn("domain", F.explode(domains))
    )
    best_rules = (
        skew_join(
            url_domains.withColumn("folder", F.explode(folders)),
            nodes,
            ["domain", "folder"],
        )
        .filter(F.startswith("path", "start"))
        .groupBy("host", "path")
        .agg(F.max("rule").alias("rule"))
    )
    return skew_join(urls, best_rules, ["host", "path"], "left")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    otherwise: str = ALLOW,
    trie_bytes: int = 128 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    continues up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and ``path``. A rule matches
    its host and all subdomains if its path is a prefix of the URL's; a null path is treated as
    empty and matches every path. Precedence goes to the longest combined host and path, then the
    longer host, then block. An unmatched URL gets a null rule and the verdict ``otherwise``. Rules
    without a host or a verdict are ignored, and an unknown verdict raises ``ValueError``.

    The trie is broadcast if its estimated size is at most ``trie_bytes``; larger rule sets use
    joins, with the same result. Duplicate rows are preserved, existing columns with the output
    names are replaced, and an empty input produces no rows.
    """
    name = F.concat("host", "path")
    sort_keys = [F.length(name), F.length("host"), F.col("verdict"), name]
    node_count = F.regexp_count(name, F.lit("[./]")) + 2
    staged = stage_with_metrics(
        rules.withColumns({"host": _lower_ascii("host"), "path": null_to_empty("path")})
        .filter((F.col("host") != "") & F.col("verdict").isNotNull())
        .withColumn(
            "rule", F.struct(*[key.alias(n) for n, key in zip(Rule._fields, sort_keys)])
        )
        .select("host", "path", "rule"),
        size=F.sum(node_count * _NODE_BYTES + 2 * F.octet_length(name)),
        unknown=F.max(
            F.when(~F.col("rule.verdict").isin(ALLOW, BLOCK), F.col("rule.verdict"))
        ),
    )
    if staged.metrics["unknown"] is not None:
        raise ValueError(
            f"a verdict is {ALLOW} or {BLOCK}, not {staged.metrics['unknown']!r}"
        )

    pages = pages.drop("host", "path", "rule", "verdict")
    urls = pages.select(
        F.struct("*").alias("page"),
        _lower_ascii(F.regexp_extract(sanitize_text("url"), _URL_PATTERN, 1)).alias(
            "host"
        ),
        F.regexp_extract(sanitize_text("url"), _URL_PATTERN, 2).alias("path"),
    )
    match_rules = (
        _match_rules_by_trie
        if (staged.metrics["size"] or 0) <= trie_bytes
        else _match_rules_by_join
    )
    return match_rules(urls, staged.rows).select(
        "page.*",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", F.lit(otherwise)).alias("verdict"),
    )
