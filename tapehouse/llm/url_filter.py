"""URL filtering with allow and block rules on hosts and paths, implemented as a sort-merge range join.

Hosts are keyed by their reversed labels, so `www.example.org` becomes `org.example.www.`. A host and its subdomains
then form an interval of keys with a common prefix, and any two such intervals are nested or disjoint. Rules and
URLs are sorted together by key, and a single sweep tracks the open intervals on a stack. Like the URLs, the rules
stay distributed and are never broadcast or collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    to_json,
    translate,
    when,
)

from tapehouse.session import checkpoint

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"^.*@|\.?(:[0-9]*)?\z"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = "allow",
    bare_hosts: bool = False,
) -> DataFrame:
    """Add the `host`, `path`, best matching `rule` and `verdict` for each `url` in `pages`.

    The host follows the first `://` and is ASCII-lowercased; `bare_hosts` also strips any user info, port and
    trailing dot. A null URL, or one without `://`, has an empty host and path. A rule (verdict, host, path)
    matches its host and all subdomains if its path is a prefix of the URL's path. Precedence is by longest combined
    host and path, then longest host, then `block`. With no match, `rule` is null and `default_verdict` applies.

    Rules with a missing host or unknown verdict are ignored, and a null path matches every path. Each input row
    produces one output row. Input columns are preserved unless one of the four new columns replaces them.
    """
    if default_verdict not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    url = coalesce("url", lit(""))
    host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))
    urls = pages.select(
        struct("*").alias("row"),
        (regexp_replace(host, _HOST_STRIP_PATTERN, "") if bare_hosts else host).alias(
            "host"
        ),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    rules = rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS)).select(
        "verdict",
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    events = _build_sorted_events(urls, rules)
    schema = events.select(
        "row", "host", "path", col("verdict").alias("rule"), "verdict"
    ).schema
    row = col("row")
    for name in ("host", "path", "rule"):
        row = row.withField(name, col(name))
    row = row.withField("verdict", coalesce("verdict", lit(default_verdict)))
    return (
        events.mapInArrow(_sweep_partition, schema)
        .select(row.alias("row"))
        .select("row.*")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _build_sorted_events(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Co-partition URLs with every rule that could match them, and sort each partition by key.

    Hosts are hashed into buckets (`zone`) by their last two labels. To handle skew, each bucket is salted (`lane`)
    in proportion to its URL count, which spreads a hot host across many tasks. Each rule is replicated for every
    salt of its bucket, or of all buckets if it targets a top-level domain.
    """
    num_buckets = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reversed_labels = reverse(split("host", r"\."))
    bucket = pmod(F.hash(F.slice(reversed_labels, 1, 2)), lit(num_buckets))
    urls = urls.withColumn("zone", bucket)
    bucket_sizes = checkpoint(urls.groupBy("zone").count())
    url_fraction = col("count") / bucket_sizes.select(F.sum("count")).scalar()
    salt_counts = broadcast(
        bucket_sizes.select(
            "zone", ceil(4 * num_buckets * url_fraction).cast("int").alias("lanes")
        )
    )

    urls = urls.join(salt_counts, "zone").withColumn(
        "lane", pmod(F.hash(to_json("row")), col("lanes"))
    )
    rule_buckets = when(
        size(reversed_labels) == 1, sequence(lit(0), lit(num_buckets - 1))
    ).otherwise(array(bucket))
    rules = rules.withColumn("zone", explode(rule_buckets)).join(salt_counts, "zone")
    rules = rules.withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
    # Prefix the key with the bucket and salt so the sweep closes all intervals when either changes.
    sort_key = concat_ws(".", "zone", "lane", reversed_labels, lit(""))
    events = urls.unionByName(rules, allowMissingColumns=True).repartition(
        "zone", "lane"
    )
    events = events.select(sort_key.alias("key"), "host", "path", "verdict", "row")
    return events.sortWithinPartitions("key", col("verdict").asc_nulls_last())


class _Rule(NamedTuple):
    """A URL rule whose tuple ordering defines its precedence."""

    length: int
    host_length: int
    verdict: str | None
    text: str | None


_NO_RULE = _Rule(0, 0, None, None)


@dataclass
class _Interval:
    """The rules for one host, indexed by path prefix."""

    key: str
    rules: dict[str, _Rule] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, host: str, path: str, verdict: str) -> None:
        rule = _Rule(len(host + path), len(host), verdict, host + path)
        self.rules[path] = max(rule, self.rules.get(path, _NO_RULE))
        self.path_lengths.add(len(path))

    def best(self, path: str) -> _Rule:
        return max(
            self.rules.get(path[:length], _NO_RULE) for length in self.path_lengths
        )


def _sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each URL in a sorted partition to the highest-precedence rule among the intervals containing its key."""
    stack: list[_Interval] = []
    for batch in batches:
        matched_rules = []
        for key, host, path, verdict in zip(
            *batch.select(["key", "host", "path", "verdict"]).to_pydict().values()
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matched_rules.append(
                    max((interval.best(path) for interval in stack), default=_NO_RULE)
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_Interval(key))
            stack[-1].add(host, path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(["row", "host", "path"])
        urls = urls.append_column(
            "rule", pa.array([rule.text for rule in matched_rules], pa.string())
        )
        yield urls.append_column(
            "verdict", pa.array([rule.verdict for rule in matched_rules], pa.string())
        )
