"""Judge page addresses by allow and block rules, each a host with a path prefix.

A rule fits its host and all subdomains, and every path that starts with its
own. Of all rules that fit, the longest decides.

Hosts are written backwards, so a host and its parents are its first one, two,
three labels. Among the paths of one host, a prefix is an interval: everything
from the prefix itself to the prefix followed by the greatest possible byte.
Intervals of one host nest or lie apart. A sorted sweep over their ends keeps the
stack of active rules, one slot for each level of nesting, and leaves a list of
places where the innermost rule changes. Addresses and places are then sorted
together, and each address takes the rule of the last place before it.

An address asks once for its host and once for each parent, never for more
labels than the deepest rule has, and only where a rule names that host. Hosts
with many addresses are dealt over several tasks, each with all places of the host.

A null address, or one without ``://``, has an empty host and path, which no rule
fits. Repeated rows are judged alike, one result row each. If two rules are
equal, block wins. An empty table, or one of rules, is allowed. Only ``page_id``
and ``url`` are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.llm.columns import by_slot, read_table, stored

#: Host, path prefix and action.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: A host with more than this share of all questions is dealt over several tasks, so at most this many hosts are.
SHARES = 1024
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_UNTIL_NOW = (Window.unboundedPreceding, Window.currentRow)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host, and the path up to a query or fragment."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    part = lambda pattern, group: F.coalesce(F.regexp_extract(rest, pattern, group), F.lit(""))
    return (F.translate(part("^[^/?#]*", 0), _CAPITALS, _CAPITALS.lower()),
            part("^[^/?#]*([^?#]*)", 1))


def _backwards(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rules as a table of ``host``, ``path`` and ``action``."""
    rows = [F.struct(*[F.lit(v).alias(n) for n, v in zip(("host", "path", "action"), r)]) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def rule_changes(rules: DataFrame) -> DataFrame:
    """Per backwards host, the places in path order where the innermost active rule changes, and that rule or null."""
    rules = rules.groupBy("host", "path").agg(F.max("action").alias("action"))
    start = F.col("path").cast("binary")
    rule = F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "action")
    ends = rules.select(F.array_join(_backwards(F.col("host")), ".").alias("key"), F.inline(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("step"), rule.alias("opened")),
        F.struct(F.concat(start, F.lit(b"\xff")).alias("at"), F.lit(-1).alias("step"), F.lit(None).alias("opened")))))
    in_order = Window.partitionBy("key").orderBy("at").rowsBetween(*_UNTIL_NOW)
    level = ends.withColumn("level", F.sum("step").over(in_order))
    slot = Window.partitionBy("key", "level").orderBy("at").rowsBetween(*_UNTIL_NOW)
    return level.select("key", "at", F.when(F.col("level") > 0, F.last("opened", True).over(slot)).alias("top"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` (null if none fits) and the ``verdict``."""
    host, path = host_and_path(F.col("url"))
    urls = stored(pages.select("page_id", host.alias("host"), path.alias("path"))
                  .withColumn("row", F.monotonically_increasing_id()), "urls")
    changes = stored(rule_changes(rules), "rule-changes")
    deepest = changes.agg(F.max(F.size(F.split("key", r"\.")))).first()[0] or 0
    labels = F.slice(_backwards(F.col("host")), 1, deepest) if deepest else F.array().cast("array<string>")
    parents = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, 1, i + 1), "."))
    asked = by_slot(urls.where("host != ''").select("row", F.col("path").cast("binary").alias("at"),
                                                    F.explode(parents).alias("key")), changes, "key")[0]
    counts = stored(asked.groupBy("key").count(), "questions")
    total = counts.agg(F.sum("count")).first()[0] or 1
    busy = counts.where(F.col("count") * SHARES > total).select(
        "key", F.ceil(F.col("count") * SHARES / total).cast("int").alias("deals"))
    dealt = lambda df: df.join(F.broadcast(busy), "key", "left").withColumn("deals", F.coalesce("deals", F.lit(1)))
    questions = dealt(asked).select("key", F.pmod(F.xxhash64("row"), "deals").cast("int").alias("deal"), "at", "row",
                                    F.lit(None).cast(changes.schema["top"].dataType).alias("top"))
    places = dealt(changes).select("key", F.explode(F.sequence(F.lit(0), F.col("deals") - 1)).alias("deal"), "at",
                                   F.lit(None).cast("long").alias("row"), "top")
    sweep = Window.partitionBy("key", "deal").orderBy("at", F.col("row").asc_nulls_first()).rowsBetween(*_UNTIL_NOW)
    active = F.last(F.when(F.col("row").isNull(), F.struct("top")), True).over(sweep)["top"]
    fits = (places.unionByName(questions).select("row", active.alias("fit"))
            .where("row IS NOT NULL AND fit IS NOT NULL").groupBy("row").agg(F.max("fit").alias("fit")))
    return urls.join(fits, "row", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.action", F.lit(otherwise)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the rules allow or block the address of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"), rule_table(spark))


# The same for RULES: every address is compared with every rule (DuckDB).
PAGE_URL_VERDICTS_SQL = r"""
WITH rules(host, path, action) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), rests AS (
  SELECT page_id, coalesce(regexp_extract(url, '(?s)^.*?://(.*)$', 1), '') AS rest FROM pages
), parts AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS host, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM rests
), fits AS (
  SELECT page_id, arg_max(r, length(r.host || r.path)) AS best
  FROM parts p JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
  GROUP BY page_id
)
SELECT page_id, host, path, best.host || best.path AS rule, coalesce(best.action, 'allow') AS verdict
FROM parts LEFT JOIN fits USING (page_id)
"""
