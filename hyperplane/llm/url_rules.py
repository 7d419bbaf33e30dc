"""Allowing and blocking pages by rules on host and path.

A rule such as ``example.com/en/`` covers the host, all its subdomains and every
path that starts with the rule's path.  The longest rule that fits decides.

Hosts are written with their labels reversed, so that a rule's key is a prefix
of the keys it covers and stands for an interval of the sorted keys.  Rules and
pages are sorted together.  Each rule carries the stack of rules it is nested
in, and a page looks at the stack of the last rule before it: all rules that
cover the page are in there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hyperplane.llm.tables import ascii_lower, read_table, staged

HOST_END = "\u0001"  # sorts before every character of a host
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
OTHERWISE = "allow"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z in lower case."""
    return F.coalesce(ascii_lower(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where the url has no scheme."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _nested_rules(rules: DataFrame) -> DataFrame:
    """key, stack: each rule's key and the rules whose key starts it, the longest first."""
    keyed = rules.select(
        F.concat(F.array_join(_reversed_labels("host"), "."), F.lit(HOST_END), "path").alias("key"),
        F.concat("host", "path").alias("rule"), "action",
        (F.length("host") + 1).alias("shortest"),
    ).groupBy("key", "rule", "shortest").agg(F.max("action").alias("action"))
    outer = keyed.select(F.col("key").alias("prefix"),
                         F.struct(F.length("rule").alias("length"), "rule", "action", "key").alias("entry"))
    starts = F.transform(F.sequence("shortest", F.length("key")), lambda n: F.substring("key", F.lit(1), n))
    return keyed.select("key", F.explode(starts).alias("prefix")).join(outer, "prefix").groupBy("key").agg(
        F.sort_array(F.collect_list("entry"), asc=False).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = OTHERWISE,
               key: str = "page_id", url: str = "url") -> DataFrame:
    """page_id, host, path, rule, verdict for every row of ``pages``.

    ``rules`` has host (lower case), path and action.  Where the same rule has
    two actions, ``block`` holds.  Rows that no rule fits, such as those with a
    missing url, have no rule and the verdict ``otherwise``.  Repeated rows are
    judged one by one.
    """
    spark = pages.sparkSession
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL AND action IS NOT NULL")
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    rows = staged(pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("page_id"),
        url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")), "page_urls")
    # The page as each domain above it sees it, as far down as rules go.
    labels = F.slice(_reversed_labels("host"), 1, deepest)
    views = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(
        F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(HOST_END), F.col("path")))
    seen = rows.select("*", F.explode(views).alias("key"))
    swept = staged(
        seen.unionByName(_nested_rules(rules), allowMissingColumns=True)
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "key", "row")
        .withColumn("part", F.spark_partition_id()), "url_sweep")
    # The rule that is last when a partition begins: one row per partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    entering = swept.groupBy("part").agg(
        F.expr("max_by(stack, key) FILTER (WHERE stack IS NOT NULL)").alias("stack")
    ).select("part", F.last("stack", ignorenulls=True).over(earlier).alias("entering"))
    so_far = Window.partitionBy("part").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0)
    active = F.coalesce(F.last("stack", ignorenulls=True).over(so_far), F.col("entering"))
    fitting = F.filter("active", lambda rule: F.startswith(F.col("key"), rule["key"]))
    found = (swept.join(F.broadcast(entering), "part").withColumn("active", active)
             .where("row IS NOT NULL").withColumn("best", F.get(fitting, F.lit(0))))
    return found.groupBy("row", "page_id", "host", "path").agg(F.max("best").alias("best")).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page by the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


PAGE_VERDICTS_SQL = r"""
WITH rules(host, path, action) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
cut AS (
  SELECT page_id, row_number() OVER () AS r,
         CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
  FROM pages),
parts AS (
  SELECT page_id, r, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                               'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM cut),
fits AS (
  SELECT p.*, u.host || u.path AS rule, u.action,
         row_number() OVER (PARTITION BY r ORDER BY length(u.host || u.path) DESC) AS place
  FROM parts p LEFT JOIN rules u
    ON (p.host = u.host OR ends_with(p.host, '.' || u.host)) AND starts_with(p.path, u.path))
SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict FROM fits WHERE place = 1
"""
