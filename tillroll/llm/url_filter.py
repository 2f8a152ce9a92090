"""Verdicts on page addresses: rules for hosts and paths first, boosted trees for the rest.

The trees see only lexical features of an address (lengths, depth, digits,
entropy, parameters, how common the host's ending is) and learn from the addresses that rules label.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import stored
from tillroll.session import shared_dir

TRAINING_URLS = 20_000  # labelled addresses that the trees learn from
TREES = 10
DEPTH = 4

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))

FEATURES = ["url_length", "host_length", "path_length", "depth", "host_labels", "digit_ratio", "entropy", "parameters",
            "hyphens", "suffix_pages"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule whose host is this one or a parent and whose path begins this one; else null."""
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found = F.when(fits, rule).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and
    ``block_score``, the trees' probability that the address should be blocked.
    The longest fitting rule decides; without one the trees do.  Null or
    malformed addresses have an empty host and path and are judged by the trees
    as well.  If the rules label only one kind of address, or none, the others
    are allowed, with a null score.  Repeated rows are judged each; other columns are
    ignored.
    """
    host, path = host_and_path(F.col("url"))
    known = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    known = known.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = dict((rule, verdict) for verdict, rule in rules)
    verdict = F.lit(None).cast("string")
    for rule, value in verdicts.items():
        verdict = F.when(F.col("rule") == rule, value).otherwise(verdict)
    known = known.withColumns({"verdict": verdict, "suffix": F.substring_index("host", ".", -2)})
    suffixes = stored(known.groupBy("suffix").agg(F.log1p(F.count("*")).alias("suffix_pages")), "suffixes")
    rows = stored(known.join(suffixes, "suffix").withColumns(_lexical()).select(
        "page_id", "host", "path", "rule", "verdict", *FEATURES), "urls")

    labelled = rows.where("verdict IS NOT NULL").withColumn("label", (F.col("verdict") == "block").cast("double"))
    result = ["page_id", "host", "path", "rule"]
    if labelled.select("label").distinct().count() < 2:
        return rows.select(*result, F.coalesce("verdict", F.lit("allow")).alias("verdict"),
                           F.lit(None).cast("double").alias("block_score"))
    shared_dir(pages.sparkSession)  # training writes checkpoints there
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    sample = labelled.orderBy(F.xxhash64("host", "path"), "page_id").limit(TRAINING_URLS)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(vector.transform(sample))
    score = vector_to_array("probability")[1]
    return trees.transform(vector.transform(rows)).select(
        *result, F.coalesce("verdict", F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"),
        score.alias("block_score"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on every address of the table ``pages``."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def _lexical() -> dict[str, Column]:
    """Features of one address; a null one counts as empty."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.length(url)
    letters = F.filter(F.split(url, ""), lambda c: c != "")
    bits = F.aggregate(F.transform(F.array_distinct(letters), lambda c: size - F.length(F.replace(url, c, F.lit("")))),
                       F.lit(0.0), lambda total, n: total - n / size * F.log2(n / size))
    return {
        "url_length": size.cast("double"), "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "digit_ratio": F.coalesce(F.regexp_count(url, F.lit("[0-9]")) / F.nullif(size, F.lit(0)), F.lit(0.0)),
        "entropy": F.when(size > 0, bits).otherwise(0.0),
        "parameters": F.regexp_count(url, F.lit("[?&][^&#]")).cast("double"),
        "hyphens": F.regexp_count("host", F.lit("-")).cast("double")}
