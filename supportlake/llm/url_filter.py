"""Blocking URLs by host and path rules, and by a classifier for the rest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
GRAM = 4


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _grams(text: Column, mark: str) -> Column:
    """Character n-grams of a text between two marks, told apart from those of other texts by ``mark``."""
    framed = F.concat(F.lit("^"), text, F.lit("$" * (GRAM - 1)))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(framed) - GRAM + 1, F.lit(1))),
                       lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(GRAM))))


def _with_grams(places: DataFrame) -> DataFrame:
    return places.withColumn("grams", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p")))


def train_url_classifier(labelled: DataFrame) -> PipelineModel:
    """Logistic regression on hashed character n-grams, from a small table ``url, blocked`` (boolean)."""
    rows = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                           F.col("blocked").cast("double").alias("label")).where("label is not null")
    counts = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    return Pipeline(stages=[counts, LogisticRegression(regParam=0.01, maxIter=50)]).fit(_with_grams(rows).coalesce(1))


def judge_urls(pages: DataFrame, rules: DataFrame, classifier: PipelineModel) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``; other columns are ignored.

    ``rules`` has ``rule`` (a host and a path, like ``example.net/en/``) and
    ``verdict`` (allow or block). A rule fits its host and all subdomains if the
    URL's path starts with the rule's. The longest rule that fits decides, block
    before allow if the same rule says both; without one the classifier does. A
    URL that is null or has no ``://`` has an empty host and path, fits no rule and
    is judged like others. Each different place is judged once.
    """
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    places = located.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    known = rules.select("rule", "verdict", F.regexp_extract("rule", "^[^/]*", 0).alias("domain"),
                         F.regexp_extract("rule", "/.*$", 0).alias("start")).where("rule is not null")
    fits = (places.withColumn("domain", F.explode(domains)).join(known, "domain")
            .where(F.col("path").startswith(F.col("start"))).groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")))
    guessed = classifier.transform(_with_grams(places)).select(
        "host", "path", F.when(F.col("prediction") > 0, "block").otherwise("allow").alias("guess"))
    judged = guessed.join(fits, ["host", "path"], "left").select(
        "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", "guess").alias("verdict"))
    return located.join(judged, ["host", "path"], "left").select("page_id", "host", "path", "rule", "verdict")
