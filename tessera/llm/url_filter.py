"""Verdicts on web addresses: by a list of rules first, then by gradient-boosted trees.

The trees see only how an address is written: its length and depth, digits,
punctuation, parameters and character entropy, and how often addresses under the
same domain suffix were unwanted. They learn from labelled addresses.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import broadcast_if_bounded, read_table, store

ALLOW, BLOCK = "allow", "block"
#: Labelled addresses that the trees learn from at most: the first by a hash. All others count for the suffixes.
TRAINING_URLS = 20_000
TREES, DEPTH = 20, 4
#: Labels of a host name that make up its suffix.
SUFFIX_LABELS = 2
#: Addresses assumed under every suffix, blocked as often as all are, so that a few can't decide.
PRIOR = 20

RULES = [(BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/")]

# Words of host names that mark gambling, pornography, drugs, advertising, fraud and pirated files.
UNWANTED_WORDS = [
    "adult", "ads", "bets", "betting", "casino", "escort", "pills", "poker", "porn", "spam", "torrents", "viagra", "warez", "xxx",
]


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.regexp_extract(text, r"(?s)\A.*?://([^/?#]*)", 1)
    path = F.regexp_extract(text, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``ruling`` of the longest rule that fits each row's host and path, or nulls.

    ``rules`` has rule (a host, then a path from its first slash on) and ruling.
    A rule fits its host and all hosts below it, where the path starts with
    the rule's. Of two equally long ones, that with the longer host wins.
    Columns of ``urls`` with these names are replaced.
    """
    slash = F.instr("rule", "/")
    known = store(
        rules.filter(slash > 0)
        .dropDuplicates(["rule"])
        .select("rule", "ruling", F.expr("left(rule, instr(rule, '/') - 1)").alias("domain"), F.expr("substr(rule, instr(rule, '/'))").alias("start")),
        "url-rules",
    )
    # No host needs more endings than the longest rule has.
    most = known.agg(F.max(F.size(F.split("domain", "[.]")))).first()[0] or 1
    endings = F.expr(f"transform(sequence(1, least(size(split(host, '[.]')), {most})), i -> substring_index(host, '.', -i))")
    # A host's own rules are few; it is looked up once, however many addresses it has.
    by_host = (
        urls.select("host")
        .distinct()
        .select("host", F.explode(endings).alias("domain"))
        .join(broadcast_if_bounded(known), "domain")
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct(F.length("rule").alias("size"), F.length("domain").alias("depth"), "start", "rule", "ruling")), asc=False).alias("__rules"))
    )
    fitting = F.get(F.filter("__rules", lambda r: F.startswith(F.col("path"), r["start"])), F.lit(0))
    found = urls.drop("rule", "ruling").join(broadcast_if_bounded(store(by_host, "rules-by-host")), "host", "left").withColumn("__rule", fitting)
    return found.withColumns({"rule": F.col("__rule.rule"), "ruling": F.col("__rule.ruling")}).drop("__rules", "__rule")


def _entropy(text: Column) -> Column:
    """Bits of information per character."""
    runs = (
        "aggregate(array_sort(split({0}, '')), named_struct('last', '', 'run', 0L, 'sum', 0D), "
        "(s, c) -> if(c = s.last, named_struct('last', c, 'run', s.run + 1, 'sum', s.sum), "
        "named_struct('last', c, 'run', 1L, 'sum', s.sum + if(s.run > 1, s.run * log2(s.run), 0D))), "
        "s -> s.sum + if(s.run > 1, s.run * log2(s.run), 0D))"
    )
    # With counts k of n characters, the entropy is log2(n) - sum(k * log2(k)) / n.
    size = F.greatest(F.length(text), F.lit(1))
    return F.log2(size) - F.expr(runs.format("__address")) / size


def _suffix() -> Column:
    return F.substring_index("host", ".", -SUFFIX_LABELS)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add ``__features``, an array of numbers, to rows with url, host and path."""
    host, path, address = F.col("host"), F.col("path"), F.col("__address")

    def count(text: Column, pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    size = F.greatest(F.length(address), F.lit(1))
    features = [
        F.length(address),
        F.length(host),
        count(path, "/"),
        count(host, "[.]"),
        count(address, "[0-9]") / size,
        count(host, "[0-9]"),
        count(host, "[^0-9A-Za-z.]"),
        count(address, "[=]"),
        _entropy(address),
    ]
    return (
        urls.withColumn("__address", F.coalesce("url", F.lit("")))
        .withColumn("__features", F.array(*[f.cast("double") for f in features]))
        .drop("__address")
    )


class UrlModel:
    """Trees over lexical features, and the shares of unwanted addresses by suffix."""

    def __init__(self, suffixes: DataFrame, usual: float, trees: GBTClassificationModel | None = None):
        self.suffixes = broadcast_if_bounded(suffixes)
        self.usual = usual
        self.trees = trees

    def features(self, urls: DataFrame) -> DataFrame:
        """Add the vector ``__vector`` that the trees read."""
        known = lexical_features(urls).withColumn("__suffix", _suffix()).join(self.suffixes, "__suffix", "left")
        statistics = [F.coalesce("__share", F.lit(self.usual)), F.log1p(F.coalesce("__seen", F.lit(0)))]
        whole = known.withColumn("__features", F.concat("__features", F.array(*statistics)))
        size = 11
        split = whole.select("*", *[F.col("__features")[i].alias(f"__f{i}") for i in range(size)])
        vector = VectorAssembler(inputCols=[f"__f{i}" for i in range(size)], outputCol="__vector")
        return vector.transform(split).drop("__suffix", "__share", "__seen", "__features", *[f"__f{i}" for i in range(size)])

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add ``judged``, allow or block, to rows with url, host and path. Without a host the answer is allow."""
        if self.trees is None:
            return urls.withColumn("judged", F.lit(ALLOW))
        blocked = (F.col("__blocked") == 1) & (F.col("host") != "")
        return self.trees.transform(self.features(urls)).withColumn("judged", F.when(blocked, BLOCK).otherwise(ALLOW)).drop("__vector", "__blocked")


def train(labelled: DataFrame, limit: int = TRAINING_URLS) -> UrlModel:
    """Learn from ``labelled``: url and blocked (true or false; others are left out).

    Addresses are dealt in two by their hash: one half gives the statistics of
    the suffixes, however many there are, and at most ``limit`` of the other
    half train the trees, which thus never meet their own labels as a feature.
    Repeated addresses count once. Without any labels everything is allowed.
    """
    host, path = url_parts()
    rows = store(
        labelled.filter(F.col("url").isNotNull() & F.col("blocked").isNotNull())
        .groupBy("url")
        .agg(F.max(F.col("blocked").cast("double")).alias("label"))
        .withColumns({"host": host, "path": path, "dealt": F.xxhash64("url")}),
        "labelled-urls",
    )
    counted = rows.filter("dealt % 2 = 0")
    usual = counted.agg(F.avg("label")).first()[0] or 0.0
    suffixes = counted.groupBy(_suffix().alias("__suffix")).agg(
        ((F.sum("label") + PRIOR * usual) / (F.count(F.lit(1)) + PRIOR)).alias("__share"), F.count(F.lit(1)).alias("__seen")
    )
    model = UrlModel(store(suffixes, "url-suffixes"), usual)
    sample = store(model.features(rows.filter("dealt % 2 != 0").orderBy("dealt", "url").limit(limit)), "url-sample")
    if sample.isEmpty():
        return model
    learner = GBTClassifier(
        featuresCol="__vector", labelCol="label", predictionCol="__blocked", maxIter=TREES, maxDepth=DEPTH, seed=7, stepSize=0.3
    )
    model.trees = learner.fit(sample).setRawPredictionCol("").setProbabilityCol("")
    return model


def label_by_words(urls: DataFrame, words: Iterable[str] = UNWANTED_WORDS) -> DataFrame:
    """Labelled addresses (url, blocked): whether a part of the host name is one of ``words``."""
    parts = F.split(url_parts()[0], "[.-]")
    return urls.select("url", F.arrays_overlap(parts, F.array(*[F.lit(w) for w in words])).alias("blocked"))


def judge_urls(urls: DataFrame, rules: DataFrame, model: UrlModel) -> DataFrame:
    """Add host, path, rule and verdict: the longest fitting rule's, else the model's.

    Columns of ``urls`` with these names are replaced.
    """
    host, path = url_parts()
    parts = urls.withColumns({"host": host, "path": path})
    judged = apply_rules(model.judge(parts), rules)
    return judged.withColumn("verdict", F.coalesce("ruling", "judged")).drop("ruling", "judged")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the address of every row of the table ``pages``.

    Its addresses, labelled by unwanted words in their hosts, train the model.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame([(rule, ruling) for ruling, rule in RULES], "rule string, ruling string")
    return judge_urls(pages, rules, train(label_by_words(pages))).select("page_id", "host", "path", "rule", "verdict")
