"""Quality rules whose thresholds adapt to each language and source.

A document is measured once; mergeable quantile sketches of the measures are
built per (language, source) and merged upwards, so that a small source falls
back on its language and a small language on the whole corpus. A document is
rejected when a measure lies far outside what is usual among its peers. A source
full of junk doesn't make junk usual: its language and the corpus bound it, unless
hardly any of its documents keeps to their bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bind, read_table, store

SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW = 3

# Measures compared with their peers, and the slack added to each fence: a
# distance so small that it is no sign of junk however even the peers are.
SLACK = {"symbol_share": 0.01, "dup_line_share": 0.5, "repeat_share": 0.3, "word_length": 2.0, "shout_share": 0.1}
# A fence lies FENCE times the distance between these two quantiles above the
# upper one. Neither is junk as long as less than a third of the documents are.
LOWER, UPPER = 0.35, 0.5
FENCE = 12.0
# Where even this share of a source lies above the fence of its language or of all documents,
# such values are its nature, not junk, and it is judged by itself.
CLEANEST = 0.1
# Usual values of these depend on the script, so other languages don't bound them.
OF_LANGUAGE = {"word_length"}
SKETCH_K = 800
MIN_PEERS = 200


def occurrences(text: Column, characters: str) -> Column:
    """How often any of some ASCII characters occurs, by the bytes that their removal saves."""
    counts = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters]
    return sum(counts[1:], counts[0]).cast("long")


def repeated_windows(words: Column) -> Column:
    """Packed and sorted (hash, position) of every window of three words, for ``repeat_words``."""
    n = F.size(words) - (WINDOW - 1)
    hashes = F.transform(
        F.slice(words, 1, F.greatest(n, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(_hash_bits(words)).bitwiseOR(
            i.cast("long")
        ),
    )
    return F.sort_array(hashes)


def _hash_bits(words: Column) -> Column:
    """Mask of the bits that no word position of the document needs."""
    return -F.pow(F.lit(2.0), F.ceil(F.log2(F.size(words) + 1.0))).cast("long")


def repeat_words(words: Column, windows: Column) -> Column:
    """Number of words inside windows that occur at least twice.

    Equal windows are neighbours in ``windows``; their words are compared, so
    a hash collision never counts. The covered positions are then summed from
    the gaps between the repeated windows.
    """
    mask = _hash_bits(words)

    def same(a: Column, b: Column) -> Column:
        i, j = a.bitwiseAND(F.bitwise_not(mask)).cast("int"), b.bitwiseAND(F.bitwise_not(mask)).cast("int")
        equal = [F.get(words, i + k) == F.get(words, j + k) for k in range(WINDOW)]
        return (a.bitwiseXOR(b).bitwiseAND(mask) == 0) & equal[0] & equal[1] & equal[2]

    repeated = F.filter(
        windows,
        lambda x, k: F.coalesce(same(x, F.get(windows, k - 1)), F.lit(False))
        | F.coalesce(same(x, F.get(windows, k + 1)), F.lit(False)),
    )
    starts = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(F.bitwise_not(mask))))
    return bind(
        starts,
        lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0).cast("long"),
            lambda total, gap: total + gap,
        ),
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``__m`` of counts that the rules read; a null text counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumn("__words", F.filter(F.split(whole, f"{SPACE}+"), lambda w: w != ""))
        .withColumn("__windows", repeated_windows(F.col("__words")))
        .withColumn(
            "__m",
            F.struct(
                F.size("__words").cast("long").alias("n_words"),
                (F.length(whole) - occurrences(whole, SPACES)).alias("word_chars"),
                occurrences(whole, SYMBOLS).alias("n_symbols"),
                bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                repeat_words(F.col("__words"), F.col("__windows")).alias("n_repeat_words"),
                occurrences(whole, "!").alias("n_shouts"),
                (F.length(whole) - F.length(F.replace(whole, F.lit("\n"), F.lit(""))) + 1).alias("n_lines"),
            ),
        )
        .drop("__words", "__windows")
    )


def base_failed(m: Column) -> Column:
    """Too short, or mostly made of repeated word windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def shares(m: Column) -> dict[str, Column]:
    """The measures that are compared between documents, free of their length."""

    def per(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(m[part], m[whole]), F.lit(0.0))

    return {
        "symbol_share": per("n_symbols", "word_chars"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
        "repeat_share": per("n_repeat_words", "n_words"),
        "word_length": per("word_chars", "n_words"),
        "shout_share": per("n_shouts", "n_words"),
    }


def peer_fences(measured: DataFrame) -> DataFrame:
    """One row per (lang, source): the largest usual value of every measure.

    The fence lies FENCE times the distance between the quantiles LOWER and
    UPPER above the latter, plus the measure's slack. The language and all
    documents bound the fence of a group, so that one with much junk is judged by
    them; but not if even its CLEANEST documents lie beyond. Groups and languages of
    fewer than MIN_PEERS documents have no fences of their own.
    """
    sketches = [F.kll_sketch_agg_double(value, F.lit(SKETCH_K)).alias(name) for name, value in shares(F.col("__m")).items()]
    groups = measured.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *sketches)
    merged = [F.kll_merge_agg_double(name, F.lit(SKETCH_K)).alias(name) for name in SLACK]
    groups = store(groups, "quality-sketches")
    langs = groups.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    corpus = groups.groupBy(F.lit(0).alias("all")).agg(*merged)

    def fences(peers: DataFrame, *keys: str) -> DataFrame:
        def fence(name: str) -> Column:
            lower = F.kll_sketch_get_quantile_double(name, F.lit(LOWER))
            upper = F.kll_sketch_get_quantile_double(name, F.lit(UPPER))
            return (upper + FENCE * (upper - lower) + SLACK[name]).alias(name)

        return peers.select(*keys, F.struct(*[fence(name) for name in SLACK]).alias("fence"))

    least = F.struct(*[F.kll_sketch_get_quantile_double(name, F.lit(CLEANEST)).alias(name) for name in SLACK]).alias("least")
    large = groups.filter(F.col("n") >= MIN_PEERS).withColumn("least", least)
    own = fences(large, "lang", "source", "least").withColumnRenamed("fence", "own")
    by_lang = fences(langs.filter(F.col("n") >= MIN_PEERS), "lang").withColumnRenamed("fence", "by_lang")
    keys = groups.select("lang", "source").alias("k")

    def strictest(name: str) -> Column:
        own, by_lang, overall = (F.col(f"{of}.{name}") for of in ("own", "by_lang", "fence"))
        bound = F.coalesce(by_lang, overall) if name in OF_LANGUAGE else F.least(by_lang, overall)
        return F.when(F.col(f"least.{name}") > bound, own).otherwise(F.least(own, bound)).alias(name)

    return (
        keys.join(own.alias("o"), _same_group("k", "o", "lang", "source"), "left")
        .join(by_lang.alias("l"), _same_group("k", "l", "lang"), "left")
        .join(F.broadcast(fences(corpus)), how="left")
        .select("k.lang", "k.source", F.struct(*[strictest(name) for name in SLACK]).alias("fence"))
    )


def _same_group(left: str, right: str, *keys: str) -> Column:
    conditions = [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys]
    return conditions[0] if len(conditions) == 1 else conditions[0] & conditions[1]


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the rows of a stored, measured table.

    ``measured`` has ``lang``, ``source`` and ``__m``; null languages and
    sources are groups of their own. The fences are a small table that is
    stored first, so Spark broadcasts it when its file is small enough.
    """
    fences = store(peer_fences(measured), "quality-fences")
    inside = [value <= F.col(f"f.fence.{name}") for name, value in shares(F.col("d.__m")).items()]
    usual = inside[0]
    for condition in inside[1:]:
        usual = usual & condition
    return (
        measured.alias("d")
        .join(fences.alias("f"), _same_group("d", "f", "lang", "source"), "left")
        .select("d.*", base_failed(F.col("d.__m")).alias("base_failed"), usual.alias("__usual"))
        .withColumn("kept", ~F.col("base_failed") & F.col("__usual"))
        .drop("__usual")
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns only."""
    measured = store(measure(docs), "quality-measures")
    return judge(measured).filter("kept").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and whether the rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    measured = store(measure(docs).select("doc_id", "lang", "source", "__m"), "quality-measures")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge(measured).select("doc_id", *[F.col(f"__m.{c}").alias(c) for c in counts], "base_failed", "kept")
