"""Find credentials left in texts; a random forest removes the false positives.

Patterns propose candidates: a value assigned to a name such as ``password``, the user and
password in an address, keys in an issued format, and any long run of letters that has digits
or changes from small to capital letters. Most long runs are harmless (card numbers, checksums, file paths,
identifiers), so each candidate is judged by a random forest on its length, the changes
between kinds of characters, how much of it is made of the corpus's common words, whether it
looks like a path, and the words around it. The forest learns from labelled findings: those
given, or else the candidates whose own format settles what they are.

Everything runs as DataFrame expressions and Spark ML inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.sources.workspace import shared_dir

NAMES = r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential)"
ASSIGNED = NAMES + r"[\"']?\s{0,2}[=:]\s{0,2}[\"']?"
#: ``user:password`` between the scheme and the host of an address.
IN_ADDRESS = r"://[^\s/?#@:\"'<>]*:[^\s/?#\"'<>]+(?=@)"
RUN = (
    r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z0-9+/_\-]{12})(?=[A-Za-z+/_\-]*(?:[0-9]|[a-z][A-Z]))"
    r"[A-Za-z0-9+/_\-]{12,}={0,2}"
)
_FORMATS = (
    r"(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9\-]{10,}"
    r"|AIza[A-Za-z0-9_\-]{35}|[sr]k_(?:live|test)_[A-Za-z0-9]{16,}|eyJ[A-Za-z0-9_\-.]{30,})"
)
#: Formats in which well-known services issue their keys.
ISSUED = f"^{_FORMATS}$"
CANDIDATE = (
    rf"{ASSIGNED}[^\s\"']{{6,}}|{IN_ADDRESS}|(?<![A-Za-z0-9+/_\-]){_FORMATS}(?![A-Za-z0-9+/_\-])|{RUN}"
)
#: Numbers, dates, UUIDs and words with a number at the end.
HARMLESS = (
    r"^([0-9+/_\-]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[A-Za-z]+([_/\-][A-Za-z]+)*[_/\-]?[0-9]{1,4})$"
)
CONTEXT = 40
#: The corpus's most frequent words count as its dictionary.
DICTIONARY_WORDS = 5_000
#: Different labelled findings of each class the forest learns from at most, chosen by hash.
TRAINING_FINDINGS = 10_000
TREES, DEPTH = 20, 6
ACCEPT = 0.5
MASK = "[secret]"

FEATURES = ["length", "changes", "distinct", "digits", "upper", "coverage", "slashes", "assigned", "named_near"]


def candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: ``doc_id``, ``text_hash``, ``value``, ``start`` (code points before it) and context.

    Splitting a text at the candidates gives what lies between them, and so their positions
    and neighbours, without a second search.
    """
    text = F.col("text").cast("string")
    found = docs.where(F.coalesce(text.rlike(CANDIDATE), F.lit(False))).select(
        "doc_id",
        F.xxhash64(text).alias("text_hash"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("_found"),
        F.split(text, CANDIDATE, -1).alias("_between"),
    )
    return (
        found.select("*", F.posexplode("_found").alias("_i", "_match"))
        .withColumn("value", F.regexp_replace("_match", f"^(?:{ASSIGNED}|://)", ""))
        .select(
            "doc_id",
            "text_hash",
            "value",
            (
                F.aggregate(
                    F.slice("_found", F.lit(1), F.col("_i")), F.lit(0).cast("long"), lambda n, x: n + F.length(x)
                )
                + F.aggregate(
                    F.slice("_between", F.lit(1), F.col("_i") + 1), F.lit(0).cast("long"), lambda n, x: n + F.length(x)
                )
                + F.length("_match")
                - F.length("value")
            ).alias("start"),
            (F.length("_match") > F.length("value")).alias("assigned"),
            F.right(F.element_at("_between", F.col("_i") + 1), F.lit(CONTEXT)).alias("before"),
            F.left(F.element_at("_between", F.col("_i") + 2), F.lit(CONTEXT)).alias("after"),
        )
    )


def common_words(docs: DataFrame, n: int = DICTIONARY_WORDS) -> DataFrame:
    """The ``n`` most frequent words of three letters or more, ties in word order.

    Words are first told apart by the magnitude of their count. Only magnitudes that reach
    into the first ``n`` are sorted, so the rare words, most of a vocabulary, stay where they are.
    """
    words = docs.select(F.explode(F.split(F.lower(F.col("text").cast("string")), r"[^\p{L}]+")).alias("word"))
    counted = words.where(F.length("word") >= 3).groupBy("word").count()
    counted = counted.withColumn("_digits", F.length(F.bin("count"))).checkpoint()
    larger = Window.orderBy(F.desc("_digits")).rowsBetween(Window.unboundedPreceding, -1)
    magnitudes = counted.groupBy("_digits").agg(F.count(F.lit(1)).alias("_words")).select(
        "_digits", F.coalesce(F.sum("_words").over(larger), F.lit(0)).alias("_before")
    )
    frequent = counted.join(F.broadcast(magnitudes.where(F.col("_before") < n)), "_digits")
    return frequent.orderBy(F.desc("count"), "word").limit(n).select("word")


def _share(pattern: str) -> Column:
    return F.regexp_count("value", F.lit(pattern)) / F.length("value")


def with_features(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Adds the forest's features; ``dictionary`` has a column ``word`` and is small."""
    runs = found.select("value").distinct().select(
        "value", F.explode(F.split("value", r"[^\p{L}]+|(?<=\p{Ll})(?=\p{Lu})")).alias("word")
    )
    runs = runs.withColumn("word", F.lower("word"))
    covered = (
        runs.join(F.broadcast(dictionary), "word")
        .groupBy("value")
        .agg(F.sum(F.length("word")).alias("_known"))
    )
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]", "a"), "[A-Z]", "b"), "[0-9]", "0")
    return found.join(covered, "value", "left").select(
        *found.columns[:4],
        "before",
        "after",
        F.length("value").cast("double").alias("length"),
        (F.regexp_count(kinds, F.lit(r"(.)\1*")) / F.length("value")).alias("changes"),
        (F.size(F.array_distinct(F.split("value", ""))) / F.length("value")).alias("distinct"),
        _share("[0-9]").alias("digits"),
        _share("[A-Z]").alias("upper"),
        (F.coalesce("_known", F.lit(0)) / F.length("value")).alias("coverage"),
        _share("/").alias("slashes"),
        F.col("assigned").cast("double").alias("assigned"),
        F.concat_ws(" ", "before", "after").rlike(NAMES).cast("double").alias("named_near"),
    )


def settled_label(value: str = "value") -> Column:
    """1 for an issued key, an assigned value that is no word or letters of random case, 0 for a harmless format, else null.

    Names put together from words have one capital a word; of random letters about half are capitals.
    """
    v = F.col(value)
    assigned = (F.col("assigned") == 1) & (F.col("digits") > 0) & (F.col("changes") > 0.15)
    letters = v.rlike("^[A-Za-z]+$") & (F.col("assigned") == 0)
    random = letters & (F.col("length") >= 16) & (F.col("coverage") < 0.3) & (F.col("changes") > 0.3) & F.col("upper").between(0.3, 0.7)
    return (
        F.when(v.rlike(ISSUED), 1)
        .when(v.rlike(HARMLESS) & (F.col("assigned") == 0), 0)
        .when(assigned | random, 1)
        .when(letters & ((F.col("upper") < 0.25) | (F.col("coverage") > 0.6)), 0)
    )


def training_sample(training: DataFrame) -> DataFrame:
    """Up to ``TRAINING_FINDINGS`` different findings of each class; ``weight`` keeps the classes' true shares.

    Copies of a passage count once. A class without findings has no rows.
    """
    different = training.where("label is not null").select(
        "value", "before", "after", *FEATURES, F.col("label").cast("double").alias("label")
    )
    different = different.distinct().checkpoint()
    sizes = {r["label"]: r["count"] for r in different.groupBy("label").count().collect()}
    parts = [
        different.where(F.col("label") == k)
        .orderBy(F.xxhash64("value", "before", "after"), "value")
        .limit(TRAINING_FINDINGS)
        .withColumn("weight", F.lit(max(1.0, sizes.get(k, 0) / TRAINING_FINDINGS)))
        for k in (0.0, 1.0)
    ]
    return parts[0].unionByName(parts[1])


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Credentials in ``text``: ``doc_id``, ``start``, ``length``, ``value``, ``score`` (0.5 to 1).

    ``text_hash`` tells apart rows that share a ``doc_id`` or have none.
    ``labelled`` has reviewed findings: ``value``, ``before`` and ``after`` (text around it),
    ``assigned`` (whether a name such as ``password`` is set to it) and ``label`` (1: secret).
    Without it, or where it has one class only, findings whose format settles the matter are
    the training rows; if those too have one class, all candidates they accept are returned.
    Keys in an issued format are always findings, whatever the forest makes of them.
    Null and empty texts have no findings; repeated rows have each their own.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    dictionary = common_words(docs).checkpoint()
    found = with_features(candidates(docs), dictionary).withColumn("label", settled_label()).checkpoint()
    training = found
    if labelled is not None:
        rows = labelled.select(
            F.lit(None).cast("long").alias("doc_id"),
            F.lit(None).cast("long").alias("text_hash"),
            "value",
            F.lit(0).cast("long").alias("start"),
            "assigned",
            "before",
            "after",
        )
        truth = labelled.select("value", "before", "after", "label").distinct()
        training = with_features(rows, dictionary).join(truth, ["value", "before", "after"]).checkpoint()
    sample = training_sample(training).checkpoint()
    if sample.select("label").distinct().count() < 2:
        judged = found.where("label = 1").withColumn("score", F.lit(1.0))
    else:
        assemble = VectorAssembler(inputCols=FEATURES, outputCol="_features", handleInvalid="keep")
        forest = RandomForestClassifier(
            featuresCol="_features", labelCol="label", weightCol="weight", numTrees=TREES, maxDepth=DEPTH, seed=3
        )
        model = forest.fit(assemble.transform(sample))
        judged = model.transform(assemble.transform(found)).withColumn(
            "score", F.when(F.col("value").rlike(ISSUED), 1.0).otherwise(vector_to_array("probability").getItem(1))
        )
    return judged.where(F.col("score") >= ACCEPT).select(
        "doc_id", "text_hash", "start", F.col("length").cast("long").alias("length"), "value", "score"
    )


def mask_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``docs`` with every finding's value replaced by ``MASK``; only texts with candidates move.

    ``findings`` come from ``scan_secrets`` on the same rows, with or without ids.
    """
    text = F.col("text").cast("string")
    suspect = F.coalesce(text.rlike(CANDIDATE), F.lit(False))
    spans = findings.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.sort_array(F.collect_set(F.struct("start", "length")), asc=False).alias("_spans")
    )
    masked = F.aggregate(
        F.coalesce("_spans", F.array().cast("array<struct<start:long,length:long>>")),
        text,
        lambda t, s: F.overlay(t, F.lit(MASK), (s["start"] + 1).cast("int"), s["length"].cast("int")),
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash"))
    moved = docs.where(suspect).join(spans, same, "left").withColumn("text", masked).select(*docs.columns)
    return docs.where(~suspect).unionByName(moved)


def run_scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in the whole ``documents`` table; values as checksums, not to spread them."""
    found = scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "start", "length", F.sha2("value", 256).alias("value_sha256"), "score")
