"""Secrets in texts: strings that look like credentials, sorted out by a random forest.

Every long string with a digit is a candidate, and so is every value that a name
like "password" announces, whatever its length and characters.  Most are numbers, checksums or
identifiers.  A forest learns from labelled findings to tell them apart, by length,
by the way kinds of characters follow each other, by the share made of dictionary
words, by the path of the file and by the words next to the string.

Everything is made of DataFrame functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiograph.session import Stager

#: What parts the strings of a text.
MARKS = r"""\s"'`,;:=(){}<>\[\]"""
BETWEEN = f"[{MARKS}]+"
CANDIDATE = rf"(?<![^{MARKS}])(?=[^0-9{MARKS}]*+[0-9])[A-Za-z0-9+/_.~-]{{16,}}+(?![^{MARKS}])"
# Not "author" or "authority".
NAMES = r"(?i:token|secret|passw|passphrase|pwd|api.?key|access.?key|private.?key|auth(?!or(?!i[sz]))|credential)"
#: A name up to its value: name = value, "name": "value" or --name value.
LEAD = (rf"""(?<![\w.-])(?:[\w.-]*?{NAMES}[\w.-]*+["'`]?[ \t]*(?:=>|:=|==?|:)[ \t]*|--?[\w-]*?{NAMES}[\w-]*+[ \t]+)"""
        r"""(?:(?i:bearer|basic)[ \t]+)?["'`]?""")
#: All between quotes, or else up to a blank, a quote or the next name, without closing marks.
VALUE = (r"""(?:(?<=")[^"\n]+(?=")|(?<=')[^'\n]+(?=')|(?<=`)[^`\n]+(?=`)"""
         r"""|(?:(?![&,;][\w.-]+=|[,;.:)\]}]++(?![^\s"'`<>]))[^\s"'`<>])++)""")
FOUND = f"{LEAD}{VALUE}|{CANDIDATE}"
#: Occurrences that make a string of letters a dictionary word.
LEAST_COUNT = 20
#: Labelled findings that the forest is fitted on, at most.
TRAIN_ROWS = 20_000
TREES, DEPTH = 20, 6

#: Formats that only keys of well-known services have.
KEYS = r"^(AKIA[0-9A-Z]{16}|gh[opsu]_[A-Za-z0-9]{36}|xox[abp]-[0-9A-Za-z-]{20,}|sk_live_[0-9A-Za-z]{24,}|AIza[0-9A-Za-z_-]{35})$"
HARMLESS = r"^([0-9.+/_~-]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(.)\3+)$"
CHECKSUM = r"(?i)^(commit|revision|sha1|sha256|md5|digest|checksum|etag)$"
#: A lead as code, settings and commands write it, unlike "password: please reset it".
ASSIGNED = r"""^-|=|["'`]$"""
PROSE = r"^\p{L}[\p{Ll}'’-]*$"
EXAMPLE_PATH = r"(?i)(test|example|sample|fixture|mock|docs?/|\.lock|\.min\.)"

FEATURES = ["length", "digits", "upper", "hex", "different", "switches", "syllables", "covered", "example_path", "named", "word_before", "word_after"]


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """Every occurrence of a string that may be a secret: ``key``, ``doc`` (hash of
    the text), ``at`` (number of the candidate in the text), ``value``, ``start``
    (its place in characters, from 0), the two strings before and the one after,
    the path, ``announced`` (a name leads up to it) and ``assigned`` (as code does)."""
    def found(x: Column) -> Column:
        gaps, hits = x["gaps"], x["hits"]

        def near(*parts: Column) -> Column:
            return F.split(F.concat(*[F.coalesce(p, F.lit("")) for p in parts]), BETWEEN)

        def one(hit: Column, i: Column) -> Column:
            lead = F.regexp_extract(hit, f"^{LEAD}", 0)
            # Neighbours may be candidates themselves.
            before = near(F.get(hits, i - 2), F.get(gaps, i - 1), F.get(hits, i - 1), F.get(gaps, i), lead)
            after = near(F.get(gaps, i + 1), F.get(hits, i + 1))
            return F.struct(i.alias("at"), hit.substr(F.length(lead) + 1, F.length(hit)).alias("value"), (F.length(F.get(gaps, i)) + F.length(lead)).alias("gap"),
                            (F.length(lead) > 0).alias("announced"), lead.rlike(ASSIGNED).alias("assigned"),
                            F.slice(F.concat(F.array(F.lit(None), F.lit(None)), before), -3, 2).alias("before"), F.get(after, F.lit(1)).alias("after"))

        return F.transform(hits, one)

    # The text is bound as the variable of a function, so it is searched once.
    body = F.col(text)
    once = F.array(F.struct(F.split(body, FOUND).alias("gaps"), F.regexp_extract_all(body, F.lit(FOUND), 0).alias("hits")))
    rows = docs.filter(body.isNotNull()).select(
        F.col(key).alias("key"), F.xxhash64(body).alias("doc"), (F.col(path).cast("string") if path else F.lit("")).alias("path"),
        F.explode(F.get(F.transform(once, found), F.lit(0))).alias("c")).select("key", "doc", "path", "c.*").distinct()
    so_far = Window.partitionBy("key", "doc", "path").orderBy("at")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return rows.select("key", "doc", "path", "at", "value", (end - F.length("value")).cast("int").alias("start"),
                       F.get("before", F.lit(0)).alias("second_before"), F.get("before", F.lit(1)).alias("before"), "after", "announced", "assigned")


def corpus_words(docs: DataFrame, text: str = "text", least_count: int = LEAST_COUNT) -> DataFrame:
    """The dictionary of a corpus: strings of three to twelve letters that it repeats."""
    words = docs.select(F.explode(F.split(F.lower(F.col(text)), r"[^\p{L}]+")).alias("word"))
    return words.filter(F.length("word").between(3, 12)).groupBy("word").count().filter(F.col("count") >= least_count).select("word")


def features(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the forest's features to candidates."""
    place = ["key", "doc", "at"]
    parts = F.transform(F.regexp_extract_all(F.lower("value"), F.lit("([a-z]{3,12})"), 1), lambda w: F.struct(w.alias("word"), F.lit(0).alias("side")))
    beside = F.array(*[F.struct(F.lower(F.coalesce(c, F.lit(""))).alias("word"), F.lit(side).alias("side")) for c, side in (("before", 1), ("after", 2))])
    seen = found.select(*place, F.explode(F.concat(parts, beside)).alias("w")).select(*place, "w.*").join(dictionary.select("word"), "word")
    seen = seen.groupBy(*place).agg(
        F.sum(F.when(F.col("side") == 0, F.length("word")).otherwise(0)).alias("inside"),
        F.max(F.col("side") == 1).cast("double").alias("word_before"), F.max(F.col("side") == 2).cast("double").alias("word_after"))
    value, length = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    kinds = ("a-z", "A-Z", "0-9", "+/_.~-")
    switch = "|".join(f"(?<=[{k}])(?=[^{k}])" for k in kinds)
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}")) for c in place]
    return found.alias("f").join(seen.alias("s"), same[0] & same[1] & same[2], "left").select(
        "f.*", length.cast("double").alias("length"), share("[0-9]").alias("digits"), share("[A-Z]").alias("upper"),
        value.rlike("^[0-9a-f]+$").cast("double").alias("hex"), (F.size(F.array_distinct(F.split(value, ""))) / length).alias("different"),
        share(switch).alias("switches"), share("(?i)[bcdfghj-np-tv-z][aeiou]").alias("syllables"), (F.coalesce("inside", F.lit(0)) / length).alias("covered"),
        F.coalesce(F.col("path").rlike(EXAMPLE_PATH), F.lit(False)).cast("double").alias("example_path"),
        F.concat_ws(" ", "second_before", "before").rlike(NAMES).cast("double").alias("named"),
        F.coalesce("word_before", F.lit(0.0)).alias("word_before"), F.coalesce("word_after", F.lit(0.0)).alias("word_after"))


def certain_labels(found: DataFrame) -> DataFrame:
    """Candidates whose nature their form or the way they are written tells, with ``label`` 1 or 0.

    Keys in the format of a known service are secrets, and so are values that code
    or settings assign to a name like "password".  Numbers, UUIDs and named checksums
    are not, nor are words of a sentence that follow such a name and a colon.  How a
    value is assigned is no feature, so the forest must tell the two by the values."""
    word = F.col("announced") & ~F.col("assigned") & F.col("value").rlike(PROSE)
    harmless = F.col("value").rlike(HARMLESS) | F.coalesce(F.col("before").rlike(CHECKSUM), F.lit(False)) | word
    secret = F.col("value").rlike(KEYS) | F.col("assigned")
    return found.withColumn("label", F.when(harmless, 0).when(secret, 1)).filter("label is not null")


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def train(labelled: DataFrame, rows: int = TRAIN_ROWS) -> RandomForestClassificationModel | float:
    """Fit the forest on at most ``rows`` findings with features and ``label``,
    picked by a hash of their values.

    With findings of one class only, that class is the score of all; without
    any, it is 0.5."""
    stage = Stager(labelled.sparkSession, "secret-labels")
    picked = stage(labelled.filter("label is not null").dropDuplicates(["value"]).orderBy(F.xxhash64("value"), "value").limit(rows)
                   .select(*FEATURES, F.col("label").cast("double").alias("label")), "labelled")
    classes = [r.label for r in picked.select("label").distinct().collect()]
    if len(classes) < 2:
        return classes[0] if classes else 0.5
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(_vectors(picked))


def score(rows: DataFrame, forest: RandomForestClassificationModel | float) -> DataFrame:
    """Add ``score``, the forest's certainty that a candidate is a secret."""
    if isinstance(forest, float):
        return rows.withColumn("score", F.lit(forest))
    return forest.transform(_vectors(rows)).withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """For each row: its key, ``n_candidates`` and ``secrets``, spans with their scores.

    ``labelled`` holds reviewed findings: the columns of ``candidates`` and
    ``label``.  Without it the forest learns from the candidates that tell their
    nature themselves.  A value that a text repeats is returned at each of its
    places.  Missing and empty texts have no candidates.  Rows that repeat a key
    and a text share their result."""
    stage = Stager(docs.sparkSession, "secrets")
    found = stage(candidates(docs, key, text, path), "candidates")
    words = stage(corpus_words(docs, text), "words")
    rows = stage(features(found, words), "features")
    forest = train(certain_labels(rows) if labelled is None else features(labelled, words))
    values = score(rows, forest).groupBy("key", "doc", "start", "value").agg(F.max("score").alias("score"))
    span = F.struct("start", (F.col("start") + F.length("value")).alias("end"), "score")
    each = stage(values.groupBy("key", "doc").agg(
        F.count(F.lit(1)).alias("n_candidates"), F.array_sort(F.collect_list(F.when(F.col("score") >= 0.5, span))).alias("secrets")), "found")
    every = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("doc")).alias("d")
    joined = every.join(each.alias("e"), F.col("d.key").eqNullSafe(F.col("e.key")) & (F.col("d.doc") == F.col("e.doc")), "left")
    return joined.select(F.col("d.key").alias(key), F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"),
                         F.coalesce("secrets", F.array().cast("array<struct<start:int,end:int,score:double>>")).alias("secrets"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document, with its source as the path."""
    return find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), path="source")
