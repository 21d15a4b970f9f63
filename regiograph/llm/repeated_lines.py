"""Lines that repeat across documents, exactly or within a few edits.

Equal lines are found by their hash.  Near-equal ones may differ by one edit for
every ten characters, up to a limit: a changed word, date or number.  They are
found by an edit join on segments.  With at most k edits between two lines, one of
k + 1 segments stands unchanged in both, moved by no more edits than there are
segments before it, or behind it for segments counted from the end.  Lines are
indexed under these segments.  Lines that meet in the index and have similar
numbers of some letters are compared.

Everything is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiograph.llm.batches import free_name
from regiograph.llm.likely import likely_in, mark_likely
from regiograph.session import Stager

#: Characters by which near-equal lines may differ at most (changed, added or left out).
EDITS = 5
#: Characters of the shorter line for each such edit.
CHARS_PER_EDIT = 10
#: Shorter lines repeat by chance and are left alone.
LEAST_CHARS = 20
#: Letters that are counted to tell lines apart; an edit changes two counts by one at most.
LETTERS = "etaoinsr"


def allowed_edits(chars: Column, edits: int = EDITS) -> Column:
    """By how many characters a line of so many characters and a longer one may differ."""
    return F.least(F.lit(edits), F.greatest(F.lit(1), F.floor(chars / CHARS_PER_EDIT))).cast("int")


def index_entries(line: Column, length: Column, edits: int = EDITS) -> Column:
    """Hashes of which two near-equal lines share at least one.

    Segments are as long as the shorter line allows, with its length rounded down
    to three binary digits.  A line has entries for its own length and for those
    of shorter partners, where these differ.  Segment i can be moved by i
    characters.  So its part that is shorter by i is taken at each of i + 1
    places, and two of these agree."""
    plans = F.array(*[F.array(*[
        F.struct(F.lit(i).alias("part"), F.lit(2 * i > k).alias("from_end"), F.lit(min(i, k - i)).alias("slack"), F.lit(shift).alias("shift"))
        for i in range(k + 1) for shift in range(min(i, k - i) + 1)]) for k in range(1, edits + 1)])

    def level(less: Column) -> Column:
        other = F.greatest(length - less, F.lit(1)).cast("int")
        step = F.pow(F.lit(2), F.greatest(F.length(F.bin(other)) - 3, F.lit(0))).cast("int")
        return F.struct(allowed_edits(other, edits).alias("edits"), (other - other % step).alias("chars"))

    def entries(at: Column) -> Column:
        size = F.floor(at["chars"] / (at["edits"] + 1)).cast("int")

        def entry(p: Column) -> Column:
            begin = F.when(p["from_end"], length - size * (p["slack"] + 1)).otherwise(size * p["slack"]) + p["shift"]
            return F.xxhash64(at["edits"], at["chars"], p["part"], line.substr((begin + 1).cast("int"), size - p["slack"]))

        return F.transform(F.get(plans, at["edits"] - 1), entry)

    levels = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(edits)), level))
    return F.flatten(F.transform(levels, entries))


def within_edits(a: Column, b: Column, edits: Column | int = EDITS) -> Column:
    """Whether two texts differ by at most ``edits`` characters."""
    return F.call_function("levenshtein", a, b, edits if isinstance(edits, Column) else F.lit(edits)) >= 0


def _lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """One row for each line that is long enough: document, place, hash and text."""
    lines = docs.select("key", "doc", F.posexplode(F.split("text", "\n")).alias("no", "line")).withColumn("line", F.trim("line"))
    lines = lines.withColumn("chars", F.length("line")).filter(F.col("chars") >= least_chars)
    return lines.withColumn("hash", F.xxhash64("line"))


def settle(links: DataFrame, stage: Stager) -> DataFrame:
    """``hash`` and ``by``: the nodes that give way, each to a linked one that stays.

    In every link (a, b), b gives way if a stays; links must not form a circle.  Each
    round settles the nodes that have no open link to an earlier one."""
    links, gone = stage(links.distinct(), "open-links"), None
    while not links.isEmpty():
        first = links.select("a").distinct().join(links.select(F.col("b").alias("a")), "a", "left_anti")
        now = stage(links.join(first, "a").groupBy(F.col("b").alias("hash")).agg(F.min("a").alias("by")), "settled")
        gone = now if gone is None else gone.unionByName(now)
        for end in "ab":
            links = links.join(now.select(F.col("hash").alias(end)), end, "left_anti")
        links = stage(links.select("a", "b"), "open-links")
    return links.select(F.col("a").alias("hash"), F.col("b").alias("by")) if gone is None else gone


def near_lines(lines: DataFrame, edits: int, stage: Stager) -> DataFrame:
    """Hashes of lines that give way to a near-equal one that stays.

    Lines under the same entry are compared with the smallest of them first.  Those
    that give way to it are done with; only the others are compared among themselves.
    So a line with thousands of variants costs a number of comparisons in proportion."""
    counts = F.array(*[(F.col("chars") - F.length(F.replace("line", F.lit(c)))).cast("short") for c in LETTERS])
    entries = lines.select("hash", "chars", counts.alias("letters"), F.explode(index_entries(F.col("line"), F.col("chars"), edits)).alias("entry"))
    shared = stage(entries.groupBy("entry").agg(F.min("hash").alias("hub"), F.max("hash").alias("last")).filter("hub < last").drop("last"), "shared")
    members = likely_in(entries, F.col("entry"), shared.select("entry")).distinct().join(shared, "entry")
    members = stage(members, "members")
    wanted = members.select("hash").distinct()
    texts = stage(likely_in(lines.select("hash", "line"), F.col("hash"), wanted).join(wanted, "hash").dropDuplicates(["hash"]), "texts")

    def near(pairs: DataFrame, name: str) -> DataFrame:
        """Those of the pairs (a, b) whose lines are near-equal."""
        a, b = (texts.select(F.col("hash").alias(c), F.col("line").alias(f"{c}_line")) for c in "ab")
        found = stage(pairs.distinct(), f"{name}-pairs").join(a, "a").join(b, "b")
        allowed = allowed_edits(F.least(F.length("a_line"), F.length("b_line")), edits)
        return stage(found.filter(within_edits(F.col("a_line"), F.col("b_line"), allowed)).select("a", "b"), name)

    def alike(chars: str, letters: str) -> Column:
        """False for pairs whose lengths or letters alone tell them apart."""
        allowed = allowed_edits(F.least("chars", chars), edits)
        apart = sum((F.abs(F.get("letters", F.lit(i)) - F.get(letters, F.lit(i))) for i in range(len(LETTERS))), F.lit(0))
        return (F.abs(F.col("chars") - F.col(chars)) <= allowed) & (apart <= 2 * allowed)

    hubs = members.filter("hash = hub").select("entry", F.col("chars").alias("hub_chars"), F.col("letters").alias("hub_letters"))
    stars = members.filter("hash <> hub").join(hubs, "entry").filter(alike("hub_chars", "hub_letters"))
    first = settle(near(stars.select(F.col("hub").alias("a"), F.col("hash").alias("b")), "near-smallest"), stage)
    # Lines to which others gave way stay for good.
    pinned = first.select(F.col("by").alias("hash"), F.lit(True).alias("pinned")).distinct()
    left = stage(members.join(first, "hash", "left_anti").join(pinned, "hash", "left")
                 .select("entry", "hash", "chars", "letters", F.coalesce("pinned", F.lit(False)).alias("pinned")), "left")
    others = left.filter("not pinned").select("entry", F.col("hash").alias("b"), F.col("chars").alias("b_chars"), F.col("letters").alias("b_letters"))
    rest = left.join(others, "entry").filter((F.col("pinned") | (F.col("hash") < F.col("b"))) & alike("b_chars", "b_letters"))
    second = settle(near(rest.select(F.col("hash").alias("a"), "b"), "near-others"), stage)
    return first.unionByName(second).select("hash")


def _removed(docs: DataFrame, edits: int, least_chars: int) -> DataFrame:
    """``key``, ``doc`` and ``removed``: the places of the lines that go, from 0."""
    stage = Stager(docs.sparkSession, "repeated-lines")
    lines = _lines(docs, least_chars)
    place = F.struct("key", "doc", "no")
    repeated = lines.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first <> last").drop("last")
    near = near_lines(lines, edits, stage).select("hash", F.lit(True).alias("near"))
    # Written first, so that Spark can split the partition of a line with very many copies.
    fates = stage(repeated.join(near, "hash", "full").select("hash", "first", "near"), "fates")
    gone = lines.select("key", "doc", "no", "hash").join(fates, "hash").filter(F.col("near") | ~place.eqNullSafe(F.col("first")))
    return stage(gone.groupBy("key", "doc").agg(F.collect_set("no").alias("removed")), "removed")


def find_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """For each row: its key, ``n_lines`` and ``removed``, the numbers of repeated lines from 0.

    Lines are compared without blanks at their ends; those under ``least_chars``
    characters never count.  Of equal lines the first stays, by key, then by
    place.  Near-equal lines differ by one edit for every ten characters of the
    shorter one, and by ``edits`` at most.  A line goes, with its copies, only if a
    near-equal one stays.  Of two near-equal lines both stay only if others went for
    each of them.  A missing text has no lines.  Rows that repeat a key and a text
    share their result."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("doc", F.xxhash64("text"))
    removed = _removed(rows, edits, least_chars)
    lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    counted = rows.select("key", "doc", lines.cast("long").alias("n_lines"))
    same = counted["key"].eqNullSafe(removed["key"]) & (counted["doc"] == removed["doc"])
    return counted.join(removed, same, "left").select(
        counted["key"].alias(key), "n_lines", F.array_sort(F.coalesce("removed", F.array().cast("array<int>"))).alias("removed"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """The documents without the lines that ``find_repeated_lines`` names.

    Documents that lose their last text this way go too; all others keep their
    other columns as they are."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("doc", F.xxhash64("text"))
    names = [free_name(docs, c) for c in ("gone_key", "gone_doc", "gone_lines")]
    removed = _removed(rows, edits, least_chars).toDF(*names)
    cut_short = free_name(docs, "cut_short")
    marked = mark_likely(docs, F.xxhash64(F.col(f"`{text}`")), removed.select(names[1]), cut_short)
    joined = marked.filter(cut_short).join(
        removed, F.col(f"`{key}`").eqNullSafe(F.col(names[0])) & (F.xxhash64(F.col(f"`{text}`")) == F.col(names[1])), "left")

    def without(cut: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(cut["lines"]) - 1), cut["gone"])
        return F.array_join(F.transform(places, lambda i: F.get(cut["lines"], i)), "\n")

    cut = F.array(F.struct(F.split(F.col(f"`{text}`"), "\n").alias("lines"), F.col(names[2]).alias("gone")))
    new = F.when(F.col(names[2]).isNull(), F.col(f"`{text}`")).otherwise(F.get(F.transform(cut, without), F.lit(0)))
    left = joined.withColumn(text, new).filter(F.col(names[2]).isNull() | F.col(f"`{text}`").rlike(r"\S"))
    return left.select(*docs.columns).unionByName(marked.filter(~F.col(cut_short)).select(*docs.columns))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of lines and the lines that repeat others."""
    return find_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
