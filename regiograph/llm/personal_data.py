"""Personal data found by rules and, from their context, by bootstrapping.

Strict rules find e-mail addresses, IP addresses, card and phone numbers.  These
are the seeds.  Every find and every other number or address-like string leads
to lexical patterns: its shape alone, with the word before or after it, and with
the kind of that word, and these words alone, whatever the shape.  Patterns and strings make a graph.  Spark scores the
patterns by the strings known so far, scores the unknown strings by their
patterns, adds the sure ones to the known and starts again until nothing new is
found.  So a phone number that the rules miss, because the next number runs into
it, or because it has no country code, is found by the company it keeps.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiograph.llm.batches import free_name, with_text_column
from regiograph.session import Stager

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")
#: A pattern counts once it has met so many different known strings of its kind.
LEAST_SEEDS = 5
#: Score from which an unknown string is taken for personal data.
SURE = 0.95

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so the lookbehind only saves time.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: Strings between the seeds that may be personal data too.
OTHER = re.compile(r"(?<![^\s@<>\"'])[^\s@<>\"']+@[^\s@<>\"']*[^\s@<>\"',.;:!?)]|\+?(?:[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}"
                   r"|\+?[0-9]+(?:[ .-][0-9]+)*")
PART = re.compile(r"[^ ]+")
CONTEXT = 40  # characters beside a string in which its neighbour is looked for

SPANS = "array<struct<start:bigint,end:bigint,kind:string>>"
MENTIONS = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("may_be", T.ArrayType(T.StringType())), T.StructField("value", T.StringType()),
    T.StructField("patterns", T.ArrayType(T.StringType()))]))


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_card(text: str) -> bool:
    return 12 <= len(d := _digits(text)) <= 19 and passes_luhn(d)


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the rules find, by start, then as KINDS lists them."""
    found, free = [], 0
    for m in DOMAIN.finditer(text):
        before = text[free:m.start()]
        start = m.start() - len(before) + len(before.rstrip(LOCAL_PART))
        if start < m.start():
            found.append((start, m.end(), "email"))
            free = m.end()
        else:
            free = m.start() + 1
    if DIGIT.search(text):
        found += [(*m.span(), "ip") for m in IP.finditer(text) if _is_ip(m.group())]
        found += [(*m.span(), "card") for m in CARD.finditer(text) if _is_card(m.group())]
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _others(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, list[str]]]:
    """Strings outside the base spans, with the kinds that each may be."""
    found, at = [], 0
    for start, end, _ in [*taken, (len(text), len(text), "")]:
        for m in OTHER.finditer(text, at, start) if start > at else ():
            if "@" in m.group():
                found.append((*m.span(), ["email"]))
                continue
            # Short groups of digits make one number, longer ones are numbers that stand side by side.
            whole = "(" in m.group() or 9 <= len(_digits(m.group())) <= 15 and all(len(_digits(p)) <= 8 for p in m.group().split(" "))
            for n in [m] if whole else PART.finditer(text, *m.span()):
                digits = len(_digits(n.group()))
                found.append((*n.span(), [k for k, fits in (("card", _is_card(n.group())), ("phone", 9 <= digits <= 15)) if fits]))
        at = max(at, end)
    return found


def _neighbour(text: str, last: bool) -> tuple[str, str]:
    """The word next to a string, and what kind of word it is."""
    words = text.split()
    if not words:
        return "", "edge"
    word = words[-1 if last else 0]
    kind = "address" if "@" in word else "number" if DIGIT.search(word) else "word"
    return (word.lower() if kind == "word" else f"<{kind}>"), kind


def mentions_of(text: str | None) -> list[dict]:
    """All seeds and other candidate strings of a text with their patterns."""
    text = text or ""
    if "@" not in text and not DIGIT.search(text):
        return []
    base, out = base_spans(text), []
    for start, end, kind, may_be in [*((*s, [s[2]]) for s in base), *((a, b, None, k) for a, b, k in _others(text, base))]:
        value = text[start:end]
        shape = re.sub(r"[^\W\d_]+", "a", value) if "@" in value else value
        shape = re.sub(r"[0-9]+", "9", shape) if "@" in value else re.sub(r"[0-9]", "9", shape)
        (left, left_kind), (right, right_kind) = _neighbour(text[max(0, start - CONTEXT):start], True), _neighbour(text[end:end + CONTEXT], False)
        beside = [f"{left} *"] * (left_kind == "word") + [f"* {right}"] * (right_kind == "word")
        out.append({"start": start, "end": end, "kind": kind, "may_be": may_be, "value": value.lower() if "@" in value else _digits(value),
                    "patterns": [f"{left} {shape}", f"{shape} {right}", f"<{left_kind}> {shape}", f"{shape} <{right_kind}>", shape, *beside]})
    return out


def _in_order(a: Column, b: Column) -> Column:
    """Compare two spans by start, then by the place of their kind in KINDS."""
    kinds = F.array(*map(F.lit, KINDS))
    by_kind = F.array_position(kinds, a["kind"]) - F.array_position(kinds, b["kind"])
    return F.signum(F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(by_kind)).cast("int")


def learn(mentions: DataFrame, stage: Stager, least_seeds: int = LEAST_SEEDS, sure: float = SURE) -> DataFrame:
    """Values known from the rules or given away by their patterns: ``value`` and ``kind``.

    A pattern's confidence in a kind is the share of different strings it met
    that are known to be of that kind, among those known or unable to be of it.
    A string's score is the chance that not all of its patterns err."""
    edges = stage(mentions.select("value", "kind", "may_be", F.explode("patterns").alias("pattern")).distinct(), "edges")
    unknown = edges.filter("kind is null").select("pattern", "value", F.explode("may_be").alias("may")).distinct()
    seeds = stage(edges.filter("kind is not null").groupBy("value").agg(F.min("kind").alias("known")), "seeds")
    known, count = seeds, seeds.count()
    while True:
        seen = edges.join(known, "value", "left").withColumn("known", F.coalesce("kind", F.when(F.array_contains("may_be", F.col("known")), F.col("known"))))
        each = F.explode(F.array(*[
            F.struct(F.lit(k).alias("may"), (F.col("known") == k).alias("yes"),
                     ((F.col("known") != k) | (F.col("known").isNull() & ~F.array_contains("may_be", k))).alias("no")) for k in KINDS]))
        votes = seen.select("pattern", each.alias("v")).groupBy("pattern", "v.may").agg(F.count_if("v.yes").alias("yes"), F.count_if("v.no").alias("no"))
        trusted = stage(votes.filter(F.col("yes") >= least_seeds).select("pattern", "may", (F.col("yes") / (F.col("yes") + F.col("no") + 1)).alias("trust")), "patterns")
        doubt = F.sum(F.log(1 - F.col("trust")))
        scores = unknown.join(trusted, ["pattern", "may"]).groupBy("value", "may").agg((1 - F.exp(doubt)).alias("score")).filter(F.col("score") >= sure)
        learned = scores.groupBy("value").agg(F.max_by("may", F.struct("score", "may")).alias("known"))
        known = stage(learned.join(seeds, "value", "left_anti").unionByName(seeds), "known")
        if (now := known.count()) <= count:
            return known.select("value", F.col("known").alias("kind"))
        count = now


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its key, ``base`` (spans by rule) and ``spans`` (with those learned).

    Spans hold start, end (exclusive, in characters) and kind.  Missing and empty
    texts have none.  Rows that repeat a key and text are all returned."""
    stage = Stager(docs.sparkSession, "personal-data")
    row = free_name(docs, "row")
    rows = with_text_column(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", "mentions", MENTIONS,
                            lambda: lambda texts: [mentions_of(t) for t in texts])
    rows = stage(rows.select("key", "mentions").withColumn(row, F.monotonically_increasing_id()), "mentions")
    mentions = rows.select(row, F.explode("mentions").alias("m")).select(row, "m.*")
    others = mentions.filter("kind is null and size(may_be) > 0").select(row, "start", "end", "value", "may_be")
    found = (others.join(learn(mentions, stage), "value").filter(F.array_contains("may_be", F.col("kind")))
             .groupBy(row).agg(F.collect_list(F.struct("start", "end", "kind")).alias("learned")))
    base = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()),
                       lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind")))
    spans = F.array_sort(F.concat(base, F.coalesce("learned", F.array().cast(SPANS))), _in_order)
    return rows.join(found, row, "left").select(F.col("key").alias(key), base.alias("base"), spans.alias("spans"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the rules
    find, and all spans with those learned from context."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id", *[_count("base", k).alias(f"n_{k}") for k in KINDS],
        F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
