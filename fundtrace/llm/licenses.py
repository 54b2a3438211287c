"""Finding licence notices in documents with ordered signature rules.

A few cheap substring tests decide whether a text can hold a notice at all. In
those that can, each rule runs only if its own keyword occurs. Rules see the text with
wrapped lines joined, as notices often stand in comments. Where detections
overlap, one that lies inside another of the same or a higher priority is dropped,
so that "Apache License" inside "Apache License, Version 2.0" doesn't count on its own.

Everything is one projection of Spark's own functions: no shuffle, and no row
depends on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtrace.llm.license_rules import Rule, rules

#: Phrases that are always reported, with their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
#: A text with none of these holds no notice that any rule or phrase describes.
GATES = ("licen", "copyright", "reserved", "cc", "public", "gpl", "commons", "redistribut", "permission", "attribution", "bsd", "mpl", "epl", "eupl", "cddl",
         "wtfpl", "apache", "as-is", "boost")

#: Matches of a rule that are numbered together.
GROUP = 128

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BLANK = r"[ \t\x0B\f\xA0]"
# A line break with the indent and comment mark of the next line.
_BREAK = rf"(?:[\r\n][\s\xA0]*+(?:(?:[*#/;%!>|]+|--+|dnl\b){_BLANK}*+)?+)"
#: White space other than a single blank.
_WRAPPED = rf"{_BLANK}{{2,}}+{_BREAK}*+|{_BLANK}?+{_BREAK}++|[\t\x0B\f\xA0]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _places(words: Column, phrase: str) -> Column:
    """Indices of the words at which the phrase starts."""
    first, *rest = phrase.split()

    def goes_on(i: Column) -> Column:
        return F.array(*(F.get(words, i + j) for j in range(1, len(rest) + 1))) == F.array(*map(F.lit, rest))

    starts = F.filter(F.transform(words, lambda w, i: F.when(w == first, i)), lambda i: i.isNotNull())
    return F.filter(starts, goes_on)


def _detections(text: Column, lowered: Column, table: list[Rule]) -> Column:
    """``(start, behind, priority, label)`` of every match, ordered so that a containing one comes first."""
    every = F.array(*(F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"), F.lit(f"(?i){r.pattern}").alias("pattern"),
                               F.lit(r.priority).alias("priority")) for r in table))

    def matches(rule: Column) -> Column:
        found = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
        between = F.split(text, rule["pattern"], -1)
        # A match starts after all the text between matches and all the matches before it. Sums over
        # groups of matches come first, as an array that grows by one match at a time is copied each time.
        lengths = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, b: F.struct(F.length(b).alias("gap"), F.length(m).alias("size")))
        groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(found) - 1) / GROUP).cast("int")), lambda g: F.slice(lengths, g * GROUP + 1, GROUP))
        add = lambda starts, n: F.concat(starts, F.array(F.element_at(starts, -1) + n))
        sums = F.transform(groups, lambda g: F.aggregate(g, F.lit(0), lambda n, x: n + x["gap"] + x["size"]))
        starts = F.aggregate(sums, F.array(F.lit(0)), add)

        def placed(group: Column, start: Column) -> Column:
            behind = F.slice(F.aggregate(group, F.array(start), lambda s, x: add(s, x["gap"] + x["size"])), F.lit(2), F.size(group))
            return F.zip_with(behind, group, lambda e, x: F.struct((e - x["size"]).alias("start"), (-e).alias("behind"), rule["priority"].alias("priority"), rule["label"].alias("label")))

        return F.flatten(F.zip_with(groups, F.slice(starts, F.lit(1), F.size(groups)), placed))

    used = F.filter(every, lambda r: F.contains(lowered, r["keyword"]) & F.rlike(text, r["pattern"]))
    return F.array_sort(F.flatten(F.transform(used, matches)))


def _kept(detections: Column) -> Column:
    """Distinct labels of the detections that lie in no other of at least their priority, and the highest priority."""
    start = F.struct(*(F.lit(0).alias(f"end{p}") for p in (1, 2, 3)), F.lit(0).alias("best"), F.array().cast("array<string>").alias("labels"))

    def step(s: Column, d: Column) -> Column:
        end = -d["behind"]
        covered = F.when(d["priority"] == 1, F.greatest(s["end1"], s["end2"], s["end3"])).when(d["priority"] == 2, F.greatest(s["end2"], s["end3"])).otherwise(s["end3"])
        inside = covered >= end
        return F.struct(*(F.when(d["priority"] == p, F.greatest(s[f"end{p}"], end)).otherwise(s[f"end{p}"]).alias(f"end{p}") for p in (1, 2, 3)),
                        F.greatest(s["best"], d["priority"]).alias("best"),
                        F.when(inside, s["labels"]).otherwise(F.array_union(s["labels"], F.array(d["label"]))).alias("labels"))

    return F.aggregate(detections, start, step)


def scan_licenses(docs: DataFrame, table: list[Rule] | None = None) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with the notices in its whole text.

    - ``n_words``: words, which are runs of letters, digits and non-ASCII characters;
    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: how often the phrases of
      ``PHRASES`` occur, the first and last word index at which one starts, and their labels;
    - ``labels``: those and the labels of the rules, distinct, sorted, comma-joined;
    - ``score``: 0 without any notice, and up to 1 the more specific the best one is.

    A null text counts as empty: no words, null indices, empty labels, score 0.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    seen = text.select("doc_id", "text", F.lower("text").alias("lowered"))
    gate = F.lit(False)
    for word in GATES:
        gate = gate | F.contains("lowered", F.lit(word))
    gated = seen.select("doc_id", F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"), F.when(gate, F.col("text")).alias("text"))
    joined = gated.select("doc_id", "n_words", "text", F.regexp_replace("text", _WRAPPED, " ").alias("flat"))
    words = joined.select("doc_id", "n_words", "flat", F.lower("flat").alias("lowered"), F.when(F.col("text").isNotNull(), F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(_WORD), F.lit(0))).alias("words"))
    found = words.select("doc_id", "n_words", *(_places(F.col("words"), p).alias(f"at{i}") for i, (p, _) in enumerate(PHRASES)),
                         F.when(F.col("flat").isNotNull(), _detections(F.col("flat"), F.col("lowered"), table or rules())).alias("detections"))
    at = [F.coalesce(f"at{i}", F.array().cast("array<int>")) for i in range(len(PHRASES))]
    found = found.select("doc_id", "n_words", F.concat(*at).alias("at"), _kept("detections").alias("kept"),
                         F.filter(F.array(*(F.when(F.size(a) > 0, F.lit(label)) for a, (_, label) in zip(at, PHRASES))), lambda x: x.isNotNull()).alias("base"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), "n_words", F.size("at").cast("long").alias("n_base"), F.array_min("at").cast("long").alias("first_word"),
                        F.array_max("at").cast("long").alias("last_word"), listed(F.col("base")).alias("base_labels"),
                        listed(F.concat("base", F.coalesce("kept.labels", F.array().cast("array<string>")))).alias("labels"),
                        F.greatest(F.coalesce(F.col("kept.best") / 3, F.lit(0.0)), F.when(F.size("base") > 0, 2 / 3).otherwise(0.0)).alias("score"))
