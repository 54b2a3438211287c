"""Finding benchmark questions in documents, also with other numbers, names or units put in.

Texts are reduced to templates: numbers, units and names inside sentences become typed
slots, other words are lower-cased. Runs of template words are hashed and joined
with those of the benchmark. Each hit is then checked word by word along the
benchmark text. It counts as a copy if it covers enough of it and its slots are
consistent: equal values in the question stand for equal values in the document,
and different ones for different ones.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundtrace.session import scratch_table

#: Template words in a hashed run, and how many of them are not slots, at least.
RUN, FIXED_WORDS = 6, 3
#: Template words of the shortest question that is looked for.
SHORTEST = 3
#: Share of the question's template words that a copy has to cover.
COVERED = 0.5
#: Runs of the benchmark that are sent to every executor, at 16 bytes each; more are joined by a shuffle.
BROADCAST_RUNS = 1_000_000

UNITS = ("%", "percent", "mm", "cm", "m", "km", "miles", "feet", "inches", "mg", "g", "kg", "pounds", "ml", "l", "liters", "litres",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "euros", "cents", "degrees")

_NUMBER = rf"([0-9]+(?:[.,][0-9]+)*)(?:[ -]?({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}]))?"
# A capital starts a name if the word before it doesn't end a sentence.
_NAME = r"(\p{Lu}(?<=[\p{L}\p{N},;:] .)\p{L}+)"
_BETWEEN = "(?:[^\\p{L}\\p{N}\x01-\x03.,]|[.,](?![0-9])|(?<![0-9])[.,])+"


def template_words(text: Column, values: bool = False) -> Column:
    """The template of a text as an array of words; with ``values``, slots carry what they stand for."""
    names = F.regexp_replace(text, _NAME, " \x02$1 " if values else " \x02 ")
    marked = F.regexp_replace(names, _NUMBER, " \x01$1 \x03$2 " if values else " \x01 \x03 ")
    # Without values no digits are left whose points and commas have to stay.
    return F.array_remove(F.split(F.lower(marked), _BETWEEN if values else "[^\\p{L}\\p{N}\x01-\x03]+"), "")


def _runs(templates: DataFrame, *keep: str, short: list[int] = ()) -> DataFrame:
    """``(*keep, at, length, run)``: place, length and hash of the runs in the array ``words``.

    These are all runs of ``RUN`` words, and for every word that is no slot the run up
    to the end of the ``FIXED_WORDS`` that start with it, if that is longer. So every part of a text
    with enough words of both kinds holds a run that has enough of them too. Runs
    of the lengths in ``short`` are added for questions that have no more words.
    """
    # A run travels as length * 2^32 + place and is hashed after the explode, where Spark compiles the expression.
    n = F.size("words")
    every = lambda k: F.when(n >= k, F.sequence(F.lit((k << 32) + 1), n + ((k << 32) + 1 - k))).otherwise(F.array().cast("array<bigint>"))
    fixed = F.array_compact(F.transform("words", lambda w, i: F.when(w >= "\x04", i + 1)))
    length = lambda p, k: F.get("fixed", k + FIXED_WORDS - 1) - p + 1
    far = F.array_compact(F.transform("fixed", lambda p, k: F.when(length(p, k) > RUN, p + length(p, k).cast("long") * (1 << 32))))
    place, size = F.col("r").bitwiseAND((1 << 32) - 1).cast("int"), F.shiftright("r", 32).cast("int")
    return (templates.withColumn("fixed", fixed).select(*keep, F.col("words").alias("_words"), F.explode(F.concat(every(RUN), far, *map(every, short))).alias("r"))
            .select(*keep, place.alias("at"), size.alias("length"), F.xxhash64(F.slice("_words", place, size)).alias("run")))


def _asked(items: DataFrame) -> DataFrame:
    """``(item, at_item, run, whole)``: the runs by which questions are found.

    Where no run has enough words that are not slots, those with the most are taken,
    and ``whole`` says that they only count if the document has the whole template.
    """
    words = F.transform("question", _plain)
    # The first word is taken for a name where a document has it after a colon or a comma.
    named = F.concat(F.array(F.lit("\x02")), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))))
    forms = items.select("item", F.posexplode(F.array(words, named)).alias("form", "words"))
    # A short question is one run.
    few = forms.where(F.size("words").between(SHORTEST, RUN - 1)).select("item", "form", "words", F.lit(1).alias("at"), F.size("words").alias("length"), F.xxhash64("words").alias("run"))
    runs = _runs(forms, "item", "form", "words").unionByName(few)
    fixed = F.size(F.filter(F.slice("words", F.col("at"), F.col("length")), lambda w: w >= "\x04"))
    return (runs.withColumn("fixed", fixed).withColumn("most", F.max("fixed").over(Window.partitionBy("item", "form")))
            .where(F.col("fixed") >= F.least("most", F.lit(FIXED_WORDS)))
            .groupBy("item", F.col("at").alias("at_item"), "run").agg(F.min((F.col("fixed") < FIXED_WORDS) | (F.size("words") < RUN)).alias("whole")))


def _plain(word: Column) -> Column:
    """A template word without the value of its slot."""
    return F.when(word < "\x04", F.substring(word, 1, 1)).otherwise(word)


def find_copies(docs: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """``(doc_id, item_id, covered, slots, changed)`` for every question found in a document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    ``covered`` is the share of the question's template words found, ``slots`` the
    number of its slots among them and ``changed`` how many hold another value, at the place
    that covers most. A
    question is found if the document repeats ``covered`` of its template words, among them six
    in a row or more that hold three words other than slots. A question without such a part is found
    by its whole template, and one of slots only, or of under six words, by its values too. Null and
    empty texts match nothing, and so do questions of under three template words, which texts
    hold by chance. A number makes two such words. Repeated rows with one id and text count once.
    """
    return _copies(docs, benchmark, covered).drop("doc")


def _copies(docs: DataFrame, benchmark: DataFrame, covered: float) -> DataFrame:
    """What ``find_copies`` returns, with the hash of each document's id and text as ``doc``."""
    items = (benchmark.where("text is not null").dropDuplicates(["item_id", "text"])
             .select("item_id", F.xxhash64("item_id", "text").alias("item"), template_words(F.col("text"), True).alias("question")))
    asked, _ = scratch_table(_asked(items), "benchmark")
    if asked.count() <= BROADCAST_RUNS:
        asked = F.broadcast(asked)

    # At most three lengths.
    short = [r["n"] for r in items.select(F.size("question").alias("n")).where(F.col("n").between(SHORTEST, RUN - 1)).distinct().collect()]
    known = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    # The words are a column of their own, so that they are found once and not for each run.
    hits = (_runs(known.select("doc", template_words(F.col("text")).alias("words")), "doc", short=short).select("doc", "at", "run")
            .join(asked, "run").groupBy("doc", "item", (F.col("at") - F.col("at_item")).alias("shift")).agg(F.min("whole").alias("whole")))
    hits, _ = scratch_table(hits, "hits")

    texts = (known.join(hits.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"])
             .select("doc", "doc_id", template_words(F.col("text"), True).alias("words")))
    # Each hit compares the whole question with the document's words at the same distance.
    # A word is also the same if only one of the two texts shows it as a name.
    bare = lambda w: F.ltrim(w, F.lit("\x02"))
    pairs = (hits.join(texts, "doc").join(items, "item")
             .select("doc", "doc_id", "item", "item_id", "shift", "whole", F.size("question").alias("n"), ((F.size("question") >= RUN) & F.exists("question", lambda w: w >= "\x04")).alias("worded"),
                     F.filter(F.transform("question", lambda q, i: F.struct(i.alias("i"), q.alias("asked"), F.get("words", F.col("shift") + i).alias("given"))),
                              lambda p: (_plain(p["asked"]) == _plain(p["given"])) | (bare(p["asked"]) == bare(p["given"]))).alias("same")))
    slots = F.array_distinct(F.transform(F.filter("same", lambda p: (p["asked"] < "\x04") & (p["given"] < "\x04")), lambda p: F.struct(p["asked"], p["given"])))
    one_to_one = lambda pairs: ((F.size(F.array_distinct(F.transform(pairs, lambda p: p["asked"]))) == F.size(pairs))
                                & (F.size(F.array_distinct(F.transform(pairs, lambda p: p["given"]))) == F.size(pairs)))
    places = pairs.withColumn("slots", slots).where(one_to_one(F.col("slots"))).withColumn("at", F.transform("same", lambda p: p["i"])).drop("same")

    # Words put in or left out move the rest of a copy. Such parts, less than the question's length
    # apart, count together as long as their slots agree; other copies in the document stay apart.
    def join(s: Column, p: Column) -> Column:
        both = F.array_union(s["slots"], p["slots"])
        return F.when(one_to_one(both), F.struct(F.array_union(s["at"], p["at"]).alias("at"), both.alias("slots"))).otherwise(s)

    near = F.expr("collect_list(struct(at, slots)) OVER (PARTITION BY doc, item ORDER BY shift * 1000L div n RANGE BETWEEN CURRENT ROW AND 999 FOLLOWING)")
    return (places.withColumn("near", near).withColumn("copy", F.aggregate("near", F.struct("at", "slots"), join))
            .withColumn("covered", F.size("copy.at") / F.col("n"))
            .withColumn("changed", F.size(F.filter("copy.slots", lambda p: p["asked"] != p["given"])))
            .where((F.col("covered") >= F.when(F.col("whole"), 1.0).otherwise(covered)) & (F.col("worded") | (F.col("changed") == 0)))
            .groupBy("doc", "item").agg(F.max(F.struct("covered", (-F.col("changed")).alias("kept"), F.size("copy.slots").alias("slots"), "doc_id", "item_id")).alias("best"))
            .select("doc", "best.doc_id", "best.item_id", "best.covered", "best.slots", (-F.col("best.kept")).alias("changed")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents in which ``find_copies`` finds a question; rows without an id are kept.

    Another text with the id of such a document stays.
    """
    found = _copies(docs, benchmark, COVERED).select("doc").distinct()
    return docs.join(found, docs["doc_id"].isNotNull() & (F.xxhash64(docs["doc_id"], docs["text"]) == found["doc"]), "left_anti").select(docs.columns)
