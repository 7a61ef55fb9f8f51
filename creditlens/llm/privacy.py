"""Sanitises personal data, and the words that would still give it away.

Addresses and numbers are found by their form.  Taking them out is not enough where another word of the
text occurs in the corpus almost only together with one of them: whoever reads the word knows the
value.  How much a word tells is its pointwise mutual information with the value, as a share of the
value's own information, counted over all documents.  Words above a threshold are generalised,
and those that tell nearly everything are removed.  All work is done by native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.frames import broadcast_if_small
from creditlens.session import stage

#: Signs that can stand at the start of a match must not precede it, unless another match ends there;
#: possessive repeats cannot backtrack.  Both keep long runs of such signs linear without changing a match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: A whole chain of digits with single blanks or hyphens between them, if it has 13 to 19 digits.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
WORD = r"[\p{L}\p{N}]{3,}+"
KINDS = ("email", "ip", "card", "phone")

#: Different texts in which a word must accompany a value before it counts as telling.
LEAST_TEXTS = 3
#: Shares of a value's information that a word may tell before it is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.95


def _matches(text: Column, pattern: str) -> Column:
    """All matches as ``(start, end, value)``; positions count code points, the end is exclusive."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start: int, end: int, value: string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        one = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(one)).alias("spans"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value"))
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, add, lambda s: s["spans"])).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def worth(digit: Column, i: Column) -> Column:
        n = F.coalesce(digit.try_cast("int"), F.lit(0))
        return F.when(i % 2 == 0, n).otherwise(2 * n - F.when(n > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(_digits(value)), ""), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})){3}$"),
    "card": _passes_luhn,
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def personal_values(text: Column) -> Column:
    """Personal values of a text as ``(kind, start, end, value)``, by kind, then start."""
    text = F.coalesce(text, F.lit(""))

    def described(kind: str) -> Column:
        valid = F.filter(_matches(text, {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}[kind]), lambda s: _VALID[kind](s["value"]))

        return F.transform(valid, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))

    return F.concat(*map(described, KINDS))


def _text_key(text: str) -> Column:
    return F.md5(F.coalesce(F.col(text), F.lit(""))).alias("text_key")


def _words(texts: DataFrame) -> DataFrame:
    """``(text_key, word, start, end)`` of every word of ``texts``, which have ``text_key`` and ``body``."""
    found, gaps = F.regexp_extract_all("body", F.lit(WORD), F.lit(0)), F.split("body", WORD, -1)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("word"))
    words = texts.select("text_key", F.posexplode(pairs).alias("at", "w")).select("text_key", "at", F.length("w.gap").alias("gap"), "w.word")
    # Lengths are summed by a window, as an array that grows word by word takes too long in long texts.
    end = F.sum(F.col("gap") + F.length("word")).over(Window.partitionBy("text_key").orderBy("at")).cast("int")
    return words.select("text_key", F.lower("word").alias("word"), (end - F.length("word")).alias("start"), end.alias("end"))


def telling_words(found: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """``(text_key, start, end, kind)`` of each word that gives away a value of its text, wherever in the text it stands.

    ``found`` has one row a document with ``text_key`` and ``personal``.
    """
    # Equal texts are examined once, and count as often as they occur.
    texts = found.where(F.size("personal") > 0).groupBy("text_key").agg(F.first("personal").alias("personal"), F.count("*").alias("copies"))
    spans = stage(texts.select("text_key", "copies", F.explode("personal").alias("p")).select("text_key", "copies", "p.start", "p.value"), "privacy")
    values = spans.select("text_key", "copies", F.lower("value").alias("value")).distinct()
    # A value in fewer texts than a word must share with it has no telling words.
    value_docs = values.groupBy("value").agg(F.sum("copies").alias("value_docs"), F.count("*").alias("texts")).where(F.col("texts") >= LEAST_TEXTS).drop("texts")
    value_docs = stage(value_docs, "privacy")
    values = stage(values.join(broadcast_if_small(value_docs), "value", "left_semi"), "privacy")
    examined = stage(values.select("text_key", "copies").distinct(), "privacy")
    bodies = docs.select(_text_key(text), F.col(text).alias("body")).join(broadcast_if_small(examined), "text_key", "left_semi").dropDuplicates(["text_key"])
    # Parts of a value are no words beside it.
    parts = spans.select("text_key", "start", F.explode(_matches(F.col("value"), WORD)).alias("w")).select("text_key", (F.col("start") + F.col("w.start")).alias("start"))
    words = stage(_words(bodies).join(parts, ["text_key", "start"], "left_anti"), "privacy")
    # Pairs, values and words are all counted by documents; copies of one text are no further proof.
    spoken_there = words.select("text_key", "word").distinct()
    together = spoken_there.join(values, "text_key").groupBy("value", "word").agg(F.sum("copies").alias("both"), F.count("*").alias("texts"))
    total = F.lit(float(max(2, found.count())))

    def told(word_docs: str) -> Column:
        return F.log(F.col("both") * total / (F.col(word_docs) * F.col("value_docs"))) / F.log((total + 1) / F.col("value_docs"))

    # A word occurs in at least as many documents as it shares with any value, which already
    # rules out common words before the whole corpus is counted.
    beside_any = spoken_there.join(examined, "text_key").groupBy("word").agg(F.sum("copies").alias("least_docs"))
    pairs = together.where(F.col("texts") >= LEAST_TEXTS).join(beside_any, "word").join(value_docs, "value")
    pairs = stage(pairs.where(told("least_docs") >= GENERALISE).drop("least_docs"), "privacy")

    spoken = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(WORD), F.lit(0)))).alias("word"))
    wanted = broadcast_if_small(pairs.select("word").distinct())
    # Counted before the join, whose rows then don't grow with the corpus.
    word_docs = spoken.groupBy("word").agg(F.count("*").alias("word_docs")).join(wanted, "word")
    telling = pairs.join(word_docs, "word").withColumn("told", told("word_docs")).where(F.col("told") >= GENERALISE)
    kind = F.when(F.col("told") >= REMOVE, "remove").otherwise("generalise")
    telling = broadcast_if_small(stage(telling.select("value", "word", kind.alias("kind")), "privacy"))
    given_away = values.join(telling, "value").groupBy("text_key", "word").agg(F.max("kind").alias("kind"))
    return words.join(given_away, ["text_key", "word"]).select("text_key", "start", "end", "kind")


def _located(docs: DataFrame, text: str, keep: tuple[str, ...]) -> DataFrame:
    """``doc``, a struct of the columns ``keep``, with the spans ``personal`` and ``telling`` of the text."""
    doc = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc")
    found = docs.select(doc, personal_values(F.col(text)).alias("personal"), _text_key(text))
    # Written once, so that the texts are searched a single time.
    found = stage(found, "privacy")
    spans = F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("telling")
    telling = stage(telling_words(found, docs, text).groupBy("text_key").agg(spans), "privacy")
    joined = found.join(broadcast_if_small(telling), "text_key", "left")
    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    alone = lambda s: ~F.exists("personal", lambda p: (p["start"] < s["end"]) & (p["end"] > s["start"]))
    nothing = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    return joined.select("doc", F.transform("personal", plain).alias("personal"), F.coalesce(F.transform(F.filter("telling", alone), plain), nothing).alias("telling"))


def find_personal_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] | None = None) -> DataFrame:
    """``docs`` with ``personal`` and ``telling``, arrays of spans of personal values and of words that give them away.

    ``keep`` names the columns to return beside them, by default all; older columns of these two
    names are replaced.  Every row is kept; null and empty texts have empty arrays.  Rows with the
    same text get the same spans.
    """
    columns = tuple(c for c in keep or docs.columns if c not in ("personal", "telling"))
    return _located(docs, text, columns).select("doc.*", "personal", "telling")


def _replacement(kind: Column, value: Column) -> Column:
    """What stands for a span: the kind of a value, the class of a generalised word, nothing for a removed one."""
    word = F.when(value.rlike("^[0-9]+$"), "<number>").when(value.rlike(r"^\p{Lu}"), "<name>").otherwise("<word>")
    return F.when(kind == "remove", "").when(kind == "generalise", word).otherwise(F.concat(F.lit("<"), kind, F.lit(">")))


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal values and telling words replaced in ``text``; other texts stay as they are.

    Spans that overlap are replaced as one, by the kind of the first.  Null texts stay null.
    """
    spans = F.transform(F.concat("personal", "telling"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    none = F.array().cast("array<struct<start: int, end: int, kind: string>>")

    def merge(done: Column, s: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        wider = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["kind"].alias("kind"))
        return F.when(last["end"] > s["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(wider))).otherwise(F.concat(done, F.array(s)))

    found = _located(docs, text, tuple(docs.columns)).select("doc", F.aggregate(F.sort_array(spans), none, merge).alias("spans"))
    body = F.col(f"doc.`{text}`")
    end_of = lambda i: F.coalesce(F.try_element_at("spans", i)["end"], F.lit(0))

    def piece(s: Column, i: Column) -> Column:
        own = F.substring(body, s["start"] + 1, s["end"] - s["start"])
        before = F.when(i > 0, end_of(F.greatest(i, F.lit(1)))).otherwise(0)
        return F.concat(F.substring(body, before + 1, s["start"] - before), _replacement(s["kind"], own))

    rest = F.substring(body, end_of(F.lit(-1)) + 1, F.length(body))
    clean = F.when(F.size("spans") > 0, F.concat(F.array_join(F.transform("spans", piece), ""), rest)).otherwise(body)
    return found.select(*[clean.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])
