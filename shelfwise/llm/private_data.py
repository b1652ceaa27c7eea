"""Finding and replacing personal data, and the words that give it away.

Emails, addresses of machines, card and phone numbers are found by pattern and
checked. Removing them is not enough where a word nearby tells whose they were: a
word that the corpus shows almost only beside one entity discloses it. How much
it discloses is its normalized pointwise mutual information with the entity, from
counts over all documents; words over a threshold are generalised as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import store

# Each pattern finds what the plain pattern in its comment finds, without retrying the same run of characters.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ of 16 digits or more
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

# Characters beside an entity in which disclosing words are looked for, and their least length in letters.
CONTEXT = 80
TERM = r"\p{L}{4,}"
# A word discloses an entity if it was seen beside it in so many different contexts, with so much information (at most 1).
LEAST_CONTEXTS = 3
DISCLOSURE = 0.8

_SPAN = "struct<kind: string, start: int, end: int, value: string>"


def _matches(text: Column, pattern: str | Column, kind: str) -> Column:
    """Leftmost non-overlapping matches with their places, from the text between them."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.arrays_zip(values.alias("value"), F.split(text, F.lit(pattern), -1).alias("before"))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["before"])
        end = start + F.length(match["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.when(match["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    return F.aggregate(both, none, add, lambda state: state["spans"])


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    return (F.when(span["kind"] == "ip", span["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(span["kind"] == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", F.length(digits).between(8, 15)).otherwise(True))


def personal_spans(text: Column) -> Column:
    """``kind, start, end, value`` of personal data, by kind and then place (code
    points, end exclusive). A null or empty text has none."""
    text = F.coalesce(text, F.lit(""))
    needs = {"email": text.contains("@"), "phone": text.contains("+"), "ip": text.rlike("[0-9]\\.[0-9]"),
             "card": text.rlike("[0-9][\\x20-]?[0-9][\\x20-]?[0-9][\\x20-]?[0-9]")}
    found = [F.when(needs[kind], _matches(text, pattern, kind)).otherwise(F.array().cast(f"array<{_SPAN}>"))
             for kind, pattern in PATTERNS.items()]
    return F.filter(F.concat(*found), _valid)


def disclosing_words(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``word``: lower-cased words that disclose an entity, by what stands beside it.

    ``spans``: ``contexts`` with each entity's value and the text on both sides,
    with one character more to tell whether a word is whole. Copies of one context
    count once; documents count for how common a word is.
    """
    near = spans.select(F.explode("contexts").alias("c")).select("c.*")
    left = F.regexp_extract_all("left", F.lit(rf"(?<=[^\p{{L}}]){TERM}"), F.lit(0))
    right = F.regexp_extract_all("right", F.lit(rf"(?<!\p{{L}}){TERM}(?=[^\p{{L}}])"), F.lit(0))
    words = store(near.select("entity", F.xxhash64("left", "right").alias("context"), F.explode(F.array_distinct(
        F.transform(F.concat(left, right), F.lower))).alias("word")), "terms")
    together = (words.groupBy("entity", "word").agg(F.countDistinct("context").alias("n_both"))
                .where(F.col("n_both") >= LEAST_CONTEXTS))
    entities = words.groupBy("entity").agg(F.countDistinct("context").alias("n_entity"))
    in_documents = (docs.select(F.explode(_words(F.col("text"))).alias("word"))
                    .groupBy("word").agg(F.count(F.lit(1)).alias("n_word")))
    total = docs.count()
    joint = F.least(F.col("n_both"), F.col("n_word"))
    information = F.log2(joint * F.lit(float(total)) / (F.col("n_word") * F.col("n_entity"))) / F.greatest(
        -F.log2(joint / F.lit(float(total))), F.lit(1e-9))
    return (together.join(entities, "entity").join(in_documents, "word")
            .where(information >= DISCLOSURE).select("word").distinct())


def _words(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))


def _with_spans(docs: DataFrame) -> DataFrame:
    """``row, base, terms``: each row of ``docs``, the personal data in its text, and
    every place of a word that discloses some, near to it or not."""
    text = F.coalesce("text", F.lit(""))
    contexts = F.transform("base", lambda s: F.struct(
        s["value"].alias("entity"),
        F.substring(F.concat(F.lit(" "), text), F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1,
                    F.least(s["start"], F.lit(CONTEXT)) + 1).alias("left"),
        F.substring(F.concat(text, F.lit(" ")), s["end"] + 1, F.lit(CONTEXT + 1)).alias("right")))
    found = docs.select("text", personal_spans(F.col("text")).alias("base")).where(F.size("base") > 0)
    telling = store(disclosing_words(docs, store(found.select(contexts.alias("contexts")), "contexts")), "disclosing_words")
    # what a text holds depends on nothing but the text, so its hash serves as key whatever the ids
    held = (docs.select(F.xxhash64("text").alias("version"), F.explode(_words(F.col("text"))).alias("word"))
            .join(telling, "word").groupBy("version").agg(F.collect_set("word").alias("words")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", F.xxhash64("text").alias("version"),
                       personal_spans(F.col("text")).alias("base")).join(store(held, "words_held"), "version", "left")
    pattern = F.concat(F.lit(r"(?<!\p{L})(?iu:"), F.array_join("words", "|"), F.lit(r")(?!\p{L})"))
    outside = lambda t: ~F.exists("base", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    terms = F.when(F.col("words").isNotNull(), F.filter(_matches(F.col("text"), pattern, "term"), outside))
    return rows.select("row", "base", F.coalesce(terms, F.array().cast(f"array<{_SPAN}>")).alias("terms"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, terms`` for each row: personal data found by pattern, and the
    words that disclose it, as spans. Both are empty where there is nothing."""
    return _with_spans(docs.select("doc_id", "text")).select("row.doc_id", "base", "terms")


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets."""
    def add(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        parts = F.concat(state["parts"], F.array(between, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        return F.when(span["end"] <= state["at"], state).otherwise(
            F.struct(span["end"].alias("at"), parts.alias("parts")))

    by_place = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
        b["end"] - a["end"]))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(by_place, start, add, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing words in ``text`` replaced."""
    rows = _with_spans(docs).select("row", F.concat("base", "terms").alias("spans"))
    clean = F.when(F.size("spans") > 0, replace_spans(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    return rows.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
