"""Find and remove personal data, and terms that give it away.

Addresses and numbers are found by their form.  Removing them is not enough if
a word in the same texts, such as a rare name, always comes with it.  How much a term
reveals of an identifier is measured over the whole corpus: the pointwise mutual
information between the two, as a share of the information in the identifier
itself.  Terms above a threshold are removed as well.

Everything is expressed in Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.session import written

# Forms of personal data, in the order in which spans with the same start are listed.  The look-behinds and
# possessive quantifiers change no match; they keep the search linear in long runs of letters or digits.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = r"\p{L}{3,}+"
KINDS = [*FORMS, "term"]

BLOCK = 256  # items of an array that are walked through at a time
THRESHOLD = 0.8  # share of an identifier's information that a term may reveal
SUPPORT = 3  # documents that must have both the term and the identifier to count as evidence


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often the inner functions need it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items; arrays grow by copying, so only short ones are built item by item."""
    last = lambda items: F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / BLOCK).cast("int")
    return _with(items, lambda items: F.transform(F.sequence(F.lit(0), last(items)), lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK))))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What all values before each of ``values`` combine to, starting from 0."""
    walk = F.aggregate(values, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("before")), lambda acc, v: F.struct(
        combine(acc["at"], v).alias("at"), F.concat(acc["before"], F.array(acc["at"])).alias("before")))
    return walk["before"]


def spans_of(text: Column, form: Column | str) -> Column:
    """All matches, leftmost first and not overlapping, as (start, end, value); offsets count characters."""
    values = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    gaps = F.split(text, F.lit(form), -1)
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), F.length(value).alias("length"), value.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    walk = lambda block, at: F.aggregate(block, F.struct(at.alias("at"), none.alias("found")), lambda acc, m: F.struct(
        (acc["at"] + m["gap"] + m["length"]).alias("at"),
        F.concat(acc["found"], F.array(F.struct((acc["at"] + m["gap"]).alias("start"), (acc["at"] + m["gap"] + m["length"]).alias("end"),
                                                m["value"].alias("value")))).alias("found")))["found"]
    lengths = lambda block: F.aggregate(block, F.lit(0), lambda total, m: total + m["gap"] + m["length"])
    found = _with(_blocks(steps), lambda blocks: F.flatten(
        F.zip_with(blocks, _running(F.transform(blocks, lengths), lambda a, b: a + b), walk)))
    return F.when(F.size(values) > 0, found).otherwise(none)


def luhn(digits: Column) -> Column:
    """Whether the check digit is right."""
    places = F.transform(F.sequence(F.lit(1), F.length(digits)),
                         lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (2 - i % 2))
    return F.aggregate(places, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """What a match must fulfil besides its form."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|(?<=0))(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _identifiers_of(text: Column, rank: int, kind: str) -> Column:
    found = F.filter(spans_of(text, FORMS[kind]), lambda m: _holds(kind, m["value"]))
    ranked = F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                   m["end"].alias("end"), m["value"].alias("value")))
    # A text without a character that the form needs isn't searched.
    needs = {"email": "@", "ip": ".", "card": "", "phone": "+"}[kind]
    return F.when(F.contains(text, F.lit(needs)), ranked).otherwise(
        F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>"))


def identifiers(text: Column) -> Column:
    """Addresses and numbers of a text as (start, rank, end, value), in order; ``rank`` is the place in ``KINDS``."""
    return F.array_sort(F.concat(*[_identifiers_of(text, rank, kind) for rank, kind in enumerate(FORMS)]))


def _without_addresses(text: Column) -> Column:
    """The text with e-mail addresses blanked out, whose letters are no terms; other places stay the same."""
    form = F.lit(FORMS["email"])
    blanked = F.zip_with(F.split(text, form, -1), F.regexp_extract_all(text, form, F.lit(0)),
                         lambda gap, value: F.concat(gap, F.coalesce(F.repeat(F.lit(" "), F.length(value)), F.lit(""))))
    return F.when(F.contains(text, F.lit("@")), F.array_join(blanked, "")).otherwise(text)


def _terms(rest: Column) -> Column:
    """Distinct lower-cased terms of a text without addresses."""
    return F.array_distinct(F.transform(F.array_distinct(F.regexp_extract_all(rest, F.lit(TERM), F.lit(0))), F.lower))


def revealing_terms(found: DataFrame, docs: DataFrame, threshold: float, support: int) -> DataFrame:
    """``row, term`` for each term of a document that reveals too much of an identifier in it.

    ``found`` has ``row``, ``spans`` and ``rest`` of the documents with
    identifiers; ``docs`` is the whole corpus, in which each document counts once
    for each of its terms and identifiers.  A term can't reveal enough of an
    identifier if it is in more than n * (with_value / n) ** threshold of the n
    documents, so such pairs are left out before they are counted.
    """
    n = docs.count()
    named = F.transform("spans", lambda s: s["value"])
    # What all addresses of one domain have in common, such as an employer's name, is to be protected too.
    domains = F.filter(F.transform(named, lambda v: F.regexp_extract(v, "@.+", 0)), lambda d: d != "")
    values = found.select("row", F.explode(F.array_union(named, domains)).alias("value"))
    value_docs = values.groupBy("value").agg(F.count(F.lit(1)).alias("with_value")).where(
        (F.col("with_value") >= support) & (F.col("with_value") < n))
    most = n * F.pow(F.col("with_value") / n, F.lit(threshold)) * (1 + 1e-9)  # rounding must not lose a pair
    values = written(values.join(value_docs, "value").withColumn("most", most), "shared-identifiers")
    term_docs = docs.select(F.explode(_terms(_without_addresses(F.col("text")))).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("with_term")).where(F.col("with_term").between(support, values.agg(F.max("most")).first()[0] or 0))
    terms = found.join(values.select("row").distinct(), "row").select("row", F.explode(_terms(F.col("rest"))).alias("term"))
    pairs = written(terms.join(term_docs, "term").join(values, "row").where("with_term <= most").drop("most"), "shared-terms")
    together = F.count(F.lit(1))
    mutual = F.log2(together * n / (F.col("with_value") * F.col("with_term")))
    revealing = (pairs.groupBy("value", "term", "with_value", "with_term")
                 .agg(together.alias("together"), mutual.alias("mutual"))
                 .where((F.col("together") >= support) & (F.col("mutual") >= threshold * F.log2(n / F.col("with_value")))))
    return pairs.join(revealing.select("value", "term"), ["value", "term"]).select("row", "term").distinct()


def _places(rest: Column, terms: Column) -> Column:
    """Every place of the given terms in a text without addresses, as (start, rank, end)."""
    spelt = F.filter(F.array_distinct(F.regexp_extract_all(rest, F.lit(TERM), F.lit(0))), lambda w: F.array_contains(terms, F.lower(w)))
    form = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(spelt, "|"), F.lit(r")(?!\p{L})"))
    return F.transform(spans_of(rest, form), lambda w: F.struct(w["start"], F.lit(len(FORMS)).alias("rank"), w["end"]))


def find_disclosures(docs: DataFrame, threshold: float = THRESHOLD, support: int = SUPPORT) -> DataFrame:
    """Spans of personal data and of terms that reveal it: ``doc_id, text_hash, spans``, a row for each document.

    ``spans`` is an array of (start, rank, end) in order, ``rank`` being the
    place in ``KINDS``; offsets count characters, the end is exclusive.  Null
    texts count as empty and have none.  A revealing term is marked wherever it
    stands in a document that has the identifier.  ``docs`` needs ``doc_id`` and
    ``text``; rows with a null or repeated id are told apart by ``text_hash``, and
    equal rows are each returned.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.withColumn("spans", identifiers(F.col("text"))).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "spans", F.monotonically_increasing_id().alias("row"),
        F.when(F.size("spans") > 0, _without_addresses(F.col("text"))).alias("rest"))
    found = written(found, "identifiers")
    some = found.where(F.size("spans") > 0).select("row", "spans", "rest")
    revealing = revealing_terms(some, docs, threshold, support).groupBy("row").agg(F.collect_list("term").alias("terms"))
    terms = some.join(revealing, "row").select("row", _places(F.col("rest"), F.col("terms")).alias("terms"))
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))
    every = F.array_sort(F.concat(base, F.coalesce("terms", F.array().cast("array<struct<start:int,rank:int,end:int>>"))))
    return found.drop("rest").join(terms, "row", "left").select("doc_id", "text_hash", every.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    label = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])

    def replaced(block: Column, done: Column) -> Column:
        """The text from ``done`` to the end of the block's last span."""
        part = F.substring(text, done + 1, F.array_max(F.transform(block, lambda s: s["end"])) - done)
        walk = lambda part: F.aggregate(
            block, F.struct(done.alias("at"), F.array().cast("array<string>").alias("parts")), lambda acc, s: F.struct(
                F.greatest(acc["at"], s["end"]).alias("at"),
                F.when(s["start"] < acc["at"], acc["parts"]).otherwise(F.concat(acc["parts"], F.array(
                    F.substring(part, acc["at"] - done + 1, s["start"] - acc["at"]), F.get(label, s["rank"])))).alias("parts")))["parts"]
        return F.array_join(_with(part, walk), "")

    ends = lambda blocks: F.transform(blocks, lambda block: F.array_max(F.transform(block, lambda s: s["end"])))
    pieces = _with(_blocks(spans), lambda blocks: F.array_join(
        F.zip_with(blocks, _running(ends(blocks), F.greatest), replaced), ""))
    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(pieces, rest)).otherwise(text)


def without_disclosures(docs: DataFrame, threshold: float = THRESHOLD, support: int = SUPPORT) -> DataFrame:
    """``docs`` with personal data and revealing terms in ``text`` replaced, in the same rows and columns."""
    spans = find_disclosures(docs, threshold, support).where(F.size("spans") > 0).distinct().select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    joined = docs.join(spans, same, "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("_spans")))
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])
