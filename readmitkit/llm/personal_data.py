"""Personal data in texts: known forms, and identifiers found by their context.

E-mail addresses, IP addresses, card numbers and phone numbers of known form
are seeds.  The two words before a seed are a pattern; what else looks like an
identifier behind the same words is an instance of it.  Patterns and instances
form a graph that is scored in rounds: a pattern is as good as the share of its
distinct instances that are believed to be of one kind, and an instance is
believed when good patterns lead to it.  So identifiers in unknown forms are
found where known ones are usual, and their other contexts can become patterns
in the next round.

Everything runs as DataFrame expressions.  Positions are code points.  Nulls
count as empty texts and have no spans.  Repeated rows give repeated results,
but count once as evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readmitkit.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
#: Leftmost matches of each kind.  Repeats are possessive and matches begin at the start of a run
#: or where the last match ended, so that long runs take linear time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OTHER_IDENTIFIER = r"(?<![A-Za-z0-9-])[A-Za-z]{0,4}[0-9][A-Za-z0-9-]{3,30}(?![A-Za-z0-9-])"
CONTEXT = r"(\S+)\s+(\S+)\s*$"
ROUNDS = 3
LEAST_SUPPORT = 5.0
LEAST_CONFIDENCE = 0.75


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda digit, i: F.when(
        i % 2 == 0, digit.cast("int")).otherwise(
        digit.cast("int") * 2 - F.when(digit.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + F.coalesce(n, F.lit(0))) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match has the numbers that its kind asks for."""
    part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    count = F.length(_digits(value))
    return (F.when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.when(count.between(16, 19), passes_luhn(_digits(value))).otherwise(False))
            .when(kind == "phone", count.between(8, 15))
            .otherwise(kind == "email"))


def find_identifiers(docs: DataFrame) -> DataFrame:
    """All matches in ``docs`` (``row``, ``text``), with their place, context and whether they are valid.

    A text is split at its matches; the lengths of the parts give the places.
    """
    forms = FORMS | {"other": OTHER_IDENTIFIER}
    found = F.array(*(F.struct(
        F.lit(kind).alias("kind"), F.split("text", form, -1).alias("gaps"),
        F.regexp_extract_all("text", F.lit(form), F.lit(0)).alias("values")) for kind, form in forms.items()))
    rows = (docs.where(F.col("text").rlike("[0-9@]")).select("row", F.inline(found))
            .where(F.size("values") > 0)
            .select("row", "kind", F.posexplode(F.arrays_zip("gaps", "values")).alias("place", "part"))
            .where("part.values is not null")
            .select("row", "kind", "place", F.col("part.values").alias("value"),
                    F.length("part.gaps").alias("gap"),
                    F.lower(F.expr("right(part.gaps, 80)")).alias("before")))
    until = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(until)
    words = F.concat_ws(" ", F.regexp_extract("before", CONTEXT, 1), F.regexp_extract("before", CONTEXT, 2))
    return (rows.distinct().repartition("row").withColumn("end", end)
            .select("row", "kind", "value", (F.col("end") - F.length("value")).alias("start"), "end",
                    F.when(F.length(words) > 1, words).alias("context"),
                    _valid(F.col("kind"), F.col("value")).alias("valid")))


def score_instances(matches: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Kinds of identifiers that no known form covers: ``(value, kind)``.

    ``matches`` has ``context``, ``value``, ``kind`` and ``valid``.
    """
    links = matches.where("context is not null and (valid or kind = 'other')").select("context", "value").distinct()
    sizes = links.groupBy("context").agg(F.count("*").alias("instances"))
    seeds = matches.where("valid").select("value", "kind").distinct().withColumn("belief", F.lit(1.0))
    # No instance counts more than once, so contexts of fewer instances can't get enough support in any round.
    links = links.join(sizes.where(F.col("instances") >= LEAST_SUPPORT), "context").checkpoint()
    beliefs = seeds
    for _ in range(rounds):
        patterns = (links.join(beliefs, "value").groupBy("context", "kind", "instances")
                    .agg(F.sum("belief").alias("support"))
                    .withColumn("confidence", F.col("support") / (F.col("instances") + 1))
                    .where((F.col("support") >= LEAST_SUPPORT) & (F.col("confidence") >= LEAST_CONFIDENCE)))
        reached = (links.join(patterns.select("context", "kind", "confidence"), "context")
                   .groupBy("value", "kind")
                   .agg((1 - F.exp(F.sum(F.log(1 - F.col("confidence"))))).alias("belief"))
                   .join(seeds.select("value").distinct(), "value", "left_anti"))
        beliefs = seeds.unionByName(reached).checkpoint()
    return (beliefs.join(seeds.select("value").distinct(), "value", "left_anti")
            .groupBy("value").agg(F.max_by("kind", F.struct("belief", "kind")).alias("found_kind")))


def find_spans(docs: DataFrame) -> DataFrame:
    """Spans of personal data in ``docs`` (``row``, ``text``): ``row``, ``kind``, ``start``, ``end``, ``known``.

    Spans found by context never overlap one of known form.
    """
    checkpoint_dir(docs.sparkSession)
    matches = find_identifiers(docs).where("valid or kind = 'other'").checkpoint()
    instances = score_instances(matches)
    others = matches.where("kind = 'other'").join(instances, "value")
    known = matches.where("valid").select("row", "kind", "start", "end", F.lit(True).alias("known"))
    both = known.unionByName(others.select("row", F.col("found_kind").alias("kind"), "start", "end",
                                           F.lit(False).alias("known")))
    order = Window.partitionBy("row").orderBy("start", F.desc("known"))
    ends = F.max(F.when(F.col("known"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.min(F.when(F.col("known"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(ends, F.lit(0)) <= F.col("start")) & (F.coalesce(starts, F.col("end")) >= F.col("end"))
    return both.withColumn("free", free).where("known or free").drop("free")


def _row_of(id_column: str, text_column: str) -> Column:
    """A key that equal rows share."""
    return F.xxhash64(id_column, text_column)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["order"]), s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: counts by kind, a digest of the spans of known form, and all spans as text."""
    rows = docs.select(F.col(id_column).alias("doc_id"), _row_of(id_column, text_column).alias("row"))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("order")
    span = F.struct(order, "start", "end")
    counts = [F.count_if(F.col("known") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in KINDS]
    spans = (find_spans(docs.select(_row_of(id_column, text_column).alias("row"), F.col(text_column).alias("text")))
             .groupBy("row").agg(*counts, F.collect_list(F.when(F.col("known"), span)).alias("base"),
                                 F.collect_list(span).alias("all")))
    return rows.join(spans, "row", "left").select(
        "doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.coalesce(_listed(F.col("base")), F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce(_listed(F.col("all")), F.lit("")).alias("spans"))


def redact(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets.

    Rows without digits and at signs can't hold any and are passed on as they are.
    """
    key, text = "redacted row", F.col(text_column)
    maybe = F.coalesce(text.rlike("[0-9@]"), F.lit(False))
    spans = find_spans(docs.select(_row_of(id_column, text_column).alias("row"), text.alias("text")))
    order = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = (spans.withColumn("from", F.coalesce(F.max("end").over(order), F.lit(0)))
             .groupBy(F.col("row").alias(key))
             .agg(F.array_sort(F.collect_list(F.struct("start", "end", "from", "kind"))).alias("redacted spans"),
                  F.max("end").alias("redacted end")))
    # A span that begins inside an earlier one is covered by that one's mark.
    pieces = F.transform("`redacted spans`", lambda s: F.when(s["start"] >= s["from"], F.concat(
        F.substring(text, s["from"] + 1, s["start"] - s["from"]), F.lit("["), s["kind"], F.lit("]"))).otherwise(""))
    clean = F.concat(F.concat_ws("", pieces), F.substring(text, F.col("redacted end") + 1, F.length(text)))
    marked = (docs.where(maybe).withColumn(key, _row_of(id_column, text_column)).join(spans, key, "left")
              .withColumn(text_column, F.when(F.col("redacted end").isNull(), text).otherwise(clean)))
    return docs.where(~maybe).unionByName(marked.select(*(f"`{c}`" for c in docs.columns)))
