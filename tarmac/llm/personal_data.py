"""Personal data in texts: strict patterns, and looser finds judged by weak supervision.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers. Looser
patterns add candidates (spelt-out addresses, phone numbers without a country, numbers
that fail their check digit). Labelers vote on every candidate: regular expressions,
gazetteers (top-level domains, card ranges, area codes) and words in the context.
Expectation-maximisation over the counted vote patterns estimates how far each labeler
can be trusted; a linear classifier fitted to the outcome decides on each candidate.

Everything that touches rows is a DataFrame expression; only the table of vote
patterns, at most 2 ** labelers rows, comes to the driver. Patterns use possessive
quantifiers and start only where a match can start, so long texts take linear time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import cut_lineage
from tarmac.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Candidates that the strict patterns leave out.
LOOSE = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++\x20?[(\[]at[)\]]\x20?{_LABEL}++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?{_LABEL}++)++",
    "card": r"(?<![0-9A-Za-z.+-])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{2,4}(?![0-9A-Za-z])",
    "phone": (r"(?<![0-9A-Za-z.+-])(?:\+[0-9]{1,3}[\x20.-])?\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}"
              r"(?![0-9A-Za-z-])"),
}
#: Words that announce a kind of personal data.
CONTEXT = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|reach)\b", "ip": r"(?i)\b(ip|host|server|address|client)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit|pay|paid)\b",
    "phone": r"(?i)\b(phone|call|tel|mobile|fax|cell|dial|whatsapp)\b",
}
#: Words that announce numbers of other kinds.
OTHER_CONTEXT = r"(?i)\b(version|isbn|order|invoice|ticket|id|serial|token|part|ref)\b"
#: Known top-level domains, issuer ranges of cards, and area codes (no 0, 1 or N11).
GAZETTEER = {
    "email": r"(?i)(com|org|net|edu|gov|de|fr|es|uk|io|info)$", "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)", "phone": r"^(\+|\(?[2-9](?!11)[0-9]{2})",
}
LABELERS = ["well_formed", "listed", "announced", "not_other", "stands_alone"]
CONTEXT_CHARS = 40


def _by_kind(values: dict[str, str], test) -> Column:
    chosen = F.lit(None).cast("boolean")
    for kind, value in values.items():
        chosen = F.when(F.col("kind") == kind, test(value)).otherwise(chosen)
    return F.coalesce(chosen, F.lit(False))


def _valid(value: Column) -> Column:
    """Whether a strict match is what its form says: octets up to 255, check digit, number of digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    short = F.transform(F.split(value, r"\."), lambda o: F.ltrim(o, F.lit("0")))
    octets = F.forall(short, lambda o: (F.length(o) <= 3) & (F.coalesce(o.try_cast("int"), F.lit(0)) <= 255))
    return (F.when(F.col("kind") == "ip", octets)
            .when(F.col("kind") == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
            .when(F.col("kind") == "phone", F.length(digits).between(10, 15)).otherwise(F.lit(True)))


def _matches(kind: str, pattern: str, strict: bool) -> Column:
    """The matches of a pattern with what stands before and after each."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.split("text", pattern, -1)
    parts = F.arrays_zip(found.alias("value"), between.alias("before"),
                         F.slice(between, 2, F.size(between)).alias("after"))
    return F.transform(F.filter(parts, lambda x: x["value"].isNotNull()), lambda x: F.struct(
        F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), x["value"].alias("value"),
        F.length(x["before"]).alias("gap"), F.right(x["before"], F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(x["after"], F.lit(1)).alias("after")))


def candidate_spans(docs: DataFrame) -> DataFrame:
    """All strict and loose matches: ``doc_id, version, kind, strict, start, end, value, before, after``.

    ``version`` tells apart different texts of one doc_id. Positions are code points, the end exclusive.
    """
    texts = (docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
             .where(F.col("text").contains("@") | F.col("text").rlike("[0-9]|[(\\[]at[)\\]]"))
             .dropDuplicates(["doc_id", "version"]))
    patterns = [*((k, p, True) for k, p in STRICT.items()), *((k, p, False) for k, p in LOOSE.items())]
    lists = texts.select("doc_id", "version", F.explode(F.array(*(_matches(*p) for p in patterns))).alias("found"))
    rows = lists.select("doc_id", "version", F.posexplode("found").alias("i", "m")).select("doc_id", "version", "i", "m.*")
    order = Window.partitionBy("doc_id", "version", "kind", "strict").orderBy("i")
    end = F.sum(F.col("gap") + F.length("value")).over(order)
    return (rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
            .where(~F.col("strict") | _valid(F.col("value"))).drop("i", "gap"))


def _votes() -> dict[str, Column]:
    value = F.col("value")
    return {
        "well_formed": _by_kind(STRICT, lambda p: value.rlike(f"^(?:{p})$")) & _valid(value),
        "listed": _by_kind(GAZETTEER, value.rlike),
        "announced": _by_kind(CONTEXT, F.col("before").rlike),
        "not_other": ~F.col("before").rlike(OTHER_CONTEXT),
        "stands_alone": ~F.right("before", F.lit(1)).rlike("[A-Za-z0-9]") & ~F.col("after").rlike("[A-Za-z0-9]"),
    }


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def labeler_weights(patterns: list[tuple[tuple[int, ...], int]], steps: int = 50) -> list[float]:
    """Weights of the span classifier, the bias last, from counted vote patterns.

    Two-class expectation-maximisation estimates each labeler's rates; gradient steps
    then fit a logistic classifier to the resulting beliefs. Without candidates it accepts by majority.
    """
    if not patterns:
        return [1.0] * len(LABELERS) + [-len(LABELERS) / 2]
    width, total = len(LABELERS), sum(n for _, n in patterns)
    belief = [_sigmoid(2.0 * (sum(v) - width / 2)) for v, _ in patterns]
    for _ in range(steps):
        share = (sum(b * n for b, (_, n) in zip(belief, patterns)) + 1) / (total + 2)
        rates = []
        for real in (True, False):
            weight = [(b if real else 1 - b) * n for b, (_, n) in zip(belief, patterns)]
            # The prior says that labelers are right in four cases of five.
            rates.append([(sum(w * v[k] for w, (v, _) in zip(weight, patterns)) + (8 if real else 2))
                          / (sum(weight) + 10) for k in range(width)])
        belief = [_sigmoid(math.log(share / (1 - share)) + sum(
            math.log(a / b) if x else math.log((1 - a) / (1 - b)) for x, a, b in zip(v, *rates)))
            for v, _ in patterns]
    weights = [0.0] * (width + 1)
    for _ in range(2000):
        slope = [0.01 * w for w in weights]
        for b, (v, n) in zip(belief, patterns):
            miss = (_sigmoid(sum(w * x for w, x in zip(weights, (*v, 1)))) - b) * n / total
            slope = [s + miss * x for s, x in zip(slope, (*v, 1))]
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, version, kind, strict, start, end`` of all personal data found.

    Every strict match stays. A loose candidate is added where the classifier accepts it
    and no strict match overlaps it. Null and empty texts hold none.
    """
    votes = _votes()
    found = cut_lineage(candidate_spans(docs).select(
        "doc_id", "version", "kind", "strict", "start", "end", *(v.cast("int").alias(n) for n, v in votes.items())))
    counted = found.groupBy(*LABELERS).count().collect()
    weights = labeler_weights([(tuple(r[n] for n in LABELERS), r["count"]) for r in counted])
    score = F.lit(weights[-1])
    for name, weight in zip(LABELERS, weights):
        score = score + F.col(name) * F.lit(weight)
    text = Window.partitionBy("doc_id", "version")
    before, after = text.orderBy("start").rangeBetween(Window.unboundedPreceding, 0), text.orderBy("end").rangeBetween(
        0, Window.unboundedFollowing)
    overlapped = (F.coalesce(F.max(F.when(F.col("strict"), F.col("end"))).over(before), F.lit(0)) > F.col("start")) | (
        F.coalesce(F.min(F.when(F.col("strict"), F.col("start"))).over(after), F.col("end")) < F.col("end"))
    return (found.withColumn("overlapped", overlapped)
            .where(F.col("strict") | (~F.col("overlapped") & (score >= 0)))
            .select("doc_id", "version", "kind", "strict", "start", "end"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str, spans: Column) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """All rows of docs with the sorted list of their spans (null if none)."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    lists = spans.groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(
        F.struct("start", rank.alias("rank"), "end", "kind", "strict"))).alias("spans"))
    lists = lists.select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), "spans")
    return docs.join(lists, docs["doc_id"].eqNullSafe(F.col("_doc")) & (docs["_key"] == F.col("_version")), "left")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """What personal data each document holds: counts and digest of the strict finds, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = _with_spans(docs.select("doc_id", F.xxhash64("text").alias("_key")), personal_spans(docs))
    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,rank:bigint,end:bigint,kind:string,strict:boolean>>"))
    strict = F.filter("all", lambda s: s["strict"])
    return found.withColumn("all", spans).select(
        "doc_id", *(_number_of(k, strict).alias(f"n_{k}") for k in KINDS),
        F.sha2(_listed(strict).cast("binary"), 256).alias("base_sha256"), _listed(F.col("all")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each find replaced by its kind in angle brackets, such as ``<email>``.

    Finds that overlap are replaced together by the first one's kind. Other columns stay as they are.
    Rows with a null or repeated id are masked each by its own text; a null text stays null.
    """
    spans = personal_spans(docs.select("doc_id", "text"))
    text = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    reached = F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1))
    islands = (spans.withColumn("new", F.when(F.col("start") < reached, 0).otherwise(1))
               .withColumn("island", F.sum("new").over(text.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("doc_id", "version", "island")
               .agg(F.min_by("kind", "start").alias("kind"), F.min("start").alias("start"), F.max("end").alias("end"))
               .withColumn("strict", F.lit(True)))
    rows = docs.select("doc_id", F.xxhash64("text").alias("_key"), F.struct(*docs.columns).alias("row"))
    found, old = _with_spans(rows, islands), F.col("row.text")
    start_of = lambda i: F.when(i > 0, F.get("spans", i - 1)["end"]).otherwise(0)
    pieces = F.transform("spans", lambda s, i: F.concat(
        F.substring(old, start_of(i) + 1, s["start"] - start_of(i)), F.lit("<"), s["kind"], F.lit(">")))
    rest = F.substring(old, F.element_at("spans", -1)["end"] + 1, F.length(old))
    masked = F.when(F.col("spans").isNull(), old).otherwise(F.concat(F.array_join(pieces, ""), rest))
    return found.select(*(masked.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
