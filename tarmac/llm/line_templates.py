"""Line deduplication by log templates.

Lines are parsed like log messages with a tree of fixed depth: the number of tokens, then
the leading tokens. A line that recurs unchanged is a template of its own. The other lines
of a leaf may share any number of templates: tokens with digits are variable from the
start, and then the tokens that the fewest lines have at their place, one after another,
while enough constant ones are left. Of these templates a line gets the narrowest that
recurs. A template that recurs in many otherwise different documents is boilerplate, and
its lines are dropped.

Copies of a document repeat all its lines without making them boilerplate. So a template
counts once for each class of copies and near copies that holds it, however often it
stands there. Classes are only looked for among texts with a line in a leaf that many
texts reach, and equal texts take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.arrow_text import as_text, buffer_of, owners_of, piece_hashes, sliced
from tarmac.llm.near_copies import near_copy_classes
from tarmac.session import frees_shuffles, new_work_dir
from tarmac.sources.tables import read_table

DEPTH = 3
#: A template recurs if it is in this many different documents.
RECURS = 10
#: A template with variable fields needs this share of constant tokens.
LEAST_CONSTANT = 0.6
VARIABLE = "<*>"


def _changed(lines: pa.Array, which: pa.Array, pattern: str, by: str) -> pa.Array:
    """``lines`` with every match of a pattern replaced in the chosen ones."""
    return pc.replace_with_mask(lines, which, pc.replace_substring_regex(lines.filter(which), pattern, by))


def parse_lines(texts: pa.Array) -> dict[str, pa.Array]:
    """Each line with a word: its text's number, its own number, and hashes of its leaf, its masked and its plain form."""
    lists = pc.split_pattern(texts, "\n")
    edges = lists.offsets.to_numpy().astype(np.int64)
    edges -= edges[0]
    row, lines = owners_of(edges), lists.flatten()
    number = np.arange(len(lines)) - edges[row]
    full = pc.match_substring_regex(lines, r"[^ \t\v\f\r]")
    row, number, lines = row[full.to_numpy(zero_copy_only=False)], number[full.to_numpy(zero_copy_only=False)], lines.filter(full)
    plain = _changed(lines, pc.match_substring_regex(lines, r"^ |[\t\v\f\r]|  | $"), r"[ \t\v\f\r]+", " ")
    plain = pc.ascii_trim(plain, " ")
    numbered = pc.match_substring_regex(plain, "[0-9]")
    masked = _changed(plain, numbered, "[^ ]*[0-9][^ ]*", VARIABLE)
    head = pc.struct_field(pc.extract_regex(masked, f"^(?P<head>[^ ]+(?: [^ ]+){{0,{DEPTH - 1}}})"), "head")
    hashed = lambda values: piece_hashes(*buffer_of(values)) if len(values) else np.zeros(0, np.uint64)
    tokens = pc.count_substring(masked, " ").to_numpy(zero_copy_only=False).astype(np.uint64)
    unchanged = hashed(plain)
    line = unchanged.copy()
    line[numbered.to_numpy(zero_copy_only=False)] = hashed(masked.filter(numbered))
    leaf = hashed(head) + (tokens + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return {"row": pa.array(row), "number": pa.array(number, pa.int32()), "leaf": pa.array(leaf.view(np.int64)),
            "line": pa.array(line.view(np.int64)), "unchanged": pa.array(unchanged.view(np.int64)), "masked": masked}


def _parse(kept: list[str], names: list[str]):
    """A task that gives a row for each line, with the columns ``kept`` of its text and ``names`` of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            lines = parse_lines(as_text(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(lines["row"]) for c in kept), *(lines[c] for c in names)],
                                             names=[*kept, *names])
    return run


def _recurring(lines: DataFrame, key: str, holder: str = "document") -> DataFrame:
    """Leaves or templates that many different documents hold."""
    return lines.select(key, holder).distinct().groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") >= RECURS)


def _widened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line's templates, with how many of its tokens they keep; ``fixed`` has the most held tokens first."""
    for batch in batches:
        rows = []
        for line, width, fixed in zip(*(batch.column(c).to_pylist() for c in ("line", "width", "fixed"))):
            fields = [VARIABLE] * width
            for kept, token in enumerate(fixed, 1):
                fields[token["place"]] = token["token"]
                if kept >= LEAST_CONSTANT * width:
                    rows.append((line, kept, " ".join(fields)))
        if rows:
            line, kept, template = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(line, pa.int64()), pa.array(kept, pa.int32()), pa.array(template)],
                                             names=["line", "kept", "template"])


def _templates(lines: DataFrame, folder: str) -> DataFrame:
    """``(line, template)`` of the distinct lines that have a recurring template.

    Leaves and lines are written to ``folder`` first: Spark then knows how many leaves there
    are before it chooses a join, and the lines' texts are dealt out only once.
    """
    spark = lines.sparkSession
    _recurring(lines, "leaf").select("leaf").write.parquet(f"{folder}/leaves")
    reached = lines.join(spark.read.parquet(f"{folder}/leaves"), "leaf", "left_semi")
    (reached.groupBy("leaf", "line").agg(F.count("*").alias("n"), F.first("masked").alias("masked"))
     .write.parquet(f"{folder}/distinct"))
    split = F.split("masked", " ")
    tokens = (spark.read.parquet(f"{folder}/distinct")
              .select("leaf", "line", "n", F.size(split).alias("width"), F.posexplode(split).alias("place", "token"))
              .where(F.col("token") != VARIABLE))
    held = tokens.groupBy("leaf", "place", "token").agg(F.sum("n").alias("held"))
    (tokens.join(held, ["leaf", "place", "token"]).groupBy("line", "width")
     .agg(F.array_sort(F.collect_list(F.struct((-F.col("held")).alias("held"), "place", "token"))).alias("fixed"))
     .where(F.size("fixed") >= LEAST_CONSTANT * F.col("width"))
     .mapInArrow(_widened, "line long, kept int, template string")
     .withColumn("key", F.xxhash64("template")).write.parquet(f"{folder}/widened"))
    widened = spark.read.parquet(f"{folder}/widened")
    holders = reached.select("line", "document").distinct().join(widened.select("line", "key"), "line")
    return (widened.join(_recurring(holders, "key").select("key"), "key").groupBy("line")
            .agg(F.max(F.struct("kept", "template"))["template"].alias("template")))


def text_key() -> Column:
    """What tells texts apart: equal texts have the same lines."""
    return F.unhex(F.md5("text"))


@frees_shuffles
def recurring_lines(docs: DataFrame) -> DataFrame:
    """``copy, number, template`` of every line (from 0) whose template recurs across documents.

    ``copy`` is the ``text_key`` of the line's text, so neither null nor repeated ids matter.
    Null and empty texts and blank lines have no template.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "line-templates")
    texts = docs.where("text <> ''").select(text_key().alias("copy"), "text")
    hashes = ["number", "leaf", "line", "unchanged"]
    texts.mapInArrow(_parse(["copy"], hashes), "copy binary, number int, leaf long, line long, unchanged long").write.parquet(f"{folder}/hashes")
    lines = spark.read.parquet(f"{folder}/hashes")
    _recurring(lines, "leaf", "copy").select("leaf").write.parquet(f"{folder}/reached")
    reached = lines.join(spark.read.parquet(f"{folder}/reached"), "leaf", "left_semi")
    reached.select("copy").distinct().write.parquet(f"{folder}/holders")
    # Equal texts pass one task each, where all but one stay back before texts are dealt out.
    holders = texts.join(spark.read.parquet(f"{folder}/holders"), "copy", "left_semi").dropDuplicates(["copy"])
    holders.select(F.xxhash64("copy").alias("doc_id"), "text").write.parquet(f"{folder}/texts")
    held = spark.read.parquet(f"{folder}/texts")
    near_copy_classes(held).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes").select("doc_id", F.col("class_id").alias("document"))
    held.mapInArrow(_parse(["doc_id"], [*hashes[1:], "masked"]), "doc_id long, leaf long, line long, unchanged long, masked string").join(
        spark.read.parquet(f"{folder}/reached"), "leaf", "left_semi").join(classes, "doc_id").drop("doc_id").write.parquet(f"{folder}/lines")
    counted = spark.read.parquet(f"{folder}/lines")
    # Written first, so that a line of very many documents need not meet them all in one task.
    (_recurring(counted, "unchanged").join(counted.groupBy("unchanged").agg(F.first("masked").alias("template")), "unchanged")
     .select("unchanged", "template").write.parquet(f"{folder}/unchanged"))
    unchanged = spark.read.parquet(f"{folder}/unchanged")
    _templates(counted.join(unchanged, "unchanged", "left_anti"), folder).write.parquet(f"{folder}/templates")
    # The result reads none of these any more; empty tables take their place, so that they free the disk.
    for name in ("texts", "lines", "distinct", "widened"):
        spark.range(0).write.mode("overwrite").parquet(f"{folder}/{name}")
    others = reached.join(unchanged, "unchanged", "left_anti").join(spark.read.parquet(f"{folder}/templates"), "line")
    return (reached.join(unchanged, "unchanged").select("copy", "number", "template")
            .union(others.select("copy", "number", "template")).distinct())


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """The documents without their recurring lines; all rows and other columns stay.

    A document keeps its text if nothing else would be left of it. Rows with a null id or an
    id of their own are treated alike; rows that share an id each lose their own lines only.
    """
    gone = recurring_lines(docs).groupBy("copy").agg(F.collect_set("number").alias("gone"))
    row = docs.select(F.struct(*docs.columns).alias("row"), text_key().alias("copy"))
    old = F.col("row.text")
    kept = F.array_join(F.filter(F.split(old, "\n"), lambda line, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNotNull() & (F.trim(kept) != ""), kept).otherwise(old)
    joined = row.join(gone, "copy", "left")
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without recurring lines, and how many lines were dropped."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    count = lambda c: F.size(F.split(F.coalesce(F.col(c), F.lit("")), "\n"))
    kept = drop_recurring_lines(docs.withColumn("before", count("text")))
    return kept.select("doc_id", "text", (F.col("before") - count("text")).alias("n_dropped"))
