"""Quality rules: a decision list learned from labelled text statistics.

Every text is measured once (:func:`measure_texts`). From the labelled rows a list of
rules is learned by sequential covering: a rule is a conjunction of thresholds that
is grown greedily for purity on one part of the labelled rows, pruned on the other
part, and kept if it still holds there; the rows that it covers are set aside and the
next rule is learned. The list becomes one ordered ``CASE WHEN`` expression that
Spark evaluates without Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.arrow_text import IS_SPACE, as_text, buffer_of, coded, owners_of, sliced, sums_between, words_of
from tarmac.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: At most this many labelled rows of each quality are fitted on, the same ones in every run.
SAMPLE_PER_LABEL = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines"]
#: What the rules may test: shares that do not depend on the length of a text, and the mean word length.
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"), "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"), "upper_share": ("n_upper", "word_chars"),
    "word_length": ("word_chars", "n_words"),
}


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(characters, np.uint8)] = True
    return table


IS_SYMBOL, IS_UPPER = _table(SYMBOLS), _table(bytes(range(65, 91)))


def _in_repeated_windows(codes: np.ndarray, edges: np.ndarray, width: int = 3) -> np.ndarray:
    """Marks words inside a window of ``width`` words that the same text holds twice or more."""
    marked = np.zeros(len(codes), bool)
    n = len(codes) - width + 1
    if n <= 0:
        return marked
    doc = owners_of(edges)
    inside = np.flatnonzero(doc[:n] == doc[width - 1:])
    key = codes[inside].astype(np.int64)
    for k in range(1, width):
        if int(key.max(initial=0)) >= 1 << 62 - int(codes.max()).bit_length():
            key = np.unique(key, return_inverse=True)[1]
        key = key << int(codes.max()).bit_length() | codes[inside + k]
    order = np.argsort(key, kind="stable")
    key, places = key[order], inside[order]
    same = (key[1:] == key[:-1]) & (doc[places[1:]] == doc[places[:-1]])
    hit = places[np.append(same, False) | np.append(False, same)]
    for k in range(width):
        marked[hit + k] = True
    return marked


def _later_copies(codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Marks each piece that its text already held before."""
    doc, order = owners_of(edges), np.argsort(codes, kind="stable")
    copies = np.zeros(len(codes), bool)
    copies[order[1:]] = (np.diff(codes[order]) == 0) & (np.diff(doc[order]) == 0)
    return copies


def _measure(texts: pa.Array) -> list[np.ndarray]:
    """The columns of COUNTS for each text."""
    data, edges = buffer_of(texts)
    letters = sums_between(((data & 0xC0) != 0x80) & ~IS_SPACE[data], edges)
    words, word_edges = words_of(texts)
    codes, _ = coded(words)
    lines = pc.split_pattern(texts, "\n")
    line_edges = lines.offsets.to_numpy().astype(np.int64)
    line_codes, distinct = coded(lines.flatten())
    worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(distinct)), 0)
    worded = worded.to_numpy(zero_copy_only=False)[line_codes]
    return [
        np.diff(word_edges), letters, sums_between(IS_SYMBOL[data], edges),
        sums_between(_later_copies(line_codes, line_edges) & worded, line_edges),
        sums_between(_in_repeated_windows(codes, word_edges), word_edges),
        sums_between(IS_UPPER[data], edges), sums_between(worded, line_edges),
    ]


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by its counts (``COUNTS``); other columns pass through.

    Words are what stands between ASCII white space. A null text counts as empty: all
    counts are 0. Columns that are named like a count are replaced.
    """
    others = [f for f in docs.schema.fields if f.name not in (text, *COUNTS)]
    names = [f.name for f in others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text):
            counts = [pa.array(c, pa.int64()) for c in _measure(as_text(batch.column(text)))]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *counts], names=[*names, *COUNTS])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), *(f"{c} long" for c in COUNTS)])
    return docs.select(*names, text).mapInArrow(run, schema)


def base_failed() -> Column:
    """Texts that no learned rule needs to judge: too short, or mostly repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Rule:
    """Rejects texts that meet all conditions ``(feature, is_at_least, threshold)``."""

    conditions: tuple[tuple[str, bool, float], ...]
    precision: float
    covered: int

    def column(self) -> Column:
        test = F.lit(True)
        for name, at_least, threshold in self.conditions:
            part, whole = FEATURES[name]
            value = F.col(part) / F.greatest(F.col(whole), F.lit(1))
            test = test & (value >= threshold if at_least else value < threshold)
        return test

    def __str__(self) -> str:
        parts = (f"{name} {'>=' if up else '<'} {t:.4g}" for name, up, t in self.conditions)
        return f"{' and '.join(parts)} (precision {self.precision:.3f}, covers {self.covered})"


def _covers(x: dict[str, np.ndarray], conditions: list[tuple[str, bool, float]], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for name, at_least, threshold in conditions:
        hit &= (x[name] >= threshold) == at_least
    return hit


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.95, min_cover: int = 5,
                max_conditions: int = 4) -> list[Rule]:
    """Learn an ordered list of rejecting rules by sequential covering.

    Two thirds of the rows grow a rule, the others prune it. A rule ends the list if it
    covers fewer than ``min_cover`` bad rows or is right less often than ``min_precision``.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    growing = np.arange(len(bad)) % 3 != 0
    while (left & growing & bad).sum() >= min_cover:
        grow, conditions = left & growing, []
        hit = grow.copy()
        while len(conditions) < max_conditions and (hit & ~bad).any():
            good, wrong = (hit & bad).sum(), (hit & ~bad).sum()
            before, best = np.log2(good / (good + wrong)), (1e-9, None)
            for name, values in x.items():
                tried = np.unique(np.quantile(values[hit], np.linspace(0, 1, 65)))
                order = np.sort(values[hit & bad]), np.sort(values[hit & ~bad])
                under = [np.searchsorted(v, tried) for v in order]
                for at_least in (True, False):
                    p, q = ((good - under[0], wrong - under[1]) if at_least else under)
                    gain = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(p + q, 1e-9)) - before)
                    k = int(np.argmax(gain))
                    if gain[k] > best[0]:
                        best = (gain[k], (name, at_least, float(tried[k])))
            if best[1] is None:
                break
            conditions.append(best[1])
            hit &= _covers(x, conditions[-1:], len(bad))
        prune = left & ~growing

        def worth(kept: list) -> float:
            hit = prune & _covers(x, kept, len(bad))
            p, q = (hit & bad).sum(), (hit & ~bad).sum()
            return (p - q) / (p + q + 1)

        while len(conditions) > 1 and worth(conditions[:-1]) >= worth(conditions):
            conditions.pop()
        covered = left & _covers(x, conditions, len(bad))
        precision = (covered & bad).sum() / max(1, covered.sum())
        if not conditions or (covered & bad).sum() < min_cover or precision < min_precision:
            break
        rules.append(Rule(tuple(conditions), float(precision), int(covered.sum())))
        left &= ~covered
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL) -> list[Rule]:
    """Learn rules from labelled documents (``labels``: doc_id, quality; 0 is bad).

    At most ``sample`` rows of each quality are used, chosen by a hash of their id.
    Without labelled rows of both kinds the list is empty.
    """
    chosen = None
    for quality in (0, 1):
        part = (labels.where(F.col("quality") == quality).select("doc_id", "quality").dropDuplicates(["doc_id"])
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = measure_texts(texts).where(~base_failed()).orderBy(F.xxhash64("doc_id"), "doc_id").toPandas()
    if rows["quality"].nunique() < 2:
        return []
    x = {n: (rows[a] / rows[b].clip(lower=1)).to_numpy(float) for n, (a, b) in FEATURES.items()}
    return learn_rules(x, rows["quality"].to_numpy() == 0)


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule (from 1) that rejects a measured text, else null."""
    chosen = F.when(F.lit(False), F.lit(0))
    for k, rule in enumerate(rules):
        chosen = chosen.when(rule.column(), F.lit(k + 1))
    return chosen


def judge_texts(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Counts, ``base_failed``, the rejecting ``rule`` (null if none) and ``kept`` for every row."""
    return (measure_texts(docs).withColumn("base_failed", base_failed()).withColumn("rule", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by the base rules and by rules learned from the labels table."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rules = fit_rules(docs, read_table(spark, root, "labels"))
    return judge_texts(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def keep_good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged.

    Rows are judged by their own text, so repeated ids are no problem.
    """
    judged = judge_texts(docs.select(F.struct(*docs.columns).alias("row"), "text"), fit_rules(docs, labels))
    return judged.where("kept").select("row.*")
