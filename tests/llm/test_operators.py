"""Training-data operators against brute force, the tokenizers' own libraries and planted cases.

All texts, names, numbers and addresses below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tarmac.llm import (line_templates, near_copies, nearest, packing, personal_data, piece_codec, quality_rules,
                        repeated_passages, toxicity, warc)
from tarmac.llm.arrow_text import buffer_of, piece_hashes
from tarmac.llm.components import components
from tarmac.session import SHUFFLE_CLEANUP_CONF, frees_shuffles

WORDS = [a + b for a in "ka lo mi ne pu ra si to".split() for b in "ber din gan hul jor kem lat".split()]
ODD = [None, "", " ", "\n\n", "one", "a  b", "é😀中国 \x00 ▁x", "  lead", "tail  \n", "0" * 300, "ab" * 400, "tab\there\r\n"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts):
    """Documents with an extra column whose name clashes with one of the results."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def texts():
    return [*ODD, *(prose(i, 40 + 7 * i) for i in range(20)), prose(3, 61), None, ""]


def test_piece_ids_equal_the_library(spark, texts):
    docs = table(spark, texts)
    library = SentencePieceProcessor(model_file=piece_codec.model_path())
    encoded = piece_codec.encode_pieces(docs)
    decoded = {r.doc_id: r for r in piece_codec.decode_pieces(encoded).collect()}
    digests = {r.doc_id: r for r in piece_codec.round_trip_digests(docs).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert decoded[i].piece_ids == ids and decoded[i].decoded == library.decode(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert piece_codec.encode_pieces(docs.limit(0)).count() == 0


def test_text_counts_and_learned_rules(spark, texts):
    repeated = ["a b c a b c", "x\nx\n \nx", *texts]
    for row in quality_rules.measure_texts(table(spark, repeated)).collect():
        text = repeated[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(words), len(inside), len(lines) - len(set(lines)))
    good, bad = [prose(i, 80) for i in range(60)], [prose(i, 80).replace(" ", "# ") for i in range(60)]
    docs = table(spark, good + bad)
    labels = docs.selectExpr("doc_id", "int(doc_id < 60) AS quality")
    kept = quality_rules.keep_good_texts(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(60))
    assert quality_rules.keep_good_texts(docs, labels.limit(0)).count() == 120


def test_near_copies_join_one_class(spark):
    base = prose(1, 200)
    edited = base.split()
    edited[100] = "changed"
    docs = table(spark, [None, "", "", base, prose(2, 200), base, " ".join(edited), "few words", "few words"])
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 3, 6: 3, 7: 7, 8: 7}
    assert near_copies.keep_one_of_each_class(docs).count() == 6
    assert near_copies.near_copy_classes(docs.limit(0)).count() == 0


def test_stages_take_null_and_repeated_ids_and_clashing_columns(spark):
    rows = [(None, prose(1, 80)), (None, prose(2, 80)), (None, None), (5, prose(3, 80)), (5, prose(4, 80)), (5, prose(4, 80)), (6, prose(4, 80)), (7, "")]
    schema = "doc_id long, text string, _doc string, row string, key string, gone string"
    docs = spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], schema)
    for stage in (near_copies.keep_one_of_each_class, line_templates.drop_recurring_lines, personal_data.mask_personal_data):
        kept = stage(docs)
        assert kept.columns == docs.columns and stage(docs.limit(0)).count() == 0
        want = rows if stage is not near_copies.keep_one_of_each_class else [*rows[:5], rows[7]]
        assert sorted(map(repr, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(repr, want)), stage


def test_near_copies_in_a_large_family_find_each_other(spark):
    """Forms that are 0.75 alike, in pairs that are 0.83 alike: no form is near to more than its partner."""
    form, texts = prose(7, 304), []
    for pair in range(130):
        both = prose(1000 + pair, 14)
        texts += [f"{form} {both} {prose(5000 + 2 * pair + side, 32)}" for side in (0, 1)]
    rows = near_copies.near_copy_classes(table(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 2 for i in range(260)}


def test_near_copies_in_a_crowd_find_each_other(spark):
    """600 forms in pairs that are 0.85 alike; each of a pair's five sections stands in some 60 forms."""
    form, rng, texts = prose(7, 300), random.Random(8), []
    sections = [[prose(100 * k + j, 14) for j in range(10)] for k in range(5)]
    for pair in range(300):
        both = " ".join(rng.choice(options) for options in sections)
        texts += [f"{form} {both} {prose(9000 + 2 * pair + side, 25)}" for side in (0, 1)]
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(table(spark, texts)).collect()}
    assert sum(found[i] == found[i + 1] for i in range(0, 600, 2)) >= 294


def test_every_pair_of_a_crowd_that_can_be_near_copies_is_found(spark):
    """150 texts with one rare shingle in common: ten are of one class, and thirty have too much else that is rarer."""
    rows = [(i, 1, 95.0 if i < 120 else 81.0, 100.0, max(0, i - 9)) for i in range(150)]
    rare = spark.createDataFrame(rows, "a long, key long, left double, total double, component long")
    found = [(r.a, r.b) for r in near_copies._possible_pairs(rare, 0.8).collect()]
    assert sorted(found) == [(a, b) for a in range(10, 120) for b in range(a)]


def test_hashes_and_signatures_do_not_depend_on_the_other_texts(spark):
    """Texts longer than a block, empty ones and many short ones get the same keys alone and together."""
    texts = pa.array(["", "x" * 50_000, prose(1, 40_000), *(prose(i, i % 9 * 10) for i in range(900)), ""])
    data, edges = buffer_of(texts)
    assert all(piece_hashes(*buffer_of(texts.slice(i, 1)))[0] == h for i, h in enumerate(piece_hashes(data, edges)))

    def keys(own):
        hashes, times, edges = near_copies.shingles(own)
        return near_copies.band_keys(hashes, np.where(hashes % np.uint64(7) == 0, 0.8, 1.0) * times, edges)

    alone = [keys(texts.slice(i, 1)) for i in range(len(texts)) if texts[i].as_py()]
    assert np.array_equal(np.vstack(alone), keys(texts))


def test_shuffle_files_go_when_a_job_ends(spark):
    folders = [d.toString() for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    shuffles = lambda: {f.name for d in folders for f in Path(d).glob("*/shuffle_*")}
    own = spark.conf.get(SHUFFLE_CLEANUP_CONF)

    def run(docs):
        before = shuffles()
        rows = docs.groupBy("text").count().checkpoint()
        for _ in range(50):  # files are deleted in the background
            if not (left := shuffles() - before):
                break
            time.sleep(0.1)
        return rows.count(), len(left)

    docs = table(spark, ["a", "b", "a"]).repartition(3)
    assert run(docs)[1] > 0 and frees_shuffles(run)(docs) == (2, 0)
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == own


def test_finished_steps_keep_no_copies_of_the_texts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(near_copies, "new_work_dir", lambda spark, purpose: f"{tmp_path}/{purpose}")
    monkeypatch.setattr(line_templates, "new_work_dir", lambda spark, purpose: f"{tmp_path}/{purpose}")
    docs = table(spark, [f"{prose(i, 300)}\nAll rights are reserved by us" for i in range(40)])
    line_templates.recurring_lines(docs)
    held = {name: spark.read.parquet(f"{tmp_path}/{name}").count() for name in
            ("line-templates/texts", "line-templates/lines", "near-copies/texts", "near-copies/bands", "near-copies/paired")}
    assert set(held.values()) == {0}


def test_components_follow_long_chains(spark):
    links = spark.range(1, 40).selectExpr("id AS a", "id - 1 AS b").union(spark.sql("SELECT 100L, 101L"))
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(40)}, 100: 100, 101: 100}


def test_a_few_links_take_a_few_tasks(spark):
    """Pairs are classes as they stand: however many shuffle partitions there are, no round of contractions runs."""
    session, tracker = spark.newSession(), spark.sparkContext.statusTracker()
    session.conf.set("spark.sql.shuffle.partitions", "50")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.sparkContext.setJobGroup("few-links", "classes of pairs")
    try:
        assert components(session.range(0, 200, 1, 4).selectExpr("id AS a", "id - id % 2 AS b")).count() == 200
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = {s for job in tracker.getJobIdsForGroup("few-links") for s in tracker.getJobInfo(job).stageIds}
    assert 0 < sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s))) < 300


def test_packing_holds_every_id_once(spark, texts):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(table(spark, texts), with_ids=True).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [t for r in pieces for t in r.ids] == own.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    for sequence in {r.sequence_id for r in rows}:
        own_rows = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        total = sum(r.length for r in own_rows)
        assert total <= 1024 and total & (total - 1) == 0
        assert [r.offset for r in own_rows] == [sum(x.length for x in own_rows[:k]) for k in range(len(own_rows))]


def test_packing_takes_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "some words"), (None, None), (4, "x"), (4, "y")], "doc_id long, text string")
    assert sorted((r.doc_id or 0) for r in packing.pack_documents(docs).collect() if r.start == 0) == [0, 0, 4, 4]
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_related_documents_share_sequences_wherever_they_lie(spark):
    """Two documents on each of 60 subjects, one in each half of the input."""
    texts = [f"{prose(i, 100)} {' '.join([f'{WORDS[i % 60 % 56]}{i % 60}'] * 60)}" for i in range(120)]
    held: dict[int, set[int]] = {}
    for row in packing.pack_documents(table(spark, texts).repartitionByRange(4, "doc_id")).collect():
        held.setdefault(row.doc_id, set()).add(row.sequence_id)
    assert sum(bool(held[i] & held[i + 60]) for i in range(60)) >= 40


def test_repeated_passages_equal_brute_force(spark, texts):
    shared = prose(50, 30)
    many = [*texts, f"{prose(60, 9)} {shared}", f"{shared} {prose(61, 9)}", f"é{shared[3:]}", shared[:49], shared[:50]]
    first: dict[bytes, int] = {}
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(table(spark, many)).collect()}
    for i, text in enumerate(many):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], i) < i:
                gone[at:at + 50] = True
        left = bytes(b for b, g in zip(data, gone) if not g)
        assert (found[i].n_removed, found[i].kept_sha256) == (gone.sum(), hashlib.sha256(left).hexdigest()), i


def test_recurring_templates_are_dropped(spark):
    docs = table(spark, [None, "", *(f"{prose(i, 30)}\nPage {i} of the yearly report\n{prose(i + 99, 30)}" for i in range(30))])
    kept = line_templates.drop_recurring_lines(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {
        0: None, 1: "", **{i + 2: f"{prose(i, 30)}\n{prose(i + 99, 30)}" for i in range(30)}}


def test_recurring_lines_count_once_for_each_class_of_copies(spark):
    notice, own = "All rights are reserved by us", "Only copies hold this line"
    texts = [f"{notice}\n{prose(i, 30)}\n{notice}\n{notice}" for i in range(12)]
    copies = [f"{notice}\n{prose(77, 60)}\n{own}"] * 40
    kept = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(table(spark, texts + copies)).collect()}
    assert kept == {**{i: prose(i, 30) for i in range(12)}, **{i: f"{prose(77, 60)}\n{own}" for i in range(12, 52)}}


def test_many_notices_that_begin_alike_are_all_dropped(spark):
    notices = [f"This is a {prose(900 + k, 4)}" for k in range(8)]
    forms = [f"This is a {prose(950 + k, 5)}" for k in range(8)]
    texts = [f"{prose(i, 30)}\n{notices[i % 8]}\n{forms[i % 8]} {prose(2000 + i, 1)}{'abcdefghijkl'[i // 8]}" for i in range(96)]
    kept = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(table(spark, texts)).collect()}
    assert kept == {i: prose(i, 30) for i in range(96)}


def test_toxic_words_are_learned_and_generalise(spark):
    rng = random.Random(4)
    texts = [prose(i, 50) + (f" {rng.choice(['vile', 'nasty', 'awful'])}!" if i % 3 == 0 else "") for i in range(300)]
    docs = table(spark, [*texts, None, ""])
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic")
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, toxicity.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(200, 300)) and scores[300] < 0.5
    assert toxicity.score_texts(docs, toxicity.train(docs, labels.limit(0))).count() == 302


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [*rng.normal(size=(300, 8)).tolist(), [0.0] * 8, None, [float("nan")] * 8]
    vectors[7] = vectors[9] = vectors[3]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(frame, frame.where("vec_id % 20 = 0"), k=5, reach=1.0).collect()
    x = np.array(vectors[:300])
    for q in range(0, 300, 20):
        score = (x * x[q]).sum(1)
        want = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])] == want


def test_personal_data_is_found_and_masked(spark):
    docs = table(spark, [None, "", "write to jo.li@mail.example.com or 10.1.2.3", "call +1 (212) 555-0142 now", "1.2.3.999",
                         "card 4111 1111 1111 1111.", "a@b.co_x@c.org"])
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked == {0: None, 1: "", 2: "write to <email> or <ip>", 3: "call <phone> now", 4: "1.2.3.999",
                      5: "card <card>.", 6: "<email><email>"}


def test_warc_records_refer_to_their_response():
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T</title><p>a &amp; b<script>x</script><a href='/c'>d</a>"
    about, text = warc.derive({"record_id": "<urn:uuid:1>", "target_uri": "http://e.example/", "date": None, "block": block})
    assert about["refers_to"] == text["refers_to"] == "<urn:uuid:1>" and about["record_id"] in text["headers"]
    assert b"outlink: http://e.example/c" in about["block"] and text["block"].decode() == "T\na & b d"
    assert warc.digest(block).encode() in about["block"]
    assert len(warc.derive({"record_id": None, "target_uri": None, "date": None, "block": None})) == 2
