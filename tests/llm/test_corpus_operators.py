import hashlib
import os
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from basketmine.llm import fingerprints, jaccard_join, mixing, packing, pseudo_likelihood, quality, repeats
from basketmine.llm.components import components
from basketmine.llm.words import split_words
from tests.llm.texts import WORD, documents, key, sentence, texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_components_of_a_chain_a_star_and_nothing(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 101), (102, 100), (5, 5), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), 100: 100, 101: 100, 102: 100}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


@pytest.mark.parametrize("fragment_bytes", [jaccard_join.FRAGMENT_BYTES, 5000])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, fragment_bytes):
    monkeypatch.setattr(jaccard_join, "FRAGMENT_BYTES", fragment_bytes)
    rows = texts()
    words = [WORD.findall((r[1] or "").translate(LOWER)) for r in rows]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()) for w in words]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = [(r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group)]
    got = jaccard_join.near_duplicates(documents(spark)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(key, got)) == sorted(map(key, want))


def test_hashing_many_texts_takes_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": [sentence(i, 2000) for i in range(150)]})
    jaccard_join._ngram_sets(batch.slice(0, 1), 5)
    tracemalloc.start()
    row, ngrams = jaccard_join._ngram_sets(batch, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert batch.nbytes > 1_500_000 and peak < 20 * batch.nbytes
    alone = [jaccard_join._ngram_sets(batch.slice(i, 1), 5)[1] for i in range(len(batch))]
    assert ngrams.tolist() == np.concatenate(alone).tolist()
    assert np.bincount(row).tolist() == [len(x) for x in alone]


def test_one_document_of_each_group_stays(spark):
    kept = jaccard_join.keep_one_per_group(documents(spark))
    assert kept.columns == documents(spark).columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 9, 11, 12, 13]


@pytest.mark.parametrize("partitions", [1, 5])
def test_repeated_passages_match_brute_force(spark, partitions):
    passage = sentence(2, 50)
    sources = texts() + [(100 + i, f"{sentence(100 + i, i)} {passage} {sentence(200 + i, 9)}", "en", "a", 0) for i in range(20)]
    rows = [(r[0], WORD.findall(r[1] or "")) for r in sources]
    seen = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = []
    for doc_id, w in rows:
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = repeats.remove_repeats(documents(spark, sources).repartition(partitions)).collect()
    assert sorted(map(key, got)) == sorted(map(key, want))


def test_quality_counts_and_verdicts(spark):
    good = [(i, sentence(i, 60), "en", "a", 0) for i in range(100, 160)]
    bad = [(i, "!! ".join(sentence(i, 60).upper().split(" ")), "en", "a", 0) for i in range(200, 260)]
    labels = spark.createDataFrame([(r[0], int(r[0] < 200)) for r in good[:40] + bad[:40]], "doc_id long, quality int")
    docs = documents(spark, texts() + good + bad).withColumn("kept", F.lit("clash"))
    rows = quality.judge(docs, quality.train(docs, labels)).collect()
    held = [r for r in rows if r.doc_id in {*range(140, 160), *range(240, 260)}]
    assert sum(r.kept == (r.doc_id < 200) for r in held) >= 39
    row = next(r for r in rows if r.doc_id == 12)
    assert (row.n_words, row.n_dup_lines, row.n_repeat_words, row.n_symbols, row.base_failed, row.kept) == (43, 11, 36, 6, True, False)
    empty = next(r for r in rows if r.doc_id == 7)
    assert (empty.n_words, empty.base_failed, empty.text) == (0, True, None)
    assert quality.train(docs, labels.where("quality = 1")) is None
    assert {r.kept for r in quality.judge(documents(spark, good), None).collect()} == {True}


def test_packing_keeps_every_token(spark):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for row in texts():
        ids = encoder.encode(row[1] or "", add_special_tokens=False).ids + [0]
        start, end = 0, len(ids) % 2048 or 2048
        while start < len(ids):
            part = np.array(ids[start:end], "<u4")
            want.append((row[0], start, len(part), zlib.crc32(part.tobytes())))
            start, end = end, end + 2048
    got = packing.pack(documents(spark), keep_ids=True).collect()
    assert sorted(key((r.doc_id, r.start, r.length, r.ids_crc32)) for r in got) == sorted(map(key, want))
    sequences = defaultdict(list)
    for r in got:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert packing.pack(documents(spark, [])).count() == 0


def test_sequences_follow_the_mix(spark):
    # Texts of equal length, so that only the mix can order them.
    rows = [(i, " ".join(["one two three"] * 200), "en", "small" if i % 8 == 0 else "big", 0) for i in range(160)]
    mixed = corpus_pipeline.mix_sources(spark, documents(spark, rows), "")
    order = [r.doc_id for r in mixed.orderBy("mix_slot", "mix_offset").collect()]
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    per_sequence = Counter(r.sequence_id for r in packed)
    assert sorted(r.doc_id for r in packed) == list(range(160)) and sorted(per_sequence) == list(range(len(per_sequence)))
    first = [r.doc_id for r in sorted(packed, key=lambda r: r.sequence_id) if r.offset == 0]
    assert [order.index(d) for d in first] == sorted(order.index(d) for d in first)
    again = packing.pack(documents(spark).withColumn("at", -F.col("doc_id")), keep_ids=True, order="at").collect()
    plain = packing.pack(documents(spark), keep_ids=True).collect()
    content = lambda rows: sorted(key((r.doc_id, r.start, r.length, r.ids_crc32)) for r in rows)
    assert content(again) == content(plain) and len({(r.sequence_id, r.offset) for r in again}) == len(again)


def test_two_documents_replace_the_smallest():
    # 7 + 2 leaves one free; 2 gives way to 1 + 2, which fill it.
    assert packing.plan_sequences({7: 1, 2: 2, 1: 1}, 10)[0] == ([7, 2, 1], 1)
    plan = packing.plan_sequences({900: 1000, 600: 10, 100: 3000, 2048: 5}, 2048)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 2048
        used.update({n: c * times for n, c in Counter(lengths).items()})
    assert used == {900: 1000, 600: 10, 100: 3000, 2048: 5}


def test_every_source_stays_within_a_block_of_its_share():
    weights = {"big": 0.5, None: 0.013, **{f"s{i}": 0.01 for i in range(48)}}
    slots = mixing.slots_per_period(weights, 1000)
    order = {t: s for s, given in mixing.fair_slots(slots).items() for t in given}
    assert sorted(order) == list(range(1000))
    taken = Counter()
    for t in range(1000):
        taken[order[t]] += 1
        assert all(abs(taken[s] - (t + 1) * n / 1000) < 1 for s, n in slots.items())


def test_mix_keeps_all_rows_and_orders_blocks(spark):
    rows = [(i, "x" * 50, "en", "a" if i % 3 else "b", i) for i in range(300)] + texts()
    docs = documents(spark, rows).withColumn("mix_slot", F.lit("clash"))
    mixed = mixing.mix(docs, {"a": 3.0, "b": 1.0, None: 1.0}, block_chars=100, period=10).collect()
    assert sorted(key((r.doc_id, r.text)) for r in mixed) == sorted(key((r[0], r[1])) for r in rows)
    assert {r.source for r in mixed if r.mix_slot is None} == {"c"}
    assert mixing.mix(documents(spark, []), {"a": 1.0}).count() == 0


def test_fingerprints_compare_with_an_edited_copy(spark):
    rows = sorted(((-(2**63) if r[0] is None else r[0], r[1] or "") for r in texts()), key=lambda r: (-r[0], r[1]))
    want = []
    for i, (doc_id, text) in enumerate(rows):
        third = len(text) // 3
        edited = text[: len(text) - third] + rows[(i + 1) % len(rows)][1][:third]
        want.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    got = fingerprints.compare_with_edits(documents(spark)).collect()
    assert sorted((-(2**63) if r.doc_id is None else r.doc_id, r.n_chars, r.edited_sha256) for r in got) == sorted(want)
    prints = [r.fingerprint for r in got if r.doc_id == 9]
    assert prints[0] == prints[1] and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert fingerprints.compare_with_edits(documents(spark, [])).count() == 0


def test_changed_sections_locate_an_edit(spark):
    lines = [sentence(i, 8) + "\n" for i in range(200)]
    changed = lines[:100] + ["new text\n"] + lines[101:]
    df = spark.createDataFrame([("".join(lines), "".join(changed))], "a string, b string")
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    row = df.select(fingerprints.changed_sections(a, b).alias("at"), fingerprints.likeness(a, b).alias("like")).first()
    assert 1 <= len(row.at) <= 2 and row.like == pytest.approx(200 / 202)  # the end of the text counts as a paragraph


def test_an_edit_changes_only_leaves_near_it(spark):
    chinese = "".join(chr(0x4E00 + int(i)) for i in np.random.default_rng(1).integers(0, 3000, 3000))
    long_texts = [sentence(1, 1500), chinese, "word " * 2000, "x" * 5000]
    rows = [(text, text[: len(text) // 2] + " new " + text[len(text) // 2 :], text[: 2 * len(text) // 3] + sentence(2, 2000)[: len(text) // 3]) for text in long_texts]
    a, b, c = (fingerprints.fingerprint(F.col(x)) for x in "abc")
    got = spark.createDataFrame(rows, "a string, b string, c string").select(fingerprints.likeness(a, b).alias("inserted"), fingerprints.likeness(a, c).alias("replaced")).collect()
    assert all(r.inserted > 0.9 for r in got[:2]) and all(r.replaced > 0.4 for r in got[:2])
    assert all(r.inserted > 0 and r.replaced > 0 for r in got)


def test_usual_word_order_scores_above_random_order(spark):
    phrases = ["the cat sat on the mat", "a dog ran over the hill", "we eat bread with cheese"]
    rows = [(i, " ".join(phrases[(i + k) % 3] for k in range(200)), "en", "a", 0) for i in range(60)]
    shuffled = rows[0][1].split(" ")
    np.random.default_rng(3).shuffle(shuffled)
    rows += [(100, " ".join(shuffled), "en", "a", 0), (101, None, "en", "a", 0), (102, "zebra", "en", "a", 0)]
    scores = {r.doc_id: r for r in pseudo_likelihood.score_documents(documents(spark, rows)).collect()}
    assert scores[0].mean_log_likelihood > scores[100].mean_log_likelihood + 0.2
    assert (scores[101].n_words, scores[101].log_likelihood, scores[101].mean_log_likelihood) == (0, 0.0, None)
    assert pseudo_likelihood.score_documents(documents(spark, [])).count() == 0


def test_rare_words_are_told_apart_by_their_counts(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "VOCABULARY", 4)
    monkeypatch.setattr(pseudo_likelihood, "NO_WORD", 4 + pseudo_likelihood.RARE_ROWS)
    rows = [(i, sentence(i % 30, 40), "en", "a", 0) for i in range(60)]
    vocabulary = pseudo_likelihood.learn_vocabulary(documents(spark, rows))
    counts = {r.word: r.n for r in vocabulary.counts.collect()}
    hashes = np.array(list(counts), np.int64).view(np.uint64)
    ids = vocabulary.ids(hashes)
    n = np.array(list(counts.values()), float)
    within = np.exp(vocabulary.within[ids]) * np.where(ids >= 4, n, 1)
    # Within each class the words' probabilities add up to one.
    sums = np.bincount(vocabulary.word_class[ids], within)
    assert len(np.unique(vocabulary.word_class[ids])) > 20 and sums[sums > 0] == pytest.approx(1)


def test_a_known_rare_word_scores_above_a_single_one(spark):
    # Over 4096 common words, then one word seen three times and one seen once, in the same class.
    common = [f"w{i}" for i in range(4200)]
    mask = np.uint64(pseudo_likelihood.RARE_ROWS - 1)
    candidates = [f"r{i}" for i in range(400)]
    hashes = split_words(pa.array([" ".join(candidates)])).hashes() & mask
    seen = {}
    a, b = next((seen[h], w) for h, w in zip(hashes, candidates) if h in seen or seen.setdefault(h, w) is None)
    rows = [(i, " ".join(common), "en", "a", 0) for i in range(5)] + [(10 + i, a, "en", "a", 0) for i in range(3)] + [(20, b, "en", "a", 0)]
    scores = {r.doc_id: r.log_likelihood for r in pseudo_likelihood.score_documents(documents(spark, rows)).collect()}
    assert scores[10] - scores[20] == pytest.approx(np.log(3), abs=1e-4)


def test_every_word_is_a_training_target(spark):
    rows = documents(spark, [(i, sentence(i, 50), "en", "a", 0) for i in range(20)])
    vocabulary = pseudo_likelihood.learn_vocabulary(rows)
    copy = pseudo_likelihood._train_copy(pseudo_likelihood._start(), vocabulary.hashes, vocabulary.word_class)
    assert {r.seen for r in rows.coalesce(1).select("text").mapInArrow(copy, "place long, total double, seen long").select("seen").distinct().collect()} == {1000}
