"""Each text-corpus operator against a plain Python version on odd rows, and on none."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from hearth.llm import (decontamination, near_duplicates, packing, personal_data, quality_classifier,
                        quality_rules, repeated_passages, tokens)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is not None, v) for v in r))


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_pairwise_comparison(corpus, nothing, texts):
    sets = {i: shingles(t) for i, t in texts if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    want = [(i, len(shingles(t)), group.get(i), i is None or group[i] == i) for i, t in texts]
    assert ordered(near_duplicates.near_duplicates(corpus).collect()) == ordered(want)
    assert near_duplicates.near_duplicates(nothing).isEmpty()


def test_large_group_keeps_links_that_pass_by_its_hubs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PAIRED", 3)
    # Eighty versions of one text and four parts of it. All that the parts hold is as common
    # as the text itself, and the second one is near the first and third only.
    base = [f"w{k}" for k in range(300)]
    rows = [(i, " ".join([*base[:3 * i], f"own{i}", *base[3 * i + 1:]])) for i in range(80)]
    parts = {101: base[:235], 102: base[:185], 103: base[:160], 104: base[140:]}
    rows += [(i, " ".join(words)) for i, words in parts.items()]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect() if r.component_id} == {104: 104}


def crowd(count):
    """The block of a posting whose sets are all near copies of one, none of them linked yet."""
    base = [f"w{k}" for k in range(300)]
    texts = [" ".join([*base[:3 * i % 290], f"own{i}", *base[3 * i % 290 + 1:]]) for i in range(count)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(count), pa.int64()), pa.array(texts)], ["id", "text"])
    rows = pa.Table.from_batches(near_duplicates._compared_parts([batch]))
    rows = rows.append_column("component", rows["id"])
    return pa.concat_tables([rows.append_column("outside", pa.array([side] * count)) for side in (True, False)])


@pytest.mark.parametrize("compared", [4096, 128])
def test_links_of_a_crowd_grow_in_line_with_it(monkeypatch, compared):
    monkeypatch.setattr(near_duplicates, "COMPARED", compared)
    found = {n: near_duplicates._joining_links(crowd(n)) for n in (100, 200)}
    if compared == 4096:  # sets compared in full: just enough links to join all
        assert [t.num_rows for t in found.values()] == [99, 199]
    # Every set is reached from the first one.
    for n, links in found.items():
        group = list(range(n))
        for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist()):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
        assert len(set(group)) == 1


def test_repeated_passages_match_all_windows(corpus, nothing, texts):
    raw = [(i, (t or "").encode()) for i, t in texts if len(t or "") < 50_000]
    seen = Counter(b[k:k + 200] for _, b in raw for k in range(len(b) - 199))
    want = []
    for i, b in raw:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
        want.append((i, len(b), int(gone.sum()), runs, bytes(np.frombuffer(b, np.uint8)[~gone])))
    small = corpus.where("coalesce(length(text), 0) < 50000")
    got = [(*r[:4], bytes(r[4])) for r in repeated_passages.remove_repeated_passages(small).collect()]
    assert ordered(got) == ordered(want)
    # A run of one character repeats itself.
    long = repeated_passages.remove_repeated_passages(corpus.where("doc_id = 51")).first()
    assert (long.n_bytes, long.n_removed, long.n_spans) == (300_000, 300_000, 1)
    assert repeated_passages.remove_repeated_passages(nothing).isEmpty()


def test_repeated_passages_of_short_texts_only(spark):
    for rows in ([(1, "short"), (2, "short")], [(1, ""), (2, "")], [(1, None)]):
        found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
        assert sorted((r.doc_id, bytes(r.kept).decode(), r.n_removed) for r in found.collect()) == \
            [(i, t or "", 0) for i, t in rows]


def test_token_counts_are_the_library_s(corpus, nothing, texts):
    library = Tokenizer.from_file(VOCABULARY)
    want = []
    for i, t in texts:
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        want.append((i, len((t or "").encode()), n, n > 1024))
    assert ordered(tokens.token_counts(corpus, VOCABULARY).collect()) == ordered(want)
    assert tokens.token_counts(nothing, VOCABULARY).isEmpty()


def test_whole_words_count_at_once_also_beside_unbroken_spaces():
    encoder = tokens.Encoder(VOCABULARY)
    assert {"the", "of", "and"} <= encoder.whole
    for text in ("the of \xa0 and", "the\xa0of and the", " the", "the ", "the of\nand the", "a the  of ", "the , of"):
        assert encoder.count(text) == len(encoder.library.encode(text, add_special_tokens=False).ids)


def test_spaces_around_whole_words_stay_apart(tmp_path):
    merges = [("Ġ", "Ġ"), ("Ġ", "t"), ("Ġt", "h"), ("Ġth", "e"), ("Ġ", "o"), ("Ġo", "f")]
    vocab = {t: i for i, t in enumerate([*tokens.BYTE_OF, *map("".join, merges)])}
    library = Tokenizer(models.BPE(vocab, merges))
    library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    library.save(str(tmp_path / "vocabulary.json"))
    text = "a  the  of"
    assert tokens.Encoder(str(tmp_path / "vocabulary.json")).count(text) == len(library.encode(text).ids) == 5


def test_packing_round_trip(corpus, nothing, texts):
    library = Tokenizer.from_file(VOCABULARY)
    rows = packing.pack_documents(corpus, VOCABULARY, with_ids=True).collect()
    pieces = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, bytes(r.ids)))
    for i, t in texts:
        if i is not None and i != 9:
            ids = b"".join(p[3] for p in sorted(pieces[i]))
            assert np.frombuffer(ids, "<u4").tolist() == \
                library.encode(t or "", add_special_tokens=False).ids + [0]
            assert all(p[2] == 2048 for p in sorted(pieces[i])[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= -(-sum(r.length for r in rows) // 2048) + 1
    assert packing.pack_documents(nothing, VOCABULARY).isEmpty()


@pytest.mark.parametrize("seed", range(5))
def test_sequence_plans_hold_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = {int(n): int(c) for n, c in zip(rng.integers(1, 101, 30), rng.integers(1, 500, 30))}
    runs = packing.plan_sequences(counts, 100)
    held = Counter()
    for times, items in runs:
        assert sum(items) <= 100
        for n in items:
            held[n] += times
    assert held == counts


def labels_for(spark, docs):
    return spark.createDataFrame([(i, q) for i, q, _ in docs] + [(None, 1), (1, None)],
                                 "doc_id long, quality int")


@pytest.fixture(scope="module")
def graded(spark):
    """Made-up good prose and bad symbol lists, with labels."""
    rng = np.random.default_rng(3)
    docs = []
    for i in range(160):
        w = ["".join(rng.choice(list("aeinrst"), 5)) for _ in range(90)]
        good = i % 4 != 0
        text = ".\n".join(" ".join(w[k:k + 15]) for k in range(0, 90, 15)) if good else \
            "\n".join(" | ".join(w[k:k + 9]) for k in range(0, 90, 9))
        docs.append((i, int(good), text))
    frame = spark.createDataFrame([(i, t) for i, _, t in docs], "doc_id long, text string")
    return docs, frame, labels_for(spark, docs)


def test_quality_scores_on_held_out_documents(graded, corpus, nothing):
    docs, frame, labels = graded
    quality = {i: q for i, q, _ in docs}
    scored = quality_classifier.score_quality(frame, labels).collect()
    unseen = [r for r in scored if r.held_out]
    assert len(unseen) > 20 and all(r.predicted == quality[r.doc_id] for r in unseen)
    odd = quality_classifier.score_quality(corpus, labels).collect()
    assert len(odd) == corpus.count() and all(0 <= r.score <= 1 for r in odd)
    assert {r.predicted for r in quality_classifier.score_quality(corpus, labels.limit(0)).collect()} == {1}
    assert quality_classifier.score_quality(nothing, labels).isEmpty()


def test_weights_come_from_every_pair_of_labelled_documents(spark):
    rng = np.random.default_rng(5)
    good = rng.random(400) < 0.3
    x = rng.normal(size=(400, 3)) + good[:, None] * [1.0, -0.5, 0.0]
    frame = spark.createDataFrame([(r.tolist(), bool(g)) for r, g in zip(x, good)],
                                  "features array<double>, good boolean").repartition(5)
    scale = x.std(axis=0)
    z = (x - x.mean(axis=0)) / scale
    pairs = (z[good][:, None, :] - z[~good][None, :, :]).reshape(-1, 3)
    w = np.zeros(3)
    for _ in range(20):
        p = 1 / (1 + np.exp(pairs @ w))
        curvature = (pairs * (p * (1 - p))[:, None]).T @ pairs / len(pairs) + 1e-3 * np.eye(3)
        w = w + np.linalg.solve(curvature, pairs.T @ p / len(pairs) - 1e-3 * w)
    assert np.allclose(quality_classifier.fit_preferences(frame), w / scale, atol=2e-3)


def test_line_quality_counts_and_verdicts(graded, corpus, nothing, texts):
    docs, frame, labels = graded
    quality = {i: q for i, q, _ in docs}
    assert all(r.kept == bool(quality[r.doc_id]) for r in quality_rules.judge_lines(frame, labels).collect())
    want = []
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        rows = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        seen, again = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2)), set()
        for k in range(len(w) - 2):
            if seen[tuple(w[k:k + 3])] > 1:
                again |= {k, k + 1, k + 2}
        want.append((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")),
                     len(rows) - len(set(rows)), len(again), len(w) < 50 or 2 * len(again) > len(w)))
    got = [tuple(r)[:7] for r in quality_rules.judge_lines(corpus, labels).collect()]
    assert ordered(got) == ordered(want)
    assert quality_rules.judge_lines(nothing, labels).isEmpty()


def test_verdicts_do_not_depend_on_batches(spark, graded):
    docs, frame, labels = graded
    long = spark.createDataFrame([(0, "a line of text | 1\n" * 300_000)], "doc_id long, text string")
    frame = frame.where("doc_id <> 0").union(long).coalesce(1)
    found = []
    for rows in (10_000, 1):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
        found.append((ordered(quality_classifier.score_quality(frame, labels).collect()),
                      ordered(quality_rules.judge_lines(frame, labels).collect())))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found[0] == found[1]


def test_contained_items_match_set_containment(spark, corpus, nothing, texts):
    shared = texts[5][1].split()[-60:]
    items = [(1, " ".join(shared)), (2, " ".join(shared[:40]).upper()), (3, "two words"), (4, ""), (5, None),
             (6, " ".join(shared[:20]) + " " + "other words here " * 20), (None, "two words"),
             (7, " ".join(shared[:50] + ["z", "y", "x"])), (1, " ".join(shared))]
    frame = spark.createDataFrame(items, "item_id long, text string")
    want = set()
    for i, t in texts:
        for k, x in items:
            q = shingles(x)
            found = len(q & shingles(t))
            if i is not None and k is not None and q and found >= 0.75 * len(q):
                want.add((i, k, len(q), found, found / len(q)))
    got = [tuple(r) for r in decontamination.contained_items(corpus, frame).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 5
    assert decontamination.contained_items(nothing, frame).isEmpty()
    assert decontamination.contained_items(corpus, frame.limit(0)).isEmpty()


def test_documents_post_only_what_a_size_partition_can_use(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 5000, 400)) for _ in range(200)]
    # Items of 12 to 300 words, each with at most a quarter of its shingles changed.
    items = [(i, " ".join([*t.split()[50:50 + n], "changed"])) for i, (t, n) in enumerate(zip(texts, [12, 30, 90, 300] * 10))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    frame = spark.createDataFrame(items, "item_id long, text string")
    sketches = decontamination.item_sketches(frame, 0.75).selectExpr("partition", "explode(sketch) shingle")
    assert sketches.select("partition").distinct().count() == 4
    every = docs.select(decontamination.F.explode(decontamination.shingles(docs.text)).alias("h"))
    used = every.where(decontamination.usable(sketches)(every.h)).count()
    assert used < 0.1 * every.count()
    found = decontamination.contained_items(docs, frame).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i, _ in items}


# Made-up addresses and numbers.
PERSONAL = ["mail a.b@c.example.org, or x@y and a@b.c_d@e.f", "+1 (017) 555-7713 +12 34", "1.2.3.4.5.6.7.8 0256.1.1.1",
            "card 4539 1488 0343 6467 or 4539-1488-0343-6468", "漢字 me@example.com 漢字", "1" * 5000, "a" * 5000 + "@b.c",
            "1.2.3.4 " * 500, "", None]


def test_personal_data_spans(spark, nothing):
    frame = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for r in personal_data.find_personal_data(frame).collect():
        text, want = PERSONAL[r.doc_id] or "", []
        digits = lambda v: re.sub("[^0-9]", "", v)
        luhn = lambda v: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(v))) % 10 == 0
        for kind, pattern, valid in (
                ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
                ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) < 256),
                ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
                ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)):
            want += [(kind, m.start(), m.end()) for m in re.finditer(pattern, text) if valid(m[0])]
        strict = [(s.name, s.start, s.end) for s in r.spans if s.name in personal_data.STRICT]
        assert sorted(strict) == sorted(want)
    assert personal_data.find_personal_data(nothing).isEmpty()


def loose_numbers(spark, texts):
    found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"))
    return {r.text: [r.text[s.start:s.end] for s in r.spans if s.name == "number"] for r in found.collect()}


def test_numbers_called_by_their_kind_count_among_many_others(spark):
    # Numbers made up for the test.
    named = {"phone: 555-123-4567": "555-123-4567", "since 2024: tel 06 12 34 56 78": "06 12 34 56 78",
             "my card number is 1234 5678 9012 3456": "1234 5678 9012 3456", "SSN 123-45-6789": "123-45-6789",
             "IBAN: DE00 1234 5678 9012 3456 78": "00 1234 5678 9012 3456 78"}
    others = [f"order 2024-01-{i % 28 + 1:02} 10:{i % 60:02} no. {7_000_000_000 + 37 * i} hotel 10{i:08}" for i in range(600)]
    got = loose_numbers(spark, [*named, *others])
    assert {t: got[t] for t in named} == {t: [n] for t, n in named.items()}
    assert sum(len(got[t]) for t in others) < 60


def test_formats_and_contexts_teach_each_other(spark):
    # Numbers made up for the test.
    known = [f"phone: 555-{i:03}-{4000 + 7 * i}" for i in range(100, 400)]
    others = [f"we shipped {81_000_000_000 + 97 * i} boxes" for i in range(300)]
    # No word names the first. The second has an uncommon format and stands too far from its name.
    new = {"reach me at 555-010-4477": "555-010-4477", "phone (ask for Jo): 7788-99-12": "7788-99-12"}
    got = loose_numbers(spark, [*known, *others, *new])
    assert {t: got[t] for t in new} == {t: [n] for t, n in new.items()}
    assert not any(got[t] for t in others)


def test_numbers_without_four_digits_in_a_row(spark):
    # Numbers made up for the test.
    want = {"call +(33) 6 12 34 56 78 now": ["(33) 6 12 34 56 78"], "tel 06 12 34 56 78": ["06 12 34 56 78"]}
    assert loose_numbers(spark, want) == want


def test_redaction_covers_overlapping_spans(spark):
    row = spark.createDataFrame([("call +12345678901234@example.com now",)], "text string")
    text = personal_data.redacted(personal_data.F.col("text"), personal_data.F.col("spans"))
    assert personal_data.find_personal_data(row).select(text).first()[0] == "call [EMAIL] now"
