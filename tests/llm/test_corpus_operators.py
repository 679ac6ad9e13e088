"""Corpus operators against plain-Python versions of what they promise, odd rows included."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from slabstat.llm import exact_dedup, fingerprint, jaccard_join, licenses, line_dedup, mixing, personal_data, piece_tokens
from slabstat.store import Store


def lower(text):
    return (text or "").encode().lower().decode()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_every_operator_takes_an_empty_table(spark, empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL_FILE)
    results = [
        exact_dedup.deduplicate(empty),
        fingerprint.fingerprint_report(empty),
        jaccard_join.near_duplicates(empty),
        licenses.license_report(empty),
        line_dedup.drop_repeated_lines(empty),
        mixing.mix(empty),
        personal_data.personal_data_report(empty),
        piece_tokens.encode_report(empty, model),
    ]
    assert [result.count() for result in results] == [0] * len(results)


def test_exact_dedup_keeps_the_newest_of_equal_texts(docs, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[lower(text)].append(i)
    expected = {i: (max(ids), len(ids), i == max(ids), sha(t)) for t, ids in groups.items() for i in ids}
    got = by_id(exact_dedup.deduplicate(docs))
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in got.items()} == expected


def test_digest_index_remembers_earlier_batches(spark):
    index = exact_dedup.DigestIndex(spark, Store.for_run(spark, "test").path("index"), buckets=4)
    batch = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    assert {i: r.kept for i, r in by_id(index.add(batch((1, "a"), (2, "b")))).items()} == {1: True, 2: True}
    later = by_id(index.add(batch((3, "A"), (4, "c"))))
    assert (later[3].kept, later[3].keep_id, later[4].kept) == (False, 1, True)
    again = by_id(index.add(batch((3, "A"), (4, "c"))))  # as a job does that failed after this step
    assert again == later
    assert index.read().count() == 3


def test_turns_do_not_change_what_stays(spark, docs):
    odd = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(None, "word"), (None, "new")], "doc_id long, text string"))
    at_once, in_turns = (sorted(map(tuple, exact_dedup.deduplicate(odd, turns).collect()), key=repr) for turns in (1, 3))
    assert at_once == in_turns


def test_line_dedup_drops_lines_of_many_documents(docs, texts):
    keys = lambda text: [line.strip(" \t\n\x0b\x0c\r") for line in lower(text).split("\n")]
    counts = Counter(key for text in texts for key in set(keys(text)) if key)
    for i, row in by_id(line_dedup.drop_repeated_lines(docs, min_documents=10)).items():
        lines = (texts[i] or "").split("\n")
        stays = [line for line, key in zip(lines, keys(texts[i])) if not key or counts[key] < 10]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(stays), len(lines), len(lines) - len(stays))
    assert counts["shared notice"] >= 10


def test_line_dedup_can_leave_the_first_document_alone(docs):
    rows = by_id(line_dedup.drop_repeated_lines(docs, min_documents=10, keep_first=True))
    assert "Shared notice" in rows[2].text and "NOTICE" not in rows[5].text


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_jaccard_join_finds_every_link(spark, docs, texts, n, percent):
    base = [f"w{i}" for i in range(120)]
    edited = [" ".join(base[:at] + ["new"] * (at % 4) + base[at:]) for at in range(0, 120, 7)]
    every = texts + edited + [" ".join(base)]
    sets = []
    for text in every:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(every)))
    for i, j in combinations(range(len(every)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    table = spark.createDataFrame(list(enumerate(every)), "doc_id long, text string").repartition(4)
    got = by_id(jaccard_join.near_duplicates(table, n, percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert len(set(root)) < len(every) - 15


def test_license_phrases_are_found_at_their_words(spark):
    rows = [
        "Under the MIT-License, under the mit license.", "cc by nc sa 4.0", "Apache License, Version 2.0",
        "Permitted", None, "", "SPDX-License-Identifier: GPL-3.0", "released under the ISC license",
    ]
    got = by_id(licenses.license_report(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    places = {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in got.items()}
    assert places[0] == (8, 2, 0, 4, "mit") and places[1] == (6, 1, 0, 0, "cc-by-nc")
    assert places[2][1:] == (1, 0, 0, "apache-2") and places[3] == places[3][:1] + (0, None, None, "")
    assert places[4] == places[5] == (0, 0, None, None, "")
    assert [got[i].labels for i in (1, 6, 7)] == ["cc-by-nc,cc-by-nc-sa", "gpl-3", "isc"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[3].score == 0


def test_mixing_meets_targets_with_whole_documents(spark, docs):
    rows = [(i, "w " * (1 + i % 40), ("b", "a", None)[min(i % 7, 2)]) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (by_id(mixing.mix(t)) for t in (table, table.repartition(5)))
    assert first == again and len(first) == 900
    taken, targets = Counter(), {}
    for i, r in first.items():
        assert r.taken == r.size * r.copies <= 3 * r.size == 3 * (1 + i % 40)
        taken[rows[i][2]] += r.taken
        targets[rows[i][2]] = r.target
    total = sum(r.size for r in first.values())
    assert sum(targets.values()) == pytest.approx(total)
    assert all(abs(taken[source] - target) <= 40 for source, target in targets.items())
    assert all(r.taken == 0 for r in by_id(mixing.mix(docs)).values() if r.size == 0)


def test_rows_that_share_an_id_are_mixed_in_many_groups(spark):
    table = spark.range(6_000).selectExpr("7L AS doc_id", "repeat('w ', 5) AS text", "IF(id < 2000, 'a', 'b') AS source")
    rows = mixing.mix(table).groupBy("source_size", "target").agg({"taken": "sum", "*": "count"}).collect()
    assert sum(r["count(1)"] for r in rows) == 6_000 and len(rows) == 2
    assert all(abs(r["sum(taken)"] - r.target) <= 2.5 for r in rows)


def test_fingerprints_estimate_resemblance(docs, texts):
    got = by_id(fingerprint.fingerprint_report(docs))
    for i, row in got.items():
        text, following = texts[i] or "", texts[i - 1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha(edited))
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert got[0].fingerprint == got[3].fingerprint == got[4].fingerprint and got[4].near_next == 1


def test_neighbours_are_found_however_ids_lie(spark, monkeypatch):
    monkeypatch.setattr(fingerprint, "ROWS_PER_RANGE", 7)
    ids = [-5, *range(100, 160), 10**18, None]
    table = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(3)
    rows, _ = fingerprint.with_next_text(table)
    found = rows.filter("NOT is_visitor").collect()
    below = dict(zip(ids[1:-1], ids))
    assert len(found) == len(ids) and max(Counter(r.range for r in found).values()) < 20
    assert all(r.next_text == f"text {below[r.doc_id]}" for r in found if r.doc_id in below)


def test_fingerprints_merge(spark):
    parts = spark.createDataFrame([("k", [1, 5, 9]), ("k", [2, 5, 7]), ("m", [3])], "key string, fingerprint array<long>")
    merged = {r.key: r.fingerprint for r in fingerprint.merge_parts(parts, "key", k=4).collect()}
    assert merged == {"k": [1, 2, 5, 7], "m": [3]}


def test_tokens_equal_those_of_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL_FILE)
    model = SentencePieceProcessor(model_file=path)
    for i, row in by_id(piece_tokens.encode(docs, path, decode=True)).items():
        ids = model.encode(texts[i] or "")
        assert (row.ids, row.decoded) == (ids, model.decode(ids))


def test_encoder_remembers_little():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL_FILE), "rb") as file:
        encoder = piece_tokens.Encoder(piece_tokens.Vocabulary(file.read()))
    encoder.encode_text("ab" * 5000 + " word")
    assert list(encoder) == [" word"]
    encoder.update((str(i), b"") for i in range(150_000))
    encoder.forget()
    assert not encoder


def test_groups_are_read_a_few_rows_at_a_time():
    made = []

    class Batch(list):
        def slice(self, at, length):
            return Batch(self[at : at + length])

        def to_pylist(self):
            made.append(len(self))
            return list(self)

    runs = jaccard_join._runs_of(iter([Batch({"key": i // 2} for i in range(10_000))]), "key")
    assert next(runs) == [{"key": 0}] * 2
    assert sum(made) < 1000
    assert sum(map(len, runs)) == 9998


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    rows = [
        "write to a.b@mail.example.com_x@d.e or +1 (375) 555-4393", "1.2.3.4.5.6.7.8 and 256.1.1.1", "4207 0512 7910 8084",
        None, "", "1" * 30_000, "a@b" + ".c" * 20_000,
    ]
    got = by_id(personal_data.personal_data_report(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert got[0].spans == "email:9:29,email:29:35,phone:39:56"
    assert got[1].spans.startswith("ip:0:7,ip:8:15") and got[1].n_ip == 2
    assert (got[2].n_card, got[2].base_sha256) == (1, sha("card:0:19"))
    assert got[3].base_sha256 == got[4].base_sha256 == sha("") and got[5].n_card == 0 and got[6].n_email == 1


def test_personal_data_beyond_strict_patterns(spark):
    # Made-up addresses, numbers and passwords.
    common = [f"write to user{i}@mail.example.com, +1 375 555 {4000 + i}, token = 'a1b2c3d4e5f6{i}'" for i in range(50)]
    rows = common + ["mail john.smith [at] example [dot] com", "call (555) 123-4567", "password: " + "a1B2" * 75, "mail " + "j" * 90 + " [at] example [dot] com"]
    got = by_id(personal_data.personal_data_report(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert [got[i].spans for i in range(50, 54)] == ["email:5:38", "phone:5:19", "secret:0:310", "email:5:118"]
