"""Corpus operators on small made-up rows, compared with brute force, exact round trips or held-out labels."""

from __future__ import annotations

import collections
import hashlib
import io
import os
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (
    chat,
    components,
    fingerprints,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    unigram,
    warc,
)
from tessera.llm.word_tokens import word_tokens

WORDS = ["".join(random.Random(i).choices("aeiounrst", k=3 + i % 6)) for i in range(900)]
DOCUMENTS = "doc_id long, text string, lang string, source string, shard string"


def prose(seed: int, n: int) -> str:
    """Made-up text of n words."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Null, empty, blank, repeated, short, long and near-equal texts, with a column named like an output."""
    base = prose(1, 200)
    texts = [None, "", " \n\t ", "one", "one", base, base, base + " more", "x " + base, prose(2, 60), prose(3, 30_000)]
    rows = [(i, t, None if i % 4 == 0 else "en", "s" if i % 3 else None, "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_sharding_moves_rows_only_into_the_new_shard(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("old").alias("slot"))
    rows = sharding.assign_shards(docs, "doc_id", [1.0, 1.0, 2.0]).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {3}
    by_shard = collections.defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert abs(len(by_shard[2]) - 1500) < 150
    assert sharding.assign_shards(docs.limit(0), "doc_id", [1.0]).count() == 0
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("doc_id"), [1.0, 0.0])


def test_quality_measures_match_brute_force(spark, odd_documents):
    texts = ["a b c a b c", "a b c d a b c", "x\nx\n\n \nx y#|", "b b b b"]
    extra = spark.createDataFrame([(100 + i, t, "en", "s", "") for i, t in enumerate(texts)], DOCUMENTS)
    for row in quality_rules.measure(odd_documents.union(extra)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        m = row["__m"]
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (m.n_dup_lines, m.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", row.text or "")))


def test_quality_rules_reject_what_is_unusual(spark, odd_documents):
    clean = [(i, prose(i, 80), "en", "s", "") for i in range(60)]
    junk = [(1000, " ".join(f"{w}!!" for w in prose(5, 80).split()), "en", "s", ""), (1001, "short", None, None, "")]
    kept = quality_rules.keep_good_documents(spark.createDataFrame(clean + junk, DOCUMENTS))
    assert {r.doc_id for r in kept.collect()} == set(range(60))
    assert quality_rules.keep_good_documents(odd_documents.limit(0)).columns == odd_documents.columns


@pytest.mark.parametrize("junk_share", [0.3, 0.6])
def test_junk_is_rejected_however_much_a_source_has(spark, junk_share):
    n = 300
    rows = [(i, prose(i, 60), "en", "clean", "") for i in range(2 * n)]
    for i in range(2 * n, 3 * n):
        junk = i < (2 + junk_share) * n
        rows.append((i, prose(i, 60).replace(" ", " #$ ") if junk else prose(i, 60), "en", "dirty", ""))
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows, DOCUMENTS))
    assert {r.doc_id for r in kept.collect()} == {i for i, text, *_ in rows if "#" not in text}


def test_symbols_are_usual_where_a_whole_source_has_them(spark):
    rows = [(i, prose(i, 60), "en", "prose", "") for i in range(600)]
    rows += [(i, " ".join(f"<{w}>" if k % 5 else w for k, w in enumerate(prose(i, 60).split())), "en", "markup", "") for i in range(600, 900)]
    rows.append((900, prose(900, 60).replace(" ", " <> "), "en", "prose", ""))
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows, DOCUMENTS))
    assert {r.doc_id for r in kept.collect()} == set(range(900))


def test_long_words_are_usual_in_their_language(spark):
    rows = [(i, prose(i, 60), "en", "s", "") for i in range(600)]
    rows += [(i, " ".join(w * 5 for w in prose(i, 60).split()), "xx", "s", "") for i in range(600, 900)]
    assert quality_rules.keep_good_documents(spark.createDataFrame(rows, DOCUMENTS)).count() == 900


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "a b", "A  b", "a b c", prose(1, 3000)]
    for seed in range(12):
        words = prose(seed + 50, 40 + 10 * seed).split()
        texts.append(" ".join(words))
        for _ in range(4):
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates.keep_one_of_each_group(docs).count() == len(set(group))


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20] + [(5, 5), (None, 1)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 if i <= 20 else 21 for i in range(41)}


def test_fingerprints_count_all_differences(spark):
    rng = random.Random(1)
    rows = []
    for size, changed in [(0, 0), (5, 1), (300, 3), (300, 300), (2000, 900)]:
        a = [rng.getrandbits(63) for _ in range(size)]
        rows.append((len(rows), a, a[changed:] + [-rng.getrandbits(63) for _ in range(changed // 2)], a[:1]))
    sets = spark.createDataFrame(rows, "id long, a array<long>, b array<long>, c array<long>")
    found = {(r.id, r.version): (r.total, r.differing) for r in fingerprints.differing_digests(sets, "a", ["b", "c"]).collect()}
    assert found == {
        (i, version): (len(a) + len(other), len(set(a) ^ set(other))) for i, a, b, c in rows for version, other in (("b", b), ("c", c))
    }
    recovered = {tuple(r) for r in fingerprints.recover_digests(sets, "a", "b").collect()}
    assert recovered == {(i, d, side) for i, a, b, _ in rows for d, side in [(x, 1) for x in set(a) - set(b)] + [(x, -1) for x in set(b) - set(a)]}


def test_versions_of_odd_texts_are_compared(spark):
    long = "\n".join(prose(i, 9) for i in range(400))
    texts = [
        (1, "x", None, "", None),
        (1, "x", None, "", None),
        (2, "y", "One. Two.", "Two. One.", "Three."),
        (None, None, long, long + "\nmore", "One. Two."),
    ]
    df = spark.createDataFrame(texts, "doc_id long, id string, text string, edited string, next string")
    found = fingerprints.compare_versions(df).collect()
    assert collections.Counter((r.doc_id, r.id, r.near_edited, r.near_next) for r in found) == {
        (1, "x", 1.0, 1.0): 2,
        (2, "y", 1.0, 0.0): 1,
        (None, None, 400 / 401, 0.0): 1,
    }
    marks = {r.doc_id: (r.fingerprint, r.edited_fingerprint) for r in found}
    assert marks[1] == ("0", "0") and marks[2][0] == marks[2][1] and marks[None][0] != marks[None][1]


@pytest.mark.parametrize("space", [" ", ""])
def test_versions_without_sentence_ends_are_alike(spark, space):
    text, other = (prose(seed, 300).replace(" ", space) for seed in (1, 2))
    edited = text[: len(text) * 2 // 3] + other[: len(text) // 3]
    df = spark.createDataFrame([(1, text, edited, other)], "doc_id long, text string, edited string, next string")
    row = fingerprints.compare_versions(df).first()
    assert row.near_edited > row.near_next + 0.2


def test_chat_mask_covers_exactly_the_assistant(spark):
    # Made-up turns, some with the template's own marks.
    turns = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "<\\|says|> é🙂\n"), (1, 2, None, None), (1, 2, "assistant", " ok ")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    row = chat.describe_formatted(chat.format_conversations(df)).first()
    said = "<\\|says|> é🙂\n ok "
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (4, len(said), hashlib.sha256(said.encode()).hexdigest())


def test_unigram_is_optimal_and_lossless():
    model = unigram.load_unigram(os.path.join(os.environ["TOKENIZER_DIR"], unigram.MODEL_FILE))
    scores = {model.bytes_of[i]: s for i, s in enumerate(model.scores) if s == s}
    for text in [" understanding", " thestinnt", " ba"]:
        data = text.encode()
        best = [0.0] + [-1e9] * len(data)
        for end in range(1, len(data) + 1):
            best[end] = max(best[start] + scores.get(data[start:end], -1e6) for start in range(end))
        assert sum(model.scores[i] for i in model.segment(text)) == pytest.approx(best[-1])
    for text in ["", " ", "a  b\n\n", "▁ é 日本 \U0001d11e\x00"]:
        assert model.decode(model.encode(text).tolist()) == text


def test_warc_bundles_seek_to_single_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 50)
    buffer = io.BytesIO()
    buffer.close = lambda: None
    writer = warc.BundleWriter(buffer)
    records = [bytes([65 + i]) * (10 * i) for i in range(12)]
    places = [writer.add(r) for r in records]
    writer.close()
    reader = warc.BundleReader(buffer)
    assert [reader.read(*p, len(r)) for p, r in reversed(list(zip(places, records, strict=True)))] == records[::-1]

    pages = [(1, "http://a/\r\nb", "x" * 200), (2, None, "x" * 200), (3, "u", "x"), (4, "u", "x"), (5, "u", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(df, f"{tmp_path}/bundles")
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(index, f"{tmp_path}/bundles").collect()}
    response = "response"
    assert found == {1: (200, response, None), 2: (200, "revisit", 1), 3: (1, response, None), 4: (1, response, None), 5: (0, response, None)}


def test_packing_places_every_token_once(spark, odd_documents):
    rows = packing.pack_documents(odd_documents, size=512).collect()
    spans = collections.defaultdict(list)
    for r in rows:
        spans[r.sequence_id].append((r.offset, r.length))
    for pieces in spans.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 512
    totals = collections.Counter()
    for r in rows:
        totals[r.doc_id] += r.length
    assert totals == {r.doc_id: r.doc_tokens for r in rows} and len(totals) == odd_documents.count()


def test_word_tokens_equal_the_tokenizers_own():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    for text in ["It's 'till.'s a\tb\x1cc ΟΔΟΣ. İs <|endoftext|>, x²³ a_b ...!!! 12.5%", "", " \n "]:
        expected = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(word_tokens(path).encode(text), "<u4").tolist() == expected


def test_classifier_learns_from_labelled_texts(spark):
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).upper(), i % 2) for i in range(240)]
    docs = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, quality int")
    model = quality_classifier.train(docs.drop("quality"), docs.select("doc_id", "quality"))
    scored = quality_classifier.score_texts(docs, model).filter(quality_classifier.held_out()).collect()
    right = [(r.score >= 0.5) == bool(r.quality) for r in scored if r.quality is not None]
    assert sum(right) >= 0.95 * len(right)
    assert quality_classifier.train(docs.limit(0), docs.limit(0)).score("x") == pytest.approx(0.5, abs=0.05)


def test_bad_documents_are_dropped_after_the_labelled_ones_are_gone(spark, tmp_path):
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).upper(), i % 2) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs.drop("text").write.parquet(f"{tmp_path}/labels.parquet")
    docs.drop("quality").write.parquet(f"{tmp_path}/documents.parquet")
    left = [(i, text) for i, text, good in rows if good] + [(1000 + i, prose(1000 + i, 60).upper()) for i in range(20)]
    kept = corpus_pipeline.apply_quality_classifier(spark, spark.createDataFrame(left, "doc_id long, text string"), str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in left if i < 1000}


def test_secret_scan_tells_random_strings_from_words(spark):
    # Made-up credentials.
    rng = random.Random(3)
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=32))
    sample = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(400)]
    scanner = secret_scan.Scanner.of(secret_scan.pair_counts(sample), secret_scan.pair_counts([prose(i, 500) for i in range(20)]))
    text = f'é token = "abc123" {key} {"".join(WORDS[:6])} AKIASHORT'
    spans = [(secret_scan.KINDS[k], text[a:b]) for a, k, b in scanner.spans(text)]
    assert spans == [("assign", 'token = "abc123'), ("random", key)]
    assert scanner.masked(text).count(secret_scan.MASK) == 2
    docs = spark.createDataFrame([(1, None), (2, "password=hunter22")], "doc_id long, text string")
    assert [(r.n_assign, r.spans) for r in secret_scan.find_secrets(docs).orderBy("doc_id").collect()] == [(0, ""), (1, "assign:0:17")]


@pytest.mark.parametrize(("n_keys", "copies", "n_known"), [(1, 1000, 200), (1000, 1, 200), (300, 1, 0)])
def test_unknown_keys_are_found_however_many_there_are(spark, n_keys, copies, n_known):
    # Made-up credentials: access keys and digests that the patterns know, and keys that they don't.
    rng = random.Random(8)

    def made_up(characters: str, n: int) -> str:
        return "".join(rng.choices(characters, k=n))

    known = [f"AKIA{made_up(string.ascii_uppercase + string.digits, 16)} {made_up('0123456789abcdef', 40)}" for _ in range(n_known)]
    keys = [made_up(string.ascii_letters + string.digits, 40) for _ in range(n_keys)]
    words = ["".join(rng.choice("bcdfghjklmnpqrstvwxyz") + rng.choice("aeiou") for _ in range(4)) for _ in range(20_000)]
    ordinary = [" ".join([*words[i::50], *map(str.capitalize, words[i::50]), "-" * 30, "=-" * 20]) for i in range(50)]
    texts = known + ordinary + [f"see {key} here" for key in keys * copies]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(docs).filter("spans = 'random:4:44'").count()
    assert found >= 0.95 * n_keys * copies
    assert secret_scan.find_secrets(docs).filter(f"doc_id >= {n_known} and doc_id < {n_known + 50} and spans != ''").count() == 0
