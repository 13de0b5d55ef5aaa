"""The corpus operators against brute force, on small rows built here.

All texts are made up for the tests, credentials included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

from liftoff.llm import (byte_bpe, exact_dedup, jaccard_join, line_dedup, linear, packing, quality_rules,
                         repeated_text, secrets, toxicity)

SCHEMA = "doc_id long, text string, n long, size string, shared string"  # the last ones clash with inner names
WORDS = [f"{a}{b}" for a in "ka lo mi nu pe ra so ti".split() for b in "ban dor fel gim hun jal".split()]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    long = " ".join(pick.choices(WORDS, k=3000))
    base = pick.choices(WORDS, k=120)
    near = [*base[:60], "other", *base[61:]]
    line = " ".join(pick.choices(WORDS, k=90))
    texts = [None, "", " \n ", "one", "Naïve İ ΣΑΣ x² don't!", long, " ".join(base), " ".join(near), " ".join(base),
             f"a b\n{line}\nc d", f"x\n{line}\ny", "l1\nl2\nl3\nl4", "l0\nl1\nl2\nl3", "one",
             'token = "' + "0123456789abcdef" * 2 + '" AKIA' + "A1" * 10]
    return [(i, t, 0, "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates_keep_the_largest_id(docs, rows):
    got = {r.doc_id: r for r in exact_dedup.deduplicate(docs, exact_dedup.new_index(docs.sparkSession, 4)).collect()}
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    for i, text, *_ in rows:
        same = groups[text or ""]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_a_second_batch_is_compared_with_the_index(spark):
    index = exact_dedup.new_index(spark, 4)
    exact_dedup.deduplicate(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string"), index).count()
    again = exact_dedup.deduplicate(spark.createDataFrame([(9, "a"), (8, "c")], "doc_id long, text string"), index)
    assert {(r.doc_id, r.keep_id, r.kept) for r in again.collect()} == {(9, 1, False), (8, 8, True)}
    assert index.rows().count() == 3


def test_one_row_of_every_text_stays(spark):
    rows = [(1, "a"), (7, "a"), (7, "a"), (None, "a"), (None, "b"), (None, "b"), (3, None), (2, ""), (4, "c")]
    kept = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter(map(tuple, kept.collect())) == Counter([(7, "a"), (None, "b"), (3, None), (4, "c")])


def test_texts_of_earlier_batches_go_too(spark):
    index = exact_dedup.new_index(spark, 4)
    first = spark.createDataFrame([(1, "a"), (5, "b"), (5, "b")], "doc_id long, text string")
    for _ in range(2):  # the same batch again keeps the same rows
        kept = exact_dedup.drop_exact_duplicates(first, index)
        assert Counter(map(tuple, kept.collect())) == Counter([(1, "a"), (5, "b")])
    second = spark.createDataFrame([(9, "a"), (8, "c"), (None, "b"), (7, "c")], "doc_id long, text string")
    assert [tuple(r) for r in exact_dedup.drop_exact_duplicates(second, index).collect()] == [(8, "c")]
    assert {(r.digest.hex()[:4], r.keep_id) for r in index.rows().collect()} == {("ca97", 1), ("3e23", 5), ("2e7d", 8)}


def test_packing_places_every_piece_without_gaps(docs, rows):
    from tokenizers import Tokenizer

    import numpy as np

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    tokenizer.encode_special_tokens = True
    want = {}
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 100)):
            part = np.array(ids[at:at + 100], dtype="<u4")
            want[i, piece] = (at, len(part), zlib.crc32(part.tobytes()))
    placed = packing.pack(docs, packing.default_tokenizer(), capacity=100).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in placed} == want
    used = Counter()
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 100


def test_packing_plan_is_close_to_the_least_number_of_sequences():
    pick = random.Random(3)
    counts = Counter(min(2048, int(pick.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    least = sum(n * c for n, c in counts.items()) / 2048
    assert packing.PackingPlan(dict(counts)).sequences < 1.03 * least + 2


def test_byte_encoding_equals_the_reference_library(docs, rows):
    import tiktoken

    path = byte_bpe.default_ranks()
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, special_tokens={},
                                  mergeable_ranks=byte_bpe.byte_codec(path).ranks)
    for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect():
        text = rows[r.doc_id][1] or ""
        assert r.ids == reference.encode_ordinary(text)
        assert bytes(r.bytes) == text.encode()


def test_jaccard_components_equal_brute_force(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in _words(text)]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = jaccard_join.similar_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), component[i]) for i in sets}
    assert component[7] == component[8] == 6


def test_edited_copies_of_one_text_are_grouped_as_by_brute_force(spark):
    pick = random.Random(9)
    base = [pick.choice(WORDS) + str(i) for i in range(150)]
    texts = []
    for i in range(60):
        text = list(base[:pick.randint(140, 150)])
        for k in range(pick.randint(0, 9)):
            text[pick.randrange(len(text))] = f"edit{i}x{k}"
        texts.append(text)
    texts += [text[:40] for text in texts[:20]]
    sets = [{tuple(text[k:k + 4]) for k in range(len(text) - 3)} for text in texts]
    component = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                if component[a] != component[b] and 100 * len(one & other) >= 85 * len(one | other):
                    component[a] = component[b] = min(component[a], component[b])
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    got = jaccard_join.similar_documents(docs, words=4, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(component))
    assert 5 < len(set(component)) < 75


def test_repeated_text_equals_brute_force(docs, rows):
    seen = Counter()
    data = {i: (text or "").encode() for i, text, *_ in rows}
    for raw in data.values():
        seen.update(raw[k:k + 400] for k in range(len(raw) - 399))
    for r in repeated_text.without_repeated_text(docs).collect():
        raw, gone = data[r.doc_id], set()
        for k in range(len(raw) - 399):
            if seen[raw[k:k + 400]] > 1:
                gone.update(range(k, k + 400))
        assert bytes(r.kept) == bytes(b for k, b in enumerate(raw) if k not in gone), r.doc_id
        assert (r.n_bytes, r.n_removed) == (len(raw), len(gone))


def test_large_groups_around_one_passage_are_not_merged(spark, monkeypatch):
    pick = random.Random(6)
    passage, tail = ("".join(pick.choices("abcdefgh", k=k)) for k in (390, 60))
    texts = ["".join(pick.choices("stuvwxyz", k=450)) + passage + (tail if k % 9 == 0 else "")
             + "".join(pick.choices("stuvwxyz", k=450)) for k in range(60)]
    merged, merge = [], repeated_text._merge
    monkeypatch.setattr(repeated_text, "MERGED", 20)
    monkeypatch.setattr(repeated_text, "_merge", lambda runs, length: merged.append(runs) or merge(runs, length))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    seen = Counter(text[k:k + 400] for text in texts for k in range(len(text) - 399))
    for r in repeated_text.without_repeated_text(docs).collect():
        text = texts[r.doc_id]
        gone = {i for k in range(len(text) - 399) if seen[text[k:k + 400]] > 1 for i in range(k, k + 400)}
        assert r.kept.decode() == "".join(c for i, c in enumerate(text) if i not in gone)
        assert bool(gone) == (r.doc_id % 9 == 0)
    assert all(r["count"] <= 20 for r in merged[0].groupBy("shared").count().collect())


def test_ranges_and_spans_are_not_broadcast(docs, monkeypatch):
    joined, sorted_runs = [], repeated_text._sorted_runs
    monkeypatch.setattr(repeated_text, "_sorted_runs", lambda *args: joined.append(sorted_runs(*args)) or joined[0])
    joined.append(repeated_text.without_repeated_text(docs))
    assert len(joined) == 2
    for frame in joined:
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_loser_tree_merges_and_knows_common_prefixes():
    pick, runs, everything = random.Random(1), [], []
    for _ in range(5):
        run = sorted(bytes(pick.choices(b"ab", k=pick.randint(1, 9))) for _ in range(30))
        everything += run
        runs.append([(repeated_text.common_prefix(before, s, 0), s, ()) for before, s in zip([b"", *run], run)])
    merged = list(repeated_text.LoserTree(runs))
    assert [m[1] for m in merged] == sorted(everything)
    assert all(m[0] == len(os.path.commonprefix([before[1], m[1]])) for before, m in zip(merged, merged[1:]))


def test_later_runs_of_lines_go(docs):
    got = {r.doc_id: r for r in line_dedup.without_repeated_runs(docs).collect()}
    assert got[11].text == "l1\nl2\nl3\nl4"
    assert (got[12].text, got[12].n_removed) == ("l0", 3)
    assert got[0].text == "" and got[2].text == " \n "


def test_a_long_line_goes_alone_and_short_ones_in_every_pair(spark):
    pick = random.Random(8)
    long = " ".join(pick.choices(WORDS, k=50))
    texts = [f"a\n{long}\nb", f"c\n\n{long}\nd", long]
    for k in range(20):  # runs of exactly two lines, each between lines of its own
        texts += [f"p{k}\nx{k}\ny{k}\nq{k}", f"r{k}\ns{k}\nx{k}\ny{k}\nt{k}\na"]
    got = {r.doc_id: r for r in line_dedup.without_repeated_runs(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()}
    assert [got[i].text for i in range(3)] == [texts[0], "c\n\nd", ""]
    for k in range(20):
        assert got[3 + 2 * k].text == texts[3 + 2 * k]
        assert got[4 + 2 * k].text == f"r{k}\ns{k}\nt{k}\na"


def test_quality_counts_equal_brute_force(docs, rows):
    for r in quality_rules.word_statistics(docs).collect():
        words = _words(rows[r.doc_id][1])
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))


def test_secrets_are_found_and_masked(docs, rows):
    spans = secrets.find_spans(rows[14][1])
    assert [s[0] for s in spans] == ["assign", "hex", "access"]
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked[14] == '<secret>" <secret>' and masked[0] is None and masked[6] == rows[6][1]


def test_inferred_format_accepts_its_kind_only():
    automaton = secrets.FormatAutomaton(["AA-" + "0" * 12] * 40)
    assert automaton.accepts("AA-" + "0" * 12)
    assert not automaton.accepts("AA-" + "0" * 11) and not automaton.accepts("a" * 15)


def test_frequent_kinds_and_short_values_leave_room_for_others(spark):
    # Credentials made up for this test.
    texts = ["0123456789abcdef" * 2] * 300 + ["password=hunter22"] * 300 + ["token=QX-" + "7" * 20] * 3
    scanned = secrets.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    formats = secrets.learn_formats(scanned, examples=5)
    assert len(formats) == 2
    assert any(f.accepts(secrets.shape("QX-" + "4" * 20)) for f in formats)


def test_classifier_learns_from_few_texts_and_needs_none():
    pick = random.Random(2)
    texts = [" ".join(pick.choices(WORDS, k=30)) + (" zzgrumble" if i % 2 else "") for i in range(200)]
    import numpy as np

    model = linear.fit(texts, np.arange(200) % 2, 0.5, toxicity.character_ngrams)
    assert model.score(toxicity.character_ngrams("kaban zzgrumble lodor")) > 0.5
    assert model.score(toxicity.character_ngrams("kaban lodor")) < 0.5
    assert linear.fit(["a"], np.array([0]), 0.0, toxicity.character_ngrams).score(np.zeros(0, int)) < 0.01


@pytest.mark.parametrize("operator", [
    lambda docs: exact_dedup.drop_exact_duplicates(docs),
    lambda docs: jaccard_join.similar_documents(docs),
    lambda docs: line_dedup.without_repeated_runs(docs),
    lambda docs: repeated_text.without_repeated_text(docs),
    lambda docs: packing.pack(docs, packing.default_tokenizer()),
    lambda docs: secrets.mask_secrets(docs),
    lambda docs: quality_rules.judge(quality_rules.word_statistics(docs), quality_rules.order_rules(docs)),
])
def test_an_empty_table_gives_an_empty_result(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
