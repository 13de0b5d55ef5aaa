"""Learned scores and formats on held-out rows, very long words, and the stages of the corpus pipeline.

All texts, labels and credentials are made up for the tests.
"""

from __future__ import annotations

import base64
import random
import string

import pyarrow as pa
import pytest

import corpus_pipeline
from liftoff.llm import byte_bpe, linear, quality_model, secrets, toxicity

SCHEMA = "doc_id long, text string, score string, label string"  # the last ones clash with inner names
WORDS = [f"{a}{b}" for a in "ka lo mi nu pe ra so ti".split() for b in "ban dor fel gim hun jal".split()]
CREDENTIALS = string.ascii_letters + string.digits


def _labelled(spark, label, mark):
    """300 texts, every third of them with a telling part; the labels of the first 200 and the numbers of the rest."""
    pick = random.Random(11)
    texts = [pick.choices(WORDS, k=40) for _ in range(300)]
    rows = [(i, " ".join(mark(text, pick) if i % 3 == 0 else text), "x", None) for i, text in enumerate(texts)]
    odd = [(1000, None, "x", None), (1001, "", "x", None), (1002, " \n", "x", None), rows[250], (None, "kaban", "x", None)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], f"doc_id long, {label} int")
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(3), labels


@pytest.mark.parametrize("label, mark, fit, features", [
    ("toxic", lambda text, pick: [*text[:20], pick.choice(["Grumblezork!!", "snarfwit,"]), *text[20:]],
     toxicity.fit_toxicity, toxicity.character_ngrams),
    ("quality", lambda text, pick: [f"{word}." for word in text], quality_model.fit_quality,
     quality_model.word_and_shape_ngrams),
])
def test_held_out_texts_are_told_apart(spark, label, mark, fit, features):
    docs, labels = _labelled(spark, label, mark)
    got = linear.score_texts(docs, fit(docs, labels), features).collect()
    assert len(got) == 305 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    held_out = [r for r in got if r.doc_id is not None and 200 <= r.doc_id < 300]
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in held_out) >= 0.98 * len(held_out)
    assert len({r.score for r in got if r.doc_id == 250}) == 1
    assert len({r.score for r in got if r.doc_id in (1000, 1001, 1002)}) == 1


@pytest.mark.parametrize("fit, features", [(toxicity.fit_toxicity, toxicity.character_ngrams),
                                           (quality_model.fit_quality, quality_model.word_and_shape_ngrams)])
def test_scores_of_empty_tables(spark, fit, features):
    docs = spark.createDataFrame([(1, "kaban")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    model = fit(docs, labels)
    assert linear.score_texts(docs, model, features).first().predicted == 0
    assert linear.score_texts(docs.limit(0), model, features).count() == 0


@pytest.mark.parametrize("word", [
    "".join(random.Random(1).choices("theranoising", k=20_000)),
    "=" * 5000,
    "ab" * 2000 + "=-" * 700 + "a" * 1001,
    base64.b64encode(random.Random(2).randbytes(6000)).decode(),
    "".join(random.Random(3).choices("素早い茶色の狐", k=3000)),
])
def test_very_long_words_have_the_ids_of_the_reference_library(word):
    import tiktoken

    codec = byte_bpe.byte_codec(byte_bpe.default_ranks())
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, special_tokens={}, mergeable_ranks=codec.ranks)
    ids = codec.encode([f"a {word} b", ""])
    assert ids.to_pylist() == [reference.encode_ordinary(f"a {word} b"), []]
    assert codec.decode(ids) == [f"a {word} b".encode(), b""]


def test_byte_codec_holds_only_what_its_side_needs(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_WORDS", 4)
    codec = byte_bpe.ByteCodec(byte_bpe.default_ranks())
    assert codec.decode(pa.array([[codec.ranks[b"a"], codec.ranks[b"b"]], [], None], pa.list_(pa.int32()))) == [b"ab", b"", b""]
    assert not codec.merges
    for text in ("lodor", "kaban", "mihun", "one", "two", "three"):
        codec.encode([text])
    assert list(codec.words) == ["lodor", "kaban", "three"]  # the first words met stay when room is made


def test_bare_credentials_are_found_and_ordinary_long_tokens_are_not(spark):
    pick = random.Random(5)

    def credential():
        return pick.choice(["sk_live_", ""]) + "".join(pick.choices(CREDENTIALS, k=32))

    def ordinary():
        words = pick.choices(WORDS, k=4)
        return pick.choice(["_".join(words), "".join(words), "".join(map(str.capitalize, words)), "-" * pick.randint(16, 70),
                            f"//www.{words[0]}.example.com/{words[1]}/{pick.randint(1, 2030)}-{words[2]}.html"])

    texts = [f'lodor token = "{credential()}" mihun' for _ in range(300)] + [f"kaban {ordinary()} lodor" for _ in range(900)]
    bare = range(len(texts), len(texts) + 100)
    texts += [f"kaban {credential()} lodor" for _ in bare]
    scanned = secrets.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    formats, plain = secrets.learn_formats(scanned), secrets.learn_candidates(scanned)
    found = {r.doc_id for r in secrets.keep_likely(scanned, formats, plain).collect() if r.spans}
    assert len(found & set(bare)) >= 90
    assert len(found & set(range(300, 1200))) <= 9
    assert not secrets.is_secret("a" * 36, formats, plain)


def test_the_pipeline_keeps_clean_texts_and_applies_every_stage(spark, tmp_path):
    pick = random.Random(7)
    texts = [" ".join(pick.choices(WORDS, k=80)) for _ in range(300)]
    toxic = range(0, 300, 3)
    for i in toxic:
        texts[i] += " grumblezork"
    texts += [texts[1], texts[2] + " kaban", texts[4] + " token=Zx81" + "q7" * 10, None, ""]
    rows = [(i, text, "en", "x", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0), 1) for i in range(300)], "doc_id long, toxic int, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert set(range(305)) - set(kept["toxicity"]) == set(toxic)
    assert set(kept["toxicity"]) - set(kept["exact_dedup"]) == {1, 303}  # the copy with the largest id stays
    gone = set(kept["exact_dedup"]) - set(kept["near_dedup"])
    assert len(gone & {2, 301}) == 1 and len(gone & {4, 302}) == 1 and len(gone) == 2
    masked = kept["secret_masking"]
    assert set(masked) == set(kept["near_dedup"]) and not any("q7q7" in (text or "") for text in masked.values())
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(masked)
