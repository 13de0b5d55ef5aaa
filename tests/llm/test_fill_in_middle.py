"""Fill-in-the-middle examples against units found one by one, and back again."""

from __future__ import annotations

import hashlib
import random
import re

from liftoff.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _rows():
    pick = random.Random(3)
    texts = ["".join(pick.choices(["a", "Ω", "\U0001f680", " ", "\n", "\t", " ", " ", "<", "P>"], k=pick.randint(0, 40)))
             for _ in range(400)]
    texts += [None, "", " ", "one", "one ", "a <P> b", "a <S> b", "<M>", "word " * 50_000]
    return [(i, text, "x", 1) for i, text in enumerate(texts)] + [(3, texts[3], "x", 1), (None, "a b c", "x", 1)]


def test_examples_follow_the_draws_and_give_the_text_back(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    got = fill_in_middle.fill_in_middle(docs).withColumn("restored", fill_in_middle.original_text()).collect()
    assert len(got) == len(rows)
    texts = {doc_id: text or "" for doc_id, text, *_ in rows}
    for row in got:
        doc_id, text = row.doc_id, texts[row.doc_id]
        units = UNIT.findall(text)
        assert (row.n, row.restored) == (len(units), text)
        digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
        if doc_id is None or not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
            assert (row.form, row.prefix_chars, row.middle_chars, row.output) == ("plain", None, None, text)
            continue
        low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
        assert (row.prefix_chars, row.middle_chars) == (len(prefix), len(middle))
        assert (row.form, row.output) == (("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 80 else (
            "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"))
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_shares_are_settings(spark):
    docs = spark.createDataFrame([(i, "a b c d") for i in range(50)], "doc_id long, text string")
    for settings, form in (({"rearranged": 0}, "plain"), ({"rearranged": 100, "suffix_first": 0}, "psm"),
                           ({"rearranged": 100, "suffix_first": 100, "seed": 7}, "spm")):
        assert {r.form for r in fill_in_middle.fill_in_middle(docs, **settings).collect()} == {form}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
