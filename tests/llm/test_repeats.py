"""Removal of repeated lines and strings against brute force over made-up texts."""

from __future__ import annotations

import random
from collections import Counter

from liftoff.llm import exact_dedup, line_dedup, repeated_text

SCHEMA = "doc_id long, text string, runs int, shared string"


def _without_later_lines(texts, long):
    """Brute force: lines of a later pair of neighbours go, and later long lines."""
    filled = {i: [k for k, line in enumerate(text.split("\n")) if line.strip(" \t\n\v\f\r")] for i, text in texts.items()}
    seen, gone = set(), {i: set() for i in texts}
    for i, text in sorted(texts.items()):
        lines, places = text.split("\n"), filled[i]
        for a, b in zip(places, [*places[1:], None]):
            if len(lines[a].encode()) >= long:
                if lines[a] in seen:
                    gone[i].add(a)
                seen.add(lines[a])
            if b is not None:
                if (lines[a], lines[b]) in seen:
                    gone[i] |= {a, b}
                seen.add((lines[a], lines[b]))
    return {i: "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone[i]) for i, text in texts.items()}


def test_later_lines_go_as_by_brute_force(spark):
    pick = random.Random(12)
    lines = [*"abcdefghijklmnop", "", " ", " ", " ", "\x85", "\t\x0b", "long" * 5, "long line " * 3, "x\r", " "]
    texts = {i: "\n".join(pick.choices(lines, k=pick.randint(0, 12))) for i in range(150)}
    texts |= {200 + i: "\n".join(f"{i // 2} {k}" for k in range(300)) for i in range(4)}
    rows = [(i, text, 0, "") for i, text in texts.items()]
    rows += [rows[3], (None, "a\nb\nc", 0, ""), (999, None, 0, "")]
    got = line_dedup.without_repeated_runs(spark.createDataFrame(rows, SCHEMA).repartition(3), long=20).collect()
    assert len(got) == len(rows)
    want = _without_later_lines(texts, 20) | {None: "a\nb\nc", 999: ""}
    assert {r.doc_id: r.text for r in got} == want
    assert sum(r.n_removed > 0 for r in got) > 50


def test_runs_are_extended_both_ways_once():
    own, other = [9, 1, 2, 3, 4, 8], [1, 2, 3, 4, 7]
    assert line_dedup.extended_runs(own, other, [(2, 1), (3, 2), (1, 0)]) == [(1, 5)]
    assert line_dedup.extended_runs([1, 1, 1], [1, 1, 1], [(1, 0), (2, 0)]) == [(1, 3), (2, 3)]


def test_many_groups_and_periodic_text_equal_brute_force(spark):
    pick = random.Random(2)
    texts = ["ab" * 700, "ab" * 450 + "c" * 900, "x" + "ab" * 230]
    for group in range(150):
        shared = "".join(pick.choices("abcdefgh", k=pick.randint(395, 420)))
        for _ in range(pick.choice([2, 2, 3])):
            # Few letters around the shared part, so that windows often begin alike.
            texts.append("".join(pick.choices("xy", k=130)) + shared + "".join(pick.choices("xy", k=130)))
    rows = [(i, text, 0, "") for i, text in enumerate(texts)] + [(None, texts[5], 0, "")]
    seen = Counter(text[k:k + 400] for text in texts for k in range(len(text) - 399))
    for r in repeated_text.without_repeated_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect():
        text = texts[5 if r.doc_id is None else r.doc_id]
        gone = set() if r.doc_id is None else {
            i for k in range(len(text) - 399) if seen[text[k:k + 400]] > 1 for i in range(k, k + 400)}
        assert r.kept.decode() == "".join(c for i, c in enumerate(text) if i not in gone), r.doc_id


def test_exact_copies_go_whatever_the_columns_are_called(spark):
    rows = [(1, "a", 5), (2, "a", 6), (3, "b", 7)]
    kept = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, _ROW int"))
    assert kept.columns == ["doc_id", "text", "_ROW"] and {tuple(r) for r in kept.collect()} == {(2, "a", 6), (3, "b", 7)}
