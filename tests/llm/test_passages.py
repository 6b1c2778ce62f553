"""Texts whose patterns defeat hashes modulo a power of two. All texts are made up."""

from __future__ import annotations

import pytest

from gridlens.llm import near_duplicates, repeated_bytes, substrings


@pytest.fixture(scope="module")
def opposite(spark):
    """Two texts of 1,024 word pairs; where one says yes the other says no."""
    odd = [bin(i).count("1") % 2 for i in range(1024)]
    rows = [(k, " ".join(f"u{i} {('no', 'yes')[o ^ k]}" for i, o in enumerate(odd))) for k in (0, 1)]
    return spark.createDataFrame(rows + [(k + 2, "".join("ab"[o ^ k] for o in odd) * 2) for k in (0, 1)], "doc_id long, text string")


def test_opposite_texts_share_no_passage(opposite):
    assert {r.n_removed for r in substrings.removals(opposite).collect()} == {0}


def test_opposite_texts_are_of_two_classes(opposite):
    assert {r.doc_id: r.class_id for r in near_duplicates.classes(opposite).collect()} == {i: i for i in range(4)}


def test_opposite_strings_share_no_long_string(opposite):
    """Half of the second pair stands twice in itself, and its parts in the other."""
    rows = {r.doc_id: tuple(r)[1:] for r in repeated_bytes.removals(opposite).collect()}
    texts = {r.doc_id: r.text.encode() for r in opposite.collect()}
    count = {}
    for text in texts.values():
        for at in range(len(text) - 399):
            count[text[at:at + 400]] = count.get(text[at:at + 400], 0) + 1
    for key, text in texts.items():
        gone = {at + k for at in range(len(text) - 399) if count[text[at:at + 400]] > 1 for k in range(400)}
        assert rows[key][1] == len(gone)
