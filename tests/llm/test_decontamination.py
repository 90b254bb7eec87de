"""Validate benchmark contamination detection against brute-force n-gram matching."""

import re
from random import Random

import pytest

from packhouse.llm import decontamination
from packhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from tests.llm.corpus import (
    assert_preserves_input,
    documents,
    create_edge_case_documents,
    prose,
    table,
)
from tests.support import values

ITEMS_SCHEMA = "item_id long, text string"


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_overlap(
    text: str | None, items: list[tuple]
) -> tuple[int, set[int], list[str]]:
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in items
    ):
        length = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
            if item_words
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        hit_positions,
        sorted(str(matched_id) for matched_id in matched_ids if matched_id is not None),
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [2**27, 30_000], ids=["at_once", "in_shares"]
)
def test_hits_match_brute_force_search(spark, monkeypatch, max_broadcast_bytes):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rng = Random(0)
    items = [
        (item_id, prose(f"item {item_id}", length))
        for item_id, length in enumerate([2, 5, 12, 13, 14, 40], start=7)
    ]
    items += [
        (8, "ONE"),
        (30, items[5][1]),
        (None, "Straße ﬁn"),
        (31, None),
        (32, "?!"),
        items[0],
    ]
    items += [(33, "one two three")]
    items += [(34, " ".join(prose("long", 30_000).split()[200:600]))]

    def generate_contaminated_text(seed: int) -> str:
        excerpt_words = rng.choice(items[:6])[1].split()[
            rng.choice([0, 0, 1]) : rng.choice([None, None, -1, 20])
        ]
        excerpt = rng.choice([" ", "_", ",\n"]).join(excerpt_words)
        return (
            f"{prose(seed, rng.choice([0, 9, 250]))} {excerpt} {prose(-seed, seed % 3)}"
        )

    docs = create_edge_case_documents(
        spark, "N_Hit", "n_words", "item_ids", "window", "item_id"
    )
    docs = docs.unionByName(
        documents(spark, map(generate_contaminated_text, range(120))),
        allowMissingColumns=True,
    )
    result = find_contamination(docs, table(spark, ITEMS_SCHEMA, items))
    for row in assert_preserves_input(result, docs, "n_hit", "n_words", "item_ids"):
        hit_positions = [
            position
            for span in row.hit_spans
            for position in range(span.first, span.end)
        ]
        assert (
            row.n_words,
            set(hit_positions),
            row.item_ids,
        ) == compute_expected_overlap(row.text, items)
        assert row.n_hit == len(hit_positions)
        assert row.contaminated == (row.n_hit > 0 and 20 * row.n_hit >= row.n_words)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs = documents(
        spark, ["secret answer" + " x" * 38, "secret answer" + " x" * 39, None]
    )
    assert values(
        drop_contaminated(docs, table(spark, ITEMS_SCHEMA, [(1, "Secret answer?")])),
        "doc_id",
    ) == [1, 2]


def test_remove_spans_preserves_surrounding_text(spark):
    texts = [
        "(Secret, ANSWER) Kept é!\nsecret answer secret answer. End",
        "secret answer",
        "Not  touched.",
        None,
    ]
    cleaned = remove_spans(
        find_contamination(
            documents(spark, texts), table(spark, ITEMS_SCHEMA, [(1, "secret answer")])
        )
    )
    assert [text for _, text in values(cleaned, "doc_id", "text")] == [
        "() Kept é!\n. End",
        "",
        "Not  touched.",
        None,
    ]


def test_empty_inputs_return_no_hits(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    result = find_contamination(
        documents(spark, ["a b"]), table(spark, ITEMS_SCHEMA, [])
    )
    assert values(result, "n_words", "n_hit", "contaminated") == [(2, 0, False)]


def test_word_pattern_has_no_ranges_and_matches_reference_tokenization(spark):
    assert "-" not in decontamination._WORD
    texts = [f"a{chr(code_point)}b" for code_point in (*range(300), 0x2028, 0x1F600)]
    result = find_contamination(
        documents(spark, texts), table(spark, ITEMS_SCHEMA, [(1, "a b")])
    )
    expected = [
        (doc_id, len(words(text)), len(words(text)) == 2)
        for doc_id, text in enumerate(texts)
    ]
    assert values(result, "doc_id", "n_words", "contaminated") == expected
