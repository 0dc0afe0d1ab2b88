"""Tests for passage deduplication using injected duplicates and a brute-force reference. All texts are synthetic."""

import pytest

from postpulse.llm.passages import PassageRules, remove_repeated_passages, tune_bands
from tests.llm.corpus import (
    TextGenerator,
    find_connected_components,
    documents,
    extract_shingles,
)


def run_passage_removal(spark, texts, **kwargs):
    return {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, texts), **kwargs).collect()
    }


def test_tune_bands_maximizes_rows_per_band_at_target_recall():
    bands, rows_per_band = tune_bands(0.75, 0.995, 64)
    assert (bands, rows_per_band) == (14, 4) and 1 - (
        1 - 0.75**rows_per_band
    ) ** bands >= 0.995
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.1, 0.999, 8)


def test_keeps_only_first_paragraph_per_component(spark):
    generator = TextGenerator(1)
    originals = [generator.text(generator.randint(60, 150)) for _ in range(25)]
    texts = [
        [
            generator.altered(
                generator.choice(originals + originals[:1] * 15),
                generator.randint(0, 3),
            )
            for _ in range(3)
        ]
        for _ in range(80)
    ]
    shingles_by_paragraph = {
        (doc_id, line): extract_shingles(text[line])
        for doc_id, text in enumerate(texts)
        for line in range(3)
    }
    first_occurrences = set(find_connected_components(shingles_by_paragraph).values())
    input_rows = enumerate(map("\n".join, texts))
    results = run_passage_removal(
        spark, input_rows, rules=PassageRules(sure_words=None), block_weight=5000
    )
    for doc_id, text in enumerate(texts):
        assert results[doc_id].text.splitlines() == [
            text[line] for line in range(3) if (doc_id, line) in first_occurrences
        ]
    assert 25 < len(first_occurrences) < 150


def test_detects_fifty_word_passage_within_paragraphs_and_across_lines(spark):
    generator, texts = TextGenerator(2), []
    for doc_id in range(0, 120, 2):
        passage = generator.words(50)
        wrapped_passage = "\n".join(
            " ".join(passage[start : start + 7]) for start in range(0, 50, 7)
        )
        texts += [
            (doc_id, f"{generator.text(90)} {' '.join(passage)} {generator.text(90)}")
        ]
        texts += [
            (
                doc_id + 1,
                f"{generator.text(doc_id)} [ {wrapped_passage} ] {generator.text(60)}",
            )
        ]
    results = run_passage_removal(spark, texts)
    for doc_id, text in texts:
        row = results[doc_id]
        assert row.has_repeats and len(row.text.encode()) + row.removed_bytes == len(
            text.encode()
        )
        if doc_id % 2 == 0:
            assert row.text == text
        else:
            (removed_span,) = row.removed
            assert text.encode().index(
                b"["
            ) < removed_span.start and removed_span.end <= text.encode().index(b"]")
            assert len(text.split()) - len(row.text.split()) >= 32


def test_preserves_clean_documents_and_short_shared_lines(spark):
    generator = TextGenerator(3)
    boilerplate = generator.text(30)
    texts = [
        (doc_id, f"a{doc_id} {boilerplate}\nb{doc_id} {generator.text(300)}")
        for doc_id in range(100)
    ]
    results = run_passage_removal(spark, texts)
    assert all(
        results[doc_id].text == text and not results[doc_id].has_repeats
        for doc_id, text in texts
    )


def test_handles_edge_case_rows(spark):
    generator = TextGenerator(4)
    repeated_line = generator.text(40)
    unique_text = generator.text(40)
    long_text = generator.text(60_000)
    texts = [
        (1, None),
        (2, ""),
        (3, f"{repeated_line}\n\nend\n{repeated_line.replace('a', 'A')}"),
        (4, unique_text),
        (4, unique_text),
        (None, unique_text),
    ]
    results = run_passage_removal(
        spark, [*texts, (5, long_text), (6, long_text), (7, "x " * 1000)]
    )
    expected = {
        1: "",
        2: "",
        3: f"{repeated_line}\n\nend\n",
        4: unique_text,
        5: long_text,
        6: "",
        7: "x ",
    }
    assert {doc_id: row.text for doc_id, row in results.items()} == expected
    assert run_passage_removal(spark, []) == {}
