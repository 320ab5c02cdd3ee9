"""Tests for line deduplication against a brute-force search over all runs of lines."""

import random
from collections import Counter

import pytest

from ebbwatch.llm.line_dedup import (
    MIN_BYTES,
    MIN_LINES,
    TRIVIAL_BYTES,
    remove_repeated_lines,
)
from ebbwatch.llm.queries import deduplicated_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    make_dirty_df,
)


def brute_force(
    texts: dict, min_lines: int = MIN_LINES, min_bytes: int = MIN_BYTES
) -> list[tuple]:
    seen, rows, doc_frequency = set(), [], Counter()
    for text in filter(None, texts.values()):
        doc_frequency.update({line.strip() for line in text.encode().split(b"\n")})
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        line_numbers = [
            number for number, line in enumerate(lines) if line.encode().strip()
        ]
        stripped_lines, removed = [
            lines[number].encode().strip() for number in line_numbers
        ], set()
        for start, line in enumerate(stripped_lines):
            is_trivial = len(line) <= TRIVIAL_BYTES and len(line.split()) == 1
            if (line,) in seen and doc_frequency[line] > 1 and not is_trivial:
                removed.add(line_numbers[start])
            for end in range(start + 1, len(line_numbers) + 1):
                run = tuple(stripped_lines[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_bytes
                ):
                    removed.update(line_numbers[start:end])
                seen.add(run)
        deduplicated_text = "\n".join(
            line for number, line in enumerate(lines) if number not in removed
        )
        rows.append((doc_id, text and deduplicated_text, len(lines), sorted(removed)))
    return rows


def test_sample_corpus_matches_brute_force(spark, small_dir, sample_texts):
    assert_same_rows(deduplicated_lines(spark, small_dir), brute_force(sample_texts))


def test_match_extends_in_both_directions_and_short_duplicates_are_kept(spark):
    passage = random_text(random.Random(1), 60)
    texts = [
        f"Hi\n{passage}\nBye",
        f"new\n  Hi\r\n\n{passage}\nBye\nend",
        "Hi\nBye",
        passage,
    ]
    assert_same_rows(
        remove_repeated_lines(make_documents_df(spark, texts)),
        [
            (0, texts[0], 3, []),
            (1, "new\n\nend", 6, [1, 3, 4]),
            (2, texts[2], 2, []),
            (3, "", 1, [0]),
        ],
    )


def test_keeps_only_first_occurrence_of_short_footer(spark):
    footer = "Thank you for reading our blog"
    texts = [f"Story {n}\n{footer}" for n in range(3)] + [
        f" {footer}\r\nStory 3\n{footer}"
    ]
    assert_same_rows(
        remove_repeated_lines(make_documents_df(spark, texts)).select(
            "text", "removed_lines"
        ),
        [(texts[0], []), ("Story 1", [1]), ("Story 2", [1]), ("Story 3", [0, 2])],
    )


def test_keeps_duplicate_lines_only_if_trivial(spark):
    docs = make_documents_df(
        spark, ["And.", "}", "Log in", "Advertisement", "版权所有"] * 2
    )
    for trivial_bytes, expected in [(TRIVIAL_BYTES, [("And.",), ("}",)]), (0, [])]:
        result = remove_repeated_lines(docs, trivial_bytes=trivial_bytes)
        assert_same_rows(
            result.filter("doc_id >= 5 AND text != ''").select("text"), expected
        )


@pytest.mark.parametrize("min_lines, min_bytes", [(1, 99), (3, 8), (5, 999)])
def test_heavily_duplicated_input_matches_brute_force(
    spark, as_if_large, min_lines, min_bytes
):
    rng = random.Random(min_lines)
    line_choices = ["a", "b", " b ", "cc", "", "ddddd", "eeeeeeeee"]
    texts = {
        n: "\n".join(rng.choices(line_choices, k=rng.randrange(25)))
        for n in range(-20, 40)
    }
    result = remove_repeated_lines(
        make_documents_df(spark, texts), min_lines, min_bytes
    )
    assert_same_rows(result, brute_force(texts, min_lines, min_bytes))


def test_deduplicates_document_with_many_lines(spark):
    half = "\n".join(map(str, range(20_000)))
    (row,) = remove_repeated_lines(
        make_documents_df(spark, [f"{half}\n{half}"])
    ).collect()
    assert (row.text, row.removed_lines) == (half, list(range(20_000, 40_000)))


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 2, []], ids=["odd", "empty"])
def test_dirty_input_matches_brute_force(spark, texts):
    result = remove_repeated_lines(make_dirty_df(make_documents_df(spark, texts)))
    assert_same_rows(result, brute_force(dict(enumerate(texts))))
