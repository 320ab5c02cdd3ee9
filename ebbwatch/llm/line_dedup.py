"""Corpus-wide deduplication of runs of lines, using winnowing on line hashes.

A run of lines is *long* if it has at least `min_lines` lines or `min_bytes` bytes. A line's window
is the shortest long run starting at that line, and the line with the minimum hash in each window
is selected as a fingerprint. Every long run contains a window, so all its occurrences select the
same line. Only fingerprints are joined across the corpus, and only matching ones are extended.

Matches are never compared pairwise, which would be quadratic for boilerplate. Each matched position
is extended to the left and right, and positions with the same extension are grouped. Extensions
need not exceed `min_lines` lines, because a longer run is the union of overlapping ones.

A line shorter than `min_bytes` bytes, such as a footer, may not be part of any repeated long run.
All short lines are therefore grouped by hash, which finds every one shared between documents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.groups import select_texts_by_unique_id, with_group_totals
from ebbwatch.sources.workspace import spill

MIN_LINES = 3
MIN_BYTES = 50
TRIVIAL_BYTES = 7

_PADDING = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_bytes: int = MIN_BYTES,
    trivial_bytes: int = TRIVIAL_BYTES,
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_lines` and `removed_lines` for each document.

    A line is removed if it is part of a long run that also starts earlier, either in a document
    with a smaller id or in the same document. Later occurrences of a short line shared by two or
    more documents are also removed, unless the line is trivial: a single word or symbol of up to
    `trivial_bytes` bytes, such as "And." or "}", which recurs naturally. Set `trivial_bytes` to 0
    to disable this exemption. The first occurrence of a line is always kept. `removed_lines` lists
    zero-based line numbers.

    Lines are split on line feeds, trimmed of whitespace and compared by 128-bit hash. Blank lines
    are preserved, and neither count toward a run nor interrupt it. A null text stays null and has
    no lines; a text with every line removed becomes empty.
    """
    if min_lines < 1 or min_bytes < 1:
        raise ValueError("min_lines and min_bytes must be at least 1")
    texts = select_texts_by_unique_id(docs)
    hashed = spill(_hash_lines(texts, trivial_bytes), "line-hashes")
    matched = _find_matched_positions(
        _winnow_fingerprints(hashed, min_lines, min_bytes)
    )
    runs = spill(
        _extend_matches(hashed.join(matched, "doc_id"), min_lines, min_bytes),
        "matched-runs",
    )
    removed_lines = (
        _find_duplicate_run_lines(runs)
        .union(_find_duplicate_short_lines(hashed, min_bytes))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("number")).alias("removed_lines"))
    )
    return _delete_lines(texts.join(removed_lines, "doc_id", "left"))


def _hash_lines(texts: DataFrame, trivial_bytes: int) -> DataFrame:
    """Return each document's non-blank `lines`: number, size, two hashes and a `trivial` flag."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_PADDING))
    )
    line_structs = F.transform(
        trimmed,
        lambda line, number: F.struct(
            number.alias("number"),
            F.octet_length(line).alias("size"),
            F.xxhash64(line).alias("hash"),
            F.xxhash64(F.lit(1), line).alias("check"),
            ((F.octet_length(line) <= trivial_bytes) & ~line.rlike(r"\s")).alias(
                "trivial"
            ),
        ),
    )
    return texts.select(
        "doc_id", F.filter(line_structs, lambda line: line["size"] > 0).alias("lines")
    )


def _is_long_run_sql(start: str, length: str, min_lines: int, min_bytes: int) -> str:
    """Build a SQL predicate for whether `lines` has a long run of `length` lines at `start`."""
    run_bytes = f"aggregate(slice(lines, {start} + 1, {length}), 0L, (n, line) -> n + line.size)"
    return f"""
        if({start} >= 0 AND {start} + {length} <= size(lines),
           {length} >= {min_lines} OR {run_bytes} >= {min_bytes}, false)"""


def _winnow_fingerprints(
    hashed: DataFrame, min_lines: int, min_bytes: int
) -> DataFrame:
    """Return the `position` and `hash` of each window's minimum-hash line, the first on ties.

    Here and in `_extend_matches`, all work on `lines` is done before exploding, to avoid copying
    the array into every output row.
    """
    is_long = _is_long_run_sql("start", "length", min_lines, min_bytes)
    window_length = f"get(filter(sequence(1, {min_lines}), length -> {is_long}), 0)"
    window_min = f"""
        array_min(transform(slice(lines, start + 1, {window_length}),
                            (line, k) -> struct(line.hash AS hash, start + k AS position)))"""
    positions = f"array_distinct(array_compact(transform(lines, (line, start) -> {window_min}.position)))"
    fingerprints = (
        f"transform({positions}, at -> struct(at AS position, lines[at].hash AS hash))"
    )
    return hashed.selectExpr("doc_id", f"inline({fingerprints})")


def _find_matched_positions(fingerprints: DataFrame) -> DataFrame:
    """Return each document's `positions` whose fingerprint occurs more than once in the corpus."""
    return (
        with_group_totals(
            fingerprints, ["hash"], ["doc_id", "position"], n_places=F.count("*")
        )
        .filter("n_places > 1")
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias("positions"))
    )


def _extend_matches(matched: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Return the long runs of up to `min_lines` lines that cover each matched position."""
    spans = ", ".join(
        f"struct(at - {left_offset} AS start, {length} AS length)"
        for length in range(1, min_lines + 1)
        for left_offset in range(length)
    )
    extensions = f"flatten(transform(positions, at -> array({spans})))"
    is_long = _is_long_run_sql("run.start", "run.length", min_lines, min_bytes)
    runs = f"""
        transform(filter({extensions}, run -> {is_long}), run ->
            struct(run.start AS start, slice(lines, run.start + 1, run.length) AS run))"""
    return matched.selectExpr("doc_id", f"inline({runs})").selectExpr(
        "doc_id",
        "start",
        "run.number AS numbers",
        "xxhash64(run.hash) AS hash",
        "xxhash64(run.check) AS check",
    )


def _find_duplicate_run_lines(runs: DataFrame) -> DataFrame:
    """Return `doc_id` and `number` for the lines of each run that duplicates an earlier run."""
    location = F.struct("doc_id", "start")
    return (
        with_group_totals(
            runs, ["hash", "check"], ["doc_id", "start"], first=F.min(location)
        )
        .filter(location != F.col("first"))
        .select("doc_id", F.explode("numbers").alias("number"))
    )


def _find_duplicate_short_lines(hashed: DataFrame, min_bytes: int) -> DataFrame:
    """Return `doc_id` and `number` for later occurrences of short lines shared across documents."""
    short_lines = hashed.selectExpr(
        "doc_id",
        f"inline(filter(lines, line -> line.size < {min_bytes} AND NOT line.trivial))",
    )
    location = F.struct("doc_id", "number")
    aggregates = {"first": F.min(location), "last_doc_id": F.max("doc_id")}
    return (
        with_group_totals(
            short_lines, ["hash", "check"], ["doc_id", "number"], **aggregates
        )
        .filter(
            (F.col("first.doc_id") != F.col("last_doc_id"))
            & (location != F.col("first"))
        )
        .select("doc_id", "number")
    )


def _delete_lines(texts: DataFrame) -> DataFrame:
    retained_indices = "array_except(sequence(0, size(lines) - 1), removed_lines)"
    deduped_text = (
        f"array_join(transform({retained_indices}, number -> lines[number]), '\\n')"
    )
    return texts.withColumn("lines", F.split("text", "\n")).selectExpr(
        "doc_id",
        f"if(removed_lines IS NULL, text, {deduped_text}) AS text",
        "coalesce(array_size(lines), 0) AS n_lines",
        "coalesce(removed_lines, array()) AS removed_lines",
    )
