"""Fuzzy line deduplication by edit distance, using only DataFrame functions.

Two lines are within k edits if and only if deleting characters from each, at k positions in total,
makes them equal (Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007).
Each line therefore emits the hashes of its deletion variants, the hashes serve as join keys, and
the edit distance of each candidate pair is verified. A substitution is a deletion from both lines
at the same position, and its variant keeps a placeholder there. All lines that share a variant are
then near-duplicates, so each only needs to be compared with the earliest one.

A line has as many variants as characters, and nearly all are unique to it. For a threshold of one
edit, candidates are pruned by deleting whole segments first: single characters are tried only
within a segment whose deletion makes the line match another. This causes no false negatives.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.llm.documents import (
    join_results,
    document_key,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from postingmill.scratch import materialize

MAX_EDITS = 1

SegmentCountFn = Callable[[Column], Column]

_LINE_SEPARATOR = "\n"
_WHITESPACE_CHARS = " \t\r\f\v"
# Lengths are rounded down to a multiple of this so that similar lengths are segmented alike.
_LENGTH_STEP = 8
_FINAL_SEGMENT_LENGTH = 12


def _split_lines(text: Column) -> Column:
    return F.split(text, _LINE_SEPARATOR)


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(_WHITESPACE_CHARS)) == ""


def _segment_deletions(
    text: Column, size: Column, context: Column, count: SegmentCountFn
) -> Column:
    """Return the single-segment deletions of a text as an array of (context, head, tail) structs.

    ``head`` and ``tail`` are the lengths of the remaining prefix and suffix, which are hashed into
    the new context. ``count`` maps a length to the number of segments. A text is segmented for both
    its length and its length minus one, so two texts within one edit share a context whose deleted
    segments contain the edit.
    """

    def build_deletions(length: Column) -> Column:
        num_segments = F.greatest(count(length), F.lit(1)).cast("bigint")

        def delete_segment(index: Column) -> Column:
            head = F.floor(length * index / num_segments).cast("int")
            tail = length - F.floor(length * (index + 1) / num_segments).cast("int")
            affixes = F.left(text, head), F.substring(text, size - tail + 1, tail)
            context_hash = F.xxhash64(context, length, head, *affixes)
            return F.struct(
                context_hash.alias("context"), head.alias("head"), tail.alias("tail")
            )

        return F.transform(F.sequence(F.lit(0), num_segments - 1), delete_segment)

    lengths = (n - n % _LENGTH_STEP for n in (size, F.greatest(size - 1, F.lit(0))))
    return F.array_distinct(
        F.flatten(F.transform(F.array_distinct(F.array(*lengths)), build_deletions))
    )


def _never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that both sides are shuffled rather than broadcast.

    Spark estimates size from file sizes. Near-duplicates compress very well and each line has many
    variants, so a side that looks small may not fit in memory.
    """
    return rows.hint("merge")


def _filter_shared_contexts(rows: DataFrame) -> DataFrame:
    """Keep the rows whose ``context`` occurs more than once."""
    contexts = (
        rows.groupBy("context").count().filter(F.col("count") > 1).select("context")
    )
    contexts = materialize(contexts, "shared-contexts")
    return rows.join(_never_broadcast(contexts), "context", "left_semi")


def _first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each distinct line's first location (``place``) and the contexts of its ``halves``."""
    line = F.col("line")
    halves = _segment_deletions(line, F.col("size"), F.lit(0), lambda length: F.lit(2))
    return materialize(
        docs.select(
            document_key().alias("doc"), _split_lines(text_or_empty()).alias("lines")
        )
        .select("doc", F.posexplode_outer("lines").alias("number", "line"))
        .filter(~_is_blank(line))
        .withColumn("size", F.length(line))
        .select(
            F.unhex(F.substring(F.sha2(line, 256), 1, 32)).alias("digest"),
            F.struct("doc", "number").alias("place"),
            F.transform(halves, lambda half: half["context"]).alias("halves"),
        )
        .groupBy("digest")
        .agg(F.min("place").alias("place"), F.first("halves").alias("halves"))
        .drop("digest"),
        "distinct-lines",
    )


def _line_numbers_by_document(places: DataFrame) -> DataFrame:
    return places.groupBy(F.col("place.doc").alias("doc")).agg(
        F.collect_set("place.number").alias("numbers")
    )


def _with_line_text(places: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up the ``line`` text at each distinct location in ``places``."""

    def build_line_struct(line_number: Column) -> Column:
        location = F.struct("doc", line_number.alias("number"))
        return F.struct(
            location.alias("place"), F.get("lines", line_number).alias("line")
        )

    return materialize(
        docs.select(document_key().alias("doc"), "text")
        .join(_never_broadcast(_line_numbers_by_document(places)), "doc")
        .dropDuplicates(["doc"])
        .select(
            "doc",
            "numbers",
            F.explode(F.array(_split_lines(F.col("text")))).alias("lines"),
        )
        .select(F.inline(F.transform("numbers", build_line_struct))),
        "suspect-lines",
    )


def _narrow_regions(regions: DataFrame, count: SegmentCountFn) -> DataFrame:
    """Split each region into segments and keep those whose context matches another line's."""
    text, deletion = F.col("text"), F.col("cut")
    segments = (
        regions.withColumn("size", F.length(text))
        .withColumn(
            "cut",
            F.explode(_segment_deletions(text, F.col("size"), F.col("context"), count)),
        )
        .select(
            "place",
            deletion["context"].alias("context"),
            (F.col("head") + deletion["head"]).alias("head"),
            (F.col("tail") + deletion["tail"]).alias("tail"),
            _strip_head_and_tail(text, deletion["head"], deletion["tail"]).alias(
                "text"
            ),
        )
    )
    return materialize(_filter_shared_contexts(segments), "line-regions")


def _strip_head_and_tail(text: Column, head: Column, tail: Column) -> Column:
    return F.substring(text, head + 1, F.length(text) - head - tail)


def _generate_variants(regions: DataFrame, max_edits: int) -> DataFrame:
    """Generate each region's deletion variants, hashed into the join key ``key``.

    ``deleted`` counts removed characters and ``marked`` counts substitution placeholders.
    Positions are edited from right to left so that each combination is generated once.
    """
    text = F.col("text")
    position = F.col("at")
    placeholder = F.col("mark")
    initial_columns = {
        "deleted": F.lit(0),
        "marked": F.lit(0),
        "at": F.length(text) + 1,
    }
    variants = frontier = regions.withColumns(initial_columns)
    for _ in range(max_edits):
        frontier = (
            frontier.filter(position > 1)
            .withColumn("at", F.explode(F.sequence(F.lit(1), position - 1)))
            .withColumn("mark", F.explode(F.lit(["", _LINE_SEPARATOR])))
            .withColumns(
                {
                    "text": F.overlay(text, placeholder, position, 1),
                    "deleted": F.col("deleted") + 1 - F.length(placeholder),
                    "marked": F.col("marked") + F.length(placeholder),
                }
            )
            .drop("mark")
        )
        variants = variants.unionByName(frontier)
    return variants.withColumn("key", F.xxhash64("context", text)).drop(
        "context", "text", "at"
    )


def _find_candidate_pairs(variants: DataFrame, max_edits: int) -> DataFrame:
    """Pair each line with the first ``earlier`` line that shares a variant within ``max_edits``."""
    first_occurrences = variants.groupBy(
        "key", F.col("deleted").alias("earlier_deleted")
    ).agg(F.min("place").alias("earlier"))
    num_edits = F.col("marked") + F.col("deleted") + F.col("earlier_deleted")
    return (
        variants.join(
            _never_broadcast(materialize(first_occurrences, "first-holders")), "key"
        )
        .filter((F.col("earlier") < F.col("place")) & (num_edits <= max_edits))
        .groupBy("place", "earlier")
        .agg(F.max(F.struct("head", "tail")).alias("outside"))
        .select("place", "earlier", "outside.*")
    )


def _find_near_duplicates(
    distinct_lines: DataFrame, docs: DataFrame, max_edits: int
) -> DataFrame:
    """Return the locations of distinct lines that are within ``max_edits`` of an earlier line."""
    if max_edits == 1:
        distinct_lines = _filter_shared_contexts(
            distinct_lines.select("place", F.explode("halves").alias("context"))
        )
    lines = _with_line_text(distinct_lines, docs)
    regions = lines.toDF("place", "text").withColumns(
        {"context": F.lit(0), "head": F.lit(0), "tail": F.lit(0)}
    )
    if max_edits == 1:
        regions = _narrow_regions(
            regions, lambda length: F.ceil(F.sqrt(length / _FINAL_SEGMENT_LENGTH))
        )
        regions = _narrow_regions(
            regions, lambda length: F.ceil(length / _FINAL_SEGMENT_LENGTH)
        )

    head, tail = F.col("head"), F.col("tail")
    line_pair = F.col("line"), F.col("earlier_line")
    affixes = [F.struct(F.left(line, head), F.right(line, tail)) for line in line_pair]
    distance = F.levenshtein(
        *(_strip_head_and_tail(line, head, tail) for line in line_pair), max_edits
    )
    return (
        _find_candidate_pairs(_generate_variants(regions, max_edits), max_edits)
        .join(_never_broadcast(lines), "place")
        .join(_never_broadcast(lines.toDF("earlier", "earlier_line")), "earlier")
        .filter((affixes[0] == affixes[1]) & (distance >= 0))
        .select("place")
    )


def _with_dedup_result(docs: DataFrame, max_edits: int, name: str) -> DataFrame:
    """Add a struct column ``name`` with the fields (text, lines_kept, lines_removed)."""
    retained_lines = _first_occurrences(docs)
    if max_edits:
        near_duplicates = _find_near_duplicates(retained_lines, docs, max_edits)
        retained_lines = retained_lines.join(
            _never_broadcast(near_duplicates), "place", "left_anti"
        )
    retained_col = temp_column_name()
    lines_col = temp_column_name()
    retained_by_doc = materialize(
        _line_numbers_by_document(retained_lines), "kept-lines"
    ).toDF("doc", retained_col)

    lines = F.col(lines_col)
    retained_idx = F.coalesce(retained_col, F.array())
    blank_idx = F.array_compact(
        F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
    )
    output_lines = F.transform(
        F.sort_array(F.concat(retained_idx, blank_idx)), lambda i: F.get(lines, i)
    )
    result = F.struct(
        F.when(
            F.col("text").isNotNull(), F.array_join(output_lines, _LINE_SEPARATOR)
        ).alias("text"),
        F.size(retained_idx).alias("lines_kept"),
        (F.size(lines) - F.size(blank_idx) - F.size(retained_idx)).alias(
            "lines_removed"
        ),
    )
    return (
        join_results(docs, document_key(), _never_broadcast(retained_by_doc))
        .withColumn(lines_col, _split_lines(text_or_empty()))
        .withColumn(name, result)
        .drop(retained_col, lines_col)
    )


def deduplicate_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Remove lines from ``text`` that are within ``max_edits`` of any earlier line, kept or not.

    Lines are ordered by ``doc_id`` and then by line number. An edit inserts, deletes or replaces
    one character. Blank lines are formatting: they are always preserved and are not counted in the
    added columns ``lines_kept`` and ``lines_removed``. Null text stays null, and every row is
    returned even if all its lines are removed. Lines of any length are compared in full. With
    ``max_edits`` above one, the variant count grows as length ** max_edits, which is only practical
    for short lines. For duplicate and null ids, see ``postingmill.llm.documents``.
    """
    result_col = temp_column_name()
    return with_struct_fields(
        _with_dedup_result(docs, max_edits, result_col), F.col(result_col)
    ).drop(result_col)


def drop_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Like ``deduplicate_lines``, but add no columns and drop rows whose lines were all removed."""
    result_col = temp_column_name()
    result = F.col(result_col)
    return (
        _with_dedup_result(docs, max_edits, result_col)
        .filter((result["lines_kept"] > 0) | (result["lines_removed"] == 0))
        .withColumn("text", result["text"])
        .drop(result_col)
    )
