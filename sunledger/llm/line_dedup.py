"""Deduplicate runs of lines across the corpus using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps only the minimum hash in each window. The
selection depends only on the window's content, so identical runs are guaranteed to share a
fingerprint. A line may be a whole paragraph, so the window defaults to one line, which finds every
duplicate. When only longer runs are deduplicated, many lines are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from sunledger.functions.binding import let
from sunledger.llm.frames import (
    DOC_KEY,
    select_keyed_texts,
    disable_broadcast,
    doc_join_condition,
)
from sunledger.operators.joins import join_summary, broadcast_keys_if_small
from sunledger.sources.scratch import materialize

MIN_LINES = 1
GRAM_LINES = 1


def find_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, gram_lines: int = GRAM_LINES
) -> DataFrame:
    """Return `DOC_KEY` and the sorted, zero-based `lines` to remove for each affected document.

    A line is a duplicate if it belongs to a run of `min_lines` lines that also starts earlier,
    either in a document with a smaller `doc_id` or in the same document. The first occurrence of
    every line is therefore kept. Comparison ignores leading and trailing whitespace. Blank lines
    neither count towards nor interrupt a run, and are removed if they fall inside a duplicate run.

    Rows with a null `doc_id` cannot be ordered and are ignored. Duplicate rows tie in this order,
    so the same lines are removed from each.

    Each fingerprint hashes `gram_lines` lines. This affects only performance: larger values reduce
    false matches on common single lines, while smaller values produce fewer fingerprints.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must lie between 1 and min_lines")
    texts_df = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    fingerprints_df = materialize(
        texts_df.select(*DOC_KEY, inline(_fingerprints(min_lines, gram_lines)))
    )
    duplicate_keys_df = (
        fingerprints_df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    matches_df = fingerprints_df.join(
        broadcast_keys_if_small(duplicate_keys_df), "fingerprint"
    )
    runs_df = materialize(
        matches_df.select(*DOC_KEY, inline(_extend_fingerprints(min_lines)))
    )

    position = struct(*DOC_KEY, "first")
    earliest_df = runs_df.groupBy("content").agg(F.min(position).alias("earliest"))
    duplicate_runs_df = join_summary(runs_df, earliest_df, ["content"]).filter(
        position > col("earliest")
    )
    return (
        duplicate_runs_df.select(
            *DOC_KEY, explode(sequence("first", "last")).alias("line")
        )
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_set("line")).alias("lines"))
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, gram_lines: int = GRAM_LINES
) -> DataFrame:
    """Remove the lines found by `find_repeated_lines` and report what was removed.

    Returns `doc_id`, the deduplicated `text` (null if the input was null), the original line count
    `n_lines`, `n_removed`, and the maximal `removed` ranges as `first` and `last` line numbers.
    """
    joined_df, text, removed_lines = _with_repeated_lines(
        docs.select("doc_id", "text"), min_lines, gram_lines
    )
    run_starts = array_except(
        removed_lines, transform(removed_lines, lambda line: line + 1)
    )
    run_ends = array_except(
        removed_lines, transform(removed_lines, lambda line: line - 1)
    )
    n_lines = when(col("text") != "", size(split("text", "\n"))).otherwise(0)
    return joined_df.select(
        docs["doc_id"],
        text.alias("text"),
        n_lines.cast("long").alias("n_lines"),
        size(removed_lines).cast("long").alias("n_removed"),
        arrays_zip(run_starts.alias("first"), run_ends.alias("last")).alias("removed"),
    )


def without_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, gram_lines: int = GRAM_LINES
) -> DataFrame:
    """Remove duplicate lines from `docs` and drop rows that become blank, preserving all columns."""
    joined_df, text, removed_lines = _with_repeated_lines(docs, min_lines, gram_lines)
    columns = (
        text.alias(name) if name == "text" else docs[i]
        for i, name in enumerate(docs.columns)
    )
    return joined_df.filter((size(removed_lines) == 0) | text.rlike(r"\S")).select(
        *columns
    )


def _with_repeated_lines(
    docs: DataFrame, min_lines: int, gram_lines: int
) -> tuple[DataFrame, Column, Column]:
    """Return `docs` joined to its duplicate lines, the deduplicated text and the removed line numbers."""
    duplicates_df = disable_broadcast(
        materialize(find_repeated_lines(docs, min_lines, gram_lines))
    )

    def drop_duplicate_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), duplicates_df["lines"]
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    deduplicated_text = transform(
        array(split(docs["text"], "\n")), drop_duplicate_lines
    )[0]
    text = when(duplicates_df["lines"].isNull(), docs["text"]).otherwise(
        deduplicated_text
    )
    joined_df = docs.join(
        duplicates_df, doc_join_condition(docs, duplicates_df), "left"
    )
    return joined_df, text, coalesce(duplicates_df["lines"], array())


def _fingerprints(min_lines: int, gram_lines: int) -> Column:
    """Select the minimum n-gram hash of each `min_lines` run, with the lines such a run can span."""
    window = min_lines - gram_lines + 1
    span = max(min_lines, 2)
    fingerprints_sql = let(
        f"""transform(picks, pick -> named_struct(
                'fingerprint', pick.hash,
                'around', slice(lines, greatest(1, pick.at - {window} + 1),
                                {span} + least(pick.at, {window}) - 1)))""",
        grams=f"""transform(sequence(1, size(lines) - {gram_lines} + 1), at -> named_struct(
                      'hash', xxhash64(slice(lines, at, {gram_lines}).hash), 'at', at))""",
        picks=f"""transform(array_distinct(transform(sequence(1, size(lines) - {min_lines} + 1),
                                at -> array_min(slice(grams, at, {window})).at)),
                            at -> grams[at - 1])""",
    )
    trimmed_sql = r"transform(split(string(data), '\n'), line -> btrim(line, ' \t\r\u000B\u000C'))"
    lines_sql = f"""filter(transform({trimmed_sql}, (line, number) -> named_struct(
                    'hash', IF(line = '', NULL, xxhash64(line)), 'number', number)),
                    line -> line.hash IS NOT NULL)"""
    return expr(
        let(f"IF(size(lines) < {min_lines}, NULL, {fingerprints_sql})", lines=lines_sql)
    )


def _extend_fingerprints(min_lines: int) -> Column:
    """Expand a fingerprint into every run of `min_lines` lines that contains it.

    Grouping these runs compares all occurrences at once, whereas pairwise comparison would be
    quadratic in the number of copies of a passage. Longer matches are chains of these runs.
    """
    if min_lines == 1:
        # Single-line runs do not overlap, so also emit pairs to cover the blank lines between them.
        return expr("""transform(around, (line, at) -> named_struct(
                    'content', slice(around, 1, at + 1).hash,
                    'first', around[0].number,
                    'last', line.number))""")
    return expr(
        f"""transform(sequence(1, size(around) - {min_lines} + 1), at -> named_struct(
                'content', slice(around, at, {min_lines}).hash,
                'first', around[at - 1].number,
                'last', around[at + {min_lines} - 2].number))"""
    )
