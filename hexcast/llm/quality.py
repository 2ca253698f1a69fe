"""Quality rules: two fixed ones, and robust multivariate outliers per language and source. No Python runs in tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hexcast.llm.frames import let, text_or_empty, checkpoint_to_scratch
from hexcast.llm.mcd import RobustEstimates, chi_square_quantile

REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The statistics of a text, transformed to be roughly symmetric, each with the least spread that counts as normal.
_FLOOR_BY_STATISTIC = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_non_letters / word_chars)": 0.07,
    "sqrt(n_dup_lines / n_lines)": 0.16,
    "sqrt(n_repeat_words / n_words)": 0.14,
}


def text_counts(text: Column) -> Column:
    """A struct of counts for a non-null text, whose words are runs of anything but ASCII white space.

    `word_chars` are the code points in words and `n_symbols` those of `#*$%&|<>`. `n_lines` counts lines with a word,
    and `n_dup_lines` those that equal an earlier one. `n_repeat_words` are the words inside any window of eight that
    occurs twice or more, its first occurrence included.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    return let(
        struct(
            regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
            lines.alias("lines"),
        ),
        counts,
    )


def evaluate_quality(
    docs: DataFrame,
    *,
    by: Sequence[str] = ("lang", "source"),
    min_words: int = 20,
    max_repeat_percent: int = 30,
    level: float = 0.999,
    id_col: str = "doc_id",
    text_col: str = "text",
    **estimation,
) -> DataFrame:
    """One row per input row: the id, the `COUNTS` of `text_counts`, and

    - `base_failed`: fewer than `min_words` words, or more than `max_repeat_percent` of them in repeated windows;
    - `distance`: the squared Mahalanobis distance of the text's statistics from the minimum-covariance-determinant
      estimate of its group, which is fitted on all rows that pass the base rules (`estimation`: see `RobustEstimates`);
    - `kept`: not `base_failed`, and a distance within the chi-square quantile at `level`.

    A group that is too small for an estimate is judged with the last of `by` left out, and so on up to the whole
    table; if even that is too small, the distance is null and only the base rules apply. Null is a group value like
    any other. A null text has no words. Repeated rows each count, and get equal verdicts. Other columns are ignored.
    """
    keys = array(*(col(name).cast("string") for name in by)).cast("array<string>")
    counts = text_counts(text_or_empty(text_col))
    measured = docs.select(
        col(id_col).alias("id"), keys.alias("keys"), counts.alias("c")
    )
    n_words = col("n_words")
    failed = (n_words < max(min_words, 1)) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    vector = when(~failed, array(*map(expr, _FLOOR_BY_STATISTIC)))
    rows = checkpoint_to_scratch(
        measured.select("id", "keys", "c.*").withColumns(
            {"base_failed": failed, "vector": vector}
        )
    )

    groups = {
        f"distance_{depth}": F.slice("keys", 1, depth)
        for depth in range(len(by), -1, -1)
    }
    points = rows.filter("NOT base_failed").select(
        "id", explode(array(*groups.values())).alias("group"), "vector"
    )
    estimates = RobustEstimates(
        points, list(_FLOOR_BY_STATISTIC.values()), **estimation
    )
    for name, group in groups.items():
        rows = estimates.with_distance(rows.withColumn("group", group), name)

    distance = coalesce(*groups)
    is_outlier = coalesce(
        distance > chi_square_quantile(level, len(_FLOOR_BY_STATISTIC)), lit(False)
    )
    kept = ~col("base_failed") & ~is_outlier
    return rows.select(
        col("id").alias(id_col),
        *COUNT_COLUMNS,
        "base_failed",
        kept.alias("kept"),
        F.round(distance, 6).alias("distance"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Hashes show cheaply that most texts repeat no window; the others are counted on the windows themselves."""
    n_windows = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(1), n_windows)

    def window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            return (entry["words"] == get(ordered, place - 1)["words"]) | (
                entry["words"] == get(ordered, place + 1)["words"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(repeated: Column) -> Column:
        gains = transform(
            repeated,
            lambda start, at: least(start - get(repeated, at - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    hashes = transform(starts, lambda start: xxhash64(window(start)))
    entries = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", window(start)).alias("words"), start.alias("start")
        ),
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(let(let(sort_array(entries), repeated_starts), covered))
    )
