"""Quality rules whose thresholds follow each language and source.

Fixed cut-offs that suit one source reject good pages of another. Here each rule's limit is
read off quantile sketches of the measure itself, one sketch per language and source. The sketches
merged over a language, and over the whole corpus, steady the limits of small groups: the more
documents a group has, the more its own quantiles count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.storage import materialize

_SPACE = r"[\x20\x09-\x0D]+"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"

#: Sketch size: a rank error of about 0.1 percent.
SKETCH_K = 4096
#: Rows at which a group's own limit counts as much as that of the wider group around it.
EVEN_ROWS = 20
#: A document is rejected above upper quartile + FENCE x spread, the spread being the distance
#: between the quartiles or, where most documents are alike, the least spread of the measure.
FENCE = 3.0
#: Measures with their least spread.
MEASURES = {"symbol_rate": 0.05, "duplicate_line_rate": 0.25, "mean_word_chars": 0.6}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the counts that the rules read; a null text has none of anything.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words`` (words inside
    three-word windows that occur at least twice in the text). All expressions run in the JVM.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Word triples are compared by 64-bit hashes, each with its position; sorting brings equal
    # ones together. Texts without a repeated triple, the usual case, skip the sort.
    return (
        docs.withColumn("__words", F.array_remove(F.split(text, _SPACE), ""))
        .withColumn("__lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(_NOT_SPACE)))
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(_SYMBOL)).cast("long"))
        .withColumn("n_lines", F.size("__lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .withColumn(
            "__triples",
            F.slice(
                F.transform("__words", lambda x, i: F.xxhash64(x, F.get("__words", i + 1), F.get("__words", i + 2))),
                F.lit(1),
                F.greatest(F.size("__words") - 2, F.lit(0)),
            ),
        )
        .withColumn("__repeats", F.size("__triples") > F.size(F.array_distinct("__triples")))
        .withColumn(
            "__sorted",
            F.when(
                F.col("__repeats"),
                F.sort_array(F.transform("__triples", lambda x, i: F.struct(x.alias("h"), i.alias("at")))),
            ),
        )
        .withColumn(
            "__at",
            F.when(
                F.col("__repeats"),
                F.sort_array(
                    F.filter(
                        F.transform(
                            "__sorted",
                            lambda x, i: F.when(
                                (x["h"] == F.get("__sorted", i + 1)["h"]) | (x["h"] == F.get("__sorted", i - 1)["h"]),
                                x["at"],
                            ),
                        ),
                        lambda at: at.isNotNull(),
                    )
                ),
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.when(
                F.col("__repeats"),
                F.aggregate(
                    F.transform("__at", lambda x, i: F.least(F.lit(3), x - F.coalesce(F.get("__at", i - 1), x - 3))),
                    F.lit(0),
                    lambda total, x: total + x,
                ),
            )
            .otherwise(0)
            .cast("long"),
        )
        .drop("__words", "__lines", "__triples", "__repeats", "__sorted", "__at")
    )


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _limits(sketches: DataFrame, keys: list[str], suffix: str) -> DataFrame:
    """Merges sketches over ``keys`` and turns them into one upper limit per measure."""
    merged = sketches.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(m, F.lit(SKETCH_K)).alias(m) for m in MEASURES]
    )

    def limit(measure: str, least: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.25, 0.75))
        return (high + FENCE * F.greatest(high - low, F.lit(least))).alias(f"{measure}{suffix}")

    return merged.where("rows > 0").select(*keys, F.col("rows").alias(f"rows{suffix}"), *[limit(m, least) for m, least in MEASURES.items()])


def _steadied(measure: str) -> Column:
    """A group's limit, drawn to its language's and that to the corpus's, by their numbers of rows."""
    limit = F.col(f"{measure}_all")
    for level in ("lang", "own"):
        own = F.col(f"rows_{level}") / (F.col(f"rows_{level}") + EVEN_ROWS)
        limit = own * F.col(f"{measure}_{level}") + (1 - own) * limit
    return limit.alias(f"{measure}_limit")


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """One row per row of ``docs``: its id, counts, ``base_failed`` and ``kept``.

    A document fails the base rules with under 50 words or with more than half its words in
    repeated three-word windows. The others are kept unless a measure exceeds the limit of their
    language and source. Documents that fail the base rules do not enter the sketches.

    Null languages and sources each form a group of their own; null and empty texts fail the
    base rules; repeated rows are judged alike; an empty table gives no rows. Columns of
    ``docs`` other than the four named ones are ignored.
    """
    counts = text_counts(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(text_col).alias("text"),
            F.col(lang_col).cast("string").alias("lang"),
            F.col(source_col).cast("string").alias("source"),
        )
    ).drop("text")
    words = F.greatest(F.col("n_words"), F.lit(1))
    measured = materialize(
        counts.withColumn("base_failed", _base_failed())
        .withColumn("symbol_rate", F.col("n_symbols") / words)
        .withColumn("duplicate_line_rate", F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)))
        .withColumn("mean_word_chars", F.col("word_chars") / words),
        "text_measures",
    )
    sketches = materialize(
        measured.where(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("rows"), *[F.kll_sketch_agg_double(m, F.lit(SKETCH_K)).alias(m) for m in MEASURES]),
        "quality_sketches",
    )
    own = _limits(sketches, ["lang", "source"], "_own").withColumnsRenamed({"lang": "own_lang", "source": "own_source"})
    by_lang = _limits(sketches, ["lang"], "_lang").withColumnRenamed("lang", "lang_lang")
    overall = _limits(sketches, [], "_all")
    groups = (
        sketches.select("lang", "source")
        .join(own, F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")), "left")
        .join(by_lang, F.col("lang").eqNullSafe(F.col("lang_lang")), "left")
        .join(F.broadcast(overall), F.lit(True), "left")
        .select(
            F.col("lang").alias("group_lang"),
            F.col("source").alias("group_source"),
            *[_steadied(m) for m in MEASURES],
        )
    )
    within = F.lit(True)
    for m in MEASURES:
        within = within & (F.col(m) <= F.col(f"{m}_limit"))
    return measured.join(
        groups, F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source")), "left"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"),
        *MEASURES,
        *[f"{m}_limit" for m in MEASURES],
    )
