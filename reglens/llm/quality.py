"""Quality rules whose thresholds follow the data.

Every text is measured once.  Fixed rules reject what is junk anywhere (hardly
any words, mostly repeated passages).  The other limits adapt: quantile
sketches of each measure are built per language and source, and a document fails
when it lies far outside the usual spread of its own group.  Sketches merge, so
groups too small to judge by themselves use the merged sketch of their
language, or of all documents.

Everything is a DataFrame expression.  Sketches are aggregates that combine
before the shuffle, so a source with a third of all documents is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reglens.llm.joins import broadcast_within
from reglens.session import persist

BLANKS = " \t\n\x0b\f\r"
WINDOW = 5
#: Measures with adaptive limits: the least spread that a group is granted, so
#: that a group of near-identical documents doesn't reject the slightest change.
MEASURES = {"word_length": 0.3, "marks_per_word": 0.02, "dup_line_share": 0.02, "repeat_share": 0.02}
#: Measures of which a text can have too little; none has too few repetitions or marks.
TWO_SIDED = {"word_length"}
#: What a share counts, of how many.  A short text has few, so its count may
#: exceed the limit by ``CHANCE`` standard deviations.  Repeated windows aren't
#: here: they come in runs and never by chance.
COUNTED = {"marks_per_word": ("n_marks", "n_words"), "dup_line_share": ("n_dup_lines", "n_lines")}
CHANCE = 3.0
#: A group of fewer documents uses a wider group's limits.
LEAST_GROUP = 200


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures of each whole text in place of the text.

    ``n_words`` (runs of non-blank characters), ``word_chars``, ``n_symbols``
    (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that repeat an earlier
    line), ``n_repeat_words`` (words inside five-word windows that the text has
    more than once), ``n_lines`` and ``n_marks`` (characters of words that are
    neither letters nor digits).  A NULL text has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, BLANKS) != "")
    measured = docs.withColumns({
        "__words": F.transform(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""),
                               lambda w: F.xxhash64(w)),
        "__lines": lines,
        "word_chars": F.length(_without(text, BLANKS)).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(_without(text, "#*$%&|<>"))).cast("bigint"),
        "n_marks": F.length(F.regexp_replace(text, r"[\p{L}\p{N}\x20\x09-\x0D]+", "")).cast("bigint"),
    }).drop(text_col)
    n = F.size("__words")
    windows = F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(0), n - WINDOW),
        lambda i: F.xxhash64(*[F.get(F.col("__words"), i + k) for k in range(WINDOW)])))
    measured = measured.withColumns({
        "n_words": n.cast("bigint"), "n_lines": F.size("__lines").cast("bigint"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
        "__windows": windows}).drop("__words", "__lines")
    # Only texts that repeat a window need to know where.
    ranked = F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), F.array_sort(
        F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    measured = measured.withColumn("__ranked", ranked).drop("__windows")
    here = F.col("__ranked")
    starts = F.array_sort(F.transform(F.filter(
        F.transform(here, lambda x, k: F.struct(
            x["i"].alias("i"), (x["h"].eqNullSafe(F.get(here, k - 1)["h"])
                                | x["h"].eqNullSafe(F.get(here, k + 1)["h"])).alias("again"))),
        lambda x: x["again"]), lambda x: x["i"]))
    measured = measured.withColumn("__starts", starts).drop("__ranked")
    # Each window adds the words up to the next repeated window, five at most.
    covered = F.aggregate("__starts", F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("words")),
                          lambda s, i: F.struct(i.alias("last"), (s["words"] + F.least(F.lit(WINDOW), i - s["last"])).alias("words")))
    return measured.withColumn("n_repeat_words", F.coalesce(covered["words"], F.lit(0).cast("bigint"))).drop("__starts")


def _shares(measured: DataFrame) -> DataFrame:
    """The measures that adaptive limits apply to; NULL without words."""
    return measured.withColumns({
        "word_length": F.try_divide("word_chars", "n_words"), "marks_per_word": F.try_divide("n_marks", "n_words"),
        "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "repeat_share": F.try_divide("n_repeat_words", "n_words")})


def adaptive_limits(measured: DataFrame, spread: float, lang_col: str, source_col: str) -> DataFrame:
    """Highest usual value of each measure per language and source, and the lowest
    of those in ``TWO_SIDED``.

    The limits lie ``spread`` times the distance between median and quartile
    beyond the median.
    """
    groups = persist(measured.groupBy(F.col(lang_col).alias("lang"), F.col(source_col).alias("source")).agg(
        F.count("n_words").alias("n"),
        *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]))

    def merged(*by: str) -> DataFrame:
        suffix = "_by_lang" if by else "_of_all"
        return groups.groupBy(*[F.col(b).alias(f"{b}{suffix}") for b in by]).agg(
            F.sum("n").alias(f"n{suffix}"), *[F.kll_merge_agg_double(m).alias(f"{m}{suffix}") for m in MEASURES])

    by_lang = merged("lang")
    of_all = merged().first()
    joined = groups.join(by_lang, F.col("lang").eqNullSafe(F.col("lang_by_lang")))
    limits = []
    for m, least in MEASURES.items():
        sketch = (F.when(F.col("n") >= LEAST_GROUP, F.col(m))
                   .when(F.col("n_by_lang") >= LEAST_GROUP, F.col(f"{m}_by_lang"))
                   .otherwise(F.lit(of_all[f"{m}_of_all"]).cast("binary")))
        low, mid, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        limits.append((mid + spread * F.greatest(high - mid, F.lit(least))).alias(f"{m}_high"))
        if m in TWO_SIDED:
            limits.append((mid - spread * F.greatest(mid - low, F.lit(least))).alias(f"{m}_low"))
    return joined.select(F.col("lang").alias("__lang"), F.col("source").alias("__source"), *limits)


def _within(m: str) -> Column:
    """Whether a document's measure ``m`` is no higher than usual."""
    high = F.col(f"{m}_high")
    if m not in COUNTED:
        return F.col(m) <= high
    count, of = COUNTED[m]
    expected = high * F.col(of)
    return F.col(count) <= expected + CHANCE * F.sqrt(expected)


def judge_quality(docs: DataFrame, spread: float = 5.0, least_words: int = 10, most_repeated: float = 0.2,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """Measure every whole text and decide which documents to keep.

    Returns ``id_col``, the counts of ``measure``, ``base_failed`` (fewer than
    ``least_words`` words, or more than the share ``most_repeated`` of them in
    repeated windows) and ``kept``: neither that nor outside the adaptive limits
    of the document's language and source.

    NULL languages and sources are groups like any other.  NULL, empty and
    blank texts fail the fixed rule.  Repeated rows are judged alike.
    """
    columns = docs.select(id_col, F.col(lang_col).alias("__l"), F.col(source_col).alias("__s"),
                          F.col(text_col).alias("__text"))
    measured = persist(measure(columns, "__text"))
    shares = _shares(measured)
    limits = broadcast_within(adaptive_limits(shares.where("n_words > 0"), spread, "__l", "__s"))
    judged = shares.join(limits, F.col("__l").eqNullSafe(F.col("__lang"))
                         & F.col("__s").eqNullSafe(F.col("__source")), "left")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    usual = F.lit(True)
    for m in MEASURES:
        usual &= F.coalesce(_within(m), F.lit(True))
        if m in TWO_SIDED:
            usual &= F.coalesce(F.col(m) >= F.col(f"{m}_low"), F.lit(True))
    return judged.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & usual).alias("kept"))
