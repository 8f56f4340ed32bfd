"""Quality rules: fixed limits, and robust multivariate outliers per language and source.

Everything here is DataFrame code: the statistics are expressions over the whole text, and the
estimates are grouped aggregates.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import staged

#: ASCII white space, which separates words.
BLANKS = "[ \\t\\n\\x0B\\f\\r]+"
SYMBOLS = "#*$%&|<>"
#: The statistics that are weighed together: a share of what, and the spread that even a uniform
#: group is granted.
FEATURES = {
    "word_length": ("word_chars", "n_words", 0.07),
    "symbols": ("100 * n_symbols", "word_chars", 0.3),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.12),
    "repeated_words": ("n_repeat_words", "n_words", 0.12),
}
#: Chi-squared with four degrees of freedom: its median, and what one in 100,000 exceeds.
MEDIAN, CUTOFF = 3.357, 28.5


def statistics(docs: DataFrame, text_col: str = "text", window: int = 8) -> DataFrame:
    """Statistics of every whole text beside the row itself, which the column ``row`` holds.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words`` (words in
    ``window``-word sequences that the text has twice or more). All are 0 for a null text.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    df = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), text.alias("text"))
    plain = F.col("text")
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    df = df.select(
        "row",
        F.filter(F.split("text", BLANKS), lambda word: word != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\f\r"))) > 0).alias("lines"),
        (F.length("text") - F.length(plain)).cast("long").alias("n_symbols"),
    )
    df = df.select(
        "row", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    starts = F.when(F.size("hashes") >= window, F.sequence(F.lit(1), F.size("hashes") - (window - 1))).otherwise(F.array().cast("array<int>"))
    df = df.withColumn("hashes", F.transform(starts, lambda at: F.xxhash64(F.slice("hashes", at, window))))
    # Only a text with a repeated sequence goes on with them, sorted so that equal ones are neighbours.
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    pairs = F.sort_array(F.transform("hashes", lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
    df = df.withColumn("pairs", F.when(repeats, pairs)).drop("hashes")
    equal = lambda pair, k: F.coalesce(F.get("pairs", k)["value"] == pair["value"], F.lit(False))
    places = F.filter("pairs", lambda pair, k: equal(pair, k - 1) | equal(pair, k + 1))
    df = df.withColumn("places", F.sort_array(F.transform(places, lambda pair: pair["at"]))).drop("pairs")
    fresh = F.transform("places", lambda at, k: F.least(F.lit(window), F.coalesce(F.get("places", k + 1) - at, F.lit(window))))
    covered = F.aggregate(fresh, F.lit(0), lambda total, words: total + words)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("places")


def base_failed(least_words: int = 20, most_repeated: int = 30) -> Column:
    """Whether a text is too short or has over ``most_repeated`` percent of its words repeated."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def with_features(stats: DataFrame, group_by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``stats`` with ``base_failed``, the features, and the group as text, in which null is a value of its own."""
    group = F.to_json(F.struct(*(F.col(f"row.`{name}`").alias(name) for name in group_by)))
    features = {name: F.coalesce(F.expr(f"try_divide({share}, {of})"), F.lit(0.0)) for name, (share, of, _) in FEATURES.items()}
    logs = {name: F.log(1 + features[name]) for name in ("word_length", "symbols")}
    return stats.withColumns({"group": group, "base_failed": base_failed(), **features, **logs})


def fit_groups(features: DataFrame, share: float = 0.5, steps: int = 4) -> DataFrame:
    """Minimum-covariance-determinant estimates of each group: ``group``, centre and scatter.

    The search starts from the medians with absolute deviations and from the means with
    variances. Each concentration step re-estimates a group from the ``share`` of its rows
    nearest to the estimate so far, which never raises the determinant; of the two results
    the one with the lower determinant is returned. Only aggregates per group leave the
    tasks, so the size of a group doesn't matter.
    """
    names = list(FEATURES)
    mean = features.groupBy("group").agg(*_moments(names)).withColumn("start", F.lit("mean"))
    middle = features.groupBy("group").agg(*(F.percentile_approx(n, 0.5).alias(f"{n}_mid") for n in names))
    apart = features.join(middle, "group").groupBy("group").agg(
        *(F.first(f"{n}_mid").alias(f"m_{n}") for n in names),
        *(F.pow(1.4826 * F.percentile_approx(F.abs(F.col(n) - F.col(f"{n}_mid")), 0.5), 2).alias(f"c_{n}_{n}") for n in names),
        *(F.lit(0.0).alias(f"c_{a}_{b}") for a, b in combinations_with_replacement(names, 2) if a != b),
    )
    fits = _factored(mean.unionByName(apart.withColumn("start", F.lit("median")))).checkpoint()
    for _ in range(steps):
        near = with_distance(features, fits).select("group", "start", "distance", *names)
        limits = near.groupBy("group", "start").agg(F.percentile_approx("distance", share).alias("limit"))
        nearest = near.join(limits, ["group", "start"]).where("distance <= limit")
        fits = _factored(nearest.groupBy("group", "start").agg(*_moments(names))).checkpoint()
    spread = with_distance(features, fits).groupBy("group", "start").agg(F.percentile_approx("distance", 0.5).alias("middle"))
    best = fits.join(spread, ["group", "start"])
    row = F.struct(*(F.col(name) for name in best.columns if name != "group"))
    return best.groupBy("group").agg(F.min_by(row, F.struct("determinant", "start")).alias("fit")).select("group", "fit.*")


def _moments(names: list[str]) -> list[Column]:
    pairs = combinations_with_replacement(names, 2)
    return [F.avg(n).alias(f"m_{n}") for n in names] + [F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs]


def _factored(fits: DataFrame) -> DataFrame:
    """``fits`` with the Cholesky factor of each scatter, to whose diagonal the granted spread is added."""
    names = list(FEATURES)
    for j, b in enumerate(names):
        known = lambda a: sum((F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}") for k in names[:j]), F.lit(0.0))
        fits = fits.withColumn(f"l_{b}_{b}", F.sqrt(F.col(f"c_{b}_{b}") + FEATURES[b][2] ** 2 - known(b)))
        fits = fits.withColumns({f"l_{a}_{b}": (F.col(f"c_{b}_{a}") - known(a)) / F.col(f"l_{b}_{b}") for a in names[j + 1 :]})
    determinant = F.lit(1.0)
    for name in names:
        determinant = determinant * F.col(f"l_{name}_{name}")
    return fits.withColumn("determinant", determinant).drop(*(c for c in fits.columns if c.startswith("c_")))


def with_distance(features: DataFrame, fits: DataFrame, how: str = "inner") -> DataFrame:
    """``features`` with the squared Mahalanobis ``distance`` from their group's estimates."""
    names, df = list(FEATURES), features.join(fits, "group", how)
    for j, a in enumerate(names):
        known = sum((F.col(f"l_{a}_{k}") * F.col(f"z_{k}") for k in names[:j]), F.lit(0.0))
        df = df.withColumn(f"z_{a}", (F.col(a) - F.col(f"m_{a}") - known) / F.col(f"l_{a}_{a}"))
    return df.withColumn("distance", sum((F.col(f"z_{a}") * F.col(f"z_{a}") for a in names), F.lit(0.0)))


def judged(features: DataFrame, fits: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """``features`` with ``kept``: false if a fixed limit fails or the text is an outlier of its group.

    Distances are scaled down in a group whose middle lies further out than its estimates say.
    """
    # One comparison, so that no part of it is pushed below the costly statistics and repeats them.
    distance = F.when(F.col("base_failed"), float("inf")).otherwise(F.coalesce("distance", F.lit(0.0)))
    limit = cutoff * F.greatest(F.lit(1.0), F.col("middle") / MEDIAN)
    return with_distance(features, fits, "left").withColumn("kept", distance <= limit)


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, the statistics, ``base_failed`` and ``kept``.

    ``docs`` has the columns ``text``, ``lang`` and ``source``. A null text has no words and
    fails. Nulls in ``lang`` or ``source`` form groups of their own; ids may repeat or be null.
    """
    stats = with_features(statistics(docs)).withColumn("doc_id", F.col(f"row.`{id_col}`")).drop("row")
    stats = staged(stats, "quality")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged(stats, fit_groups(stats.where("not base_failed"))).select("doc_id", *counts, "base_failed", "kept", "distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with all their columns.

    The estimates are fitted on the statistics alone and stored, so that Spark knows how small they are;
    then each row is judged where it is read, and no text is shuffled. Null and empty texts go.
    """
    features = with_features(statistics(docs))
    fits = fit_groups(staged(features.select("group", "base_failed", *FEATURES), "quality").where("not base_failed"))
    return judged(features, staged(fits, "quality-fits")).where("kept").select("row.*")
