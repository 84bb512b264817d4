"""Quality rules: fixed bounds first, then robust outliers for each language and source.

Every document gets a vector of transformed text statistics.  For each group of
equal language and source, the minimum-covariance-determinant estimate finds
the half of the documents whose statistics scatter least.  Documents far from
that half, by Mahalanobis distance, are rejected.  Everything runs as DataFrame
expressions, and all groups are estimated together.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.plans.tables import work_dir

SPACES = "\x20\x09-\x0D"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: The statistic vector, and the standard deviation below which a component's scatter is never taken to lie.
VECTOR = {"log_word_length": 0.07, "root_symbols": 0.07, "root_repeats": 0.15}
PAIRS = tuple(combinations_with_replacement(range(len(VECTOR)), 2))
#: What the covariance of the inner half of three normal variables must be multiplied by.
CONSISTENCY = 2.457
#: A normal vector of three components lies beyond this squared distance once in a million times.
FARTHEST = 30.66


def with_repeated_words(counted: DataFrame) -> DataFrame:
    """Add n_repeat_words: how many of ``_words`` stand in a three-word window that is found twice or more.

    Each array has a column of its own, so that it is made once for each text.
    Most texts repeat no window and need no sorting.
    """
    first = F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0)))
    windows = F.transform(first, lambda x, i: F.xxhash64(x, F.col("_words")[i + 1], F.col("_words")[i + 2]))
    placed = F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    before = F.concat(F.array(F.struct(F.lit(None).cast("long").alias("x"), F.lit(-1).alias("i"))), "_placed")
    near = F.arrays_zip(F.col("_placed").alias("own"), before.alias("before"), F.slice("_placed", 2, F.size("_placed")).alias("after"))
    again = F.filter(near, lambda y: (y["own"]["x"] == y["before"]["x"]) | (y["own"]["x"] == y["after"]["x"]))
    places = F.sort_array(F.transform(again, lambda y: y["own"]["i"]))
    total = lambda state, i: F.struct((state["n"] + F.least(F.lit(3), i + 3 - state["end"])).alias("n"), (i + 3).alias("end"))
    covered = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), total, lambda state: state["n"])
    counted = counted.withColumn("_windows", windows)
    counted = counted.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    return counted.withColumn("n_repeat_words", F.when(F.col("_placed").isNull(), 0).otherwise(covered).cast("long")).drop("_windows", "_placed")


def text_counts(documents: DataFrame) -> DataFrame:
    """``documents`` with the COUNTS columns; a null text has no words, and equal columns are replaced."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    counted = documents.withColumn("_words", F.array_remove(F.split(text, f"[{SPACES}]+"), "")).withColumn("_lines", lines)
    counted = counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })
    return with_repeated_words(counted).drop("_words", "_lines")


def base_failed() -> Column:
    """Too few words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def statistic_vector() -> dict[str, Column]:
    """Length of words, symbols per word and share of repeated words, transformed to be nearer to normal."""
    share = lambda column: F.sqrt(F.col(column) / F.col("n_words"))
    values = F.log(F.col("word_chars") / F.col("n_words")), share("n_symbols"), share("n_repeat_words")
    return {f"_x{i}": F.when(F.col("n_words") > 0, value) for i, value in enumerate(values)}


def squared_distance() -> Column:
    """Mahalanobis distance of _x from the centre _m with covariance _c, by the adjugate of the 3 x 3 matrix."""
    c = lambda i, j: F.col(f"_c{min(i, j)}{max(i, j)}")
    d = [F.col(f"_x{i}") - F.col(f"_m{i}") for i in range(3)]
    cofactor = lambda i, j: c((i + 1) % 3, (j + 1) % 3) * c((i + 2) % 3, (j + 2) % 3) - c((i + 1) % 3, (j + 2) % 3) * c((i + 2) % 3, (j + 1) % 3)
    return reduce(add, (d[i] * d[j] * cofactor(i, j) for i in range(3) for j in range(3))) / determinant()


def determinant() -> Column:
    c = lambda i, j: F.col(f"_c{min(i, j)}{max(i, j)}")
    return (
        c(0, 0) * (c(1, 1) * c(2, 2) - c(1, 2) * c(1, 2))
        - c(0, 1) * (c(0, 1) * c(2, 2) - c(1, 2) * c(0, 2))
        + c(0, 2) * (c(0, 1) * c(1, 2) - c(1, 1) * c(0, 2))
    )


def robust_estimates(vectors: DataFrame, keys: list[str], least: int = 20, steps: int = 5, few: bool = False) -> DataFrame:
    """Centre (_m) and covariance (_c) of the half of each group that scatters least.

    Two estimates start each group: medians with quartile distances, and plain
    means with covariances.  Each step takes the half of the group that is
    nearest to the estimate and estimates anew from it, which never raises the
    determinant.  The one with the smaller determinant wins.  Groups of under
    ``least`` rows have no estimate.  Only one row per group passes from step to
    step, through a table.  With ``few`` groups, these rows are sent to all tasks,
    so that the rows of a large group stay where they are.
    """
    spark, path = vectors.sparkSession, work_dir(vectors.sparkSession, "robust_estimates")
    floors = [floor**2 for floor in VECTOR.values()]
    middle = lambda i, p: F.percentile_approx(f"_x{i}", F.lit(p), F.lit(1000))
    means = {f"_m{i}": F.avg(f"_x{i}") for i in range(3)}
    spread = {f"_c{i}{j}": F.covar_pop(f"_x{i}", f"_x{j}") + F.lit(floors[i] if i == j else 0.0) for i, j in PAIRS}
    medians = {f"_m{i}": middle(i, 0.5) for i in range(3)}
    quartiles = {f"_c{i}{j}": F.pow((middle(i, 0.75) - middle(i, 0.25)) / 1.349, 2) + floors[i] if i == j else F.lit(0.0) for i, j in PAIRS}

    spread_out = F.broadcast if few else lambda rows: rows

    def estimate(columns: dict[str, Column], start: int) -> Column:
        return F.struct(F.lit(start).alias("_start"), *(value.alias(name) for name, value in columns.items()))

    first = vectors.groupBy(keys).agg(F.count("*").alias("_n"), F.array(estimate(medians | quartiles, 0), estimate(means | spread, 1)).alias("_both"))
    first.where(F.col("_n") >= least).select(*keys, F.inline("_both")).write.parquet(f"{path}/0")
    for step in range(1, steps + 1):
        before = spark.read.parquet(f"{path}/{step - 1}")
        measured = vectors.join(spread_out(before), keys).select(*keys, "_start", "_x0", "_x1", "_x2", squared_distance().alias("_d"))
        half = measured.groupBy(*keys, "_start").agg(F.percentile_approx("_d", F.lit(0.5), F.lit(1000)).alias("_half"))
        inner = measured.join(spread_out(half), [*keys, "_start"]).where("_d <= _half")
        inner.groupBy(*keys, "_start").agg(*(value.alias(name) for name, value in (means | spread).items())).write.parquet(f"{path}/{step}")
    names = [*means, *spread]
    best = F.min_by(F.struct(*names), F.struct(determinant(), "_start"))
    return spark.read.parquet(f"{path}/{steps}").groupBy(keys).agg(best.alias("_best")).select(*keys, "_best.*")


def group_estimates(vectors: DataFrame) -> DataFrame:
    """An estimate for each _lang and _source; small groups have that of their language, or else that of all rows.

    Only under as many rows in all as an estimate needs, there is none.
    """
    keys = ["_lang", "_source"]
    estimates = robust_estimates(vectors, keys)
    lacking = vectors.select(keys).distinct().join(estimates, keys, "left_anti").withColumn("_all", F.lit(0))
    vectors = vectors.withColumn("_all", F.lit(0))
    for wider in ("_lang", "_all"):
        if lacking.isEmpty():
            break
        concerned = vectors.join(F.broadcast(lacking.select(wider).distinct()), wider, "left_semi")
        found = robust_estimates(concerned, [wider], few=True)
        estimates = estimates.unionByName(lacking.join(found, wider).select(estimates.columns))
        lacking = lacking.join(found, wider, "left_anti")
    return estimates


def judge_quality(documents: DataFrame, keep_text: bool = True) -> DataFrame:
    """``documents`` with the COUNTS columns, base_failed and kept.

    A document that fails the fixed bounds is rejected, and so is one whose
    statistics lie far from those of its language and source.  Null languages and
    sources are groups of their own.  Groups too small for an estimate are held
    against their language, or else against all documents.  Each row is judged by itself, also if ids repeat.
    A document column that has a new column's name is replaced.
    """
    spark, path = documents.sparkSession, work_dir(documents.sparkSession, "quality")
    keys = {f"_{name}": F.coalesce(F.col(name).cast("string"), F.lit("\0")) for name in ("lang", "source")}
    new = [*COUNTS, "base_failed", "kept"]
    others = [name for name in documents.columns if name.lower() not in {"text", *new}]
    # One column holds the others, so that these can have any names.
    packed = documents.select("text", F.struct(*(F.col(f"`{name}`") for name in others)).alias("_row"), *(value.alias(name) for name, value in keys.items()))
    counted = text_counts(packed).withColumn("base_failed", base_failed()).withColumns(statistic_vector())
    (counted if keep_text else counted.drop("text")).write.parquet(path)
    table = spark.read.parquet(path)
    estimates = group_estimates(table.where(~F.col("base_failed")).select(*keys, "_x0", "_x1", "_x2"))
    near = F.coalesce(squared_distance() <= FARTHEST * CONSISTENCY, F.lit(True))
    judged = table.join(estimates, [*keys], "left").withColumn("kept", ~F.col("base_failed") & near)
    told = [name for name in documents.columns if name in others or name == "text" and keep_text]
    return judged.select(*((F.col("text") if name == "text" else F.col("_row")[name]).alias(name) for name in told), *new)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document, whether it fails the fixed bounds, and whether it is kept."""
    judged = judge_quality(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source"), keep_text=False)
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")
