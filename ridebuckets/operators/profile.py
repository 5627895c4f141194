"""The bucket profile: one general operator behind every share report.

For each group (a day, or a zone and a day, or an hour ...) and each
passenger-count bucket it yields

* ``n_b``  -- the bucket's rows,
* a share ``pct(n_b, N)`` where ``N`` is the sum of ``n_b`` over all
  buckets (or, as an option, the sum of the counts themselves),
* optionally the bucket's highest and lowest amount.

Two execution forms give the same columns:

* direct: one aggregation of conditional aggregates over the rows
  (``count_if`` and ``max``/``min`` of ``when`` per bucket), combined
  map-side, so one shuffle of one row per key and task;
* long: group the rows by key and category first -- three plain
  aggregates per row -- then spread those few rows into bucket columns.

For the six fixed buckets both cost the same per row (measured on 9
million trips), so the direct form wins by its single shuffle. Its work
per row grows with the number of buckets, and very wide aggregations
leave whole-stage code generation, so reports with many buckets use the
long form, whose cost per row does not depend on the bucket count.
Either way a hot key cannot skew the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridebuckets.functions.buckets import FIXED_BUCKETS, Bucket, check_bucket_cap
from ridebuckets.functions.shares import cast_decimal, pct, percent_of_total, row_total
from ridebuckets.sources.scratch import can_materialise

EXTREMES = (None, "true", "summed")

# Profiles with at most this many buckets aggregate in one pass.
DIRECT_BUCKET_LIMIT = 8


@dataclass(frozen=True)
class ProfileSpec:
    """How a report turns bucket counts into columns.

    buckets        which counts form which bucket.
    extremes       None (shares only), "true" (highest and lowest amount of
                   the bucket) or "summed" (per bucket, the sum over its
                   distinct counts of each count's extreme, NULL as 0).
    empty_extreme  "null" or "zero": what an extreme is with no amount.
    divisor        "trips" (N) or "category_sum" (passengers carried).
    null_bucket    "count" (its trips) or "sentinel" (-1 if the group has
                   any NULL count, else 0, and N includes that value).
    share_type     "double" (rounded to 2 places) or "decimal" (6,2).
    share_prefix   prefix of the share column names.
    """

    buckets: tuple[Bucket, ...] = FIXED_BUCKETS
    extremes: str | None = None
    empty_extreme: str = "null"
    divisor: str = "trips"
    null_bucket: str = "count"
    share_type: str = "double"
    share_prefix: str = "percentage_"
    extreme_prefixes: tuple[str, str] = field(default=("maxP", "minP"))

    def __post_init__(self):
        if self.extremes not in EXTREMES:
            raise ValueError(f"extremes must be one of {EXTREMES}")
        if self.empty_extreme not in ("null", "zero"):
            raise ValueError("empty_extreme must be 'null' or 'zero'")
        if self.divisor not in ("trips", "category_sum"):
            raise ValueError("divisor must be 'trips' or 'category_sum'")
        if self.null_bucket not in ("count", "sentinel"):
            raise ValueError("null_bucket must be 'count' or 'sentinel'")
        if self.share_type not in ("double", "decimal"):
            raise ValueError("share_type must be 'double' or 'decimal'")
        if not self.buckets:
            raise ValueError("a profile needs at least one bucket")

    def column_names(self, keys) -> list[str]:
        names = list(keys)
        mx, mn = self.extreme_prefixes
        for b in self.buckets:
            names.append(self.share_prefix + b.share)
            if self.extremes:
                names += [mx + b.extreme, mn + b.extreme]
        return names


def long_summary(df: DataFrame, keys, category: str, measure: str | None) -> DataFrame:
    """Rows (and extremes) per (keys, category): the first aggregation."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    if measure is not None:
        aggs += [F.max(measure).alias("_mx"), F.min(measure).alias("_mn")]
    return df.groupBy(*keys, category).agg(*aggs)


def _sum_by_count(category: Column, x: Column) -> Column:
    """Sum doubles in the order of their counts, so the result does not depend on partitioning.

    Only a handful of values meet here, one per distinct count of a bucket.
    """
    values = F.array_sort(F.collect_list(F.when(x.isNotNull(), F.struct(category.alias("c"), x.alias("x")))))
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v["x"])


def spread_buckets(
    summary: DataFrame,
    keys,
    category: str,
    buckets,
    extremes: str | None,
    with_category_sum: bool = False,
    with_max_category: bool = False,
) -> DataFrame:
    """Turn the long summary into one row per key with per-bucket columns.

    Output columns: keys, ``_n{i}`` (bigint, 0 when empty), and with
    extremes ``_mx{i}``/``_mn{i}`` (NULL when empty), plus ``_catsum`` and
    ``_maxcat`` on request. Summed extremes add each distinct count's
    extreme as doubles, in count order, a NULL extreme counting as 0.
    """
    c = F.col(category)
    aggs: list[Column] = []
    for i, b in enumerate(buckets):
        p = b.predicate(c)
        aggs.append(F.coalesce(F.sum(F.when(p, F.col("_n"))), F.lit(0)).cast("bigint").alias(f"_n{i}"))
        if extremes == "true":
            aggs.append(F.max(F.when(p, F.col("_mx"))).alias(f"_mx{i}"))
            aggs.append(F.min(F.when(p, F.col("_mn"))).alias(f"_mn{i}"))
        elif extremes == "summed":
            aggs.append(_sum_by_count(c, F.when(p, F.coalesce(F.col("_mx"), F.lit(0.0)))).alias(f"_mx{i}"))
            aggs.append(_sum_by_count(c, F.when(p, F.coalesce(F.col("_mn"), F.lit(0.0)))).alias(f"_mn{i}"))
    if with_category_sum:
        aggs.append(F.sum(c * F.col("_n")).alias("_catsum"))
    if with_max_category:
        aggs.append(F.max(c).alias("_maxcat"))
    return summary.groupBy(*keys).agg(*aggs)


def spread_rows(
    df: DataFrame,
    keys,
    category: str,
    measure: str | None,
    buckets,
    extremes: str | None,
    with_category_sum: bool = False,
    with_max_category: bool = False,
) -> DataFrame:
    """The same columns as :func:`spread_buckets`, in one pass over raw rows.

    Conditional aggregates over the rows themselves: one aggregation
    instead of two, which is what a streaming query allows. Summed
    extremes need the per-count extremes first and are not available here.
    """
    if extremes == "summed":
        raise ValueError("summed extremes need the long summary; use spread_buckets")
    c = F.col(category)
    aggs: list[Column] = []
    for i, b in enumerate(buckets):
        p = b.predicate(c)
        aggs.append(F.count_if(p).alias(f"_n{i}"))
        if extremes == "true":
            aggs.append(F.max(F.when(p, F.col(measure))).alias(f"_mx{i}"))
            aggs.append(F.min(F.when(p, F.col(measure))).alias(f"_mn{i}"))
    if with_category_sum:
        aggs.append(F.sum(c).alias("_catsum"))
    if with_max_category:
        aggs.append(F.max(c).alias("_maxcat"))
    return df.groupBy(*keys).agg(*aggs)


def shape_profile(spread: DataFrame, keys, spec: ProfileSpec) -> DataFrame:
    """Final projection: shares and extremes under the report's names."""
    counts = []
    for i, b in enumerate(spec.buckets):
        n = F.col(f"_n{i}")
        if b.is_null and spec.null_bucket == "sentinel":
            n = F.when(n > 0, F.lit(-1)).otherwise(F.lit(0)).cast("bigint")
        counts.append(n)
    total = row_total(counts) if spec.divisor == "trips" else F.col("_catsum")
    mx_prefix, mn_prefix = spec.extreme_prefixes
    out: list[Column] = [F.col(k) for k in keys]
    for i, b in enumerate(spec.buckets):
        if spec.share_type == "double":
            share = pct(counts[i], total)
        else:
            share = cast_decimal(percent_of_total(counts[i], total))
        out.append(share.alias(spec.share_prefix + b.share))
        if spec.extremes:
            mx, mn = F.col(f"_mx{i}"), F.col(f"_mn{i}")
            if spec.empty_extreme == "zero":
                mx, mn = F.coalesce(mx, F.lit(0.0)), F.coalesce(mn, F.lit(0.0))
            out += [mx.alias(mx_prefix + b.extreme), mn.alias(mn_prefix + b.extreme)]
    return spread.select(*out)


def bucket_profile(
    df: DataFrame,
    keys,
    spec: ProfileSpec,
    category: str = "passenger_count",
    measure: str = "total_amount",
    max_allowed: int | None = None,
    strategy: str = "auto",
) -> DataFrame:
    """Per key, each bucket's share (and extremes) as one wide row.

    ``df`` must already hold the key columns (e.g. the pickup ``date``).
    With ``max_allowed``, a group holding a count above it fails the job
    with an error naming the limit and the count found; the check rides in
    the same aggregation, so it costs no extra scan.

    ``strategy`` is "long" (aggregate by key and category, then spread the
    few resulting rows), "direct" (one pass of conditional aggregates, as
    streaming queries need) or "auto": direct for up to
    ``DIRECT_BUCKET_LIMIT`` buckets, long for more, and long for summed
    extremes, which need each count's extremes first.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if strategy == "auto":
        few = len(spec.buckets) <= DIRECT_BUCKET_LIMIT
        strategy = "direct" if (few and spec.extremes != "summed") else "long"
    extra = dict(with_category_sum=spec.divisor == "category_sum", with_max_category=max_allowed is not None)
    if strategy == "direct" and spec.extremes != "summed":
        spread = spread_rows(df, keys, category, measure, spec.buckets, spec.extremes, **extra)
    elif strategy in ("long", "direct"):
        summary = long_summary(df, keys, category, measure if spec.extremes else None)
        spread = spread_buckets(summary, keys, category, spec.buckets, spec.extremes, **extra)
    else:
        raise ValueError("strategy must be 'long' or 'direct'")
    if max_allowed is not None:
        spread = fail_above(spread, category, max_allowed)
    return shape_profile(spread, keys, spec)


def fail_above(spread: DataFrame, category: str, max_allowed: int) -> DataFrame:
    """Fail the job if the largest count (the highest ``_maxcat``) exceeds ``max_allowed``.

    The check rides on the finished aggregation, a row per key, so it costs
    no scan; the error names the limit and the largest count found.
    """
    largest = F.max("_maxcat").over(Window.partitionBy(F.lit(0)))
    found = F.concat(F.lit(f"{category} above the largest bucket {max_allowed}: found "), F.col("_largest").cast("string"))
    within = F.when(F.col("_largest") > F.lit(max_allowed), F.raise_error(found)).otherwise(F.lit(True))
    return spread.withColumn("_largest", largest).filter(within)


def bucket_profile_long(
    df: DataFrame,
    keys,
    category: str = "passenger_count",
    measure: str = "total_amount",
    cap: int = 100,
    bucket_name: str = "bucket",
    max_count: int | None = None,
) -> DataFrame:
    """One row per (key, bucket) over the NULL bucket and counts ``0..M``.

    ``M`` is the largest count in ``df`` unless given; it is read from the
    materialised long summary (see :func:`summary_and_width`), so the rows
    are scanned once. Buckets without rows appear with ``trips`` 0 and NULL
    extremes; a NULL or negative ``M`` leaves only the NULL bucket. More
    than ``cap`` buckets fail with an error naming the cap.

    Every key's buckets are laid out as a grid row per bucket and merged
    with the summary rows by one aggregation on (key, bucket), whose groups
    hold at most two rows each: no join, and the output width never
    depends on the data.

    Columns: keys, bucket (int, NULL for unknown), trips, share,
    max_amount, min_amount.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    summary, m = summary_and_width(df, keys, category, measure, max_count)
    check_bucket_cap(m, cap)
    values = [None] if m is None or m < 0 else [None, *range(m + 1)]
    c = F.col(category)
    counted = c.isNull() | (c >= F.lit(0))
    amount_type = summary.schema["_mx"].dataType
    days = summary.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(counted, F.col("_n"))), F.lit(0)).cast("bigint").alias("_total")
    )
    grid = days.select(
        *keys,
        F.explode(F.array(*[F.lit(v).cast("int") for v in values])).alias(bucket_name),
        F.lit(0).cast("bigint").alias("_n"),
        F.lit(None).cast(amount_type).alias("_mx"),
        F.lit(None).cast(amount_type).alias("_mn"),
        "_total",
    )
    seen = summary.filter(counted).select(
        *keys,
        c.cast("int").alias(bucket_name),
        F.col("_n").cast("bigint").alias("_n"),
        "_mx",
        "_mn",
        F.lit(None).cast("bigint").alias("_total"),
    )
    merged = grid.unionByName(seen).groupBy(*keys, bucket_name).agg(
        F.sum("_n").alias("trips"),
        F.max("_mx").alias("max_amount"),
        F.min("_mn").alias("min_amount"),
        F.max("_total").alias("_total"),
    )
    return merged.select(
        *keys,
        bucket_name,
        F.col("trips").cast("bigint").alias("trips"),
        pct(F.col("trips"), F.col("_total")).alias("share"),
        "max_amount",
        "min_amount",
    )


def summary_and_width(
    df: DataFrame, keys, category: str, measure: str | None, max_count: int | None
) -> tuple[DataFrame, int | None]:
    """The long summary of ``df`` and the largest count ``M`` of its buckets.

    When the caller does not fix ``M``, it is read from the long summary --
    one row per (key, count), a few hundred rows for a month of days --
    which is computed once and written to the session's shared checkpoint
    folder. The rows are therefore scanned once: the width of a report
    comes from the small summary, and its wide row is spread from it too.
    Without a checkpoint folder the summary is recomputed for the width,
    which costs a second scan.
    """
    from ridebuckets.operators.grouping import largest_count

    summary = long_summary(df, keys, category, measure)
    if max_count is None:
        if can_materialise(df.sparkSession):
            summary = summary.checkpoint(eager=True)
        max_count = largest_count(summary, category)
    return summary, max_count


def dynamic_profile(
    df: DataFrame,
    keys,
    spec_for,
    category: str = "passenger_count",
    measure: str = "total_amount",
    max_count: int | None = None,
    cap: int = 100,
) -> DataFrame:
    """A profile whose buckets are NULL and every count ``0..M``.

    ``spec_for(M)`` gives the :class:`ProfileSpec` for a largest count
    ``M``; see :func:`summary_and_width` for how ``M`` is found. When the
    caller fixes ``M``, a count above it fails the job rather than falling
    silently outside every bucket.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    fixed = max_count is not None
    summary, max_count = summary_and_width(df, keys, category, measure, max_count)
    spec = spec_for(max_count)
    spread = spread_buckets(
        summary,
        keys,
        category,
        spec.buckets,
        spec.extremes,
        with_category_sum=spec.divisor == "category_sum",
        with_max_category=fixed,
    )
    if fixed:
        spread = fail_above(spread, category, max_count)
    return shape_profile(spread, keys, spec)
