"""General table operators: casts, code filters, recodes, rule labels, bins,
joins to lookups, grouped measures, distinct and dense counts, slicing.

They are thin compositions of Spark expressions with the edge cases the
jobs need decided once (NULL handling, tie-breaks, guarded casts), so the
same rule is applied the same way everywhere.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.sampling import hash_uniform


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Guarded bulk cast in one projection: absent columns are skipped, bad values become NULL."""
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def keep_valid_codes(df: DataFrame, col: str, width: int | None = None, between: tuple[int, int] | None = None,
                     exclude: Sequence[int] = ()) -> DataFrame:
    """Keep all-digit codes of a given width, or whose value lies in a range less exclusions."""
    c = F.col(col)
    cond = c.rlike(rf"^[0-9]{{{width}}}$") if width else c.rlike(r"^[0-9]+$")
    if between:
        v = c.try_cast("bigint")
        cond = cond & v.between(*between)
        if exclude:
            cond = cond & ~v.isin(*exclude)
    return df.where(F.coalesce(cond, F.lit(False)))


def label_periods(ts: Column, periods: Sequence[tuple[str, str, str]]) -> Column:
    """Name of the period holding ``ts``: the first is [start, end], later ones (start, end]."""
    out = None
    for i, (name, start, end) in enumerate(periods):
        lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
        cond = ((ts >= lo) if i == 0 else (ts > lo)) & (ts <= hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def flag_members(col: str, sets: Mapping[str, Sequence]) -> list[Column]:
    """One 0/1 column per named value set; NULL and unlisted values give 0."""
    return [F.when(F.col(col).isin(*vals), 1).otherwise(0).alias(name) for name, vals in sets.items()]


def recode(c: Column, mapping: Mapping, blank: str | None = None) -> Column:
    """Many-to-one replacement; unlisted values pass through; blank (or NULL) becomes ``blank`` if given."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    out = F.coalesce(F.try_element_at(m, c), c)
    if blank is not None:
        out = F.when(c.isNull() | (F.trim(c) == ""), F.lit(blank)).otherwise(out)
    return out


def classify_by_rules(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """First matching rule wins; a NULL condition does not match."""
    out = None
    for cond, label in rules:
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) if out is None else \
            out.when(F.coalesce(cond, F.lit(False)), F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def bin_values(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Left-closed labelled bins with an open top; values below the first edge give NULL."""
    out = None
    for i, (lo, label) in enumerate(zip(edges, labels)):
        hi = edges[i + 1] if i + 1 < len(edges) else None
        cond = (c >= lo) if hi is None else ((c >= lo) & (c < hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def scan_rows(df: DataFrame, equals: Mapping[str, str] | None = None, contains: Mapping[str, str] | None = None,
              keep_missing: bool = False) -> DataFrame:
    """Wide-table scan: exact matches and case-insensitive substring matches on columns.

    With ``keep_missing`` a row lacking the tested value (NULL) passes, as a
    wide-column store's value filter does.
    """
    cond = F.lit(True)
    for col, v in (equals or {}).items():
        cond = cond & (F.col(col) == v)
    for col, v in (contains or {}).items():
        hit = F.lower(F.col(col)).contains(v.lower())
        cond = cond & (F.coalesce(hit, F.lit(True)) if keep_missing else F.coalesce(hit, F.lit(False)))
    return df.where(cond)


def scan_cells(df: DataFrame, key: str, fields: Sequence[str], contains: str) -> DataFrame:
    """Within the rows given, only the (key, field, value) cells whose text contains ``contains``."""
    cells = df.select(key, F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value"))
                                               for f in fields])).alias("c"))
    return cells.select(key, "c.field", "c.value").where(F.lower(F.col("value")).contains(contains.lower()))


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str | None = None) -> DataFrame:
    """Bernoulli sample without replacement; keyed by a hash when ``key`` is given (reproducible)."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(hash_uniform([key], seed) < fraction)


def sample_by_key(df: DataFrame, strata: str, fractions: Mapping, seed: int, key: str | None = None,
                  replace: bool = False, default: float = 0.0) -> DataFrame:
    """A sampling rate per stratum; with replacement each row gets a Poisson number of copies."""
    from strata.operators.sampling import poisson_count
    rate = F.coalesce(F.create_map(*[F.lit(x) for kv in fractions.items() for x in kv])[F.col(strata)],
                      F.lit(default))
    u = hash_uniform([key], seed) if key else F.rand(seed)
    if not replace:
        return df.where(u < rate)
    copies = poisson_count(rate, u)
    return df.withColumn("_copies", copies).where(F.col("_copies") > 0).select(
        "*", F.explode(F.array_repeat(F.lit(1), F.col("_copies"))).alias("_c")).drop("_c", "_copies")


def enrich(df: DataFrame, dim: DataFrame, left_on: str, right_on: str, how: str = "inner") -> DataFrame:
    """Equi-join to a lookup keeping one key column; adaptive execution picks the join from measured sizes."""
    d = dim.withColumnRenamed(right_on, "_dim_key")
    out = df.join(d, df[left_on] == d["_dim_key"], how)
    return out.drop("_dim_key")


def join_on_period(df: DataFrame, series: DataFrame, ts: str, series_ts: str, value: str,
                   name: str = "period_mean") -> DataFrame:
    """Average an outside series per ISO (week-year, week) and inner-join it on both keys."""
    def keys(c):
        return [F.extract(F.lit("YEAROFWEEK"), F.col(c)).cast("int").alias("_iy"),
                F.weekofyear(c).cast("int").alias("_iw")]
    s = series.groupBy(*keys(series_ts)).agg(F.avg(value).alias(name))
    return df.select("*", *keys(ts)).join(s, ["_iy", "_iw"]).drop("_iy", "_iw")


def exclude_seen(df: DataFrame, seen: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with no match in ``seen`` (anti join; NULL keys never match)."""
    return df.join(seen.select(*on).distinct(), list(on), "left_anti")


def zip_rows(left: DataFrame, right: DataFrame, left_order: Sequence[Column], right_order: Sequence[Column]) -> DataFrame:
    """Pair two equally long tables by position in their orders (global numbering, then equi-join).

    Reading the result fails if one table is longer.
    """
    from strata.operators.series import global_row_number
    a = global_row_number(left, left_order, "_pos")
    b = global_row_number(right, right_order, "_pos")
    both = a.withColumn("_a", F.lit(True)).join(b.withColumn("_b", F.lit(True)), "_pos", "full")
    alone = F.col("_a").isNull() | F.col("_b").isNull()
    checked = F.when(alone, F.raise_error(F.lit("the tables differ in length"))).otherwise(F.lit(True)).cast("boolean")
    return both.where(checked).drop("_pos", "_a", "_b")


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "rows") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def aggregate_by(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Sequence[str]]) -> DataFrame:
    """Grouped measures: {column: ['sum', 'count', 'avg', 'min', 'max']} named '<fn>_<column>'."""
    fns = {"sum": F.sum, "count": F.count, "avg": F.avg, "min": F.min, "max": F.max}
    return df.groupBy(*keys).agg(*[fns[f](c).alias(f"{f}_{c}") for c, fs in measures.items() for f in fs])


def conditional_counts(df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column],
                       total: str | None = None) -> DataFrame:
    """Rows meeting each condition per group (0 when none), and optionally their sum."""
    out = df.groupBy(*keys).agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in conditions.items()])
    if total:
        out = out.withColumn(total, sum((F.col(n) for n in conditions), F.lit(0)))
    return out


def distinct_counts(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Exact distinct non-NULL values of several columns per group."""
    return df.groupBy(*keys).agg(*[F.count_distinct(c).alias(f"distinct_{c}") for c in cols])


def summarize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Whole-table count, sum, max, mean, population variance and deviation per column, one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [F.sum(c).alias(f"sum_{c}"), F.max(c).alias(f"max_{c}"), F.avg(c).alias(f"mean_{c}"),
                 F.var_pop(c).alias(f"var_pop_{c}"), F.stddev_pop(c).alias(f"stddev_pop_{c}")]
    return df.agg(*aggs)


def arg_max(df: DataFrame, value: str, by: Column, order: Column) -> DataFrame:
    """The value with the largest measure; ties go to the later row in ``order``."""
    best = df.agg(F.max(F.struct(by.alias("m"), order.alias("o"), F.col(value).alias("v"))).alias("b"))
    return best.select(F.col("b.v").alias(value), F.col("b.m").alias("measure"))


def collect_by(df: DataFrame, keys: Sequence[str], value: str, order: str | None = None) -> DataFrame:
    """Sorted list of values per key (by ``order`` when given, else by value)."""
    if order:
        lst = F.transform(F.array_sort(F.collect_list(F.struct(order, value))), lambda s: s[value])
    else:
        lst = F.array_sort(F.collect_list(value))
    return df.groupBy(*keys).agg(lst.alias("values"))


def token_counts(df: DataFrame, text: str, unit: str = "word") -> DataFrame:
    """Word counts (split on one space, case kept) or lower-cased character counts."""
    if unit == "word":
        tokens = F.explode(F.split(F.col(text), " "))
    else:
        tokens = F.explode(F.split(F.lower(F.col(text)), ""))
    return df.select(tokens.alias("token")).where(F.col("token") != "").groupBy("token").agg(
        F.count(F.lit(1)).alias("rows"))


def dense_counts(df: DataFrame, entity: str, period: str) -> DataFrame:
    """Counts for every observed entity and period, zeros included, as one array per entity.

    Periods are few (calendar-sized); each entity keeps one array, so no
    entity x period product is materialised as rows.
    """
    from strata.operators.stats import dense_series
    counts = df.groupBy(entity, period).agg(F.count(F.lit(1)).alias("n"))
    return dense_series(counts, entity, period, "n")


def feature_ranges(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Min, max and midpoint per feature (an absent feature is an error)."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"features not in table: {missing}")
    wide = df.agg(*[F.min(c).alias(f"min_{c}") for c in cols], *[F.max(c).alias(f"max_{c}") for c in cols])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"min_{c}").cast("double").alias("min"),
                              F.col(f"max_{c}").cast("double").alias("max")) for c in cols])
    return wide.select(F.inline(rows)).withColumn("midpoint", (F.col("min") + F.col("max")) / 2)


def slice_rows(df: DataFrame, order: Sequence[Column], n: int, offset: int = 0) -> DataFrame:
    """Rows ``offset + 1 .. offset + n`` in a total order (a top-k, not a full sort when offset is 0)."""
    return df.orderBy(*order).offset(offset).limit(n) if offset else df.orderBy(*order).limit(n)


def union_all(frames: Sequence[DataFrame], label: str | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Stack tables by column name, keeping duplicates; optionally tag each row with its source."""
    out = None
    for i, df in enumerate(frames):
        if label:
            df = df.withColumn(label, F.lit(names[i] if names else i))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def global_order_index(df: DataFrame, order: Sequence[Column], name: str = "row_index") -> DataFrame:
    """0-based consecutive index in a total order (see ``series.global_row_number``)."""
    from strata.operators.series import global_row_number
    return global_row_number(df, order, name).withColumn(name, F.col(name) - 1)


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def derive_features(df: DataFrame, spec: Mapping[str, tuple]) -> DataFrame:
    """Add derived numeric features in one projection.

    ``spec`` maps a new column to ``("log", a)``, ``("sqrt", a)``,
    ``("product", a, b)``, ``("range", hi, lo)`` or
    ``("norm_range", hi, lo, mean)`` = (hi - lo) / mean. The log of a
    non-positive value and a zero denominator give NULL instead of an error.
    """
    def build(op, *cols):
        c = [F.col(x) for x in cols]
        if op == "log":
            return F.when(c[0] > 0, F.log(c[0]))
        if op == "sqrt":
            return F.when(c[0] >= 0, F.sqrt(c[0]))
        if op == "product":
            return c[0] * c[1]
        if op == "range":
            return c[0] - c[1]
        if op == "norm_range":
            return F.try_divide(c[0] - c[1], c[2])
        raise ValueError(f"unknown feature op {op!r}")
    return df.withColumns({name: build(*args) for name, args in spec.items()})
