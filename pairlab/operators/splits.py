"""Exact, repeatable data splits: hold-out, train/validation/test, k-fold,
group-aware and stratified variants, and the multi-scheme split plan.

Membership is random by seed (a seeded MD5 order, see ``ranking``), sizes
are exact, and nothing depends on partitioning.  Sizes are computed in
decimal arithmetic: ``ceil(0.1 * n)`` is taken on decimals, not doubles.
Row counts enter as scalar subqueries, so each split is one lazy plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairlab.operators.ranking import exact_positions, seeded_hash
from pairlab.operators.sorting import sorted_positions

FOLD_SCHEMES = (1, 5, 7, 10, 15, 20)
TEST = -1  # fold number of the test rows
ID_BLOCK = 1 << 16  # ids, and places in the wide layout, handled together


def row_count(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar-subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def split_size(size: float, n: Column) -> Column:
    """Rows to hold out: ``ceil(size * n)`` in decimals, or ``size`` itself
    when it is above 1 (a row count).  Zero or less, or more rows than there
    are, is an error."""
    if size <= 0:
        raise ValueError("split size must be positive")
    if size > 1:
        wanted = F.lit(int(size)).cast("bigint")
        return F.when(wanted <= n, wanted).otherwise(
            F.raise_error(F.concat(F.lit(f"cannot hold out {int(size)} of "), n.cast("string"), F.lit(" rows"))).cast("bigint"))
    return F.ceil(F.lit(Decimal(str(size))) * n.cast("decimal(20,0)")).cast("bigint")


def fold_of(pos: Column, n: Column, k: int | Column) -> Column:
    """Fold of the row at 0-based ``pos`` when ``n`` rows are cut into ``k``
    consecutive folds, the first ``n mod k`` one row larger."""
    k = F.lit(k) if isinstance(k, int) else k
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + F.lit(1))
    return F.when(pos < big, F.floor(pos / (q + F.lit(1)))).otherwise(r + F.floor((pos - big) / q)).cast("int")


def _random_positions(df: DataFrame, seed: int, salt: str, id_col: str, within: Sequence[str] = ()) -> DataFrame:
    hashed = df.withColumn("_h", seeded_hash(seed, salt, F.col(id_col)))
    return exact_positions(hashed, "_h", [F.col(id_col)], within=within).drop("_h")


def holdout_split(df: DataFrame, size: float = 0.2, seed: int = 0, id_col: str = "row_id") -> DataFrame:
    """Exactly ``ceil(size * n)`` random rows get role ``te``, the rest ``tr``."""
    n = row_count(df)
    t = split_size(size, n)
    ranked = _random_positions(df.select(id_col), seed, "holdout", id_col)
    return ranked.select(id_col, F.when(F.col("pos") < t, F.lit("te")).otherwise(F.lit("tr")).alias("role"))


def train_val_test_split(df: DataFrame, val: float = 0.1, test: float = 0.1, seed: int = 0,
                         id_col: str = "row_id") -> DataFrame:
    """``te`` gets ``ceil(test * n)`` random rows, ``vl`` ``ceil(val * n)`` of
    the rest, ``tr`` the remainder; both shares refer to the whole table."""
    n = row_count(df)
    t_te = split_size(test, n)
    t_vl = split_size(val, n)
    ranked = _random_positions(df.select(id_col), seed, "tvt", id_col)
    pos = F.col("pos")
    role = F.when(pos < t_te, F.lit("te")).when(pos < t_te + t_vl, F.lit("vl")).otherwise(F.lit("tr"))
    return ranked.select(id_col, role.alias("role"))


def _check_folds(k: int, n: Column) -> Column:
    return F.when(n < F.lit(k), F.raise_error(F.lit(f"more folds ({k}) than rows")))


def consecutive_folds(df: DataFrame, order: Sequence[Column], k: int = 5) -> DataFrame:
    """``df`` with a ``fold`` column: rows in ``order`` cut into ``k``
    consecutive folds, the first ``n mod k`` one row larger; ``k > n`` fails."""
    if k < 1:
        raise ValueError("k must be positive")
    n = row_count(df)
    ranked = sorted_positions(df, order)
    fold = F.coalesce(_check_folds(k, n), fold_of(F.col("pos"), n, k)).alias("fold")
    return ranked.select(*df.columns, fold)


def kfold_split(df: DataFrame, k: int = 5, id_col: str = "row_id") -> DataFrame:
    """Consecutive folds in ``id_col`` order, without shuffling.  Keeps every
    column of ``df`` and adds ``fold``."""
    return consecutive_folds(df, [F.col(id_col)], k)


def numbered_folds(df: DataFrame, k: int = 5, id_col: str = "row_id") -> DataFrame:
    """The folds of :func:`kfold_split` for ids that are exactly 0..n-1, without
    sorting them.  Columns: id, fold."""
    n = row_count(df)
    return df.select(id_col, F.coalesce(_check_folds(k, n), fold_of(F.col(id_col), n, k)).alias("fold"))


def group_holdout_split(df: DataFrame, group: str = "cell", size: float = 0.2, seed: int = 0,
                        id_col: str = "row_id") -> DataFrame:
    """Exactly ``ceil(size * g)`` random groups have all their rows in ``te``."""
    groups = df.select(group).distinct()
    g = row_count(groups)
    t = split_size(size, g)
    held = _random_positions(groups, seed, "group-holdout", group).where(F.col("pos") < t).select(
        group, F.lit("te").alias("_role"))
    return df.select(id_col, group).join(held, group, "left").select(
        id_col, group, F.coalesce(F.col("_role"), F.lit("tr")).alias("role"))


def _taken(loads: Sequence[int], size: int, groups: int) -> list[int]:
    """How many of ``groups`` groups of ``size`` rows each fold takes, if every
    one goes to the fold with the fewest rows (the first of several)."""
    def below(level: int) -> list[int]:
        return [max(0, -((load - level) // size)) for load in loads]

    low, high = min(loads), max(loads) + size * groups
    while high - low > 1:  # the highest level that all folds can reach
        middle = (low + high) // 2
        low, high = (middle, high) if sum(below(middle)) <= groups else (low, middle)
    taken = below(low)
    following = sorted((load + n * size, fold) for fold, (load, n) in enumerate(zip(loads, taken)))
    for _, fold in following[:groups - sum(taken)]:
        taken[fold] += 1
    return taken


def group_kfold_split(df: DataFrame, group: str = "cell", k: int = 5) -> DataFrame:
    """Whole groups into ``k`` folds, largest group first (ties by name) into
    the fold with the fewest rows so far (ties to the lowest fold).

    Groups of one size ``s`` go, one after the other, to the smallest
    ``(load + j * s, fold)``, so only the loads before each distinct size are
    worked out in sequence; ``n`` rows have fewer than ``sqrt(2 * n)`` sizes.
    The places that each fold takes among all groups follow from the loads,
    and join back by place.  Columns: group, fold, n_rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    counts = df.groupBy(F.col(group).alias("grp")).agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = sorted_positions(counts, [F.desc("n_rows"), F.col("grp").asc_nulls_last()])
    loads, start, steps = [0] * k, 0, []
    for size, groups in ranked.groupBy("n_rows").count().orderBy(F.desc("n_rows")).toLocalIterator():
        taken = _taken(loads, size, groups)
        steps.append((size, start, loads, taken))
        loads, start = [load + size * n for load, n in zip(loads, taken)], start + groups
    plan = df.sparkSession.createDataFrame(steps, "size long, start long, loads array<long>, taken array<long>")
    turns = (plan.select("*", F.posexplode("taken").alias("fold", "n")).where("n > 0")
             .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("j")))
    level = F.get("loads", F.col("fold")) + F.col("j") * F.col("size")

    def earlier(load: Column, other: Column) -> Column:
        """Groups of this size that fold ``other`` takes before this one."""
        gap = level - load
        return F.when(gap < 0, 0).otherwise(F.ceil(gap / F.col("size")) + ((gap % F.col("size") == 0) & (other < F.col("fold"))).cast("bigint"))

    place = F.col("start") + F.aggregate(F.transform("loads", earlier), F.lit(0).cast("bigint"), lambda total, n: total + n)
    return ranked.join(turns.select(place.alias("pos"), "fold"), "pos").select(F.col("grp").alias(group), "fold", "n_rows")


def stratified_holdout_split(df: DataFrame, label: str = "response", size: float = 0.2, seed: int = 0,
                             id_col: str = "row_id") -> DataFrame:
    """Hold out ``t = ceil(size * n)`` rows keeping class shares.

    Class ``c`` gets ``floor(t * n_c / n)``; the remaining rows go one each to
    the classes with the largest remainders, ties at random by seed.
    """
    n = row_count(df)
    t = split_size(size, n)
    classes = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    share = classes.select(
        label, "n_c",
        F.floor(t * F.col("n_c") / n).cast("bigint").alias("base"),
        F.pmod(t * F.col("n_c"), n).alias("rem"),
        seeded_hash(seed, "class-tie", F.col(label)).alias("_tie"),
    )
    missing = t - share.select(F.sum("base")).scalar()
    by_rem = Window.orderBy(F.desc("rem"), "_tie")
    quotas = share.select(
        label, (F.col("base") + F.when(F.row_number().over(by_rem) <= missing, 1).otherwise(0)).alias("quota"))
    ranked = _random_positions(df.select(id_col, label), seed, "stratified", id_col, within=[label])
    return ranked.join(F.broadcast(quotas), label, "left").select(
        id_col, label, F.when(F.col("pos") < F.col("quota"), F.lit("te")).otherwise(F.lit("tr")).alias("role"))


def stratified_kfold_split(df: DataFrame, label: str = "response", k: int = 5, seed: int = 0,
                           id_col: str = "row_id") -> DataFrame:
    """Deal each class's rows over ``k`` folds round-robin in a seeded random
    order, continuing from where the previous class stopped, so fold counts
    within a class differ by at most 1 and fold sizes by at most 1 overall."""
    classes = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    largest = classes.select(F.max("n_c")).scalar()
    offsets = classes.select(
        label,
        F.coalesce(F.sum("n_c").over(Window.orderBy(F.col(label).asc_nulls_first())
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    ranked = _random_positions(df.select(id_col, label), seed, "stratified-k", id_col, within=[label])
    fold = F.pmod(F.col("_off") + F.col("pos"), F.lit(k)).cast("int")
    check = F.when(largest < F.lit(k), F.raise_error(F.lit(f"more folds ({k}) than rows in the largest class")))
    return ranked.join(F.broadcast(offsets), label, "left").select(
        id_col, label, F.coalesce(check, fold).alias("fold"))


def split_plan(df: DataFrame, seed: int = 0, test: float = 0.1, val: float = 0.1,
               ks: Sequence[int] = FOLD_SCHEMES, id_col: str = "row_id") -> DataFrame:
    """One test set, then fold schemes ``ks`` over the remaining rows.

    All rows are ranked once in a seeded order: the first ``ceil(test*n)`` are
    the test set, the rest keep that order for every scheme.  For ``k = 1``
    the first ``ceil(val*n)`` remaining rows are validation; for other ``k``
    the remaining rows are cut into ``k`` consecutive folds.  Output: one row
    per test row (``k=0, fold=0, role=te``) and per (scheme, validation row);
    a fold's training rows are the other non-test rows.
    """
    n = row_count(df)
    t = split_size(test, n)
    v = split_size(val, n)
    m = n - t
    ranked = _random_positions(df.select(id_col), seed, "plan", id_col)
    te = ranked.where(F.col("pos") < t).select(
        F.lit(0).alias("k"), F.lit(0).alias("fold"), F.lit("te").alias("role"), id_col)
    rest = ranked.where(F.col("pos") >= t).withColumn("pm", F.col("pos") - t)
    schemes = F.array(*[F.lit(k) for k in ks])
    exploded = rest.select(id_col, "pm", F.explode(schemes).alias("k"))
    fold = F.when(F.col("k") == 1, F.when(F.col("pm") < v, F.lit(0))).otherwise(fold_of(F.col("pm"), m, F.col("k")))
    vl = exploded.select("k", fold.alias("fold"), F.lit("vl").alias("role"), id_col).where(F.col("fold").isNotNull())
    return te.unionByName(vl).select(F.col("k").cast("int"), F.col("fold").cast("int"), "role", id_col)


def split_summary(plan: DataFrame, n: Column) -> DataFrame:
    """Rows per (k, fold, role) of a split plan with their share of all ``n`` rows.

    A fold's ``tr`` count is the non-test rows minus its ``vl`` rows.
    """
    te_n = plan.where(F.col("role") == "te").select(F.count(F.lit(1))).scalar()
    counts = plan.groupBy("k", "fold", "role").agg(F.count(F.lit(1)).alias("n_rows"))
    tr = counts.where(F.col("role") == "vl").select("k", "fold", F.lit("tr").alias("role"),
                                                     (n - te_n - F.col("n_rows")).alias("n_rows"))
    both = counts.unionByName(tr)
    return both.select("k", "fold", "role", F.col("n_rows").cast("bigint"),
                       (F.col("n_rows") / n).cast("double").alias("share"))


def own_folds(plan: DataFrame, ks: Sequence[int] = FOLD_SCHEMES, id_col: str = "row_id") -> DataFrame:
    """Per id of a split plan, the fold of each scheme that it validates,
    ``own_<k>``: ``TEST`` for test rows, null if it is always trained on."""
    own = lambda k: F.max(F.when(F.col("role") == "te", TEST).when((F.col("role") == "vl") & (F.col("k") == k), F.col("fold")))
    return plan.groupBy(id_col).agg(*[own(k).alias(f"own_{k}") for k in ks])


def id_blocks(folds: DataFrame, schemes: Sequence[str] = ("fold",), id_col: str = "row_id") -> DataFrame:
    """``folds`` as one row per ``ID_BLOCK`` neighbouring ids: ``rows`` holds
    them in ascending order, each with its fold in every scheme."""
    return folds.groupBy(F.floor(F.col(id_col) / ID_BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(id_col).cast("bigint").alias("id"), *schemes))).alias("rows"))


def wide_layout(blocks: DataFrame, k: int, scheme: str = "fold", role: str = "vl") -> DataFrame:
    """One row per ``pos``, one column ``f<i>`` per fold: the ascending ids on
    one side of the fold, null past the end of a shorter one.

    ``blocks`` comes from :func:`id_blocks`.  A fold's ids in a block follow
    each other in its column, so they are moved there as a whole.
    """
    def held(row: Column) -> Column:
        own = row[scheme].eqNullSafe(F.col("_fold"))
        return own if role == "vl" else ~own

    parts = blocks.select("block", "rows", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_fold")).select(
        "block", "_fold", F.transform(F.filter("rows", held), lambda row: row["id"]).alias("ids"))
    earlier = Window.partitionBy("_fold").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("block", "_fold", F.size("ids").alias("n")).select(
        "block", "_fold", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    placed = parts.join(F.broadcast(starts), ["block", "_fold"]).where(F.size("ids") > 0)
    # A part may reach over the end of a stretch of ID_BLOCK places.
    ends = F.floor(F.col("start") / ID_BLOCK), F.floor((F.col("start") + F.size("ids") - 1) / ID_BLOCK)
    cut = placed.withColumn("stretch", F.explode(F.sequence(*ends))).withColumn(
        "place", F.greatest("start", F.col("stretch") * ID_BLOCK))
    piece = F.slice("ids", (F.col("place") - F.col("start") + 1).cast("int"), (ID_BLOCK - F.col("place") % ID_BLOCK).cast("int"))
    stretches = cut.groupBy("stretch").agg(F.sort_array(F.collect_list(F.struct("_fold", "place", piece.alias("ids")))).alias("pieces"))
    column = lambda fold: F.flatten(F.transform(F.filter("pieces", lambda p: p["_fold"] == fold), lambda p: p["ids"]))
    names = [f"f{fold}" for fold in range(k)]
    lists = stretches.select("stretch", *[column(fold).alias(name) for fold, name in enumerate(names)])
    return lists.select("stretch", F.posexplode(F.arrays_zip(*names)).alias("_pos", "_ids")).select(
        (F.col("stretch") * ID_BLOCK + F.col("_pos")).cast("int").alias("pos"), *[F.col(f"_ids.{name}") for name in names])


def folds_to_wide(folds: DataFrame, k: int, id_col: str = "row_id") -> DataFrame:
    """One row per position, one column ``f<i>`` per fold holding that fold's
    ids in ascending order, null past the end of a shorter fold."""
    return wide_layout(id_blocks(folds, id_col=id_col), k)


def fold_sides(plan: DataFrame, table: DataFrame, ks: Sequence[int] = FOLD_SCHEMES, id_col: str = "row_id") -> DataFrame:
    """The rows on both sides of every fold of a split plan (``k``, ``fold``,
    ``role``, id): its validation rows, and the other rows outside the test set."""
    rest = table.select(id_col).join(plan.where(F.col("role") == "te").select(id_col), id_col, "left_anti")
    vl = plan.where(F.col("role") == "vl").select("k", "fold", id_col)
    schemes = F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")
    own = rest.select(id_col, schemes).join(vl.withColumnRenamed("fold", "_vl"), ["k", id_col], "left")
    others = F.filter(F.sequence(F.lit(0), F.col("k") - 1), lambda f: F.col("_vl").isNull() | (f != F.col("_vl")))
    tr = own.select("k", F.explode(others).alias("fold"), F.lit("tr").alias("role"), id_col)
    return vl.select("k", "fold", F.lit("vl").alias("role"), id_col).unionByName(tr)


def folds_from_wide(wide: DataFrame, fold_cols: Sequence[str] | None = None) -> DataFrame:
    """Inverse of the wide id layout: one (fold, row_id) per non-empty cell.

    Column names are fold numbers; values may be written as doubles (``12.0``).
    """
    cols = list(fold_cols or wide.columns)
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(int(c)).alias("fold"), F.col(f"`{c}`").cast("string").alias("_v")) for c in cols
    ])))
    return long.where(F.col("_v").isNotNull() & (F.trim(F.col("_v")) != "")).select(
        F.col("fold").cast("int"), F.trim(F.col("_v")).cast("double").cast("bigint").alias("row_id"))


def groups_per_split(groups: DataFrame, k: int, group: str = "cell") -> DataFrame:
    """Rows and distinct groups on each side of each group fold.

    ``groups`` has one row per group with its fold and row count.
    """
    spark = groups.sparkSession
    per_fold = groups.groupBy("fold").agg(F.sum("n_rows").alias("_rows"), F.count(F.lit(1)).alias("_groups"))
    totals = groups.select(F.sum("n_rows").alias("_tr"), F.count(F.lit(1)).alias("_tg"))
    folds = spark.range(k).select(F.col("id").cast("int").alias("fold"))
    total_rows = totals.select("_tr").scalar()
    total_groups = totals.select("_tg").scalar()
    f = folds.join(per_fold, "fold", "left").select(
        "fold", F.coalesce("_rows", F.lit(0)).alias("vr"), F.coalesce("_groups", F.lit(0)).alias("vg"))
    sides = F.array(
        F.struct(F.lit("vl").alias("role"), F.col("vr").alias("n_rows"), F.col("vg").alias("n_groups")),
        F.struct(F.lit("tr").alias("role"), (total_rows - F.col("vr")).alias("n_rows"),
                 (total_groups - F.col("vg")).alias("n_groups")),
    )
    return f.select("fold", F.inline(sides)).select(
        "fold", "role", F.col("n_rows").cast("bigint"), F.col("n_groups").cast("bigint"))


def group_leakage(rows: DataFrame, k: int = 5, group: str = "cell") -> DataFrame:
    """Per fold, the groups with rows on both sides, and the first three names.

    ``rows`` carries ``fold`` and the group column.  The three names come from
    a per-fold ``row_number() <= 3`` filter, which Spark evaluates as a
    partial top-k before the shuffle.
    """
    spark = rows.sparkSession
    per = rows.groupBy(group, "fold").agg(F.count(F.lit(1)).alias("_in"))
    tot = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_all"))
    shared = per.join(tot, group).where(F.col("_in") < F.col("_all")).select("fold", group)
    counts = shared.groupBy("fold").agg(F.count(F.lit(1)).alias("n_shared"))
    first3 = (shared.withColumn("_r", F.row_number().over(Window.partitionBy("fold").orderBy(group)))
              .where(F.col("_r") <= 3)
              .groupBy("fold").agg(F.sort_array(F.collect_list(group)).alias("examples")))
    folds = spark.range(k).select(F.col("id").cast("int").alias("fold"))
    return folds.join(counts, "fold", "left").join(first3, "fold", "left").select(
        "fold", F.coalesce("n_shared", F.lit(0)).cast("bigint").alias("n_shared"),
        F.coalesce("examples", F.array().cast("array<string>")).alias("examples"))


def take_split(table: DataFrame, k: int, fold: int, id_col: str = "row_id") -> DataFrame:
    """Rows of ``table`` on each side of one of ``k`` consecutive folds: role
    ``vl`` for the fold's own rows, ``tr`` for all others.

    Ids are exactly 0..n-1, so a fold is a range of them.  Both sides are plain
    filters, which skip most files of a table that is stored in their order.
    """
    n = table.count()
    if not 0 <= fold < k <= n:
        raise ValueError(f"no fold {fold} of {k} in {n} rows")
    first, last = (f * (n // k) + min(f, n % k) for f in (fold, fold + 1))
    own = (F.col(id_col) >= first) & (F.col(id_col) < last)
    return table.where(own).select(F.lit("vl").alias("role"), "*").unionByName(
        table.where((F.col(id_col) < first) | (F.col(id_col) >= last)).select(F.lit("tr").alias("role"), "*"))
