"""Repeatable splits and resampling keyed by hashes, independent of partitioning.

Spark's seeded ``randomSplit``, ``sampleBy`` and ``sample`` depend on how rows are
partitioned, so they change when the cluster or the input files change. Here every random
decision is ``keyed_uniform(seed, purpose, key...)``: the same row always gets the same
number, each use has its own purpose string so decisions are independent, and the result
can be reproduced outside Spark.

Draws with replacement number the rows of a class inside hash buckets (no single-task
numbering of the largest class) and join the draws to those numbers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from melodex.functions import keyed_below, keyed_uniform
from melodex.plans.storage import cut_lineage

#: Parts that the rows of one class are numbered in.
CLASS_BUCKETS = 4096


def _u(seed, purpose: str, keys: Sequence[str]) -> Column:
    return keyed_uniform(str(seed), purpose, *[F.col(k) for k in keys])


def split_flag(
    df: DataFrame, keys: Sequence[str], fraction: float, seed=22, purpose: str = "split"
) -> Column:
    """True for rows whose keyed uniform is below ``fraction``."""
    return _u(seed, purpose, keys) < F.lit(fraction)


def random_split(
    df: DataFrame, keys: Sequence[str], fraction: float = 0.7, seed=100, purpose="msplit"
) -> DataFrame:
    """Add ``part`` ('train' or 'test'): an unstratified split on a keyed uniform."""
    train = split_flag(df, keys, fraction, seed, purpose)
    return df.withColumn("part", F.when(train, "train").otherwise("test"))


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    fractions: Mapping[object, float] | float = 0.7,
    seed=22,
    purpose: str = "split",
) -> DataFrame:
    """Add ``part``: each class keeps its own training fraction of rows."""
    u = _u(seed, purpose, keys)
    if isinstance(fractions, (int, float)):
        limit = F.lit(float(fractions))
    else:
        limit = F.lit(0.0)
        for cls, frac in fractions.items():
            limit = F.when(F.col(label) == F.lit(cls), F.lit(float(frac))).otherwise(limit)
    return df.withColumn("part", F.when(u < limit, "train").otherwise("test"))


def undersample(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    fractions: Mapping[object, float],
    seed=22,
    purpose: str = "under",
) -> DataFrame:
    """Keep each row of class c when its keyed uniform is below fractions[c] (classes not
    listed are kept whole)."""
    u = _u(seed, purpose, keys)
    keep = F.lit(True)
    for cls, frac in fractions.items():
        keep = F.when(F.col(label) == F.lit(cls), u < F.lit(float(frac))).otherwise(keep)
    return df.where(keep)


def _numbered_by_class(df: DataFrame, cls: str, keys: Sequence[str]) -> tuple[DataFrame, dict]:
    """``df`` with ``_idx``, the 0-based position of each row within its class, and the size of each class.

    Rows are numbered inside hash buckets of their keys, so that a class of any size spreads
    over many tasks. One count per class and bucket reaches the driver.
    """
    placed = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(CLASS_BUCKETS)).cast("int"))
    counted = placed.where(F.col(cls).isNotNull()).groupBy(cls, "_bucket").agg(F.count(F.lit(1)).alias("_n")).collect()
    sizes, starts = {}, []
    for r in sorted(counted, key=lambda r: r["_bucket"]):
        starts.append((r[cls], r["_bucket"], sizes.get(r[cls], 0)))
        sizes[r[cls]] = sizes.get(r[cls], 0) + r["_n"]
    schema = T.StructType([df.schema[cls]]).add("_bucket", "integer").add("_start", "long")
    starts = df.sparkSession.createDataFrame(starts, schema)
    local = F.row_number().over(Window.partitionBy(cls, "_bucket").orderBy(*keys))
    numbered = placed.withColumn("_local", local).join(F.broadcast(starts), [cls, "_bucket"])
    return numbered.select(*df.columns, (F.col("_start") + F.col("_local") - 1).alias("_idx")), sizes


def draw_with_replacement(
    df: DataFrame,
    cls: str,
    keys: Sequence[str],
    n_per_class: int | Mapping[object, int],
    seed=22,
    purpose: str = "draw",
) -> DataFrame:
    """Exactly n rows per class, each drawn uniformly with replacement from that class.

    Draw j of class c picks the row at position floor(u(seed:purpose:c:j) * size(c)) of
    the class, in an order made from the keys, so the result depends only on the data and
    the seed. Each class's draws are generated by ``spark.range``, which spreads them over
    many tasks however many are asked for, and are joined to the numbered rows on (class,
    position). Rows without a class are never drawn.
    """
    spark = df.sparkSession
    numbered, sizes = _numbered_by_class(df, cls, keys)
    parts = []
    for c, size in sorted(sizes.items()):
        n = n_per_class if isinstance(n_per_class, int) else int(n_per_class.get(c, 0))
        if n <= 0:
            continue
        draws = spark.range(n).select(
            F.lit(c).cast(df.schema[cls].dataType).alias(cls),
            F.floor(keyed_uniform(str(seed), purpose, F.lit(str(c)), F.col("id")) * F.lit(size))
            .cast("long")
            .alias("_idx"),
        )
        parts.append(draws)
    if not parts:
        return df.limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(numbered, [cls, "_idx"]).drop("_idx")


def oversample(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    minority,
    n: int | None = None,
    seed=22,
    purpose: str = "over",
) -> DataFrame:
    """Replace the ``minority`` rows by n draws with replacement from them (n defaults to
    the number of other rows); other rows are untouched."""
    others = df.where(~(F.col(label) == F.lit(minority)) | F.col(label).isNull())
    positives = df.where(F.col(label) == F.lit(minority))
    if n is None:
        n = others.count()
    if n == 0:
        return others
    drawn = draw_with_replacement(positives, label, keys, {minority: n}, seed, purpose)
    return others.unionByName(drawn.select(*df.columns))


def balance_classes(
    df: DataFrame, keys: Sequence[str], label: str, n: int = 1000, seed=22, purpose="balance"
) -> DataFrame:
    """Exactly n draws with replacement from every class present."""
    return draw_with_replacement(df, label, keys, n, seed, purpose).select(*df.columns)


def distinct_interactions(
    interactions: DataFrame, user: str = "user_id", item: str = "song_id", count: str = "play_count"
) -> DataFrame:
    """The distinct (user, item, count) rows, stored with each user's rows together.

    Shuffles by user then send one row a user, and those of all rows compress well.
    """
    return cut_lineage(_users_with_rows(interactions, user, item, count).select(user, F.inline("_rows")))


def _users_with_rows(interactions: DataFrame, user: str, item: str, count: str, collect=F.collect_set) -> DataFrame:
    """One row a user, with the distinct (item, count) of their rows in ``_rows``."""
    return interactions.groupBy(user).agg(collect(F.struct(item, count)).alias("_rows"))


def _stored_users(interactions: DataFrame, *columns: str, collect=F.collect_set) -> DataFrame:
    """``_users_with_rows``, stored, unless ``interactions`` come in that form already."""
    if "_rows" in interactions.columns:
        return interactions
    return cut_lineage(_users_with_rows(interactions, *columns, collect=collect))


def user_holdout_attempts(
    interactions: DataFrame,
    user_fraction: float = 0.3,
    row_fraction: float = 0.25,
    band: tuple[float, float] = (0.2, 0.3),
    attempts: int = 10,
    seed=10,
    user: str = "user_id",
    item: str = "song_id",
    count: str = "play_count",
) -> DataFrame:
    """Score every holdout attempt in one aggregate pass.

    Attempt a makes a user eligible when u(seed:a:elig:user) < user_fraction and sends an
    eligible user's row to test when u(seed:a:test:user:item:count) < row_fraction. One row per
    attempt: test_rows, test_plays, share of the input's total plays, passed (strictly inside
    ``band``) and kept (the first passing attempt, else the last). Like the holdouts below, it also
    takes stored rows of ``activity.pruned_users``.
    """
    users = _stored_users(interactions, user, item, count, collect=F.collect_list)
    return _attempt_scores(users, user_fraction, row_fraction, band, attempts, seed, user, item, count)


def _attempt_scores(
    users: DataFrame, user_fraction, row_fraction, band, attempts: int, seed, user: str, item: str, count: str
) -> DataFrame:
    """``user_holdout_attempts`` of stored ``users`` with their ``_rows``.

    Whether an attempt takes a user is drawn once per user, and rows are read out only for the
    attempts that do, where they are stored. Nothing but the sums per attempt is shuffled.
    """
    plays = F.coalesce(F.col(count), F.lit(0)).cast("long")
    every = users.select("*", F.explode(F.sequence(F.lit(0), F.lit(attempts - 1))).alias("attempt"))
    a = F.col("attempt")
    rows = every.where(_eligible(a, user_fraction, seed, user)).select(user, "attempt", F.inline("_rows"))
    scores = rows.where(_chosen(a, row_fraction, seed, user, item, count)).groupBy("attempt").agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum(plays).alias("test_plays")
    )
    total = users.select(F.inline("_rows")).agg(F.sum(plays)).first()[0]
    every = users.sparkSession.range(attempts).select(F.col("id").cast("int").alias("attempt"))
    rows = every.join(F.broadcast(scores), "attempt", "left").select(
        "attempt",
        F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce("test_plays", F.lit(0)).cast("long").alias("test_plays"),
        F.try_divide(F.coalesce("test_plays", F.lit(0)).cast("double"), F.lit(total)).alias("share"),
    )
    lo, hi = band
    passed = F.coalesce((F.col("share") > lo) & (F.col("share") < hi), F.lit(False))
    rows = rows.withColumn("passed", passed)
    # Ten rows: a window over all of them picks the first passing attempt.
    everything = Window.orderBy("attempt").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_pass = F.min(F.when(F.col("passed"), F.col("attempt"))).over(everything)
    kept = F.coalesce(first_pass, F.lit(attempts - 1))
    return rows.withColumn("kept", F.col("attempt") == kept)


def _eligible(attempt: Column, user_fraction: float, seed, user: str) -> Column:
    """Whether ``attempt`` may take rows of the user for the test part."""
    return keyed_below(user_fraction, str(seed), attempt, "elig", F.col(user))


def _chosen(attempt: Column, row_fraction: float, seed, user: str, item: str, count: str) -> Column:
    """Whether ``attempt`` takes the row for the test part if its user is eligible."""
    return keyed_below(row_fraction, str(seed), attempt, "test", F.col(user), F.col(item), F.col(count))


def user_holdout(
    interactions: DataFrame,
    user_fraction: float = 0.3,
    row_fraction: float = 0.25,
    band: tuple[float, float] = (0.2, 0.3),
    attempts: int = 10,
    seed=10,
    user: str = "user_id",
    item: str = "song_id",
    count: str = "play_count",
) -> tuple[DataFrame, int, bool]:
    """Split distinct rows into train and test by the first attempt whose test share of
    plays lies in ``band``; returns (rows with part/attempt/passed, attempt, passed).

    Only the ten attempt scores reach the driver. When no attempt passes the last one is
    kept and ``passed`` is False, so callers can report the failure.
    """
    # The distinct rows are read twice (attempt scores, then the split), so they are
    # stored once in the checkpoint folder.
    users = _stored_users(interactions, user, item, count)
    scores = _attempt_scores(users, user_fraction, row_fraction, band, attempts, seed, user, item, count)
    chosen = scores.where("kept").first()
    attempt = F.lit(chosen.attempt).cast("int")
    rows = users.select(user, _eligible(attempt, user_fraction, seed, user).alias("_eligible"), F.inline("_rows"))
    test = F.col("_eligible") & _chosen(attempt, row_fraction, seed, user, item, count)
    out = rows.select(
        user,
        item,
        count,
        F.when(test, "test").otherwise("train").alias("part"),
        attempt.alias("attempt"),
        F.lit(bool(chosen.passed)).alias("passed"),
    )
    return out, int(chosen.attempt), bool(chosen.passed)


def _warm_rows(users: DataFrame, user_fraction, row_fraction, seed, user, item, count) -> DataFrame:
    """``users`` with ``_placed``: their rows, each with a flag ``_test``, in the user's ``attempt``.

    A user whose rows would all go to test keeps the one with the greatest test hash, ties by
    item and count.
    """

    def draw(purpose: str, row: Column) -> Column:
        return keyed_uniform(str(seed), F.col("attempt"), purpose, F.col(user), row[item], row[count])

    def placed(row: Column, test: Column) -> Column:
        return F.struct(row[item].alias(item), row[count].alias(count), test.alias("_test"))

    eligible = F.array_min(F.transform("_rows", lambda row: draw("elig", row))) < user_fraction
    ordered = F.transform("_rows", lambda row: F.struct((-draw("test", row)).alias("_order"), row[item].alias(item), row[count].alias(count)))
    drawn = users.withColumn("_drawn", F.when(eligible, ordered)).withColumn("_last", F.array_min("_drawn"))
    drawn = drawn.withColumn("_spared", F.when(-F.col("_last._order") < row_fraction, F.col("_last")))
    chosen = F.transform(
        "_drawn", lambda row: placed(row, (-row["_order"] < row_fraction) & ~row.eqNullSafe(F.col("_spared")))
    )
    unused = F.transform("_rows", lambda row: placed(row, F.lit(False)))
    return drawn.select(user, "attempt", F.coalesce(chosen, unused).alias("_placed"))


def warm_holdout(
    interactions: DataFrame,
    user_fraction: float = 0.3,
    row_fraction: float = 0.25,
    band: tuple[float, float] = (0.2, 0.3),
    attempts: int = 10,
    seed=10,
    user: str = "user_id",
    item: str = "song_id",
    count: str = "play_count",
) -> DataFrame:
    """Distinct rows with ``part``, ``attempt`` and ``passed``; every user keeps a training row.

    A user is eligible when one of their rows draws less than ``user_fraction``, and an eligible
    user's rows go to test when they draw less than ``row_fraction``. The first attempt whose
    test share of plays lies strictly inside ``band`` is kept; if none does, the last one is, and
    ``passed`` is false. Only one sum per attempt reaches the driver. A user's rows stay together
    from the first shuffle on, so that neither the attempts nor the split shuffle them again.
    """
    users = _stored_users(interactions, user, item, count)
    settings = (user_fraction, row_fraction, seed, user, item, count)
    every = users.select("*", F.explode(F.sequence(F.lit(0), F.lit(attempts - 1))).alias("attempt"))
    tested = F.aggregate(
        "_placed",
        F.lit(0).cast("long"),
        lambda plays, row: plays + F.when(row["_test"], F.coalesce(row[count], F.lit(0))).otherwise(0),
    )
    sums = _warm_rows(every, *settings).groupBy("attempt").agg(F.sum(tested).alias("n")).collect()
    total = users.select(F.inline("_rows")).agg(F.sum(count)).first()[0] or 0
    passing = [r.attempt for r in sums if total and band[0] < r.n / total < band[1]]
    chosen = users.withColumn("attempt", F.lit(min(passing, default=attempts - 1)))
    return _warm_rows(chosen, *settings).select(user, "attempt", F.inline("_placed")).select(
        user,
        item,
        count,
        F.when(F.col("_test"), "test").otherwise("train").alias("part"),
        "attempt",
        F.lit(bool(passing)).alias("passed"),
    )
