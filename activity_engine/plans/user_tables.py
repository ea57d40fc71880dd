"""Tables by user: bringing ids to one form, and erasing single users.

A table is stored in parts by user, so that all rows of a user, under every
spelling of the id, lie in one part.  Erasing reads and rewrites the parts of the
given users and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine.sources.files import is_complete, write_parquet

PART = "user_part"
PARTS = 256


def same_user(user: Column) -> Column:
    """What all spellings of an id have in common: no spaces around it, small letters."""
    return F.lower(F.trim(user))


def _part(user: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(same_user(user)), F.lit(parts)).cast("int")


def store_by_user(df: DataFrame, path: str, *, user: str = "user_id", parts: int = PARTS) -> None:
    """Write a table in parts by user, replacing earlier output.

    Rows without a user are spread over all parts, and a part with very many rows
    is written by several tasks.
    """
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(parts)).cast("int")
    part = F.when(F.col(user).isNull(), spread).otherwise(_part(F.col(user), parts))
    rows = df.withColumn(PART, part).repartitionByRange(PART, F.xxhash64(*df.columns))
    write_parquet(rows, path, partition_by=[PART], whole=True)


def _replace_parts(spark: SparkSession, staged: str, path: str) -> None:
    """Put the staged parts in place of the stored ones, then empty the stage.

    Both steps can be repeated: until the stage is empty, it holds all rows
    that the parts are to have.
    """
    rest = spark.read.parquet(staged)
    write_parquet(rest.where("not _filler").drop("_filler"), path, partition_by=[PART])
    # A part with no row left gets no file above.
    kept = {r[PART] for r in rest.where("not _filler").select(PART).distinct().collect()}
    for r in rest.where("_filler").select(PART).distinct().collect():
        if r[PART] not in kept:
            write_parquet(rest.drop("_filler", PART).limit(0), f"{path.rstrip('/')}/{PART}={r[PART]}")
    write_parquet(rest.limit(0), staged)


def erase_users(
    spark: SparkSession, path: str, staged: str, user_ids: list[str], *, user: str = "user_id", parts: int = PARTS
) -> int:
    """Remove all rows of the given users from a stored table; returns how many.

    ``path`` is a table that :func:`store_by_user` wrote with as many ``parts``.
    ``staged`` is a folder for the table's own use: the rows that stay are written
    there first, and only once they are complete are stored parts replaced.  A
    run that was stopped is finished by the next one, whatever ids that is for.
    """
    if is_complete(spark, staged):
        _replace_parts(spark, staged, path)
    ids = spark.createDataFrame([(i,) for i in user_ids if i is not None], "id string")
    wanted = ids.select(same_user(F.col("id")).alias("id"), _part(F.col("id"), parts).alias("part")).distinct().collect()
    table = spark.read.parquet(path)
    touched = table.where(F.col(PART).isin([r["part"] for r in wanted]))
    erased = F.coalesce(same_user(F.col(user)).isin([r["id"] for r in wanted]), F.lit(False))
    counts = touched.where(erased).groupBy(PART).count().collect()
    if not counts:
        return 0
    changed = touched.where(F.col(PART).isin([r[PART] for r in counts]))
    # One row per part stands for the part itself, in case none of its rows stays.
    fillers = changed.select(PART).distinct().withColumn("_filler", F.lit(True))
    rest = changed.where(~erased).withColumn("_filler", F.lit(False)).unionByName(fillers, allowMissingColumns=True)
    write_parquet(rest, staged)
    _replace_parts(spark, staged, path)
    return sum(r["count"] for r in counts)


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table that :func:`store_by_user` wrote."""
    return spark.read.parquet(path).drop(PART)


def repair_user_ids(events: DataFrame, profiles: DataFrame, path: str, *, user: str = "user_id") -> DataFrame:
    """Write ``events`` to ``path`` with every user id in one form; returns what was changed.

    The form is the id without spaces around it, in small letters.  All else
    stays as it is, rows without a user and repeated rows too.  ``path`` is
    replaced and must not be where ``events`` are read from.

    Returns one row per id that was changed: ``user_id`` as it was, ``repaired_id``,
    its ``events``, and ``has_profile``, whether ``profiles`` hold the repaired
    form.  Run on the written table, it returns none.
    """
    write_parquet(events.withColumn(user, same_user(F.col(user))), path)
    changed = (
        events.where(F.col(user) != same_user(F.col(user)))
        .groupBy(F.col(user).alias("user_id"))
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("repaired_id", same_user(F.col("user_id")))
    )
    known = profiles.select(F.col(user).alias("repaired_id"), F.lit(True).alias("_known")).distinct()
    return changed.join(known, "repaired_id", "left").select(
        "user_id", "repaired_id", "events", F.coalesce("_known", F.lit(False)).alias("has_profile")
    )
