"""The keyed event store, kept as a micro-batch write log and merged on read.

Each micro-batch upserts labelled clicks keyed by (ip, event_time, event_id).
The log holds every write with its ``batch_id``; reading merges it back to one
row per key. Two merge rules are offered:

* ``any``: a key is bot when any write said so, which does not depend on how
  clicks were split into batches;
* ``last``: the latest batch's verdict overwrites earlier ones, as a plain
  key-value store does, so a stored bot can revert to false.

All merges are single aggregations on the key with map-side partial
aggregation; keys are click ids, so no key is hot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from botwatch.schemas import CORRECTION, STORE_KEY, STORE_WRITE


def _carried(writes: DataFrame) -> list[str]:
    """Columns of a write log that are neither key, batch nor verdict."""
    return [c for c in writes.columns if c not in {*STORE_KEY, "batch_id", "is_bot"}]


def merge_event_store(writes: DataFrame) -> DataFrame:
    """One row per key: ip, event_time, event_id, type, url, is_bot (any write true).

    type, url and any further column come from a write in the key's largest batch.
    """
    return compact_event_store(writes).drop("last_batch_id")


def merge_event_store_last(writes: DataFrame) -> DataFrame:
    """One row per key with the verdict of its latest batch and that batch_id.

    When the latest batch wrote the key twice with different verdicts, true wins.
    """
    carried = _carried(writes)
    merged = writes.groupBy(*STORE_KEY).agg(F.max(F.struct("batch_id", "is_bot", *carried)).alias("_l"))
    return merged.select(*STORE_KEY, *[F.col("_l")[c].alias(c) for c in [*carried, "is_bot", "batch_id"]])


def compact_event_store(writes: DataFrame) -> DataFrame:
    """The merged store with ``last_batch_id``, ready to replace the log.

    Merging the compacted table together with later writes gives the same store as
    merging the whole log, because each compacted row is itself a write of its
    latest batch carrying the merged verdict.
    """
    carried = _carried(writes)
    merged = writes.groupBy(*STORE_KEY).agg(F.max("is_bot").alias("is_bot"),
                                            F.max(F.struct("batch_id", *carried)).alias("_last"))
    return merged.select(*STORE_KEY, *[F.col("_last")[c].alias(c) for c in carried],
                         "is_bot", F.col("_last.batch_id").alias("last_batch_id"))


def compacted_as_writes(compacted: DataFrame) -> DataFrame:
    """Read a compacted table back as log writes, so it can be merged with newer ones."""
    return compacted.select(F.col("last_batch_id").alias("batch_id"), *STORE_KEY, *[
        c for c in compacted.columns if c not in {*STORE_KEY, "last_batch_id"}])


def write_compacted_store(compacted: DataFrame, path: str) -> None:
    """Write the compacted store clustered by address and time within each file.

    The new table is written to its own folder; readers switch to it only after
    the write has committed, so the old log stays valid until then.
    """
    (compacted.repartitionByRange("ip", "event_time")
     .sortWithinPartitions(*STORE_KEY)
     .write.mode("errorifexists").parquet(path))


def store_verdict_reversals(writes: DataFrame) -> DataFrame:
    """Keys whose latest batch says false although an earlier batch said true.

    Within one batch a true write wins. Columns: ip, event_time, event_id,
    first_true_batch, last_batch.
    """
    per_key = writes.groupBy(*STORE_KEY).agg(
        F.max(F.struct("batch_id", "is_bot")).alias("_last"),
        F.min(F.when(F.col("is_bot"), F.col("batch_id"))).alias("first_true_batch"),
    )
    reverted = per_key.filter(~F.col("_last.is_bot") & (F.col("first_true_batch") < F.col("_last.batch_id")))
    return reverted.select(*STORE_KEY, "first_true_batch", F.col("_last.batch_id").alias("last_batch"))


def store_ip_history(writes: DataFrame, ip: str, from_time=None, to_time=None) -> DataFrame:
    """Merged stored clicks of one address with ``from_time <= event_time < to_time``.

    The filter is applied to the log before merging, so it reaches the scan.
    Columns: event_time, event_id, type, url, is_bot.
    """
    cond = F.col("ip") == F.lit(ip)
    if from_time is not None:
        cond = cond & (F.col("event_time") >= from_time)
    if to_time is not None:
        cond = cond & (F.col("event_time") < to_time)
    return merge_event_store(writes.filter(cond)).select("event_time", "event_id", "type", "url", "is_bot")


def sink_row_counts(writes: DataFrame) -> DataFrame:
    """Per batch: store_rows (distinct keys), bot_rows (keys with a true write), cache_ips."""
    keys = writes.groupBy("batch_id", *STORE_KEY).agg(F.max("is_bot").alias("bot"))
    per_batch = keys.groupBy("batch_id").agg(F.count(F.lit(1)).alias("store_rows"),
                                             F.count_if(F.col("bot")).alias("bot_rows"))
    ips = (keys.filter("bot").select("batch_id", "ip").distinct()
           .groupBy("batch_id").agg(F.count(F.lit(1)).alias("cache_ips")))
    return (per_batch.join(ips, "batch_id", "left")
            .select("batch_id", "store_rows", "bot_rows",
                    F.coalesce(F.col("cache_ips"), F.lit(0)).alias("cache_ips")))


def store_write_amplification(writes: DataFrame) -> DataFrame:
    """Per batch: distinct keys written, keys written for the first time and keys rewritten.

    Update-mode window output re-emits every click of a touched window, so a
    click key is written many times; this shows the cost per micro-batch.
    """
    keys = writes.select("batch_id", *STORE_KEY).distinct()
    first = keys.groupBy(*STORE_KEY).agg(F.min("batch_id").alias("_first"))
    tagged = keys.join(first, STORE_KEY)
    return tagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("batch_id") == F.col("_first")).alias("new_keys"),
        F.count_if(F.col("batch_id") > F.col("_first")).alias("rewritten_keys"),
    )


def both_verdicts(writes: DataFrame, corrections: DataFrame | None = None) -> DataFrame:
    """One row per key with its verdict by either rule: any_bot, last_bot, and batch_id, its latest batch.

    A correction replaces the verdicts of all batches up to its ``after_batch``; of
    several, the newest counts.
    """
    carried = _carried(writes)
    rows = writes.withColumn("_fix", F.lit(None).cast("struct<batch_id:bigint,after_batch:bigint,is_bot:boolean>"))
    if corrections is not None:
        fixes = corrections.select(*STORE_KEY, F.struct("batch_id", "after_batch", "is_bot").alias("_fix"))
        rows = rows.unionByName(fixes, allowMissingColumns=True)
    merged = rows.groupBy(*STORE_KEY).agg(
        F.max(F.when(F.col("_fix").isNull(), F.struct("batch_id", "is_bot", *carried))).alias("_last"),
        F.max(F.when(F.col("is_bot"), F.col("batch_id"))).alias("_true"),
        F.max("_fix").alias("_fix")).where("_last is not null")
    after = F.coalesce(F.col("_fix.after_batch"), F.lit(-(1 << 63)))
    fixed = F.coalesce(F.col("_fix.is_bot"), F.lit(False))
    return merged.select(
        *STORE_KEY, *[F.col("_last")[c].alias(c) for c in carried], F.col("_last.batch_id").alias("batch_id"),
        (F.coalesce(F.col("_true") > after, F.lit(False)) | fixed).alias("any_bot"),
        F.when(F.col("_last.batch_id") > after, F.col("_last.is_bot")).otherwise(fixed).alias("last_bot"))


def condensed(writes: DataFrame) -> DataFrame:
    """The fewest writes that read the same by either rule and with later writes.

    Each key keeps its latest write and, where that says false, the latest one that said true.
    """
    carried = _carried(writes)
    state = F.struct("batch_id", "is_bot", *carried)
    kept = writes.groupBy(*STORE_KEY).agg(F.max(state).alias("_last"), F.max(F.when(F.col("is_bot"), state)).alias("_true"))
    both = F.array_compact(F.array("_last", F.when(~F.col("_last.is_bot"), F.col("_true"))))
    return kept.select(*STORE_KEY, F.inline(both)).select(*writes.columns)


#: Compacted tables whose write has finished.
COMPLETED = "through long, folder string"


def read_if_present(spark: SparkSession, path: str, schema: StructType | str, **options: str) -> DataFrame:
    """A Parquet folder, or no rows where nothing has been written yet. Other read errors are raised."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


#: Rows that one task sorts or groups at a time, which bounds its memory however large a batch is.
ROWS_PER_TASK = 150_000


def tasks_for(rows: int) -> int:
    return rows // ROWS_PER_TASK + 1


class HourlyLog:
    """Rows that micro-batches write, in folders by hour of event time: ``hour=H/batch_id=N``.

    Reading some hours lists and scans only their folders, however long the log has
    run. A batch that is repeated after a restart replaces its own folders.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def write(self, rows: DataFrame, batch_id: int, size: int | None = None) -> None:
        """Write a batch; with its ``size`` in rows known, no task sorts more than a small range of them."""
        columns = [c for c in self.schema.names if c != "batch_id"]
        placed = rows.select(*columns, hour_of("event_time").alias("hour"), F.lit(int(batch_id)).alias("batch_id"))
        order = ["hour", *[c for c in STORE_KEY if c in columns]]
        dealt = placed.hint("rebalance", F.col("hour")) if size is None else placed.repartitionByRange(tasks_for(size), *order)
        (dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour", "batch_id").parquet(self.path))

    def read(self, hours: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of some hours (default: all), written by batches before ``before``."""
        wanted = "*" if hours is None else "{" + ",".join(map(str, hours)) + "}"
        rows = read_if_present(self.spark, f"{self.path}/hour={wanted}", self.schema, basePath=self.path)
        return (rows if before is None else rows.where(F.col("batch_id") < before)).select(*self.schema.names)


def hour_of(event_time: str) -> Column:
    return F.floor(F.col(event_time) / 3600).cast("long")


class EventStore:
    """An event store kept as Parquet: a write log merged on read.

    Micro-batches go to an ``HourlyLog``. Catch-up runs write named segments beside
    it, so neither can replace the other's rows. A compacted table stands for all
    batches it covers. Corrections replace verdicts that are already stored.
    ``taken_over`` is a write log kept elsewhere that the store reads in place, and
    ``extra`` names further columns that clicks carry.
    """

    def __init__(self, spark: SparkSession, path: str, taken_over: DataFrame | None = None,
                 extra: StructType = StructType()):
        self.spark, self.path, self.taken_over = spark, path.rstrip("/"), taken_over
        self.schema = StructType(STORE_WRITE.fields + extra.fields)
        self.log = HourlyLog(spark, f"{self.path}/batches", self.schema)
        self.corrections = HourlyLog(spark, f"{self.path}/corrections", CORRECTION)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """The store's columns; those that ``rows`` lacks are null."""
        return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in self.schema])

    def write_batch(self, labelled: DataFrame, batch_id: int) -> None:
        """Store a micro-batch, then record that it is complete."""
        self.log.write(self._conformed(labelled), batch_id, labelled.count())
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.path}/finished/batch_id={int(batch_id)}")

    def last_finished(self) -> int:
        """The largest batch that was written completely, or -1."""
        done = read_if_present(self.spark, f"{self.path}/finished", "id long, batch_id long").agg(F.max("batch_id")).first()[0]
        return -1 if done is None else done

    def correct(self, verdicts: DataFrame) -> DataFrame:
        """Replace stored verdicts; returns the corrections as written.

        ``verdicts`` has the key, ``after_batch`` (the latest batch taken into account),
        ``was_bot`` and ``is_bot``. Batches that come later may change them again.
        """
        newest = self.corrections.read().agg(F.max("batch_id")).first()[0]
        number = 0 if newest is None else newest + 1
        self.corrections.write(verdicts, number)
        return self.corrections.read().where(F.col("batch_id") == number)

    def write_segment(self, writes: DataFrame, name: str) -> None:
        """Keep ``writes``, which carry their own batch ids, as one segment, replacing that of the same name."""
        self._conformed(writes).write.mode("overwrite").parquet(f"{self.path}/segments/{name}")

    def last_batch(self) -> int:
        """The largest batch id outside segments, or -1."""
        parts = [self._batches()] + ([self.taken_over] if self.taken_over is not None else [])
        found = [part.agg(F.max("batch_id")).first()[0] for part in parts]
        return max([-1, *[int(n) for n in found if n is not None]])

    def _newest_table(self) -> tuple[int, str | None]:
        """The last batch that the newest complete compacted table covers, and its folder."""
        tables = read_if_present(self.spark, f"{self.path}/completed", COMPLETED)
        newest = tables.agg(F.max(F.struct("through", "folder")).alias("t")).first().t
        return (-1, None) if newest is None else (newest.through, newest.folder)

    def compact(self) -> None:
        """Merge all finished batches into one table, which readers use from then on.

        Both readings stay as they are. A batch that is still being written, or that
        failed and will be repeated, stays in the log. The table counts once it is listed
        as complete; until then, and if writing it fails, the log stays in use.
        """
        through = self.last_finished()
        if through <= self._newest_table()[0]:
            return
        folder = f"compacted/{uuid.uuid4().hex}"
        done = condensed(self._batches().where(F.col("batch_id") <= through))
        write_compacted_store(done, f"{self.path}/{folder}")
        self.spark.createDataFrame([(through, folder)], COMPLETED).write.mode("append").parquet(f"{self.path}/completed")

    def _batches(self) -> DataFrame:
        through, folder = self._newest_table()
        later = self.log.read().where(F.col("batch_id") > through)
        if folder is None:
            return later
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}").unionByName(later)

    def writes(self) -> DataFrame:
        """Every write in force, with its batch id."""
        out = self._batches().unionByName(read_if_present(self.spark, f"{self.path}/segments/*", self.schema))
        return out if self.taken_over is None else out.unionByName(self._conformed(self.taken_over))

    def clicks_at(self, seconds: DataFrame, hours: list[int], before: int, merge: str = "any") -> DataFrame:
        """Clicks stored by batches before ``before`` at any of ``seconds`` (ip, event_time), all within ``hours``."""
        at = lambda log, through: log.read(hours, through).join(seconds, ["ip", "event_time"], "left_semi")
        return chosen(both_verdicts(at(self.log, before), at(self.corrections, None)), merge)

    def verdicts(self) -> DataFrame:
        """Every stored click with its verdict by either rule (``both_verdicts``)."""
        return both_verdicts(self.writes(), self.corrections.read())

    def read(self, merge: str = "any") -> DataFrame:
        return chosen(self.verdicts(), merge)


def chosen(verdicts: DataFrame, merge: str) -> DataFrame:
    """Stored clicks with ``is_bot`` by the rule ``any`` or ``last``; the latter keeps ``batch_id``."""
    if merge not in ("any", "last"):
        raise ValueError("merge must be 'any' or 'last'")
    rows = verdicts.withColumn("is_bot", F.col(f"{merge}_bot")).drop("any_bot", "last_bot")
    return rows.select(*[c for c in rows.columns if c != "batch_id"], *(["batch_id"] if merge == "last" else []))
