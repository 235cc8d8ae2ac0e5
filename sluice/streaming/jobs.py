"""Streaming jobs: spec runs, ledgers, running counts and dimension batches."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.text import arrival_date, ntz
from sluice.operators.rules import RuleSet, violation
from sluice.operators.scd import BATCH_LEDGER_SCHEMA, DEFAULT, apply_scd2, latest_per_key
from sluice.plans.pipeline import plan_pipeline
from sluice.plans.spec import PipelineSpec
from sluice.sources.commits import CommitLog
from sluice.sources.keyed import KeyedTable
from sluice.sources.writers import UpdatableTable, ensure_table, read_back, write_parquet

# Name of the commits that hold a whole ledger rather than its changes.
WHOLE = "whole"


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


class _Stream:
    """A landing-folder stream with its own checkpoint folder."""

    def __init__(self, spark: SparkSession, landing: str, schema: T.StructType, out: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.landing = landing
        self.schema = schema
        self.out = out.rstrip("/")
        self.max_files = max_files_per_trigger

    def source(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(self.landing)

    def checkpoint(self, name: str) -> str:
        return f"{self.out}/_checkpoints/{name}"

    def run_available(self) -> None:
        """Process everything landed so far, then stop."""
        _await(self.start())

    def start(self) -> list[StreamingQuery]:
        raise NotImplementedError


class SpecStream(_Stream):
    """Run a pipeline spec continuously: accepted, filtered rows to the target, rejects to a quarantine.

    Both outputs are file sinks, which commit each micro-batch exactly once
    (a restarted run never writes a batch twice), and the target is
    partitioned as the spec says.
    """

    def __init__(self, spark, spec: PipelineSpec, landing, schema, out, max_files_per_trigger=None):
        super().__init__(spark, landing, schema, out, max_files_per_trigger)
        self.spec = spec

    @property
    def target(self) -> str:
        return f"{self.out}/target"

    @property
    def quarantine(self) -> str:
        return f"{self.out}/quarantine"

    def start(self) -> list[StreamingQuery]:
        plan = plan_pipeline(self.spec, self.source())
        parts = list(self.spec.target.partition_by)
        kept = (
            plan.kept.writeStream.format("parquet")
            .option("checkpointLocation", self.checkpoint("target"))
            .partitionBy(*parts)
            .outputMode("append")
            .trigger(availableNow=True)
            .start(self.target)
        )
        rejects = (
            plan.rejected.writeStream.format("parquet")
            .option("checkpointLocation", self.checkpoint("quarantine"))
            .outputMode("append")
            .trigger(availableNow=True)
            .start(self.quarantine)
        )
        return [kept, rejects]

    def result(self) -> DataFrame:
        static = self.spark.createDataFrame([], self.schema)
        return read_back(self.spark, self.target, plan_pipeline(self.spec, static).kept.schema)


class _SnapshotAggregate(_Stream):
    """A streaming aggregate whose complete result is committed as a snapshot per micro-batch.

    Committing the whole (small, keyed) result makes a replayed micro-batch
    harmless: it rewrites the same totals.  The running totals themselves
    live in the checkpointed state, so a restart never counts a file twice.
    """

    name = "aggregate"
    output_mode = "complete"

    @property
    def table(self) -> UpdatableTable:
        if getattr(self, "_table", None) is None:
            schema = self.aggregate(self.source()).schema
            self._table = UpdatableTable(self.spark, f"{self.out}/{self.name}", schema)
        return self._table

    def aggregate(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.commit(batch)

    def start(self) -> list[StreamingQuery]:
        q = (
            self.aggregate(self.source())
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint(self.name))
            .foreachBatch(self.on_batch)
            .trigger(availableNow=True)
            .start()
        )
        return [q]

    def result(self) -> DataFrame:
        return self.table.read()


class FileLedgerStream(_SnapshotAggregate):
    """Per file name: lines landed (all deliveries and repeats) and the latest load time.

    A micro-batch writes entries only for the names that it touched.  Both numbers only grow, so
    the greatest ones of a name are its present state, and a replayed micro-batch does no harm.
    Every ``merge_every`` micro-batches the ledger is written whole, which bounds what readers merge.
    """

    name = "file_ledger"
    output_mode = "update"
    merge_every = 100

    def aggregate(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("rows_landed"), F.max("ingested_at").alias("last_ingested_at")
        )

    @cached_property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.out}/{self.name}")

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.log.commit(batch)
        if (batch_id + 1) % self.merge_every == 0:
            self.log.commit(self.result(), run=WHOLE)

    def result(self) -> DataFrame:
        entries = self.log.entries()
        start = max((i for i, e in enumerate(entries) if e["run"] == WHOLE), default=0)
        changes = self.log.read(entries[start:], self.aggregate(self.source()).schema)
        return changes.groupBy("file_name").agg(
            F.max("rows_landed").alias("rows_landed"), F.max("last_ingested_at").alias("last_ingested_at")
        )


class ViolationCountsStream(_SnapshotAggregate):
    """Running violations per arrival day and rule, zeros included."""

    name = "violation_counts"

    def __init__(self, spark, rules: RuleSet, landing, schema, out, max_files_per_trigger=None):
        super().__init__(spark, landing, schema, out, max_files_per_trigger)
        self.rules = rules

    def aggregate(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(arrival_date("ingested_at").alias("arrival_date")).agg(
            *[F.count_if(violation(r, rows.schema)).alias(f"v{i}") for i, r in enumerate(self.rules)]
        )

    def result(self) -> DataFrame:
        wide = self.table.read()
        entries = [
            F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(f"v{i}").alias("violations"))
            for i, r in enumerate(self.rules)
        ]
        return wide.select("arrival_date", F.explode(F.array(*entries)).alias("e")).select(
            "arrival_date", "e.rule_id", "e.violations"
        )


class DailyCountsStream(_SnapshotAggregate):
    """Rows per business date that landed within the allowance after it.

    A row counts for its date when it landed before midnight ``allowance_days``
    after the date; later rows are dropped as too late.  A day's count is
    final, and is emitted to the ``final_days`` table once, when the latest
    load time seen passes the day's deadline.
    """

    name = "daily_counts"

    def __init__(self, spark, landing, schema, out, allowance_days: int = 3, max_files_per_trigger=None):
        super().__init__(spark, landing, schema, out, max_files_per_trigger)
        self.allowance = allowance_days

    def _deadline(self) -> F.Column:
        return F.to_timestamp_ntz(F.date_add(F.col("date_column"), self.allowance))

    def aggregate(self, rows: DataFrame) -> DataFrame:
        # Every row advances the arrival clock; only rows on time are counted.
        on_time = F.col("date_column").isNotNull() & (F.col("ingested_at") < self._deadline())
        return rows.groupBy("date_column").agg(
            F.count_if(on_time).alias("row_count"), F.max("ingested_at").alias("_latest")
        )

    @property
    def final_days(self) -> str:
        return f"{self.out}/final_days"

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.commit(batch)
        state = self.table.read()
        clock = state.agg(F.max("_latest")).first()[0]
        if clock is None:
            return
        ready = state.filter(
            F.col("date_column").isNotNull() & (F.col("row_count") > 0) & (self._deadline() <= ntz(clock))
        ).select("date_column", "row_count")
        schema = ready.schema
        ensure_table(self.spark, self.final_days, schema)
        done = self.spark.read.schema(schema).parquet(self.final_days).select("date_column")
        ready.join(done, "date_column", "left_anti").write.mode("append").parquet(self.final_days)

    def result(self) -> DataFrame:
        counted = F.col("date_column").isNotNull() & (F.col("row_count") > 0)
        return self.table.read().filter(counted).select("date_column", "row_count")


class Scd2BatchStream(_Stream):
    """Apply each daily change batch to the dimension once all its files have landed.

    A day's rows may come in any number of files and micro-batches.  They are
    held until a row of a later day arrives, or until :meth:`complete` says that
    the feed is complete so far; then the day is applied as one type 2 load,
    committed as a new dimension snapshot and recorded in a ledger.  Days in the
    ledger are skipped, so a replayed micro-batch or a restart never applies one
    twice.  Rows that land after their day or a later one was applied can't
    change history any more; :meth:`late_rows` returns them.
    """

    LEDGER_SCHEMA = T.StructType([*BATCH_LEDGER_SCHEMA.fields, T.StructField("last_micro_batch", T.LongType())])

    def __init__(self, spark, start: DataFrame, landing, schema, out, max_files_per_trigger=None):
        super().__init__(spark, landing, schema, out, max_files_per_trigger)
        self.start_dimension = start

    def _ledger(self) -> DataFrame:
        path = f"{self.out}/applied_batches"
        ensure_table(self.spark, path, self.LEDGER_SCHEMA)
        return self.spark.read.schema(self.LEDGER_SCHEMA).parquet(path)

    @cached_property
    def dimension(self) -> KeyedTable:
        return KeyedTable.start(self.start_dimension, f"{self.out}/dimension", DEFAULT.keys)

    def _landed(self) -> DataFrame:
        """All rows seen so far, by day and micro-batch."""
        schema = T.StructType([*self.schema.fields, T.StructField("micro_batch", T.LongType())])
        ensure_table(self.spark, f"{self.out}/landed", schema, ["batch_date", "micro_batch"])
        return self.spark.read.schema(schema).parquet(f"{self.out}/landed")

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._landed()
        # A replayed micro-batch replaces the rows it wrote before.
        write_parquet(
            batch.withColumn("micro_batch", F.lit(batch_id).cast("long")),
            f"{self.out}/landed",
            partition_by=["batch_date", "micro_batch"],
            dynamic=True,
        )
        self._apply(newest_too=False)

    def complete(self) -> None:
        """Apply the newest day as well: the feed has delivered all of it."""
        self._apply(newest_too=True)

    def _apply(self, newest_too: bool) -> None:
        landed = self._landed()
        seen = landed.filter("batch_date is not null").groupBy("batch_date").agg(F.max("micro_batch").alias("last"))
        days = sorted(map(tuple, seen.collect()))
        applied = self._ledger().agg(F.max("batch_date")).first()[0]
        for day, last in days if newest_too else days[:-1]:
            if applied is not None and day <= applied:
                continue
            source = latest_per_key(
                landed.filter(F.col("batch_date") == F.lit(day)), ["id"], ["extracted_at"], ["column_to_check"]
            )
            version = self.dimension.update(source, lambda touched: apply_scd2(touched, source, day))
            entry = self.spark.createDataFrame([(day, version, last)], self.LEDGER_SCHEMA)
            entry.write.mode("append").parquet(f"{self.out}/applied_batches")

    def late_rows(self) -> DataFrame:
        """Rows that landed too late to be applied."""
        ledger = self._ledger()
        applied = ledger.agg(F.max("batch_date")).first()[0]
        known = ledger.groupBy("batch_date").agg(F.max("last_micro_batch").alias("last"))
        rows = self._landed().filter(F.col("batch_date") <= F.lit(applied).cast("date")).join(known, "batch_date", "left")
        late = F.col("last").isNull() | (F.col("micro_batch") > F.col("last"))
        return rows.filter(late).select(*self.schema.fieldNames())

    def start(self) -> list[StreamingQuery]:
        q = (
            self.source()
            .writeStream.option("checkpointLocation", self.checkpoint("dimension"))
            .foreachBatch(self.on_batch)
            .trigger(availableNow=True)
            .start()
        )
        return [q]

    def result(self) -> DataFrame:
        return self.dimension.read()
