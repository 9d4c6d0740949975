"""Versioned micro-batch state for event-time jobs run through ``foreachBatch``.

Each micro-batch ``epoch`` reads the state left by the previous epoch, and writes its new
state and its output under folders named by the epoch. Two state slots alternate, so a
replay of an unfinished epoch still finds the state it started from; outputs are written
with dynamic partition overwrite on ``epoch``, so a replay replaces rather than appends.
The watermark is the largest event time seen so far minus a delay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

META = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("max_event_ms", T.LongType())])
FINAL_EPOCH = 1 << 62


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class EpochState:
    """State and output folders of one stateful stream.

    ``step(batch, state, watermark_ms) -> (emit, new_state)`` turns a micro-batch and the
    previous state (None at the start) into rows to emit and the state to keep;
    ``flush(state) -> emit`` closes all open state at the end of input. ``event_ms`` is the
    expression of a batch row's event time in epoch milliseconds. Rows behind the watermark are
    left out unless ``keep_late`` is set.
    """

    def __init__(self, spark: SparkSession, root: str, output: str, state_schema: T.StructType,
                 emit_schema: T.StructType, step: Callable, flush: Callable, event_ms, delay_ms: int,
                 keep_late: bool = False):
        self.spark, self.root, self.output = spark, root.rstrip("/"), output.rstrip("/")
        self.state_schema, self.emit_schema, self.step, self.flush = state_schema, emit_schema, step, flush
        self.event_ms, self.delay_ms, self.keep_late = event_ms, delay_ms, keep_late

    def _slot(self, k: int) -> str:
        return f"{self.root}/slot={k}"

    def _load_before(self, epoch: int) -> tuple[DataFrame | None, int | None]:
        best = None
        for k in (0, 1):
            meta_path = f"{self._slot(k)}/meta"
            if not _exists(self.spark, f"{meta_path}/_SUCCESS"):
                continue
            m = self.spark.read.schema(META).parquet(meta_path).first()
            if m is not None and m.epoch < epoch and (best is None or m.epoch > best[0]):
                best = (m.epoch, m.max_event_ms, k)
        if best is None:
            return None, None
        data = self.spark.read.schema(self.state_schema).parquet(f"{self._slot(best[2])}/data")
        return data, best[1]

    def _save(self, epoch: int, state: DataFrame, max_ms: int | None) -> None:
        slot = self._slot(epoch % 2)
        state.select(*self.state_schema.fieldNames()).write.mode("overwrite").parquet(f"{slot}/data")
        self.spark.createDataFrame([(epoch, max_ms)], META).coalesce(1).write.mode("overwrite").parquet(f"{slot}/meta")

    def _emit(self, epoch: int, rows: DataFrame) -> None:
        (rows.select(*self.emit_schema.fieldNames()).withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(self.output))

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            state, prev_max = self._load_before(epoch)
            batch_max = batch.agg(F.max(self.event_ms)).first()[0]
            max_ms = max([v for v in (prev_max, batch_max) if v is not None], default=None)
            prev_wm = None if prev_max is None else prev_max - self.delay_ms
            on_time = batch if prev_wm is None or self.keep_late else batch.filter(self.event_ms >= F.lit(prev_wm))
            wm = None if max_ms is None else max_ms - self.delay_ms
            emit, new_state = self.step(on_time, state, wm)
            # The new state must be written before the old slot can be reused by the next epoch.
            self._save(epoch, new_state, max_ms)
            self._emit(epoch, emit)
        finally:
            batch.unpersist()

    def finish(self) -> None:
        """End of input: emit everything still open (written as the final epoch)."""
        state, _ = self._load_before(FINAL_EPOCH)
        if state is not None:
            self._emit(FINAL_EPOCH, self.flush(state))

    def results(self) -> DataFrame:
        """Everything emitted so far."""
        full = T.StructType(list(self.emit_schema.fields) + [T.StructField("epoch", T.LongType())])
        if not _exists(self.spark, self.output):
            return self.spark.createDataFrame([], self.emit_schema)
        return self.spark.read.schema(full).parquet(self.output).drop("epoch")
