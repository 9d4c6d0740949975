"""Streams over small landed files: output equals the batch result, across a restart."""

import datetime as dt

from pyspark.sql import functions as F
from clickflow.operators import weblog as W
from clickflow.schemas import BINLOG_ENTRY_SCHEMA
from clickflow.sources.access_log import ACCESS_LINE_SCHEMA
from clickflow.streaming import changes as SC
from clickflow.streaming import logs as SL

LINE = '{g} 10.0.0.1 - - {t} "GET {p} HTTP/1.1" {s} 100 "-" "agent"'


def make_lines(n_users=5, hits=30, seed=1):
    import random
    rnd = random.Random(seed)
    rows = []
    for u in range(n_users):
        t = dt.datetime(2026, 3, 1)
        for i in range(hits):
            t += dt.timedelta(seconds=rnd.choice([5, 60, 1800, 1801, 4000, 50000]))
            late = dt.timedelta(seconds=rnd.choice([1, 300, 90000]))
            rows.append((f"f{u}", i + 1, t + late, LINE.format(g=f"u{u}", t=t.strftime("%Y-%m-%d %H:%M:%S"),
                                                                p=rnd.choice(["/a", "/b"]), s=rnd.choice([200, 404]))))
    rows.append(("bad", 1, dt.datetime(2026, 3, 2), "short line"))
    return rows


def land(spark, rows, folder, parts):
    df = spark.createDataFrame(rows, ACCESS_LINE_SCHEMA)
    cuts = sorted(r[2] for r in rows)
    step = len(cuts) // parts
    waves = []
    for i in range(parts):
        lo = cuts[i * step]
        hi = cuts[(i + 1) * step] if i < parts - 1 else None
        cond = (F.col("received_at") >= lo) & ((F.col("received_at") < hi) if hi else F.lit(True))
        waves.append(df.filter(cond))
    return waves


def test_landing_by_event_date_exactly_once(spark, scratch):
    rows = make_lines()
    waves = land(spark, rows, scratch, 4)
    for w in waves[:2]:
        w.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    SL.land_logs_by_event_date(SL.read_line_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp")
    for w in waves[2:]:
        w.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    SL.land_logs_by_event_date(SL.read_line_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp")
    SL.land_logs_by_event_date(SL.read_line_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp")
    got = sorted((r.event_time, r.value) for r in SL.read_landed_logs(spark, f"{scratch}/out").collect())
    want = sorted((r.event_time, r.value) for r in W.tag_event_date(spark.createDataFrame(rows, ACCESS_LINE_SCHEMA)).collect())
    assert got == want


def entries(spark, batch_ids):
    rows = []
    for b in batch_ids:
        rows.append((b, 0, "TRANSACTIONBEGIN", "bin.1", b * 10, 1000 * b, "shop", "", None, []))
        rows.append((b, 1, "ROWDATA", "bin.1", b * 10 + 1, 1000 * b, "shop", "users", "INSERT",
                     [{"before": [], "after": [{"name": "id", "value": str(b % 7)}, {"name": "v", "value": str(b)}]}]))
        rows.append((b, 2, "TRANSACTIONEND", "bin.1", b * 10 + 2, 1000 * b, "shop", "", None, []))
    return spark.createDataFrame(rows, BINLOG_ENTRY_SCHEMA)


def test_relay_restart_lands_each_record_once(spark, scratch):
    for part in (range(0, 10), range(10, 20)):
        entries(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        SC.stream_changes(SC.read_entry_stream(spark, f"{scratch}/in"), "t", f"{scratch}/cp", sink=f"{scratch}/topic")
    out = spark.read.parquet(f"{scratch}/topic")
    assert out.count() == 20 and out.select("batch_id").distinct().count() == 20


def test_payload_first_seen_days_late_is_kept(spark, scratch):
    """Made-up payloads: one arrives behind the watermark, another is sent twice."""
    from clickflow.operators.payloads import decode_changes
    schema = "topic string, kafka_partition int, kafka_offset long, msg_key binary, value binary, msg_timestamp timestamp"
    waves = [[("t", 0, 1, None, b"\x08\x01", dt.datetime(2026, 3, 5)), ("t", 0, 2, None, b"\x08\x01", dt.datetime(2026, 3, 5, 1))],
             [("t", 1, 1, None, b"\x10\x05", dt.datetime(2026, 3, 2))]]
    for wave in waves:
        spark.createDataFrame(wave, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        state = SC.dedupe_change_messages_stream(spark, spark.readStream.schema(schema).parquet(f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp",
                                                 end_of_input=wave is waves[-1])
    assert sorted((r.kafka_partition, r.copies) for r in state.results().collect()) == [(0, 2), (1, 1)]
