"""Line parsing, validity rules and exclusion on hand-written lines."""

import pytest
from pyspark.sql import functions as F

from clickflow.operators import weblog as W

GOOD = 'u1 192.0.2.1 - - 2019-11-01 10:00:00 "GET /a HTTP/1.1" 200 512 "http://example.com/" "Mozilla/5.0 (X11; Linux)"'


def lines(spark, values):
    return spark.createDataFrame([(f"f{i}", i + 1, None, v) for i, v in enumerate(values)],
                                 "source_file string, line_no long, received_at timestamp, value string")


def flagged(spark, values):
    return W.flag_validity(W.parse_access_log(lines(spark, values))).orderBy("line_no").collect()


def test_fields_by_position(spark):
    r = flagged(spark, [GOOD])[0]
    assert (r.guid, r.remote_addr, r.remote_user, r.time_local, r.request, r.status, r.body_bytes_sent) == \
        ("u1", "192.0.2.1", "-", "2019-11-01 10:00:00", "/a", "200", "512")
    assert r.http_referer == '"http://example.com/"'
    # The user agent starts at the referer and loses its spaces.
    assert r.http_user_agent == '"http://example.com/""Mozilla/5.0(X11;Linux)"'
    assert r.valid and r.reject_reason is None and r.token_count == 15


@pytest.mark.parametrize("line,reason", [
    (GOOD.replace(" 200 ", " 304 "), None),
    (GOOD.replace(" 200 ", " 399 "), None),
    (GOOD.replace(" 200 ", " 400 "), "http_error"),
    (GOOD.replace(" 200 ", " - "), "bad_status"),
    (GOOD.replace(" 200 ", " 200.0 "), "bad_status"),
    (GOOD.replace(" 200 ", " 200\t "), "bad_status"),
    (GOOD.replace(" 200 ", " 99999999999 "), "bad_status"),
    (GOOD.split(' "Mozilla')[0], None),
    (GOOD.split(' "http')[0], "short_line"),
    (GOOD.split(' "http')[0] + "    ", "short_line"),
    ("", "short_line"),
    (GOOD.replace("- 2019", "-  2019"), "bad_status"),
    (GOOD.replace("2019-11-01", "garbage"), "bad_time"),
    (GOOD.replace("2019-11-01", "2019-11-31"), "bad_time"),
    (GOOD.replace("2019-11-01", "2019-2-01"), "bad_time"),
])
def test_first_failing_rule(spark, line, reason):
    assert flagged(spark, [line])[0].reject_reason == reason


def test_junk_request_shifts_fields_and_is_kept(spark):
    # Made-up binary junk in the request, as a TLS handshake sent to a plain HTTP port looks.
    junk = 'u1 192.0.2.1 - - 2019-11-01 10:00:00 "\\x16\\x03\\x01 \\x00" 400 173 "-" "-"'
    r = flagged(spark, [junk])[0]
    assert r.status == "173" and r.valid


def test_short_line_fields_are_null(spark):
    r = flagged(spark, ["a b c"])[0]
    assert r.guid is None and r.time_local is None and r.token_count == 3


def test_exclusion_is_exact(spark):
    reqs = ["/about", "/about/", "/About", "/about?x=1", "/app.js"]
    hits = W.drop_invalid(W.flag_validity(W.parse_access_log(
        lines(spark, [GOOD.replace("/a ", f"{r} ") for r in reqs]))))
    excluded = W.excluded_frame(spark, ["/about"])
    kept = sorted(r.request for r in W.exclude_pages(hits, excluded).collect())
    assert kept == sorted(reqs[1:])


def test_duplicates_stay(spark):
    hits = W.weblog_origin(lines(spark, [GOOD, GOOD]), W.excluded_frame(spark, ["/x"]))
    assert hits.count() == 2


@pytest.mark.parametrize("line,tag", [
    (GOOD, "2019-11-01"),
    (GOOD.split(' "http')[0], "unknown"),
    ("", "unknown"),
    (GOOD.replace("2019-11-01", "garbage"), "garbage"),
    (GOOD.replace("- 2019", "-  2019"), "unknown"),
])
def test_event_date_tag(spark, line, tag):
    r = W.tag_event_date(lines(spark, [line])).collect()[0]
    assert r.event_time == tag and r.value == line


def test_no_python_in_cleaning_plan(spark):
    plan = W.weblog_origin(lines(spark, [GOOD]), W.excluded_frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BroadcastHashJoin" in plan


def test_exclusion_gives_equal_results_with_and_without_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    raw = lines(spark, [GOOD.replace("/a ", f"{r} ") for r in ["/a", "/b", "/c", "/d"]])
    try:
        for threshold in (before, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            clean = W.weblog_origin(raw, W.excluded_frame(spark, ["/b", "/c", "/x"]))
            assert sorted(r.request for r in clean.collect()) == ["/a", "/d"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
