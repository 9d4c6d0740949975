"""From raw access-log lines to the cleaned hit table.

parse_access_log -> flag_validity -> drop_invalid -> exclude_pages, with weblog_origin as
the whole chain. All steps are narrow projections and filters except the exclusion, an
anti join against a short list of page paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions import logline as L

HIT_COLUMNS = ["valid", "remote_addr", "remote_user", "time_local", "request", "status", "body_bytes_sent",
               "http_referer", "http_user_agent", "guid"]
PARSED_FIELDS = ["guid", "remote_addr", "remote_user", "time_local", "request", "status", "body_bytes_sent",
                 "http_referer", "http_user_agent"]

# Pages excluded by default, as exact request paths.
DEFAULT_EXCLUDED_PAGES = ["/about", "/black-ip-list/", "/cassandra-clustor/", "/finance-rhive-repurchase/",
                          "/hadoop-family-roadmap/", "/hadoop-hive-intro/", "/hadoop-zookeeper-intro/",
                          "/hadoop-mahout-roadmap/"]


def parse_access_log(lines: DataFrame, compat_user_agent: bool = True, value_col: str = "value") -> DataFrame:
    """Split each raw line into the hit fields by token position.

    Adds ``token_count`` and the nine text fields; with fewer than 12 tokens every field
    is null. With ``compat_user_agent`` the user agent is tokens 11 to the end glued
    without separator (so it starts with the referer);
    otherwise it is tokens 12 onward joined by spaces. Input columns are kept.
    """
    # Split once. The split is produced by a one-row generator, so filters on the parsed
    # fields (validity) are not pushed below it and do not repeat the split per field.
    staged = lines.select("*", F.explode(F.array(L.tokens(F.col(value_col)))).alias("_toks"))
    toks = F.col("_toks")
    n = F.size(toks)
    ok = n >= L.MIN_TOKENS

    def field(i: int) -> Column:
        return F.when(ok, L.token(toks, i))

    if compat_user_agent:
        agent = F.array_join(F.slice(toks, L.REFERER + 1, n - L.REFERER), "")
    else:
        agent = F.array_join(F.slice(toks, L.REFERER + 2, F.greatest(n - L.REFERER - 1, F.lit(0))), " ")
    return staged.select(
        *[F.col(c) for c in lines.columns],
        n.alias("token_count"),
        field(L.GUID).alias("guid"),
        field(L.REMOTE_ADDR).alias("remote_addr"),
        field(L.REMOTE_USER).alias("remote_user"),
        F.when(ok, F.concat_ws(" ", L.token(toks, L.DATE), L.token(toks, L.CLOCK))).alias("time_local"),
        field(L.REQUEST).alias("request"),
        field(L.STATUS).alias("status"),
        field(L.BYTES).alias("body_bytes_sent"),
        field(L.REFERER).alias("http_referer"),
        F.when(ok, agent).alias("http_user_agent"),
    )


def reject_reason(token_count: Column, status: Column, time_local: Column) -> Column:
    """First failing rule: short_line, bad_status, http_error, bad_time; null when valid."""
    code = L.status_code(status)
    return (F.when(token_count < L.MIN_TOKENS, F.lit("short_line"))
            .when(code.isNull(), F.lit("bad_status"))
            .when(code >= 400, F.lit("http_error"))
            .when(L.hit_timestamp(time_local).isNull(), F.lit("bad_time")))


def flag_validity(parsed: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (first rule that fails) and ``valid`` (no rule failed)."""
    reason = reject_reason(F.col("token_count"), F.col("status"), F.col("time_local"))
    return parsed.withColumn("reject_reason", reason).withColumn("valid", F.col("reject_reason").isNull())


def drop_invalid(flagged: DataFrame) -> DataFrame:
    """Keep parsed hits that passed every rule, as the ten hit columns. Duplicates stay."""
    return flagged.filter(F.col("reject_reason").isNull()).select(*HIT_COLUMNS)


def excluded_frame(spark, pages: list[str] | None = None) -> DataFrame:
    """A one-column ``request`` table from a literal list of pages."""
    # Unlike rows sent from Python, literals have a known size, by which the planner chooses the join.
    listed = F.array(*[F.lit(p) for p in pages or DEFAULT_EXCLUDED_PAGES])
    return spark.range(1).select(F.explode(listed).alias("request"))


def exclude_pages(hits: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop hits whose request equals a listed request exactly (case, query and slash count).

    An anti join; the planner broadcasts the list if its size allows.
    """
    pages = excluded.select("request").filter(F.col("request").isNotNull())
    return hits.join(pages, on="request", how="left_anti").select(*hits.columns)


def clean_lines(lines: DataFrame, excluded: DataFrame, compat_user_agent: bool = True) -> DataFrame:
    """Raw lines that pass every rule and are not excluded, keeping all line and parsed columns."""
    flagged = flag_validity(parse_access_log(lines, compat_user_agent)).filter(F.col("reject_reason").isNull())
    pages = excluded.select("request").filter(F.col("request").isNotNull())
    return flagged.join(pages, on="request", how="left_anti").select(*flagged.columns)


def weblog_origin(lines: DataFrame, excluded: DataFrame, compat_user_agent: bool = True) -> DataFrame:
    """The cleaned hit table: parse, validate, keep valid hits, drop excluded pages."""
    hits = drop_invalid(flag_validity(parse_access_log(lines, compat_user_agent)))
    return exclude_pages(hits, excluded)


def tag_event_date(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``event_time``: token 4 when the line has 12+ tokens and it is not blank, else 'unknown'.

    The token is not validated and the line is neither changed nor dropped.
    """
    staged = lines.select("*", F.explode(F.array(L.tokens(F.col(value_col)))).alias("_toks"))
    toks = F.col("_toks")
    date_tok = L.token(toks, L.DATE)
    tagged = F.when((F.size(toks) >= L.MIN_TOKENS) & date_tok.rlike(r"\S"), date_tok).otherwise(F.lit("unknown"))
    return staged.withColumn("event_time", tagged).drop("_toks")
