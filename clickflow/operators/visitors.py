"""What visitors do over several pages or days: searches, visit durations and returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import logline as L


def search_term(request: Column) -> Column:
    """The first ``kw`` parameter of a search request: decoded, trimmed and in lower case; '' if there is none.

    A value with a broken escape, or whose bytes aren't UTF-8, stays as written.
    """
    raw = F.regexp_extract(request, r"^[^?]*\?(?:[^&]*&)*?kw=([^&]*)", 1)
    text = F.try_url_decode(raw)

    def marks(value: Column, pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    # Bytes that aren't UTF-8 decode to replacement characters that the value doesn't spell out.
    sound = ~raw.rlike("%(?![0-9A-Fa-f]{2})") & (marks(text, "�") == marks(raw, "(?i)�|%EF%BF%BD"))
    return F.lower(F.trim(F.when(sound, text).otherwise(raw)))


def search_terms_report(stitched: DataFrame) -> DataFrame:
    """Per search term: searches, distinct visits, and searches that led on to a product page.

    A search leads on if the visit's next search or product page is a product page. Visits are cut
    into the time buckets of the stitched hits; only the edges of buckets are put in order per visit,
    so a very long visit doesn't land in one task.
    """
    steps = (stitched.select("session", "bucket", "visit_step", "request", F.col("request").startswith("/goods/").alias("goods"))
             .filter(F.col("goods") | F.col("request").startswith("/search?")))
    inside = Window.partitionBy("session", "bucket").orderBy("visit_step")
    steps = steps.withColumn("leads_on", F.lead("goods").over(inside)).withColumn("place", F.row_number().over(inside))
    edges = (steps.filter("leads_on IS NULL OR place = 1")
             .withColumn("following", F.lead("goods").over(Window.partitionBy("session").orderBy("visit_step")))
             .filter("leads_on IS NULL").withColumn("leads_on", F.coalesce("following", F.lit(False))).drop("following"))
    searches = steps.filter("leads_on IS NOT NULL").unionByName(edges).filter("NOT goods")
    return (searches.select(search_term(F.col("request")).alias("term"), "session", "leads_on").filter("term != ''")
            .groupBy("term").agg(F.count(F.lit(1)).alias("searches"), F.countDistinct("session").alias("visits"),
                                 F.count_if("leads_on").alias("clicked")))


def session_length_quantiles(visits: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per day and entry page: visits, and the median, 90th and 99th percentile of their duration in ms.

    Quantiles come from mergeable summaries; their rank is off by at most one ``accuracy``-th of the visits.
    """
    duration = L.hit_epoch_ms(F.col("outTime")) - L.hit_epoch_ms(F.col("inTime"))
    found = (visits.groupBy(L.day_key(F.col("inTime")).alias("dt"), "inPage")
             .agg(F.count(F.lit(1)).alias("visits"), F.percentile_approx(duration, [0.5, 0.9, 0.99], accuracy).alias("q")))
    return found.select("dt", "inPage", "visits", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50_ms", "p90_ms", "p99_ms"))])


def retention_cohorts(hits: DataFrame) -> DataFrame:
    """Per day of first visit and number of days since: the cohort's visitors and how many of them came that day."""
    days = hits.select("guid", F.to_date(F.substring("time_local", 1, 10)).alias("day")).distinct()
    # One row per client and day, so the window over a client stays small.
    since = days.withColumn("cohort", F.min("day").over(Window.partitionBy("guid")))
    seen = since.groupBy("cohort", F.date_diff("day", "cohort").alias("day_no")).agg(F.count(F.lit(1)).alias("n"))
    # From here on there is one row per calendar day.
    cohorts = seen.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("day_no", "n"))).alias("returned"),
                                         F.max(F.date_add("cohort", F.col("day_no"))).alias("last"))
    span = F.date_diff(F.max("last").over(Window.partitionBy()), F.col("cohort"))
    visitors = F.try_element_at("returned", F.lit(0))
    returned = F.coalesce(F.try_element_at("returned", F.col("day_no")), F.lit(0))
    return (cohorts.withColumn("span", span).withColumn("day_no", F.explode(F.sequence(F.lit(0), F.col("span"))))
            .select(F.date_format("cohort", "yyyyMMdd").alias("cohort_dt"), "day_no", visitors.alias("visitors"),
                    returned.alias("returned"), (returned / visitors).alias("share")))
