"""Reports that bring several feeds or steps together: how categories convert, and
which users to investigate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import clicks as C
from shoplens.operators.sequence import ordinal
from shoplens.plans import ads, behaviors, feeds, logins


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """(category_id, viewers, carters, buyers, conversion): distinct users who viewed
    a category, and those of them who later put in the cart or bought there. Each user's
    first view and last other actions say enough, so rows shuffle once, pre-aggregated."""
    rows = feeds.behaviors(spark, data_dir, ["seq", "user_id", "category_id", "behavior", "ts"])
    at = F.struct("ts", "seq")

    def of(behavior: str):
        return F.when(F.col("behavior") == behavior, at)

    users = rows.where(F.col("behavior").isin("pv", "cart", "buy")).groupBy("category_id", "user_id").agg(
        F.min(of("pv")).alias("viewed"), F.max(of("cart")).alias("carted"), F.max(of("buy")).alias("bought"))
    return (users.where("viewed IS NOT NULL").groupBy("category_id").agg(
        F.count("*").alias("viewers"), F.count_if(F.col("carted") > F.col("viewed")).alias("carters"),
        F.count_if(F.col("bought") > F.col("viewed")).alias("buyers"))
        .withColumn("conversion", F.col("buyers") / F.col("viewers")))


def suspicious_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, alerts, break_ins, blocked_clicks, blocked_ads, last_ts): users with
    failed-login alerts or with clicks over the daily cap.

    A break-in is a success directly after the last failure of a three-failure alert.
    Logins are numbered per user hour by hour, so a user under attack is spread out."""
    alerts = logins.login_alerts(spark, data_dir)
    rows = feeds.logins(spark, data_dir).withColumn("hour", F.date_trunc("hour", "ts")).withColumn(
        "at", F.struct("ts", "seq"))
    numbered = ordinal(rows, ["user_id"], "hour", "at").select("user_id", "seq", "login_state", "ordinal")
    last_failures = alerts.where("rule = 'three_in_5s'").select("user_id", F.col("last_seq").alias("seq"))
    attacked = (numbered.join(last_failures, ["user_id", "seq"], "left_semi")
                .select("user_id", (F.col("ordinal") + 1).alias("ordinal")))
    break_ins = numbered.where("login_state = 'success'").join(attacked, ["user_id", "ordinal"], "left_semi")
    clicks = feeds.ad_clicks(spark, data_dir)
    blocked = clicks.join(C.cap_clicks(clicks, ads.CLICK_LIMIT).select("seq"), "seq", "left_anti")
    parts = [
        alerts.groupBy("user_id").agg(F.count("*").alias("alerts"), F.max("last_ts").alias("last_ts")),
        break_ins.groupBy("user_id").agg(F.count("*").alias("break_ins")),
        blocked.groupBy("user_id").agg(F.count("*").alias("blocked_clicks"), F.max("ts").alias("last_ts")),
        C.click_blacklist(clicks, ads.CLICK_LIMIT).groupBy("user_id").agg(
            F.count_distinct("ad_id").alias("blocked_ads")),
    ]
    counts = ["alerts", "break_ins", "blocked_clicks", "blocked_ads"]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return (together.groupBy("user_id")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts], F.max("last_ts").alias("last_ts"))
            .where("alerts > 0 OR blocked_ads > 0"))


CATEGORY_CONVERSION_SQL = behaviors.BEHAVIOR_CTE + """
, v AS (SELECT * FROM t WHERE reason IS NULL),
f AS (SELECT *, row_number() OVER (ORDER BY epoch_s, seq) AS n FROM v),
u AS (SELECT category_id, user_id, min(n) FILTER (WHERE behavior = 'pv') AS pv,
             max(n) FILTER (WHERE behavior = 'cart') AS cart, max(n) FILTER (WHERE behavior = 'buy') AS buy
      FROM f GROUP BY ALL)
SELECT category_id, count(*) AS viewers, count(*) FILTER (WHERE cart > pv) AS carters,
       count(*) FILTER (WHERE buy > pv) AS buyers, count(*) FILTER (WHERE buy > pv) / count(*) AS conversion
FROM u WHERE pv IS NOT NULL GROUP BY category_id
"""

SUSPICIOUS_USERS_SQL = f"""
WITH al AS (SELECT * FROM ({logins.LOGIN_ALERTS_SQL})),
ok AS (SELECT * FROM ({ads.CAPPED_AD_CLICKS_SQL})),
bl AS (SELECT * FROM ({ads.CLICK_BLACKLIST_SQL})),
lg AS (SELECT *, lag(seq) OVER (PARTITION BY user_id ORDER BY ts, seq) AS ps
       FROM ({logins.LOGIN_INGEST_SQL})),
bc AS (SELECT * FROM ({ads.AD_CLICKS_INGEST_SQL}) WHERE seq NOT IN (SELECT seq FROM ok)),
us AS (SELECT user_id FROM al UNION SELECT user_id FROM bl)
SELECT user_id, (SELECT count(*) FROM al WHERE al.user_id = us.user_id) AS alerts,
       (SELECT count(*) FROM lg WHERE lg.user_id = us.user_id AND login_state = 'success'
          AND ps IN (SELECT last_seq FROM al WHERE rule = 'three_in_5s')) AS break_ins,
       (SELECT count(*) FROM bc WHERE bc.user_id = us.user_id) AS blocked_clicks,
       (SELECT count(DISTINCT ad_id) FROM bl WHERE bl.user_id = us.user_id) AS blocked_ads,
       greatest((SELECT max(last_ts) FROM al WHERE al.user_id = us.user_id),
                (SELECT max(ts) FROM bc WHERE bc.user_id = us.user_id)) AS last_ts
FROM us
"""
