"""Failed-login alerts over the login feed.

Valid login rows have a user, a login state and a time; invalid rows are set
aside and never break a run of failures. A failure is the state 'fail', exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import logins as L
from shoplens.plans import feeds

ALERT_COLUMNS = ["user_id", "first_seq", "last_seq", "first_ts", "last_ts", "message"]


def login_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, user_id, ip, login_state, ts): valid login rows, one per seq."""
    return feeds.logins(spark, data_dir)


def login_fail_pairs(spark: SparkSession, data_dir: str, within: int = 2) -> DataFrame:
    """A failure directly after a failure at most ``within`` s earlier."""
    return L.repeated_failures(feeds.logins(spark, data_dir), within)


def login_fail_pairs_by_arrival(spark: SparkSession, data_dir: str,
                                within: int = 2) -> DataFrame:
    """The same pairs taken in arrival (seq) order; negative gaps qualify."""
    return L.repeated_failures(feeds.logins(spark, data_dir), within, order_by="seq")


def login_fail_bursts(spark: SparkSession, data_dir: str, within: int = 2,
                      min_failures: int = 2) -> DataFrame:
    """Spans of failures opened by a failure and cancelled by a success."""
    return L.failure_bursts(feeds.logins(spark, data_dir), within, min_failures)


def login_fail_three_in_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three adjacent failures spanning under 5 s."""
    return L.consecutive_failures(feeds.logins(spark, data_dir), times=3, within=5)


def login_fail_two_in_2s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two adjacent failures under 2 s apart."""
    return L.consecutive_failures(feeds.logins(spark, data_dir), times=2, within=2)


def login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both detectors' alerts in one table, labelled by ``rule``."""
    rows = feeds.logins(spark, data_dir)
    pairs = L.repeated_failures(rows, 2).select(
        F.lit("two_in_2s_inclusive").alias("rule"), *ALERT_COLUMNS)
    runs = L.consecutive_failures(rows, times=3, within=5).select(
        F.lit("three_in_5s").alias("rule"), *ALERT_COLUMNS)
    return pairs.unionByName(runs)


# Valid login rows, one per seq, in DuckDB SQL.
LOGINS_CTE = """
WITH l AS (SELECT DISTINCT * FROM login_events),
v AS (SELECT seq, user_id, ip, login_state, epoch_s, login_state = 'fail' AS f FROM l
      WHERE user_id IS NOT NULL AND login_state IS NOT NULL
        AND epoch_s BETWEEN 0 AND 253402300799)
"""

LOGIN_INGEST_SQL = LOGINS_CTE + """
SELECT seq, user_id, ip, login_state, make_timestamp(epoch_s * 1000000) AS ts FROM v
"""


def _adjacent_sql(order: str, cond: str, message: str, lag: int) -> str:
    return LOGINS_CTE + f"""
, o AS (SELECT user_id, seq, epoch_s, f,
               lag(seq, {lag}) OVER w AS ps, lag(epoch_s, {lag}) OVER w AS pt,
               sum(f::INT) OVER (w ROWS BETWEEN {lag} PRECEDING AND CURRENT ROW) AS nf,
               count(*) OVER (w ROWS BETWEEN {lag} PRECEDING AND CURRENT ROW) AS nr
        FROM v WINDOW w AS (PARTITION BY user_id ORDER BY {order}))
SELECT user_id, ps AS first_seq, seq AS last_seq, make_timestamp(pt * 1000000) AS first_ts,
       make_timestamp(epoch_s * 1000000) AS last_ts, '{message}' AS message
FROM o WHERE nr = {lag + 1} AND nf = {lag + 1} AND {cond}
"""


LOGIN_FAIL_PAIRS_SQL = _adjacent_sql("epoch_s, seq", "epoch_s - pt <= 2",
                                     "login fail 2 times in 2s", 1)
LOGIN_FAIL_PAIRS_BY_ARRIVAL_SQL = _adjacent_sql("seq", "epoch_s - pt <= 2",
                                                "login fail 2 times in 2s", 1)
LOGIN_FAIL_THREE_IN_5S_SQL = _adjacent_sql("epoch_s, seq", "epoch_s - pt < 5",
                                           "fail 3 time in 5s!", 2)
LOGIN_FAIL_TWO_IN_2S_SQL = _adjacent_sql("epoch_s, seq", "epoch_s - pt < 2",
                                         "fail 2 time in 2s!", 1)
LOGIN_ALERTS_SQL = (
    "SELECT 'two_in_2s_inclusive' AS rule, * FROM (" + LOGIN_FAIL_PAIRS_SQL + ") "
    "UNION ALL SELECT 'three_in_5s' AS rule, * FROM (" + LOGIN_FAIL_THREE_IN_5S_SQL + ")")
