"""Command line: run one batch job over a data folder and write its result.

    python -m shoplens.jobs hot_items --data /data/shop --out /data/results/hot_items
    python -m shoplens.jobs order_status --data /data/shop --out /data/results/orders --label status
    python -m shoplens.jobs hot_items --data /data/shop --out /data/results/top3 --set n=3 --set "size=2 hours"
    python -m shoplens.jobs login_ingest --data /data/shop --out /data/logins --append --quarantine login_events
    python -m shoplens.jobs behavior_topic_export --data /data/shop --topic behaviors --servers broker:9092
    python -m shoplens.jobs land --data /data/raw --out /data/landed
    python -m shoplens.jobs land_lines --feed login_events --data /data/logins.csv --out /data/landed

``--set`` gives a parameter of the job's function. ``--quarantine`` writes a feed's
rejected rows beside the result. ``--append`` adds only rows whose seq is new.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import ads, behaviors, feeds, insights, items, logins, marketing, orders, pages, reports, traffic
from shoplens.plans.landing import FEEDS, land_feeds, land_lines
from shoplens.session import build_session
from shoplens.sources.sinks import append_new, write_outputs, write_table, write_topic

JOBS = {
    f.__name__: f for f in [
        insights.category_conversion, insights.suspicious_users,
        items.item_view_counts, items.hot_items, items.hot_items_report, items.hot_items_sql,
        items.hot_items_from_view,
        behaviors.behavior_ingest, behaviors.behavior_rejects, behaviors.behavior_topic_export,
        reports.shop_daily_report, reports.feed_quality_report, reports.site_visits, reports.ad_attribution,
        traffic.page_views_hourly, traffic.page_views_hourly_salted, traffic.visitors_by_period,
        traffic.unique_visitors_hourly,
        traffic.approx_unique_visitors_hourly, traffic.visitor_slots,
        traffic.bitmap_visitors_hourly, traffic.running_visitors, traffic.traffic_hourly_summary,
        pages.access_log_parse, pages.access_log_rejects, pages.url_request_counts,
        pages.page_counts_revised, pages.hot_pages, pages.hot_pages_report,
        pages.late_page_requests,
        marketing.marketing_ingest, marketing.marketing_by_channel, marketing.marketing_total,
        ads.ad_clicks_ingest, ads.capped_ad_clicks, ads.capped_ad_clicks_by_arrival,
        ads.click_blacklist, ads.ad_clicks_by_province,
        logins.login_ingest, logins.login_fail_pairs, logins.login_fail_pairs_by_arrival,
        logins.login_fail_bursts, logins.login_fail_three_in_5s, logins.login_fail_two_in_2s,
        logins.login_alerts,
        orders.order_ingest, orders.receipt_ingest, orders.payment_events,
        orders.order_pay_timeout, orders.order_status, orders.tx_interval_join,
        orders.tx_reconcile, orders.unmatched_payments, orders.unmatched_receipts,
        orders.tx_reconcile_by_id, orders.order_payment_audit,
    ]
}

# Jobs with side outputs: (main result, {side name: side result}) from one pass.
WITH_SIDE_OUTPUTS = {
    "ad_clicks_by_province": ads.ad_clicks_by_province_outputs,
    "hot_pages": pages.hot_pages_outputs,
}


def parameters(job: Callable, settings: list[str]) -> dict[str, object]:
    """``name=value`` settings as arguments of ``job``, typed like its defaults."""
    known = {name: p.default for name, p in inspect.signature(job).parameters.items()
             if p.default is not inspect.Parameter.empty}
    found = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise ValueError(f"no parameter {name!r}; this job has: {', '.join(known) or 'none'}")
        kind = type(known[name])
        found[name] = kind(value) if kind in (int, float) else value
    return found


def rejected(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The rows of ``feed`` that its ingest job sets aside."""
    if feed == "access_log":
        return pages.access_log_rejects(spark, data_dir)
    return feeds.rejects(spark, data_dir, feed)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens.jobs", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name; --list shows them")
    parser.add_argument("--data", help="folder of feed tables, or text files for land_lines")
    parser.add_argument("--out", help="folder for the result table")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, such as n=3; may be repeated")
    parser.add_argument("--append", action="store_true", help="add rows with a new seq only")
    parser.add_argument("--label", help="write one sub-folder per value of this column")
    parser.add_argument("--quarantine", choices=FEEDS, help="feed whose rejected rows to write beside")
    parser.add_argument("--topic", help="publish the result's values to this topic instead")
    parser.add_argument("--servers", help="brokers of the topic")
    parser.add_argument("--feed", choices=FEEDS, help="feed that land_lines reads")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted([*JOBS, "land", "land_lines"])))
        return 0
    if args.job not in JOBS and args.job not in ("land", "land_lines"):
        parser.error(f"no job {args.job!r}; --list shows them")
    if not args.data or not (args.out or args.topic):
        parser.error("--data and --out, or --data and --topic, are required")
    if args.topic and (args.quarantine or args.append or args.label):
        parser.error("--topic takes no --quarantine, --append or --label")
    if args.append and args.label:
        parser.error("--append takes no --label")
    if args.topic and not args.servers:
        parser.error("--topic needs --servers")
    if args.job == "land_lines" and not args.feed:
        parser.error("land_lines needs --feed")
    job = WITH_SIDE_OUTPUTS.get(args.job) or JOBS.get(args.job)
    try:
        settings = parameters(job, args.set) if job else {}
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(args.master, app_name=f"shoplens-{args.job}")
    try:
        run(spark, args, job, settings)
    finally:
        spark.stop()
    return 0


def run(spark: SparkSession, args: argparse.Namespace, job: Callable | None,
        settings: dict[str, object]) -> None:
    """Run one job and write what it returns where ``args`` say."""
    if args.job == "land":
        return land_feeds(spark, args.data, args.out)
    if args.job == "land_lines":
        return land_lines(spark, args.data, args.feed, args.out)
    if args.topic:
        return write_topic(JOBS[args.job](spark, args.data, **settings), args.servers, args.topic,
                           ["value"])
    result, sides = job(spark, args.data, **settings), {}
    if args.job in WITH_SIDE_OUTPUTS:
        result, sides = result
    write = append_new if args.append else write_table
    if args.label:
        write_outputs(result, args.label, args.out)
    else:
        write(result, args.out)
    for name, side in sides.items():
        write_table(side, f"{args.out.rstrip('/')}_{name}")
    if args.quarantine:
        write(rejected(spark, args.data, args.quarantine), f"{args.out.rstrip('/')}_rejects")


if __name__ == "__main__":
    sys.exit(main())
