"""Run a job from the command line: ``python -m ticklake <job> <tables> <out>``.

Under ``spark-submit`` the cluster's session settings apply; run locally it
starts a ``local[*]`` session. Every job reads the input tables from
``<tables>`` and writes under ``<out>``; partition folders that already exist
are kept, so rerunning a stopped job finishes it.
"""

from __future__ import annotations

import argparse
import json

from ticklake.plans import bars, forecast, ingest, market, prices, quality, records
from ticklake.session import build_session

JOBS = {
    "tag-days": ingest.run_tag_trade_days,
    "minute-bars": bars.run_build_minute_bars,
    "second-bars": bars.run_build_second_bars_with_index,
    "second-bars-latest-index": market.run_second_bars_with_latest_index,
    "split-records": records.run_split_records_by_company,
    "forecast": forecast.run_walk_forward_forecast,
    "forecast-all-windows": forecast.run_walk_forward_forecast_full_series,
    "forecast-next": forecast.run_forecast_next_minutes,
    "clean-trades": prices.run_consolidate_trades,
    "price-list": prices.run_daily_price_summary,
    "price-levels": market.store_daily_levels,
    "quarantine": quality.run_quarantine,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ticklake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding trades.parquet, index_ticks.parquet, ...")
    parser.add_argument("out", help="output folder")
    parser.add_argument("--master", default=None, help="Spark master when not run under spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master or "local[*]", app_name=f"ticklake-{args.job}")
    report = JOBS[args.job](spark, args.tables, args.out)
    written = getattr(report, "written", None)
    print(json.dumps({"job": args.job, "written": written, "refused": getattr(report, "refused", None)}))


if __name__ == "__main__":
    main()
