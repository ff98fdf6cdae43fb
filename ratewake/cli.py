"""CLI for listing and computing results, importing files, and running the study or streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from ratewake.plans.catalog import discover_results
from ratewake.plans.imports.files import import_folders
from ratewake.plans.rates.merged import load_listings
from ratewake.plans.study.chart_tables import write_chart_tables
from ratewake.plans.study.runs import (
    Inputs,
    SingleIndexInputs,
    StudyInputs,
    run_day_band_study,
    run_full_study,
)
from ratewake.plans.study.stages import run_stages
from ratewake.session import build_session
from ratewake.sources.files import export_csv, export_json
from ratewake.sources.tables import save_table
from ratewake.streaming.bars import DailyBarsJob, LatestSnapshotJob
from ratewake.streaming.cuts import CutReturnsJob, union_prices_and_rates
from ratewake.streaming.job import stream_input, stream_text_files
from ratewake.streaming.lateness import FeedLatenessJob
from ratewake.streaming.monthly import MonthlyStatsJob
from ratewake.streaming.price_files import PriceFileJob

WRITERS = {"parquet": save_table, "csv": export_csv, "json": export_json}
STUDIES = {"full": run_full_study, "day-band": run_day_band_study}
FEED_JOBS = {
    "daily-bars": DailyBarsJob,
    "monthly-stats": MonthlyStatsJob,
    "latest-snapshot": LatestSnapshotJob,
    "feed-lateness": FeedLatenessJob,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ratewake").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _list_command(_: argparse.Namespace) -> None:
    descriptions = {
        name: inspect.getdoc(result_fn).splitlines()[0]
        for name, result_fn in discover_results().items()
    }
    print(
        "\n".join(
            f"{name:30}{description}" for name, description in descriptions.items()
        )
    )


def _run_command(arguments: argparse.Namespace) -> None:
    spark = build_session()
    result_fn = discover_results()[arguments.name]
    if "out_dir" in inspect.signature(result_fn).parameters:
        result_fn(spark, arguments.data, out_dir=arguments.out)
    else:
        WRITERS[arguments.format](
            result_fn(spark, arguments.data), arguments.out, arguments.name
        )


def _import_command(arguments: argparse.Namespace) -> None:
    if not (arguments.prices or arguments.rates):
        raise SystemExit("import needs --prices, --rates or both")
    import_folders(build_session(), arguments.out, arguments.prices, arguments.rates)


def _load_csv_inputs(arguments: argparse.Namespace) -> Inputs:
    prices_path = arguments.prices
    rates_path = arguments.rates
    if arguments.instruments:
        return StudyInputs(
            prices_path, arguments.instruments, rates_path, arguments.multi_line_prices
        )
    return SingleIndexInputs(prices_path, rates_path, arguments.rate_column)


def _charts_command(arguments: argparse.Namespace) -> None:
    write_chart_tables(
        build_session(), _load_csv_inputs(arguments), arguments.markers, arguments.out
    )


def _study_command(arguments: argparse.Namespace) -> None:
    study = STUDIES[arguments.variant](
        build_session(), _load_csv_inputs(arguments), arguments.out
    )
    export_csv(
        study.summary, arguments.out, f"summary_{arguments.variant.replace('-', '_')}"
    )


def _stages_command(arguments: argparse.Namespace) -> None:
    run_stages(build_session(), arguments.data, arguments.out, arguments.stop_after)


def _follow_command(arguments: argparse.Namespace) -> None:
    if arguments.job == "cut-returns" and not (
        arguments.rates_inbox and arguments.data
    ):
        raise SystemExit("cut-returns also needs --rates-inbox and --data")
    spark = build_session()
    batch_size = arguments.files_per_batch
    if arguments.job == "price-files":
        job = PriceFileJob(spark, arguments.out)
        stream = stream_text_files(spark, arguments.inbox, "symbol", batch_size)
    elif arguments.job == "cut-returns":
        job = CutReturnsJob(spark, arguments.out, load_listings(spark, arguments.data))
        stream = union_prices_and_rates(
            stream_input(spark, arguments.inbox, "daily_prices", batch_size),
            stream_input(spark, arguments.rates_inbox, "policy_rates", batch_size),
        )
    else:
        job = FEED_JOBS[arguments.job](spark, arguments.out)
        stream = stream_input(spark, arguments.inbox, "daily_prices", batch_size)
    job.start(stream, arguments.every).awaitTermination()


def _compact_command(arguments: argparse.Namespace) -> None:
    spark = build_session()
    empty_listings_df = spark.createDataFrame([], "symbol string, market string")
    cut_returns_factory = partial(CutReturnsJob, listings=empty_listings_df)
    jobs = {
        **FEED_JOBS,
        "cut-returns": cut_returns_factory,
        "price-files": PriceFileJob,
    }
    for path in jobs[arguments.job](spark, arguments.out).compact():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ratewake", description="What prices do after rate decisions."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe every result").set_defaults(
        command=_list_command
    )

    def add_output_command(
        name: str, handler, description: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        command_parser.set_defaults(command=handler)
        command_parser.add_argument(
            "--out", required=True, help="folder that the outputs are written into"
        )
        return command_parser

    run_parser = add_output_command(
        "run", _run_command, "compute one result and write it"
    )
    run_parser.add_argument(
        "name",
        choices=discover_results(),
        metavar="name",
        help="a result shown by 'list'",
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--format",
        choices=WRITERS,
        default="parquet",
        help="for results without their own format",
    )

    study_parser = add_output_command(
        "study", _study_command, "run the whole study from CSV files"
    )
    study_parser.add_argument("--variant", choices=STUDIES, default="full")
    charts_parser = add_output_command(
        "charts", _charts_command, "write the tables behind the study's charts"
    )
    charts_parser.add_argument(
        "--markers", help="CSV file or folder of the named dates to draw"
    )
    for subparser in (study_parser, charts_parser):
        add_argument = subparser.add_argument
        for table in ("prices", "rates"):
            add_argument(
                f"--{table}", required=True, help=f"CSV file or folder of the {table}"
            )
        add_argument(
            "--instruments", help="without it, the two files describe a single index"
        )
        add_argument(
            "--rate-column", default="Policy_Rate", help="a single index's rate heading"
        )
        add_argument(
            "--multi-line-prices",
            action="store_true",
            help="price fields may hold line breaks",
        )

    import_parser = add_output_command(
        "import", _import_command, "validate, store and audit downloaded CSV files"
    )
    import_parser.add_argument(
        "--prices", help="folder with a folder of price files for each symbol"
    )
    import_parser.add_argument(
        "--rates", help="folder with a folder of rate files for each market"
    )

    stages_parser = add_output_command(
        "stages", _stages_command, "run the study in stages, or go on with such a run"
    )
    stages_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    stages_parser.add_argument("--stop-after", help="the last stage to store")

    follow_parser = add_output_command(
        "follow", _follow_command, "keep a table current as files arrive"
    )
    compact_parser = add_output_command(
        "compact",
        _compact_command,
        "compact a stopped job's tables, and list their unused folders",
    )
    for subparser in (follow_parser, compact_parser):
        subparser.add_argument(
            "job", choices=[*FEED_JOBS, "cut-returns", "price-files"]
        )
    follow_parser.add_argument(
        "--inbox", required=True, help="folder that the prices arrive in"
    )
    follow_parser.add_argument("--rates-inbox", help="folder that the rates arrive in")
    follow_parser.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )
    follow_parser.add_argument("--data", help="folder of the instruments table")
    follow_parser.add_argument(
        "--every", help="interval such as '1 minute'; without it, catch up and stop"
    )
    return parser
