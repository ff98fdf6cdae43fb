"""Command-line interface for the corpus operators."""

import argparse
import inspect
from collections.abc import Sequence

from ratewake.llm import queries
from ratewake.llm.web_archives import convert_arc_to_warc
from ratewake.session import build_session
from ratewake.sources.tables import save_table

RESULTS = (
    queries.document_languages,
    queries.line_quality,
    queries.duplicate_classes,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.license_labels,
    queries.page_articles,
    queries.sampled_segmentations,
    queries.token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and save it as a table of the same name, or convert ARC files to WARC."""
    parser = argparse.ArgumentParser(
        "ratewake.llm", description="Prepare a training corpus."
    )
    subparsers = parser.add_subparsers(required=True)
    for job in (*RESULTS, convert_arc_to_warc):
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables or files"
        )
        subparser.add_argument(
            "--out", required=True, help="folder that the output is written into"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    job, out_dir = args.job, args.out
    job_kwargs = (
        {"out_dir": out_dir} if "out_dir" in inspect.signature(job).parameters else {}
    )
    result = job(build_session(), args.data, **job_kwargs)
    if job in RESULTS:
        save_table(result, out_dir, job.__name__)
