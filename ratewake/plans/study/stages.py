"""A checkpointed study pipeline that can resume after an interruption at any point."""

import hashlib
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from ratewake.plans.cuts.forward import compute_cut_impact, format_impact_for_export
from ratewake.plans.prices.bars import load_bars, published_bars
from ratewake.plans.prices.monthly import (
    compute_monthly_stats,
    parse_exported_months,
    format_months_for_export,
)
from ratewake.plans.rates.merged import (
    load_listings,
    load_rates,
    merge_rates,
    published_merged,
)
from ratewake.sources.folders import Folder
from ratewake.sources.inputs import input_path
from ratewake.sources.scratch import resolve_output_folder
from ratewake.sources.tables import load_table, save_table

log = logging.getLogger(__name__)

# Input tables that each stage reads in addition to the previous stage's output.
_STAGE_INPUTS = {
    "daily_bars": ["daily_prices"],
    "merged_analysis": ["instruments", "policy_rates"],
}


def run_stages(
    spark: SparkSession, data_dir: str, out_dir: str, stop_after: str | None = None
) -> DataFrame:
    """Write daily bars, monthly statistics, the merged table and post-cut returns, in order.

    Returns the output of the last stage, or of ``stop_after`` if given. A rerun on the same folder
    resumes from the first incomplete stage.

    A stage is complete once its table folder contains a completion marker. The marker is written
    after the data and includes a hash of the stage's dependencies, so a stage is rebuilt if it was
    partially written, if the previous stage was rebuilt, or if an input file's name, size or
    modification time has changed.
    """
    listings = load_listings(spark, data_dir)
    rates = load_rates(spark, data_dir)
    stages: dict[str, Callable[[DataFrame], DataFrame]] = {
        "daily_bars": published_bars,
        "monthly_price_stats": lambda bars: format_months_for_export(
            compute_monthly_stats(bars)
        ),
        "merged_analysis": lambda monthly_stats: published_merged(
            merge_rates(parse_exported_months(monthly_stats), listings, rates)
        ),
        "cut_forward_returns": lambda merged: format_impact_for_export(
            compute_cut_impact(merged)
        ),
    }
    if stop_after is not None and stop_after not in stages:
        raise ValueError(f"{stop_after!r} is none of the stages {', '.join(stages)}")

    df, marker = load_bars(spark, data_dir), ""
    for stage_name, transform in stages.items():
        table_folder = Folder(spark, out_dir).child(stage_name)
        input_paths = [
            input_path(data_dir, table_name)
            for table_name in _STAGE_INPUTS.get(stage_name, ())
        ]
        dependencies = repr(
            [marker, input_paths and _fingerprint_paths(spark, input_paths)]
        )
        marker_prefix = (
            f"_COMPLETE-{hashlib.sha256(dependencies.encode()).hexdigest()}-"
        )
        marker = next(
            (
                entry
                for entry in table_folder.names()
                if entry.startswith(marker_prefix)
            ),
            None,
        )
        if marker:
            log.info("reusing the stage %s", stage_name)
            df = load_table(spark, out_dir, stage_name)
        else:
            df = save_table(transform(df), out_dir, stage_name)
            marker = marker_prefix + uuid.uuid4().hex
            table_folder.mark(marker)
        if stage_name == stop_after:
            break
    return df


def _fingerprint_paths(spark: SparkSession, paths: list[str]) -> tuple:
    """Fingerprint the files under ``paths`` from their metadata, without opening them."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    metadata_hash = xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(count("*"), bit_xor(metadata_hash)).first())


def rate_study_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the expensive price stages, stop, then resume with the rate stages."""
    output_folder = resolve_output_folder(spark, out_dir)
    run_stages(spark, data_dir, output_folder, stop_after="monthly_price_stats")
    return run_stages(spark, data_dir, output_folder)
