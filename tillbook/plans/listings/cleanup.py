"""The job that turns a listing CSV export into a cleaned CSV."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.concurrency import run_concurrently
from tillbook.operators.profiling import infer_types, null_counts, table_shape
from tillbook.plans.listings.cleaning import SEED, clean_listings, count_duplicates
from tillbook.sources import files
from tillbook.sources.csv import scan_csv, write_csv
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.tables import TableFolder


def clean_export(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    header: Sequence[str] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Profile and clean the UTF-8 CSV files in `csv_dir`, and return the rows as written.

    The files may have any columns in addition to final_price and rating; `header` selects columns
    by name. Three outputs are written to `output_dir`: the `cleaned` CSV directory, a `quarantine`
    of records with too many fields, and the input's `profile` (shape, types, missing values and
    duplicates). A rerun overwrites all three.
    """
    files.require_outside(spark, csv_dir, output_dir)
    output = TableFolder(spark, output_dir)
    profile = TableFolder(spark, f"{output_dir}/profile")
    with scratch_scope(spark):
        scan = scan_csv(spark, csv_dir, header)
        listings = materialize(scan.rows, "listings")
        cleaned = clean_listings(listings, seed=seed)
        writes = {
            "cleaned": partial(write_csv, cleaned, f"{output_dir}/cleaned"),
            "quarantine": partial(output.replace, "quarantine", scan.rejected),
            "shape": partial(profile.replace, "shape", table_shape(listings)),
            "types": partial(profile.replace, "types", infer_types(listings)),
            "missing": partial(profile.replace, "missing", null_counts(listings)),
            "duplicates": partial(
                profile.replace, "duplicates", count_duplicates(listings)
            ),
        }
        return run_concurrently(spark, writes)["cleaned"]
